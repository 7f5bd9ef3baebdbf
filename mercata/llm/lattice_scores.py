"""Language-model scores of documents over all their subword segmentations.

An existing subword vocabulary gets unigram probabilities from the training documents.  A
word's probability is the sum, over every way to write it as a sequence of vocabulary
pieces, of the product of their probabilities; a forward recursion in log space adds them up.
Words are independent in this model, so each distinct word of the corpus is scored once and
a document's score is the sum of its words' and that of its end.

Frequent words, of which there can only be so many, are looked up inside the tasks; the
others meet their scores in a join.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text import map_chunks, mix, per_document, read_documents, split_words, stored

#: Words making up at least one in this many training tokens are looked up in the tasks.
FREQUENT_ONE_IN = 1 << 21
SMOOTHING = 0.1
HELD_OUT_ONE_IN = 10


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _splitter(path: str):
    import tiktoken
    return tiktoken.Encoding("words", pat_str=r"[^\n]+|\n", mergeable_ranks=_vocabulary(path), special_tokens={})


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0, F.lit(False))


def _distinct_words(documents: DataFrame) -> DataFrame:
    """Each distinct word of all documents with its count in those trained on."""
    def count(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk.column("text"), lower=True)
        hashes = words.hashes()
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        trained = np.repeat(chunk.column("trained").to_numpy(zero_copy_only=False), words.counts)
        return {"word": [words.text_of(i) for i in first.tolist()],
                "n": np.bincount(place, trained, len(first)).astype(np.int64)}

    counted = map_chunks(documents.select("text", (~held_out(F.col("doc_id"))).alias("trained")), count,
                         "word binary, n long", max_bytes=4 << 20)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _piece_counts(words: DataFrame, path: str) -> np.ndarray:
    """Training count of each vocabulary piece, from one segmentation of each distinct word."""
    def count(chunk: pa.RecordBatch) -> dict:
        splitter = _splitter(path)
        ids = np.array(splitter.encode_ordinary(
            b"".join(b" " + word + b"\n" for word in chunk.column("word").to_pylist()).decode()), np.int64)
        breaks = ids == splitter.encode_ordinary("\n")[0]
        times = chunk.column("n").to_numpy()[np.cumsum(breaks)[~breaks]]
        totals = np.bincount(ids[~breaks], times)
        pieces = np.flatnonzero(totals)
        return {"piece": pieces, "n": totals[pieces].astype(np.int64)}

    # at most one row for each vocabulary piece comes back
    rows = map_chunks(words.where("n > 0"), count, "piece long, n long", column="word").groupBy("piece").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(max(_vocabulary(path).values()) + 1)
    out[rows["piece"].to_numpy()] = rows["n"].to_numpy()
    return out


_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


#: Words of more bytes are scored one by one, so many bytes at a time.
LONG_WORD = 1024


class Lattice:
    """Log10 probability of words, summed over their segmentations into pieces."""

    def __init__(self, pieces: list[bytes], log_probabilities: np.ndarray):
        by_hash = sorted((int(_extend_all(piece)), value) for piece, value in zip(pieces, log_probabilities))
        self.hashes = np.array([h for h, _ in by_hash], np.uint64)
        self.values = np.array([v for _, v in by_hash])
        self.longest = max(map(len, pieces))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(mix(self.hashes) >> np.uint64(44)).astype(np.int64)] = True

    def _piece_scores(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(hashes.shape, -np.inf)
        maybe = self.maybe[(mix(hashes) >> np.uint64(44)).astype(np.int64)]
        wanted = hashes[maybe]
        place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        out[maybe] = np.where(self.hashes[place] == wanted, self.values[place], -np.inf)
        return out

    def _equal_lengths(self, letters: np.ndarray) -> np.ndarray:
        """Scores of words of one length; one row of bytes for each."""
        count, length = letters.shape
        values = _VALUES[letters]
        hashes, scores = np.zeros((count, length + 1), np.uint64), []
        for size in range(1, min(length, self.longest) + 1):
            hashes = hashes[:, :length - size + 1] * _STEP + values[:, size - 1:]
            scores.append(self._piece_scores(hashes))
        forward = np.full((length + 1, count), -np.inf)
        forward[0] = 0
        for end in range(1, length + 1):
            ways = np.stack([forward[end - size] + scores[size - 1][:, end - size]
                             for size in range(1, min(end, len(scores)) + 1)])
            best = ways.max(0)
            forward[end] = best + np.log(np.exp(ways - best).sum(0))
        return forward[length] / np.log(10)

    def _long_word(self, letters: np.ndarray) -> float:
        """Score of one word, block by block; only as many positions as the longest piece has bytes are kept."""
        sizes = min(self.longest, len(letters))
        forward = np.full(sizes, -np.inf)
        forward[-1] = 0
        for start in range(0, len(letters), LONG_WORD):
            lead = min(start, sizes - 1)
            values = _VALUES[letters[start - lead:start + LONG_WORD]]
            ends = len(values) - lead
            hashes, scores = np.zeros(len(values) + 1, np.uint64), np.full((ends, sizes), -np.inf)
            for size in range(1, min(sizes, len(values)) + 1):
                hashes = hashes[:len(values) - size + 1] * _STEP + values[size - 1:]
                first = max(0, lead - size + 1)  # earlier pieces end in the block before
                scores[first + size - 1 - lead:, sizes - size] = self._piece_scores(hashes[first:])
            forward = np.append(forward, np.empty(ends))
            for end in range(ends):
                ways = forward[end:end + sizes] + scores[end]
                best = ways.max()
                forward[end + sizes] = best + np.log(np.exp(ways - best).sum())
            forward = forward[-sizes:]
        return forward[-1] / np.log(10)

    def score(self, words: list[bytes]) -> np.ndarray:
        lengths = np.array([len(word) for word in words], np.int64)
        out = np.zeros(len(words))
        for i in np.flatnonzero(lengths > LONG_WORD).tolist():
            out[i] = self._long_word(np.frombuffer(words[i], np.uint8))
        for length in np.unique(lengths[lengths <= LONG_WORD]).tolist():
            at = np.flatnonzero(lengths == length)
            step = max(1, (1 << 18) // length)
            for start in range(0, len(at), step):
                part = at[start:start + step]
                letters = np.frombuffer(b"".join(words[i] for i in part.tolist()), np.uint8).reshape(-1, length)
                out[part] = self._equal_lengths(letters)
        return out


def _extend_all(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(_STEP) + int(_VALUES[byte])) % (1 << 64)
    return value


@lru_cache(maxsize=1)
def _lattice(vocabulary_path: str, log_probabilities: bytes) -> Lattice:
    return Lattice(list(_vocabulary(vocabulary_path)), np.frombuffer(log_probabilities))


def lattice_scores(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Scores of each row of ``documents`` (doc_id, text), learned from those not held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (seen in training),
    train_tokens, base_score (smoothed word unigrams) and score (the lattice).  Every input
    row comes back once; rows that repeat doc_id and text are scored alike.  Null, empty and
    blank texts consist of their end only.  Null ids count as trained on.
    """
    texts = documents.select("doc_id", "text")
    words = stored(_distinct_words(texts))
    trained = texts.where(~held_out(F.col("doc_id"))).count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    train_tokens, distinct = totals["n"] + trained, totals["v"] + (trained > 0)

    vocabulary = _vocabulary(vocabulary_path)
    counts = np.append(_piece_counts(words, vocabulary_path), trained) + SMOOTHING
    log_probabilities = np.log(counts / counts.sum())
    end_score, end_known = float(log_probabilities[-1] / np.log(10)), int(trained > 0)
    of_piece = log_probabilities[np.fromiter(vocabulary.values(), np.int64)].tobytes()

    def score_words(chunk: pa.RecordBatch) -> dict:
        found = chunk.column("word").to_pylist()
        return {"hash": split_words(pa.array([word.decode() for word in found])).hashes().view(np.int64),
                "n": chunk.column("n"), "word_score": _lattice(vocabulary_path, of_piece).score([b" " + word for word in found])}

    scored = stored(map_chunks(words, score_words, "hash long, n long, word_score double", column="word"))
    is_frequent = F.col("n") * FREQUENT_ONE_IN >= max(train_tokens, 1)
    # at most FREQUENT_ONE_IN words can be this frequent
    frequent = scored.where(is_frequent).toArrow()
    order = np.argsort(frequent["hash"].to_numpy().view(np.uint64))
    known_hash = np.append(frequent["hash"].to_numpy().view(np.uint64)[order], np.uint64(2**64 - 1))
    known_base = np.append(np.log10(frequent["n"].to_numpy()[order] + SMOOTHING), 0)
    known_score = np.append(frequent["word_score"].to_numpy()[order], 0)

    def look_up(chunk: pa.RecordBatch) -> dict:
        found = split_words(chunk.column("text"), lower=True)
        hashes = found.hashes()
        place = np.searchsorted(known_hash, hashes)
        known = (known_hash[place] == hashes) & (place < len(known_hash) - 1)
        rare = np.flatnonzero(~known)
        rows = np.concatenate([np.arange(len(found.counts)), found.documents[rare]])
        blank = np.zeros(len(rare))
        return {
            "doc_id": chunk.column("doc_id").take(pa.array(rows)),
            "text_hash": chunk.column("text_hash").take(pa.array(rows)),
            # the row that sums up a document joins nothing; its hash only spreads it
            "hash": np.concatenate([mix(chunk.column("text_hash").to_numpy().view(np.uint64)), hashes[rare]])
            .view(np.int64),
            "n_tokens": np.concatenate([found.counts + 1, blank]).astype(np.int32),
            "n_known": np.concatenate([per_document(known, found.bounds) + end_known, blank]).astype(np.int32),
            "base": np.concatenate([per_document(np.where(known, known_base[place], 0.0), found.bounds)
                                    + np.log10(trained + SMOOTHING), blank]),
            "score": np.concatenate([per_document(np.where(known, known_score[place], 0.0), found.bounds)
                                     + end_score, blank]),
        }

    looked_up = map_chunks(
        texts.withColumn("text_hash", F.xxhash64("text")), look_up,
        "doc_id long, text_hash long, hash long, n_tokens int, n_known int, base double, score double")
    rare = scored.where(~is_frequent).select(
        F.col("hash").alias("of_hash"), (F.col("n") > 0).cast("int").alias("seen"),
        F.log10(F.col("n") + SMOOTHING).alias("word_base"), "word_score")
    is_word = F.col("n_tokens") == 0
    summed = looked_up.join(rare, F.col("hash") == F.col("of_hash"), "left").groupBy("doc_id", "text_hash").agg(
        F.count_if(~is_word).alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(is_word, F.col("seen")).otherwise(F.col("n_known"))).alias("n_known"),
        F.sum(F.when(is_word, F.col("word_base")).otherwise(F.col("base"))).alias("base"),
        F.sum(F.when(is_word, F.col("word_score")).otherwise(F.col("score"))).alias("score"))
    n_tokens = F.expr("n_tokens div copies")
    return summed.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), n_tokens.alias("n_tokens"),
        F.expr("n_known div copies").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies") - n_tokens * float(np.log10(train_tokens + SMOOTHING * (distinct + 1))))
        .alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def run_lattice_scores(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language-model scores of all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return lattice_scores(read_documents(spark, sf_dir), f"{folder}/byte_bpe_50k.tiktoken")
