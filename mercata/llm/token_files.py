"""Token-id files with keyed access.

Documents are encoded in ascending order of their ids and packed into shards.  A shard is
one row of a Parquet folder: the raw little-endian ids of all its documents, their ids and
lengths in file order, and an index from document id to place.  The index is a minimal
perfect hash: bit arrays in which each id owns one set bit, whose rank is the id's slot; a
stored fingerprint tells ids that are not in the shard.  A lookup reads a few bits, one slot
and one stretch of the payload, whatever the size of the shard.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.llm.text import chunks, map_chunks, mix, read_documents
from mercata.sources.tables import output_root

END_ID = 0
SHARD_TOKENS = 4_000_000
REMEMBERED_PARTS = 1 << 20

_SHARD = ("shard long, width int, n_tokens long, first_id long, last_id long, doc_ids array<long>, "
          "lengths array<long>, payload binary, level_bits array<long>, bits binary, ranks binary, "
          "fingerprints binary, places binary")
_BLOCK = 512

# Letters, digits and white space of the Latin ranges, and the split rule of byte-level BPE over them.
_LETTER, _DIGIT, _WHITE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r "
_LATIN = re.compile("[\t-\r -~¡-ɏ‐-‧€]*")
_PART = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_WHITE}{_LETTER}{_DIGIT}]+"
    rf"|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


class Encoder:
    """Ids of whole texts, as the tokenizer gives them, without tokenising a word twice.

    Latin texts are cut by the tokenizer's own split rule and each part is encoded once per
    worker; texts with other scripts or special tokens go through the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        self.type = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added) or "(?!)")
        self.known: dict[str, bytes] = {}
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, self.type).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        """Ids of single parts: those without line breaks are encoded as lines of one text."""
        lines = [part for part in parts if part.strip() and "\n" not in part]
        ids = np.array(self.tokenizer.encode_batch_fast(
            ["\n".join(lines) + "\n"], add_special_tokens=False)[0].ids, self.type)
        ends = np.flatnonzero(ids == self.line_break[0]) if len(self.line_break) == 1 else []
        if len(ends) != len(lines):  # not a vocabulary in which a line break stands alone
            return dict(zip(parts, self._encode(parts)))
        starts, size, data = np.append(0, ends + 1).tolist(), self.type.itemsize, ids.tobytes()
        found = {line: data[a * size:b * size] for line, a, b in zip(lines, starts, ends.tolist())}
        rest = [part for part in parts if part not in found]
        return found | dict(zip(rest, self._encode(rest)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        texts = [text or "" for text in texts]
        plain = [bool(_LATIN.fullmatch(text)) and not self.special.search(text) for text in texts]
        parts = [_PART.findall(text) if simple else None for text, simple in zip(texts, plain)]
        if len(self.known) > REMEMBERED_PARTS:
            self.known.clear()
        new = list(set().union(*(p for p in parts if p)) - self.known.keys())
        self.known.update(self._encode_parts(new) if new else {})
        whole = iter(self._encode([text for text, simple in zip(texts, plain) if not simple]))
        return [next(whole) if p is None else b"".join(map(self.known.__getitem__, p)) for p in parts]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def _slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def build_index(ids: np.ndarray, places: np.ndarray) -> dict:
    """Minimal perfect hash from distinct ``ids`` to ``places``.

    Level by level, ids alone in their slot keep it; the others go on to the next level.
    """
    left, levels, sizes = ids.astype(np.int64).view(np.uint64), [], []
    while len(left):
        size = 2 * len(left) + 1
        slots = _slot(left, len(levels), size)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(alone)
        sizes.append(size)
        left = left[~alone[slots]]
    bits = np.concatenate([np.zeros(0, bool), *levels])
    before = np.concatenate([[0], np.cumsum(bits)])
    index = {"level_bits": sizes, "bits": np.packbits(bits).tobytes(),
             "ranks": before[:-1:_BLOCK].astype("<u4").tobytes()}
    slots, _ = _find(ids, index)
    fingerprints, ordered = np.zeros(len(ids), "<u4"), np.zeros(len(ids), "<u4")
    fingerprints[slots], ordered[slots] = _fingerprint(ids), places
    return index | {"fingerprints": fingerprints.tobytes(), "places": ordered.tobytes()}


def _fingerprint(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.int64).view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype("<u4")


def _find(ids: np.ndarray, index: dict) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each id, and whether it has one."""
    keys, start = ids.astype(np.int64).view(np.uint64), 0
    bits, at = np.frombuffer(index["bits"], np.uint8), np.full(len(keys), -1)
    for level, size in enumerate(index["level_bits"]):
        open_ = np.flatnonzero(at < 0)
        spot = start + _slot(keys[open_], level, int(size))
        hit = (bits[spot >> 3] >> (7 - (spot & 7)).astype(np.uint8)) & 1 == 1
        at[open_[hit]] = spot[hit]
        start += int(size)
    found = at >= 0
    spots = np.maximum(at, 0)
    block = spots // _BLOCK
    padded = np.concatenate([bits, np.zeros(_BLOCK // 8, np.uint8)])
    inside = np.unpackbits(padded[(block * (_BLOCK // 8))[:, None] + np.arange(_BLOCK // 8)], axis=1) \
        if len(spots) else np.zeros((0, _BLOCK), np.uint8)
    rank = (inside * (np.arange(_BLOCK) < (spots % _BLOCK)[:, None])).sum(1, dtype=np.int64)
    ranks = np.frombuffer(index["ranks"], "<u4")
    return (ranks[block] if len(ranks) else np.zeros(len(spots), int)) + rank, found


def look_up(ids: np.ndarray, index: dict) -> np.ndarray:
    """Place of each id in the shard, or -1 for an id that it doesn't hold."""
    fingerprints = np.frombuffer(index["fingerprints"], "<u4")
    if not len(fingerprints):
        return np.full(len(ids), -1)
    slots, found = [np.concatenate(x) for x in zip(*(
        _find(ids[i:i + 8192], index) for i in range(0, max(len(ids), 1), 8192)))]
    slots = np.minimum(slots, len(fingerprints) - 1)
    found = found & (fingerprints[slots] == _fingerprint(ids))
    return np.where(found, np.frombuffer(index["places"], "<u4")[slots].astype(np.int64), -1)


def _shard(number: int, width: int, ids: list, documents: list[bytes]) -> pa.RecordBatch:
    numbers = np.array([i for i in ids if i is not None], np.int64)
    first = np.unique(numbers, return_index=True)
    row = {
        "shard": number, "width": width, "n_tokens": sum(map(len, documents)) // width,
        "first_id": int(numbers[0]) if len(numbers) else None, "last_id": int(numbers[-1]) if len(numbers) else None,
        "doc_ids": ids, "lengths": [len(d) // width for d in documents], "payload": b"".join(documents),
    } | build_index(first[0], first[1] + len(ids) - len(numbers))
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in _SHARD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[n]], kinds[k]) for n, k in fields], [n for n, _ in fields])


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``documents`` (doc_id, text) and write them to ``path``, a folder that doesn't exist yet.

    Null and empty texts hold the end id only.  Documents without an id come first and can't
    be looked up.  Rows that repeat an id lie next to each other, ordered by text; a lookup
    finds the first.  An empty table writes no shards.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    text_hash = F.xxhash64("text")
    ordered = documents.select("doc_id", "text").repartitionByRange(
        parts, F.col("doc_id").asc_nulls_first(), text_hash).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), text_hash)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = _encoder(tokenizer_path), TaskContext.get().partitionId() << 32
        ids, encoded, size = [], [], 0
        end = np.array([end_id], encoder.type).tobytes()
        for chunk in chunks(batches):
            ids += chunk.column("doc_id").to_pylist()
            new = [document + end for document in encoder.encode(chunk.column("text").to_pylist())]
            encoded += new
            size += sum(map(len, new))
            if size >= shard_tokens * encoder.type.itemsize:
                yield _shard(number, encoder.type.itemsize, ids, encoded)
                ids, encoded, size, number = [], [], 0, number + 1
        if ids:
            yield _shard(number, encoder.type.itemsize, ids, encoded)

    ordered.mapInArrow(encode, _SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of each document, read back from the files through their index.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken over the ids
    as little-endian 32-bit integers.
    """
    shards = spark.read.schema(_SHARD).parquet(path)

    def read(row: pa.RecordBatch) -> dict:
        shard = row.to_pylist()[0]
        missing = shard["doc_ids"].count(None)
        ids = np.array(shard["doc_ids"][missing:], np.int64)
        # ids are sorted, so copies follow the one that the index finds
        copies = np.arange(len(ids)) - np.searchsorted(ids, ids)
        places = np.concatenate([np.arange(missing), look_up(ids, shard) + copies])
        ends = np.cumsum(shard["lengths"])
        tokens = np.frombuffer(shard["payload"], f"<u{shard['width']}")
        starts = (ends - shard["lengths"])[places]
        return {
            "doc_id": pa.array(shard["doc_ids"], pa.int64()), "shard": np.full(len(places), shard["shard"]),
            "shard_start": starts, "n_tokens": ends[places] - starts,
            "ids_crc32": [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends[places])],
        }

    found = map_chunks(shards, read, "doc_id long, shard long, shard_start long, n_tokens long, ids_crc32 long",
                       column="payload", max_bytes=1)
    before = shards.select(F.col("shard").alias("of_shard"), (
        F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")).alias("before"))
    return found.join(before, F.col("shard") == F.col("of_shard")).select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write ``documents`` to new token files in the shared output folder and return what they hold."""
    spark = documents.sparkSession
    path = f"{output_root(spark, out_dir)}/token_files/{uuid.uuid4().hex}"
    write_token_files(documents, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", path)
    return read_token_files(spark, path)


def run_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back."""
    return encode_documents(read_documents(spark, sf_dir))
