"""Text quality classifier: a factorisation machine over words and structure.

A text is described by the frequencies of its hashed words and by statistics of its
structure and size.  The model scores each feature and, through a short vector per feature,
each pair of features; the sum over all pairs is half the difference between the square of
the summed vectors and the sum of their squares, so scoring takes time linear in the
features.  It is trained on the driver on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text import Words, chunks, map_chunks, per_document, read_documents, repeated, split_words, windows

WORD_BUCKETS = 1024
FACTORS = 8
#: Most labelled texts used for training; a uniform sample by hash of their ids.
TRAINING_TEXTS = 12_000
THRESHOLD = 0.7
SEED = 5
#: Documents with this remainder of crc32(doc_id) by 4 are never trained on.
HELD_OUT = 2

_CLASSES = {name: np.isin(np.arange(256), list(members)) for name, members in {
    "upper": bytes(range(65, 91)), "lower": bytes(range(97, 123)), "digit": b"0123456789",
    "mark": b".,;:!?'\"()-", "symbol": b"#*$%&|<>@^~_=+/\\{}[]`", "line": b"\n",
    "other": bytes(range(128, 256)), "shout": b"!"}.items()}


def _structure(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Statistics of form, each about 0 to 1, one row per document."""
    size = np.maximum(np.diff(words.offsets), 1)
    count = np.maximum(words.counts, 1)
    salted = hashes + words.documents.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first, pairs = windows(salted, words, 3)
    again = np.bincount(words.documents[first[repeated(pairs)]], minlength=len(count))
    lengths = words.ends - words.starts
    columns = [per_document(table[words.data], words.offsets) / size for table in _CLASSES.values()]
    columns += [
        per_document(repeated(salted), words.bounds) / count, again / count,
        per_document(lengths, words.bounds) / count / 10, per_document(lengths > 20, words.bounds) / count,
        np.log1p(words.counts) / 10, np.log1p(np.diff(words.offsets)) / 12,
    ]
    return np.stack(columns, 1)


N_STRUCTURE = len(_CLASSES) + 6


def features(texts: pa.Array, buckets: int = WORD_BUCKETS) -> np.ndarray:
    """Hashed word frequencies (square roots of shares), then structure statistics."""
    words = split_words(texts, lower=True)
    documents = len(words.counts)
    hashes = words.hashes()
    slot = (hashes % np.uint64(buckets)).astype(np.int64) + words.documents * buckets
    counts = np.bincount(slot, minlength=documents * buckets).reshape(documents, buckets)
    shares = np.sqrt(counts / np.maximum(words.counts, 1)[:, None])
    cased = split_words(texts)
    return np.concatenate([shares, _structure(cased, hashes)], 1).astype(np.float32)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.mean) / self.scale
        summed = x @ self.factors
        pairs = 0.5 * ((summed ** 2).sum(1) - (x ** 2) @ (self.factors ** 2).sum(1))
        return self.bias + x @ self.linear + pairs

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -30, 30)))


def train(x: np.ndarray, labels: np.ndarray, factors: int = FACTORS, epochs: int = 30, rate: float = 0.01,
          decay: float = 0.002, batch: int = 128, seed: int = SEED) -> FactorisationMachine:
    """Fit by Adam on the logistic loss; without both labels the model returns their share."""
    random = np.random.default_rng(seed)
    width = x.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    mean, scale = np.zeros(width, np.float32), np.ones(width, np.float32)
    if len(x):
        mean, scale = x.mean(0), x.std(0) + 1e-3
        scale[:-N_STRUCTURE] *= np.sqrt(max(width - N_STRUCTURE, 1)) / 4
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(width, np.float32),
                                 (random.standard_normal((width, factors)) * 0.01).astype(np.float32), mean, scale)
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    z = np.clip((x - mean) / scale, -8, 8).astype(np.float32)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.linear, model.factors)]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(z))
        for at in range(0, len(z), batch):
            part, truth = z[order[at:at + batch]], labels[order[at:at + batch]]
            summed = part @ model.factors
            logit = model.bias + part @ model.linear + 0.5 * (
                (summed ** 2).sum(1) - (part ** 2) @ (model.factors ** 2).sum(1))
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - truth) / len(truth)
            gradients = (part.T @ error, part.T @ (error[:, None] * summed)
                         - model.factors * ((part ** 2).T @ error)[:, None])
            step += 1
            model.bias -= rate * float(error.sum())
            for value, gradient, (first, second) in zip((model.linear, model.factors), gradients, moments):
                gradient = gradient + decay * value
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS
                      ) -> FactorisationMachine:
    """Train on at most ``training_texts`` labelled documents that are not held out.

    Labels without a document, without a quality or with conflicting ones are ignored.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts)
        .select(F.col("doc_id").alias("labelled_id"), "quality")
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "quality", "text")

    def describe(chunk: pa.RecordBatch) -> dict:
        return {"doc_id": chunk.column("doc_id"), "quality": chunk.column("quality"),
                "x": [row.tobytes() for row in features(chunk.column("text")).astype(np.float16)]}

    rows = map_chunks(examples, describe, "doc_id long, quality int, x binary").toArrow().sort_by("doc_id")
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float16).reshape(-1, WORD_BUCKETS + N_STRUCTURE)
    return train(x.astype(np.float32), rows["quality"].to_numpy().astype(np.float32))


def score_quality(documents: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` of each row of ``documents`` (doc_id, text).

    One output row for each input row.  Null, empty and blank texts are scored as texts
    without words; only the text is looked at.
    """
    def score(chunk: pa.RecordBatch) -> dict:
        scores = model.scores(features(chunk.column("text"))).astype(np.float64)
        return {"doc_id": chunk.column("doc_id"), "score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_chunks(documents.select("doc_id", "text"), score, "doc_id long, score double, predicted int")


def keep_good_texts(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of ``documents`` whose text the classifier accepts, with all their columns.

    Null, empty and blank texts are judged as texts without words, repeated rows alike.
    """
    model = fit_quality_model(documents, labels)

    def accepted(batches):
        for chunk in chunks(batches):
            yield chunk.filter(pa.array(model.scores(features(chunk.column("text"))) >= threshold))

    return documents.mapInArrow(accepted, documents.schema)


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by a model trained on the labelled ones."""
    documents = read_documents(spark, sf_dir)
    model = fit_quality_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
