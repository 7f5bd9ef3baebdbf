"""Words and word windows of whole Arrow text columns, as numpy arrays.

A column's texts lie end to end in one byte buffer, so words are found and hashed for
all documents of a batch at once.  Word hashes are 64-bit polynomials over random byte
values; a window's hash combines the hashes of its words in order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.sources.tables import output_root

CHUNK_BYTES = 1 << 20
#: What a row counts for besides its text, so that a chunk of short texts stays small too.
ROW_BYTES = 512

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _STEP = 0x9E3779B97F4A7C15 | 5, 0xC2B2AE3D27D4EB4F


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def stored(frame: DataFrame, **options: object) -> DataFrame:
    """``frame`` written to the shared folder and read from there, so that it is computed once."""
    path = f"{output_root(frame.sparkSession)}/steps/{uuid.uuid4().hex}"
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keep_columns(frame: DataFrame, needed: Iterable[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Result of ``work`` with the columns of ``frame``; those not ``needed`` have other names meanwhile.

    So no column that ``work`` adds or looks for is mistaken for one of the caller's.
    """
    needed = set(needed)
    names = {c: c if c in needed else f"_other_column_{i}" for i, c in enumerate(frame.columns)}
    done = work(frame.withColumnsRenamed(names))
    return done.select(*[F.col(new).alias(old) for old, new in names.items()])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, ``2**bits`` of each."""
    def series(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """Words of a chunk of documents.

    ``starts`` and ``ends`` are byte positions in ``data``; words of document ``d`` are
    ``bounds[d]:bounds[d + 1]``, its bytes are ``offsets[d]:offsets[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def documents(self) -> np.ndarray:
        """Document number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte span; equal bytes give equal hashes wherever they lie."""
        size = len(self.data)
        power, inverse = _powers(max(21, int(size - 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * power[:size], out=total[1:])
        return mix((total[ends] - total[starts]) * inverse[starts])

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def text_of(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words (runs of anything but ASCII white space) of each text; null has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64), none, none,
                     np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    white = _WHITE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before, after = border[:-1].copy(), border[1:].copy()
    before[1:] |= white[:-1]
    after[:-1] |= white[1:]
    starts = np.flatnonzero(before & ~white)
    ends = np.flatnonzero(after & ~white) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows of ``size`` words that lie in one document."""
    counts = np.maximum(words.counts - size + 1, 0)
    if not counts.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.repeat(words.bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    total, factor = np.zeros(len(hashes) - size + 1, np.uint64), 1
    for shift in range(size):
        total += hashes[shift:shift + len(total)] * np.uint64(factor)
        factor = factor * _STEP % (1 << 64)
    return first, mix(total[first])


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs at least twice."""
    out = np.zeros(len(keys), bool)
    bits = max(10, int(len(keys)).bit_length() + 2)
    slots = (keys >> np.uint64(64 - bits)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slots, minlength=1 << bits)[slots] > 1)
    _, place, count = np.unique(keys[maybe], return_inverse=True, return_counts=True)
    out[maybe] = count[place] > 1
    return out


def covered(first: np.ndarray, sizes: np.ndarray | int, total: int) -> np.ndarray:
    """True for each of ``total`` words that lies in a window starting at ``first``."""
    change = np.bincount(first, minlength=total + 1) - np.bincount(first + sizes, minlength=total + 1)
    return np.cumsum(change)[:total] > 0


def per_document(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each document's words."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a chunk takes about ``max_bytes``; a document stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False) + ROW_BYTES
        number = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


_ARROW = {
    "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(),
    "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
}


def map_chunks(frame: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str,
               column: str = "text", max_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Apply ``function`` (chunk of rows to output columns) in the executors' Python workers."""
    kinds = dict(field.split() for field in schema.split(","))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column, max_bytes):
            out = function(chunk)
            if out is not None:
                yield pa.RecordBatch.from_arrays([
                    out[name].cast(_ARROW[kind]) if isinstance(out[name], pa.Array) else pa.array(out[name], _ARROW[kind])
                    for name, kind in kinds.items()
                ], list(kinds))

    return frame.mapInArrow(run, schema)
