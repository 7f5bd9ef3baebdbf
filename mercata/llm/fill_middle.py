"""Fill-in-the-middle form of training texts.

A text is cut at two token boundaries, and its middle part moves to the end, after markers,
so that a model learns to fill a gap.  A cut is drawn as a rank among the text's boundaries.
An index of all boundary offsets turns the rank into a place: straight segments, each within
a fixed error, predict the offset, and the stored residual, one byte for each boundary, makes
the prediction exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text import Words, map_chunks, read_documents, split_words

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of the texts that are cut, and percent of these whose suffix comes first.
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42
#: Largest residual of a segment; one signed byte holds it.
MAX_ERROR = 127

_MARKER = "<[PSM]>"


@dataclass
class RankIndex:
    """Offsets by rank: segments (first place, its offset, slope) and the residual of every place."""

    first: np.ndarray
    offset: np.ndarray
    slope: np.ndarray
    residual: np.ndarray

    def look_up(self, places: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, places, "right") - 1
        return _predict(self.offset[segment], self.slope[segment], places - self.first[segment]) + self.residual[places]


def _predict(offset: np.ndarray, slope: np.ndarray, steps: np.ndarray) -> np.ndarray:
    return offset + np.rint(slope * steps).astype(np.int64)


def fit_rank_index(offsets: np.ndarray, bounds: np.ndarray, max_error: int = MAX_ERROR) -> RankIndex:
    """Index of several ascending lists of offsets, list ``i`` being ``offsets[bounds[i]:bounds[i + 1]]``.

    A segment joins its first and last offset.  Where one is further off than ``max_error``,
    the segment is halved until all fit; one or two offsets always do.
    """
    residual = np.zeros(len(offsets), np.int8)
    first, size, fitted = bounds[:-1], np.diff(bounds), []
    first, size = first[size > 0], size[size > 0]
    while len(first):
        start = np.cumsum(size) - size
        steps = np.arange(size.sum()) - np.repeat(start, size)
        places = np.repeat(first, size) + steps
        slope = (offsets[first + size - 1] - offsets[first]) / np.maximum(size - 1, 1)
        error = offsets[places] - _predict(np.repeat(offsets[first], size), np.repeat(slope, size), steps)
        fits = np.maximum.reduceat(np.abs(error), start) <= max_error
        inside = np.repeat(fits, size)
        residual[places[inside]] = error[inside]
        fitted.append((first[fits], slope[fits]))
        half = size[~fits] // 2
        first, size = np.append(first[~fits], first[~fits] + half), np.append(half, size[~fits] - half)
    first, slope = (np.concatenate(part) for part in zip(*fitted)) if fitted else (bounds[:0], np.zeros(0))
    order = np.argsort(first)
    return RankIndex(first[order], offsets[first[order]], slope[order], residual)


def token_boundaries(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets in each text at which a token starts or ends, and where each text's offsets begin.

    A token is a word with the white space before it; white space at the end is one more.
    """
    lengths = np.diff(words.offsets)
    last = np.where(words.counts > 0, np.append(words.ends, 0)[words.bounds[1:] - 1], words.offsets[:-1])
    trailing = last < words.offsets[1:]
    bounds = np.concatenate([[0], np.cumsum(words.counts + trailing + 1)])
    offsets = np.zeros(bounds[-1], np.int64)
    documents = words.documents
    offsets[np.arange(len(words.ends)) - words.bounds[documents] + bounds[documents] + 1] = (
        words.ends - words.offsets[documents])
    offsets[bounds[1:][trailing] - 1] = lengths[trailing]
    return offsets, bounds


def _rearrange(chunk: pa.RecordBatch) -> dict:
    texts = pc.fill_null(chunk.column("text"), "")
    words = split_words(texts)
    offsets, bounds = token_boundaries(words)
    tokens = np.diff(bounds) - 1
    index = fit_rank_index(offsets, bounds)
    draws = [chunk.column(f"draw{i}").to_numpy() % (tokens + 1) for i in (1, 2)]
    cuts = [index.look_up(bounds[:-1] + rank) for rank in (np.minimum(*draws), np.maximum(*draws))]
    plain = (tokens == 0) | ~chunk.column("is_cut").to_numpy(zero_copy_only=False) | pc.match_substring_regex(
        texts, _MARKER).to_numpy(zero_copy_only=False)
    suffix_first = chunk.column("suffix_first").to_numpy(zero_copy_only=False)
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    at = [characters[words.offsets[:-1] + cut] for cut in cuts]

    data, output = words.data.tobytes(), []
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for start, end, one, two, whole, spm in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), cuts[0].tolist(),
                                                cuts[1].tolist(), plain.tolist(), suffix_first.tolist()):
        if whole:
            output.append(data[start:end])
            continue
        prefix, middle, suffix = data[start:start + one], data[start + one:start + two], data[start + two:end]
        output.append(b"".join((s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle)))
    return {
        "doc_id": chunk.column("doc_id"), "n": tokens, "form": np.where(plain, "plain", np.where(suffix_first, "spm", "psm")),
        "prefix_chars": pa.array(at[0] - characters[words.offsets[:-1]], mask=plain),
        "middle_chars": pa.array(at[1] - at[0], mask=plain), "output": pa.array(output, pa.binary()).cast(pa.string()),
    }


def fill_in_middle(documents: DataFrame, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT, seed: int = SEED) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, n (tokens), form, prefix_chars, middle_chars and output.

    Form ``psm`` writes prefix, suffix, middle, each after its marker; ``spm`` writes the
    suffix first; ``plain`` is the text as it came.  All draws follow from ``seed`` and
    doc_id, so reruns and repeated rows agree; rows without an id share one draw.  A text that
    is null or empty, or holds a marker, stays plain, null as an empty text.  Each input row
    comes back once; other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    drawn = documents.select("doc_id", "text", draws[0].alias("draw1"), draws[1].alias("draw2"),
                             (draws[2] % 100 < cut_percent).alias("is_cut"),
                             (draws[3] % 100 < suffix_first_percent).alias("suffix_first"))
    return map_chunks(drawn, _rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored_text() -> Column:
    """The text as it was before ``fill_in_middle``, from the columns form and output."""
    part = F.split("output", _MARKER)
    return F.when(F.col("form") == "plain", F.col("output")).when(
        F.col("form") == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2)))).otherwise(
        F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1))))


def run_fill_in_middle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each document is rearranged, with digests of the output and of the text restored from it."""
    return fill_in_middle(read_documents(spark, sf_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(), 256).alias("restored_sha256"))
