"""Token counts of a sentencepiece vocabulary without tokenising every word.

No piece of the vocabulary holds a space after another character, or a line break, so a
merge never crosses the start of a run of spaces or a line break.  Texts can therefore be
cut there, and the parts counted alone.  When a worker starts, every vocabulary string is
encoded once; those that come back as one token are known to count 1.  Only other parts are
merged by the tokenizer, once per worker while they stay remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mercata.llm.text import map_chunks, read_documents

REMEMBERED_PARTS = 1 << 19
TOKEN_LIMIT = 4096
_SPACE = "▁"
_PART = re.compile(r" *[^ \n]+| +|\n")


class PartCounts(dict):
    """Tokens of each part of a text; unknown parts are encoded on first use."""

    def __init__(self, model_path: str):
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.separable = not any(
            "\n" in piece or " " in piece or re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in pieces
        ) and self.model.normalize("a  b\n c ").endswith(f"a{_SPACE}{_SPACE}b\n{_SPACE}c{_SPACE}")
        # the line break keeps the part apart from the prefix that the library puts before a text
        self.lead = len(self.model.encode("\n"))
        strings = [piece.replace(_SPACE, " ") for piece in pieces]
        self.whole = {
            string: 1 for string, ids in zip(strings, self.model.encode(["\n" + s for s in strings], num_threads=1))
            if string and len(ids) == self.lead + 1
        }
        self.update(self.whole)

    def __missing__(self, part: str) -> int:
        count = len(self.model.encode("\n" + part)) - self.lead
        if len(self) > REMEMBERED_PARTS + len(self.whole):
            self.clear()
            self.update(self.whole)
        self[part] = count
        return count

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.separable:
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, _PART.findall(" " + text.replace(_SPACE, " "))))


@lru_cache(maxsize=1)
def _counts(model_path: str) -> PartCounts:
    return PartCounts(model_path)


def token_counts(documents: DataFrame, model_path: str, token_limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each row of ``documents`` (doc_id, text), without added tokens.

    One output row for each input row.  Null and empty texts have 0 bytes and 0 tokens.
    ``over_limit`` marks texts of more than ``token_limit`` tokens.
    """
    def count(chunk: pa.RecordBatch) -> dict:
        tokens = pa.array(list(map(_counts(model_path).tokens, chunk.column("text").to_pylist())), pa.int64())
        return {
            "doc_id": chunk.column("doc_id"),
            "n_bytes": pc.fill_null(pc.binary_length(chunk.column("text")), 0).cast(pa.int64()),
            "n_tokens": tokens,
            "over_limit": pc.greater(tokens, token_limit),
        }

    return map_chunks(documents.select("doc_id", "text"), count,
                      "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def run_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of all documents in the 32,000-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_documents(spark, sf_dir), f"{folder}/piece_bpe_32k.model")
