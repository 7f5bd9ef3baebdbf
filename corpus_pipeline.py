"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that its predecessor kept and returns those it keeps; the
last returns what the token files hold.  Stages are written to the shared folder and read
back, so a lost executor repeats one stage at most.

Documents may have any further columns, whatever their names; all stages but the last return
them unchanged.  An empty table gives an empty result.  Null and empty texts count as texts
without words, and rows that repeat are judged alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.llm import decontamination, mixing, near_duplicates, quality_model, token_files
from mercata.llm.text import keep_columns, read_documents, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a text without words is judged like any other."""
    return quality_model.keep_good_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 percent; texts without words stay."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages; texts without words stay."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return keep_columns(docs, ["doc_id", "text"],
                        lambda rows: decontamination.contamination(rows, benchmark).where("not contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of each source up to its target; small sources are repeated, texts without words left out."""
    return mixing.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them; an empty text is one end token."""
    return token_files.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
