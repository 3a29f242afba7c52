"""The training-corpus pipeline: documents in, token ids out.

Each stage is a function of (spark, docs, data_dir).  Its result is written as
Parquet and read again as the next stage's ``docs``, so a lost executor never
costs more than one stage.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import decontamination, jaccard_join, language_id, personal_data, sentence_pieces
from courtside.llm.storage import written


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return language_id.keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def sanitise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it."""
    return personal_data.sanitise(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return sentence_pieces.encode(docs, sentence_pieces.public_model())


STAGES = [
    ("language_id", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", sanitise),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
