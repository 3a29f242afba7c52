"""Intermediate tables of the text operators, kept in the shared working folder.

A table written here cuts lineage: a lost executor costs the re-reading of a
file, not the recomputation of everything before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.session import new_run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared working folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
