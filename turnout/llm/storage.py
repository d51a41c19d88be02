"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.session import new_run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so that later
    steps neither repeat the work nor depend on the executors that did it."""
    spark, path = rows.sparkSession, new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
