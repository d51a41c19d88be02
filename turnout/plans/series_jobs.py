"""Jobs over the metric topics (``metric_messages``): chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import series
from turnout.session import configure
from turnout.sources.archive import read_messages, table_path


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, table_path(data_dir, "metric_messages"))


def last_n_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ten points of the count and score series."""
    return series.last_n_points(_metrics(spark, data_dir))


def throttle_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart updates kept by the per-series minimum gap."""
    return series.throttle_updates(_metrics(spark, data_dir))


def merge_top_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One top-five list per three-second tick."""
    return series.merge_top_updates(_metrics(spark, data_dir))


def response_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest response totals as label and value rows."""
    return series.response_breakdown(_metrics(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean of the last twenty scores."""
    return series.rolling_mean(_metrics(spark, data_dir))


def signed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest twenty scores marked positive or not."""
    return series.signed_points(_metrics(spark, data_dir))
