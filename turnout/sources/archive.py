"""Readers for the landed archive and the message-bus logs.

Every reader declares its schema, so no job pays for an inference pass, and
Parquet scans prune nested columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import schema
from turnout.operators import decode


def table_path(data_dir: str, name: str) -> str:
    """Location of one named table inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed feed records with the archive's declared union schema.

    ``fmt`` is ``parquet`` for the normalised landing table or ``json`` for
    raw JSON lines (path globs such as ``2017/*/*/*/*`` select partitions).
    Lines that are no valid record are left out; ``decode.typed_lines`` tells why.
    """
    if fmt == "json":
        lines = decode.typed_lines(read_lines(spark, path))
        return lines.select(F.explode(F.when(F.col("reason").isNull(), F.array("record"))).alias("r")).select("r.*")
    return spark.read.schema(schema.ARCHIVE).format(fmt).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The column ``line`` of landed text files, empty lines included."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read a message-bus log (``topic, kafka_partition, kafka_offset, arrival, value``)."""
    return spark.read.schema(schema.MESSAGE).parquet(path)


def stream_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a message-bus log as a stream from files landing under ``path``."""
    reader = spark.readStream.schema(schema.MESSAGE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to Kafka topics and expose the message-log columns.

    Values are decoded as UTF-8 text.  Needs the Kafka connector on the
    classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("arrival"),
        F.col("value").cast("string").alias("value"))
