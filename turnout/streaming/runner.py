"""Running streaming queries with exactly-once, idempotent file output.

Every micro-batch writes under its own ``batch=<id>`` partition with dynamic
partition overwrite.  If a batch is replayed after a failure (the checkpoint
records offsets before the batch commits), the replay replaces exactly the
files of its first attempt, so nothing is counted twice; a restart from the
same checkpoint resumes after the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

REPLAY = {"availableNow": True}
LIVE = {"processingTime": "1 second"}


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows idempotently under ``batch=<batch_id>``."""
    (df.withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), "batch").format(fmt).save(path))


def start(stream_df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, output_mode: str = "append",
          name: str | None = None) -> StreamingQuery:
    """Start ``stream_df`` with a per-batch handler and its own checkpoint."""
    writer = (stream_df.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or REPLAY)))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for replay (available-now) queries to finish; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def store_of(spark: SparkSession, out: str, checkpoint: str) -> str:
    """The part of the store ``out`` that belongs to the query of ``checkpoint``.

    Spark keeps a query's id in its checkpoint.  So a restart goes on in the same
    part, and a new checkpoint begins an empty one.
    """
    metadata = spark.read.schema("id string").json(os.path.join(checkpoint, "metadata")).first()
    return os.path.join(out, f"query={metadata['id']}")


def stream_deltas(stream_df: DataFrame, to_delta: Callable[[DataFrame], DataFrame], out: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Aggregate every micro-batch on its own and store the partial result.

    Used for additive measures (pane counts, daily totals): the final answer
    is the sum of the stored deltas, so no state store is needed and rows
    arriving late are still counted.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(to_delta(batch), store_of(batch.sparkSession, out, checkpoint), batch_id)
    return start(stream_df, handle, checkpoint, trigger)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows stored at ``path`` (without the batch column), or none if nothing was written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory()) if files.exists(folder) else []
