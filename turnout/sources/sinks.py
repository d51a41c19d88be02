"""Writers: metric and feed topics, Parquet table snapshots, SQL views and
stored current-state tables.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators.current import latest_by_key

STAMP_FORMAT = "%Y-%m-%d-%H-%M-%S"


@dataclass
class TopicSink:
    """Where published messages go.

    ``fmt="kafka"`` publishes ``value`` (no key) to a Kafka topic through the
    built-in batch writer, which pools producers per executor; ``options``
    carries ``kafka.bootstrap.servers`` and friends.  Any file format writes
    ``(topic, value)`` rows under ``<path>/topic=<topic>/batch=<id>``;
    replaying a batch id replaces its files.
    """
    fmt: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    def publish(self, payloads: DataFrame, topic: str, batch_id: int | None = None) -> None:
        values = payloads.select(F.col("value").cast("string").alias("value"))
        if self.fmt == "kafka":
            (values.write.format("kafka").options(**self.options).option("topic", topic).save())
            return
        out = values.withColumn("topic", F.lit(topic))
        if batch_id is None:
            out.write.mode("append").partitionBy("topic").format(self.fmt).options(**self.options).save(self.path)
            return
        (out.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("topic", "batch").format(self.fmt).options(**self.options).save(self.path))


def run_stamp(now: dt.datetime | None = None) -> str:
    """A run's UTC start as ``yyyy-MM-dd-HH-mm-ss``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime(STAMP_FORMAT)


def write_tables(tables: dict[str, DataFrame], root: str, stamp: str | None = None) -> dict[str, str]:
    """Write each table to ``<root>/<name>[/<stamp>]`` in fail-if-exists mode.

    Every target is checked before anything is written, so a run whose
    snapshot already exists fails without touching it.
    """
    paths = {name: os.path.join(root, name, stamp) if stamp else os.path.join(root, name)
             for name in tables}
    spark = next(iter(tables.values())).sparkSession
    from turnout.streaming.runner import exists
    taken = [p for p in paths.values() if exists(spark, p)]
    if taken:
        raise FileExistsError(f"snapshot already exists: {taken[0]}")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(paths[name])
    return paths


def register_views(spark: SparkSession, root: str, names: list[str], stamp: str | None = None,
                   prefix: str = "") -> dict[str, DataFrame]:
    """Register stored tables as temporary views ``<prefix><name>``, replacing old ones."""
    views = {}
    for name in names:
        path = os.path.join(root, name, stamp) if stamp else os.path.join(root, name)
        df = spark.read.parquet(path)
        df.createOrReplaceTempView(f"{prefix}{name}")
        views[name] = df
    return views


class CurrentTable:
    """A stored table holding the latest row per key, updated by upserts.

    Each upsert writes a new numbered version ``v=<n>`` holding the winners of
    the stored rows and the new rows, by the same rule as ``latest_by_key``
    (greatest ``mtime``, then greatest value tuple).  Re-applying the same
    rows produces the same content; readers use the highest complete version.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value_cols: list[str],
                 order_col: str = "mtime"):
        self.spark, self.path, self.key = spark, path, key
        self.value_cols, self.order_col = value_cols, order_col

    def _versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return []
        found = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(done):
                found.append(int(name[2:]))
        return sorted(found)

    def read(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return None
        return self.spark.read.parquet(os.path.join(self.path, f"v={versions[-1]:08d}"))

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` (key, order column, value columns) into the table."""
        cols = [self.key, self.order_col, *[c for c in self.value_cols if c != self.order_col]]
        incoming = rows.select(*cols)
        stored = self.read()
        merged = incoming if stored is None else stored.select(*cols).unionByName(incoming)
        winners = latest_by_key(merged, self.key, [self.order_col] + [c for c in self.value_cols
                                                                       if c != self.order_col])
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        winners.write.mode("errorifexists").parquet(os.path.join(self.path, f"v={nxt:08d}"))
        return self.read()
