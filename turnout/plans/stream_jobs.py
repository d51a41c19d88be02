"""Jobs over the message bus, replayed from a stored log as a stream.

Each job streams ``feed_messages`` (or ``metric_messages``) from a data
folder with an available-now trigger into a fresh run folder under the
session's checkpoint folder, then returns what the stored output adds up to.
Pointing the same functions at a Kafka source (``sources.archive.stream_kafka``)
and a processing-time trigger runs them live.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout import schema
from turnout.operators import decode, schema_report, tables
from turnout.plans.archive_jobs import archive
from turnout.session import configure, new_run_dir, written
from turnout.sources import sinks
from turnout.sources.archive import read_lines, read_messages, table_path
from turnout.streaming import jobs as SJ
from turnout.streaming import metrics as MX
from turnout.streaming import runner
from turnout.streaming import windows as W

LIVE_CUTOFF_MS = 1496275200000  # 2017-06-01T00:00Z: archive before, live stream after


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return SJ.replay_source(spark, data_dir, "feed_messages")


def _topics(spark: SparkSession) -> sinks.TopicSink:
    return sinks.TopicSink("parquet", new_run_dir(spark, "topics"))


def _published(payloads: DataFrame, topic: str, sink: sinks.TopicSink | None) -> DataFrame:
    """Store the payloads, send each value to ``topic`` and return what was sent."""
    spark = payloads.sparkSession
    path = new_run_dir(spark, "payloads")
    payloads.write.parquet(path)
    sent = spark.read.schema(payloads.schema).parquet(path)
    (sink or _topics(spark)).publish(sent, topic, batch_id=0)
    return sent


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid RSVP messages of the raw topic as typed records."""
    configure(spark)
    return decode.decode_messages(read_messages(spark, table_path(data_dir, "feed_messages")))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw RSVP messages that cannot be decoded, with the reason."""
    configure(spark)
    return decode.message_rejects(read_messages(spark, table_path(data_dir, "feed_messages")))


def archive_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union schema of all decoded feed records, one row per leaf path."""
    configure(spark)
    return schema_report.schema_report(read_messages(spark, table_path(data_dir, "feed_messages")))


def republish_rsvps(spark: SparkSession, data_dir: str, sink: sinks.TopicSink | None = None) -> DataFrame:
    """Archived RSVPs wrapped twice in JSON and published to the raw topic."""
    return _published(decode.republish_rsvps(archive(spark, data_dir)), "rsvps", sink)


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed topics as archive lines (stream) and return the landing log."""
    run = new_run_dir(spark, "landing")
    q = SJ.land_archive(_feed(spark, data_dir), run, os.path.join(run, "_checkpoint"))
    runner.run_to_end([q])
    return SJ.read_landed(spark, run)


def _event_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "event-yes")
    out = os.path.join(run, "panes")
    runner.run_to_end([SJ.event_yes_store(_feed(spark, data_dir), out, os.path.join(run, "_checkpoint"))])
    return SJ.read_event_panes(spark, out, os.path.join(run, "_checkpoint"))


def _count_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "message-count")
    out = os.path.join(run, "panes")
    runner.run_to_end([SJ.message_count_store(_feed(spark, data_dir), out, os.path.join(run, "_checkpoint"))])
    return SJ.read_count_panes(spark, out, os.path.join(run, "_checkpoint"))


def windowed_event_yes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 300 s / 1 s yes counts per event over the RSVP stream."""
    return MX.windowed_event_yes(_event_panes(spark, data_dir))


def trending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 events by yes answers in every sliding window, each emitted once the stream has
    passed the window's end."""
    run = new_run_dir(spark, "trending")
    place = os.path.join(run, "store"), os.path.join(run, "_checkpoint")
    runner.run_to_end([SJ.TRENDING.start(_feed(spark, data_dir), *place)])
    SJ.TRENDING.flush(spark, *place)
    return SJ.TRENDING.read(spark, *place)


def trending_payload(spark: SparkSession, data_dir: str, sink: sinks.TopicSink | None = None) -> DataFrame:
    """Trending-chart message of every window, published to its metric topic."""
    return _published(MX.trending_payload(trending_events(spark, data_dir)), "recent_top", sink)


def windowed_rsvp_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 300 s / 1 s count of all raw RSVP messages."""
    return W.slide(_count_panes(spark, data_dir), [])


def rsvp_count_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding message count with zero rows for empty windows."""
    return W.zero_filled(_count_panes(spark, data_dir))


def count_payload(spark: SparkSession, data_dir: str, sink: sinks.TopicSink | None = None) -> DataFrame:
    """Count-chart message of every window, published to its metric topic."""
    return _published(MX.count_payload(windowed_rsvp_count(spark, data_dir)), "recent_count", sink)


def _totals(spark: SparkSession, data_dir: str, sink: sinks.TopicSink | None = None) -> DataFrame:
    run = new_run_dir(spark, "response-totals")
    out = os.path.join(run, "totals")
    checkpoint = os.path.join(run, "_checkpoint")
    runner.run_to_end([SJ.response_totals_store(_feed(spark, data_dir), out, checkpoint, sink=sink)])
    return SJ.read_totals(spark, out, checkpoint)


def running_response_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes, no and other answers since the stream started."""
    return _totals(spark, data_dir).select("yes", "no", "other")


def response_payload(spark: SparkSession, data_dir: str, sink: sinks.TopicSink | None = None) -> DataFrame:
    """Response-chart message of the running totals (no row when nothing counted).

    Every micro-batch publishes its update to the metric topic.
    """
    return MX.response_payload(_totals(spark, data_dir, sink or _topics(spark)))


def batch_stream_union(spark: SparkSession, data_dir: str, cutoff_ms: int = LIVE_CUTOFF_MS) -> DataFrame:
    """Daily answer totals: the archive before the cutoff, the live stream after it."""
    batch = SJ.daily_answers(archive(spark, data_dir)
                             .where(F.col("rsvp_id").isNotNull() & (F.col("mtime") < cutoff_ms)))
    run = new_run_dir(spark, "daily-live")
    out = os.path.join(run, "daily")
    runner.run_to_end([SJ.daily_response_store(_feed(spark, data_dir), cutoff_ms, out,
                                               os.path.join(run, "_checkpoint"))])
    live = SJ.read_daily(spark, out, os.path.join(run, "_checkpoint"))
    return (batch.unionByName(live).groupBy("day")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ["yes", "no", "other"]]))


def live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three live metrics on a replay and return the published messages."""
    run = new_run_dir(spark, "live-metrics")
    sink = sinks.TopicSink("parquet", os.path.join(run, "topics"))
    SJ.live_metrics(_feed(spark, data_dir), sink, run)
    return spark.read.parquet(os.path.join(run, "topics")).select("topic", "batch", "value")


def trending_events_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending events windowed by the RSVP's modification time with a watermark."""
    run = new_run_dir(spark, "trending-event-time")
    out = os.path.join(run, "trending")
    checkpoint = os.path.join(run, "_checkpoint")
    runner.run_to_end([SJ.trending_by_event_time(_feed(spark, data_dir), out, checkpoint)])
    return MX.trending_of_panes(SJ.read_event_time_panes(spark, out, checkpoint))


def snapshot_etl(spark: SparkSession, data_dir: str, root: str | None = None,
                 stamp: str | None = None, view_prefix: str = "") -> DataFrame:
    """Normalise the archive into the seven tables, write one timestamped
    snapshot, register it as views and return each table's row count."""
    raw = archive(spark, data_dir)
    root = root or new_run_dir(spark, "snapshot")
    stamp = stamp or sinks.run_stamp()
    sinks.write_tables(tables.normalise(raw), root, stamp)
    views = sinks.register_views(spark, root, tables.TABLE_NAMES, stamp, view_prefix)
    return _row_counts(views)


def _row_counts(stored: dict[str, DataFrame]) -> DataFrame:
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, rows in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def landed_lines_etl(spark: SparkSession, data_dir: str, root: str | None = None, stamp: str | None = None) -> DataFrame:
    """Land the feeds, read the text lines back and build the seven tables from them.

    Lines that are no feed record go to the table ``rejects`` unchanged, each with its
    reason.  All tables are written under one run stamp; the result has their row counts.
    """
    run = new_run_dir(spark, "landing")
    runner.run_to_end([SJ.land_archive(_feed(spark, data_dir), run, os.path.join(run, "_checkpoint"))])
    return lines_etl(spark, os.path.join(run, "lines"), root, stamp)


def lines_etl(spark: SparkSession, path: str, root: str | None = None, stamp: str | None = None) -> DataFrame:
    """Build and count the seven tables and the rejects of the landed text files at ``path``."""
    # The lines are parsed once; all tables read the typed records from there.
    typed = decode.typed_lines(read_lines(spark, path))
    typed = written(typed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), "typed-lines")
    built = tables.normalise(typed.where("reason is null").select("record.*"))
    built["rejects"] = typed.where("reason is not null").select("line", "reason")
    paths = sinks.write_tables(built, root or new_run_dir(spark, "snapshot"), stamp or sinks.run_stamp())
    return _row_counts({name: spark.read.schema(built[name].schema).parquet(path) for name, path in paths.items()})


def adhoc_sql(spark: SparkSession, data_dir: str, sql: str | None = None, view_prefix: str = "",
              root: str | None = None, stamp: str | None = None) -> DataFrame:
    """Run user SQL over views of the seven tables (default: yes answers per group).

    ``root`` and ``stamp`` name a stored snapshot.  Without one the views stand for the tables
    of the archive, and a query builds only those that it reads.
    """
    if root:
        sinks.register_views(spark, root, tables.TABLE_NAMES, stamp, view_prefix)
    else:
        for name, rows in tables.normalise(archive(spark, data_dir)).items():
            rows.createOrReplaceTempView(f"{view_prefix}{name}")
    sql = sql or (f"SELECT g.group_id, g.group_name, count(r.rsvp_id) AS rsvp_yes "
                  f"FROM {view_prefix}groups g JOIN {view_prefix}rsvps r ON g.group_id = r.group_id "
                  f"WHERE r.response = 'yes' GROUP BY g.group_id, g.group_name")
    return spark.sql(sql)


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity log of the RSVP, comment, photo and open-event feeds."""
    configure(spark)
    msgs = read_messages(spark, table_path(data_dir, "feed_messages"))
    feeds = {topic: decode.feed_records(msgs, topic) for topic in ("rsvps", "comments", "photos")}
    feeds["open_events"] = spark.read.schema(schema.OPEN_EVENTS).parquet(table_path(data_dir, "open_events"))
    return decode.feed_union(feeds)


def unified_rsvps(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One current view of archived and live RSVPs with the names they refer to.

    A new ``root`` takes up the archive first; an existing one goes on from its last message.
    """
    root = root or new_run_dir(spark, "unified")
    checkpoint = os.path.join(root, "_checkpoint")
    if not runner.exists(spark, checkpoint):
        SJ.take_up(archive(spark, data_dir), root)
    runner.run_to_end([SJ.keep_current(_feed(spark, data_dir), root, checkpoint)])
    return SJ.read_unified(spark, root)
