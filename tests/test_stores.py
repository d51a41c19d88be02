"""Stored current tables, published topics and stores tied to their checkpoint."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from turnout.operators import current, decode, tables
from turnout.plans import archive_jobs, stream_jobs
from turnout.sources.sinks import CurrentTable, TopicSink


def rows(df):
    return sorted(map(repr, df.collect()))


def test_later_versions_replace_stored_rows(spark, tmp_path):
    table = CurrentTable(spark, str(tmp_path / "members"), "id", ["name"])
    make = lambda *r: spark.createDataFrame(r, "id long, mtime long, name string")
    table.upsert(make((1, 5, "a"), (2, 5, "b"), (None, 9, "x")))
    later = make((1, 6, "c"), (2, 4, "old"), (3, None, None))
    expected = [(1, 6, "c"), (2, 5, "b"), (3, None, None)]
    assert sorted(map(tuple, table.upsert(later).collect())) == expected
    assert sorted(map(tuple, table.upsert(later).collect())) == expected


@pytest.mark.parametrize("name", ["rsvps", "members", "groups", "events", "venues"])
def test_upserted_tables_hold_the_latest_versions(spark, sf001, tmp_path, name):
    job, path = getattr(archive_jobs, f"current_{name}"), str(tmp_path / name)
    plain = getattr(current, f"current_{name}")(archive_jobs.archive(spark, sf001))
    stored = job(spark, sf001, path)
    assert stored.columns == plain.columns
    assert rows(stored) == rows(plain) == rows(job(spark, sf001, path))


def test_payloads_reach_their_topics(spark, sf001, tmp_path):
    path = str(tmp_path / "topics")
    sink = TopicSink("parquet", path)
    for job, topic in ((stream_jobs.republish_rsvps, "rsvps"), (stream_jobs.count_payload, "recent_count"),
                       (stream_jobs.response_payload, "response_count")):
        sent = job(spark, sf001, sink).select("value")
        assert rows(sent) == rows(spark.read.parquet(path).where(f"topic = '{topic}'").select("value"))


def test_event_time_windows_reach_the_last_message(spark, sf001):
    got = stream_jobs.trending_events_event_time(spark, sf001)
    newest = (stream_jobs.decode_messages(spark, sf001).where("response = 'yes'")
              .agg(F.timestamp_seconds(F.floor(F.max("mtime") / 1000))).first()[0])
    assert got.agg(F.max("window_start")).first()[0] == newest


def test_unified_view_holds_both_sides_and_goes_on_after_a_restart(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    archive_jobs.archive(spark, sf001).write.parquet(str(tmp_path / "rsvp_archive.parquet"))
    for part in range(2):
        log.where(F.pmod("kafka_offset", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_messages.parquet"))
        got = stream_jobs.unified_rsvps(spark, str(tmp_path), str(tmp_path / "view"))
    live = stream_jobs.decode_messages(spark, sf001).drop(*decode.MESSAGE_KEYS)
    both = [archive_jobs.archive(spark, sf001), live]
    expected = current.latest_by_key(both[0].transform(current.rsvp_versions).unionByName(current.rsvp_versions(live)), "rsvp_id",
                                     ["event_id", "group_id", "member_id", "venue_id", "guests", "mtime", "response", "visibility"])
    for versions, key, name in ((current.event_versions, "event_id", "event_name"), (current.group_versions, "group_id", "group_name"),
                                (current.member_versions, "member_id", "member_name"), (current.venue_versions, "venue_id", "venue_name")):
        rows_ = versions(both[0]).unionByName(versions(live))
        names = current.latest_by_key(rows_, key, [c for c in rows_.columns if c not in (key, "mtime")]).select(key, name)
        expected = expected.join(names, key, "left")
    assert rows(got) == rows(expected.select(got.columns)) and live.join(got, "rsvp_id").count() > 0


def test_snapshot_holds_the_tables_and_serves_sql(spark, sf001, tmp_path):
    counts = {row.table_name: row.row_count for row in stream_jobs.snapshot_etl(spark, sf001, str(tmp_path), "run").collect()}
    built = tables.normalise(archive_jobs.archive(spark, sf001))
    assert counts == {name: table.count() for name, table in built.items()}
    for name in tables.TABLE_NAMES:
        assert rows(spark.read.parquet(str(tmp_path / name / "run"))) == rows(built[name])
    with pytest.raises(FileExistsError):
        stream_jobs.snapshot_etl(spark, sf001, str(tmp_path), "run")
    sql = "SELECT event_name, count(*) AS n FROM v_events GROUP BY event_name"
    expected = rows(built["events"].groupBy("event_name").count())
    for root in (str(tmp_path), None):
        got = stream_jobs.adhoc_sql(spark, sf001, sql, "v_", root, "run").withColumnRenamed("n", "count")
        assert rows(got) == expected
