"""Jobs over the landed archive: tables, joins, rankings and current state.

Each job takes a session and the folder holding the ``rsvp_archive`` table
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import audit, current, history, rankings, recommend, tables, threads
from turnout.operators.tables import RSVP_COLUMNS
from turnout.session import configure, new_run_dir
from turnout.sources.archive import read_archive, table_path
from turnout.sources.sinks import CurrentTable, write_tables


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of one data folder, read with its declared schema."""
    configure(spark)
    return read_archive(spark, table_path(data_dir, "rsvp_archive"))


def table_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rsvps fact table: distinct RSVP tuples with their dimension keys."""
    return tables.table_rsvps(archive(spark, data_dir))


def table_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The members dimension: distinct stored member versions."""
    return tables.table_members(archive(spark, data_dir))


def table_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events dimension: distinct event tuples."""
    return tables.table_events(archive(spark, data_dir))


def table_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics table: one row per topic occurrence."""
    return tables.table_topics(archive(spark, data_dir))


def table_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venues dimension: distinct venue tuples."""
    return tables.table_venues(archive(spark, data_dir))


def table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups dimension: distinct RSVP-style group tuples."""
    return tables.table_groups(archive(spark, data_dir))


def table_groups_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group-to-topic bridge: distinct (group, urlkey) pairs."""
    return tables.table_groups_topics(archive(spark, data_dir))


def member_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSVP rows paired with every stored version of their member."""
    raw = archive(spark, data_dir)
    return rankings.member_rsvps(tables.table_members(raw), tables.table_rsvps(raw))


def group_yes_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes RSVPs paired with every stored version of their group."""
    raw = archive(spark, data_dir)
    return rankings.group_yes_rsvps(tables.table_groups(raw), tables.table_rsvps(raw))


def most_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 members by RSVPs of any answer, over member versions."""
    raw = archive(spark, data_dir)
    return rankings.most_active_members(tables.table_members(raw), tables.table_rsvps(raw))


def most_popular_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 groups by yes RSVPs, over group versions."""
    raw = archive(spark, data_dir)
    return rankings.most_popular_groups(tables.table_groups(raw), tables.table_rsvps(raw))


def topic_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups per topic tag, most common first."""
    return rankings.topic_group_counts(tables.table_groups_topics(archive(spark, data_dir)))


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most widely used topic tags."""
    return rankings.top_topics(tables.table_groups_topics(archive(spark, data_dir)))


def _upserted(spark: SparkSession, rows: DataFrame, key: str, path: str | None) -> DataFrame:
    """The current table at ``path`` (a new one if null) after an upsert of ``rows``."""
    values = [c for c in rows.columns if c not in (key, "mtime")]
    return CurrentTable(spark, path or new_run_dir(spark, "current"), key, values).upsert(rows)


def current_rsvps(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest version of every RSVP."""
    return _upserted(spark, current.rsvp_versions(archive(spark, data_dir)), "rsvp_id", path).select(*RSVP_COLUMNS)


def current_members(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest name and photo of every member."""
    return _upserted(spark, current.member_versions(archive(spark, data_dir)), "member_id", path).drop("mtime")


def current_groups(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest name, place and topic list of every group."""
    return _upserted(spark, current.group_versions(archive(spark, data_dir)), "group_id", path).drop("mtime")


def current_events(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest name, link and start of every event."""
    return _upserted(spark, current.event_versions(archive(spark, data_dir)), "event_id", path).drop("mtime")


def current_venues(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Latest name and coordinates of every venue."""
    return _upserted(spark, current.venue_versions(archive(spark, data_dir)), "venue_id", path).drop("mtime")


def most_active_members_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 members counting each RSVP once, in its latest version."""
    return rankings.most_active_members_latest(archive(spark, data_dir))


def topic_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest display name and group count of every topic tag."""
    return rankings.topic_dictionary(archive(spark, data_dir))


def topic_rsvp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yes RSVPs reached by each topic tag through its groups."""
    return rankings.topic_rsvp_counts(archive(spark, data_dir))


def event_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event answer counts, yes guests and distinct yes members."""
    return rankings.event_response_summary(archive(spark, data_dir))


def hourly_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived records per UTC hour and feed kind."""
    return rankings.hourly_feed_counts(archive(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str, snapshot: dict[str, str] | None = None) -> DataFrame:
    """Null keys, duplicate keys and dangling references of the seven tables.

    ``snapshot`` has the paths of stored tables by name; without it the tables are built and
    stored first, so that no check builds them again.
    """
    built = tables.normalise(archive(spark, data_dir))
    paths = snapshot or write_tables(built, new_run_dir(spark, "audit"))
    return audit.key_audit({name: spark.read.schema(built[name].schema).parquet(path) for name, path in paths.items()})


def attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected attendance of every event on the days before it."""
    return history.attendance_history(archive(spark, data_dir))


def weekly_group_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers, members, comments and photos of every group and week."""
    return history.weekly_group_digest(archive(spark, data_dir))


def dimension_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the history of members, events, groups and venues, one table each below ``root``,
    and list all versions by name."""
    root, listed = root or new_run_dir(spark, "history"), []
    for entity, (_, key, values) in history.DIMENSIONS.items():
        versions = history.dimension_history(archive(spark, data_dir), entity)
        versions.write.parquet(os.path.join(root, entity))
        listed.append(spark.read.schema(versions.schema).parquet(os.path.join(root, entity)).select(
            F.lit(entity).alias("entity"), F.col(key).cast("string").alias("id"), "valid_from", "valid_to",
            F.col(values[0]).alias("name")))
    return reduce(DataFrame.unionByName, listed)


def group_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten groups for each member, by their likeness to one the member attends."""
    return recommend.recommend_groups(archive(spark, data_dir))


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread, depth and replies of every comment."""
    return threads.comment_threads(archive(spark, data_dir))
