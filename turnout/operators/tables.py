"""Normalisation of nested feed records into the seven relational tables.

Each table is a projection of the nested record followed by a whole-row
``distinct`` (except ``topics``, which keeps every occurrence).  The distinct
runs as a partial aggregate on every scan partition before the shuffle, so a
hot event or group that repeats the same tuple millions of times costs one row
per partition in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RSVP_COLUMNS = ["rsvp_id", "event_id", "group_id", "member_id", "venue_id",
                "guests", "mtime", "response", "visibility"]
MEMBER_COLUMNS = ["member_id", "member_name", "name", "photo", "other_services"]
EVENT_COLUMNS = ["event_id", "event_name", "event_url", "time"]
VENUE_COLUMNS = ["venue_id", "venue_name", "lat", "lon"]
GROUP_COLUMNS = ["group_id", "group_city", "group_country", "group_lat", "group_lon",
                 "group_name", "group_state", "group_urlname"]
TOPIC_COLUMNS = ["topic_name", "urlkey"]

TABLE_NAMES = ["rsvps", "members", "events", "topics", "venues", "groups", "groups_topics"]


def rsvp_rows(raw: DataFrame) -> DataFrame:
    """The rsvps tuple of every record (before de-duplication)."""
    return raw.select(
        F.col("rsvp_id"), F.col("event.event_id").alias("event_id"),
        F.col("group.group_id").alias("group_id"), F.col("member.member_id").alias("member_id"),
        F.col("venue.venue_id").alias("venue_id"), F.col("guests"), F.col("mtime"),
        F.col("response"), F.col("visibility"))


def table_rsvps(raw: DataFrame) -> DataFrame:
    """Distinct rsvps tuples; later versions of one RSVP stay separate rows."""
    return rsvp_rows(raw).distinct()


def table_members(raw: DataFrame) -> DataFrame:
    """Distinct member versions, every member field compared as a whole."""
    return raw.select(*[F.col(f"member.{c}").alias(c) for c in MEMBER_COLUMNS]).distinct()


def table_events(raw: DataFrame) -> DataFrame:
    """Distinct event tuples; a moved start time gives a second row."""
    return raw.select(*[F.col(f"event.{c}").alias(c) for c in EVENT_COLUMNS]).distinct()


def table_venues(raw: DataFrame) -> DataFrame:
    """Distinct venue tuples; records without a venue give one all-null row."""
    return raw.select(*[F.col(f"venue.{c}").alias(c) for c in VENUE_COLUMNS]).distinct()


def table_groups(raw: DataFrame) -> DataFrame:
    """Distinct RSVP-style group tuples; a renamed group gives a second row."""
    return raw.select(*[F.col(f"group.{c}").alias(c) for c in GROUP_COLUMNS]).distinct()


def table_topics(raw: DataFrame) -> DataFrame:
    """One row per topic occurrence in the group topic lists (no de-duplication)."""
    return (raw.select(F.explode("group.group_topics").alias("t"))
            .select(F.col("t.topic_name").alias("topic_name"), F.col("t.urlkey").alias("urlkey")))


def table_groups_topics(raw: DataFrame) -> DataFrame:
    """Distinct (group, topic) pairs over every version of every group's list."""
    return (raw.select(F.col("group.group_id").alias("group_id"),
                       F.explode("group.group_topics.urlkey").alias("urlkey"))
            .distinct())


def normalise(raw: DataFrame) -> dict[str, DataFrame]:
    """All seven tables of one archive, by table name."""
    return {
        "rsvps": table_rsvps(raw),
        "members": table_members(raw),
        "events": table_events(raw),
        "topics": table_topics(raw),
        "venues": table_venues(raw),
        "groups": table_groups(raw),
        "groups_topics": table_groups_topics(raw),
    }


# Reference SQL (DuckDB) for the tables, over the archive registered as a view.
TABLE_RSVPS_SQL = """
SELECT DISTINCT rsvp_id, "event".event_id AS event_id, "group".group_id AS group_id,
       member.member_id AS member_id, venue.venue_id AS venue_id, guests, mtime, response, visibility
FROM rsvp_archive
"""
TABLE_MEMBERS_SQL = """
SELECT DISTINCT member.member_id AS member_id, member.member_name AS member_name, member.name AS name,
       member.photo AS photo, member.other_services AS other_services
FROM rsvp_archive
"""
TABLE_EVENTS_SQL = """
SELECT DISTINCT "event".event_id AS event_id, "event".event_name AS event_name,
       "event".event_url AS event_url, "event"."time" AS "time"
FROM rsvp_archive
"""
TABLE_VENUES_SQL = """
SELECT DISTINCT venue.venue_id AS venue_id, venue.venue_name AS venue_name, venue.lat AS lat, venue.lon AS lon
FROM rsvp_archive
"""
TABLE_GROUPS_SQL = """
SELECT DISTINCT "group".group_id AS group_id, "group".group_city AS group_city,
       "group".group_country AS group_country, "group".group_lat AS group_lat,
       "group".group_lon AS group_lon, "group".group_name AS group_name,
       "group".group_state AS group_state, "group".group_urlname AS group_urlname
FROM rsvp_archive
"""
TABLE_TOPICS_SQL = """
SELECT t.topic_name AS topic_name, t.urlkey AS urlkey
FROM (SELECT unnest("group".group_topics) AS t FROM rsvp_archive)
"""
TABLE_GROUPS_TOPICS_SQL = """
SELECT DISTINCT group_id, t.urlkey AS urlkey
FROM (SELECT "group".group_id AS group_id, unnest("group".group_topics) AS t FROM rsvp_archive)
"""
