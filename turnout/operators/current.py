"""Current state per key: the latest version of every RSVP, member, group,
event and venue.

The winner of a key is the row with the greatest ``mtime`` (null lowest);
ties fall to the greatest output tuple (nulls lowest, strings in binary
order, arrays element by element).  That is exactly the maximum of the
struct ``(mtime, value columns...)``, so each table is one hash aggregate
with ``max(struct)``: partial maxima are taken on every partition before the
shuffle, which keeps hot members, groups and events cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.tables import RSVP_COLUMNS, rsvp_rows


def latest_by_key(rows: DataFrame, key: str, value_cols: list[str],
                  order_col: str = "mtime") -> DataFrame:
    """One row per non-null ``key``: the maximum of ``(order_col, *value_cols)``."""
    packed = F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in value_cols])
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(packed).alias("_w"))
            .select(F.col(key), *[F.col(f"_w.{c}").alias(c) for c in value_cols]))


def topic_keys(topics: Column) -> Column:
    """The urlkey of each topic element in stored order; [] for a null list."""
    return F.coalesce(F.transform(topics, lambda t: t["urlkey"]), F.array().cast("array<string>"))


def rsvp_versions(raw: DataFrame) -> DataFrame:
    """Every landed version of every RSVP."""
    return rsvp_rows(raw).where(F.col("rsvp_id").isNotNull())


def current_rsvps(raw: DataFrame) -> DataFrame:
    """Latest version of every RSVP (comment and photo records excluded)."""
    return latest_by_key(rsvp_versions(raw), "rsvp_id", [c for c in RSVP_COLUMNS if c != "rsvp_id"])


def member_versions(raw: DataFrame) -> DataFrame:
    """The member as each RSVP record states it, with the record's ``mtime``."""
    return raw.where(F.col("rsvp_id").isNotNull()).select(
        F.col("member.member_id").alias("member_id"), F.col("mtime"),
        F.col("member.member_name").alias("member_name"), F.col("member.photo").alias("photo"))


def current_members(raw: DataFrame) -> DataFrame:
    """Latest name and photo of every member, from RSVP records only."""
    return latest_by_key(member_versions(raw), "member_id", ["member_name", "photo"])


GROUP_VALUE_COLUMNS = ["group_name", "group_urlname", "group_city", "group_state",
                       "group_country", "group_lat", "group_lon", "urlkeys"]


def group_versions(raw: DataFrame) -> DataFrame:
    """The group as each RSVP record states it, with the record's ``mtime``."""
    return raw.where(F.col("rsvp_id").isNotNull()).select(
        F.col("group.group_id").alias("group_id"), F.col("mtime"),
        *[F.col(f"group.{c}").alias(c) for c in GROUP_VALUE_COLUMNS[:-1]],
        topic_keys(F.col("group.group_topics")).alias("urlkeys"))


def current_groups(raw: DataFrame) -> DataFrame:
    """Latest name, place and topic list of every group."""
    return latest_by_key(group_versions(raw), "group_id", GROUP_VALUE_COLUMNS)


def event_versions(raw: DataFrame) -> DataFrame:
    """The event as each RSVP record states it, with the record's ``mtime``."""
    return raw.where(F.col("rsvp_id").isNotNull()).select(
        F.col("event.event_id").alias("event_id"), F.col("mtime"),
        F.col("event.event_name").alias("event_name"), F.col("event.event_url").alias("event_url"),
        F.col("event.time").alias("time"))


def current_events(raw: DataFrame) -> DataFrame:
    """Latest name, link and start time of every event."""
    return latest_by_key(event_versions(raw), "event_id", ["event_name", "event_url", "time"])


def venue_versions(raw: DataFrame) -> DataFrame:
    """The venue as each RSVP record states it, with the record's ``mtime``."""
    return raw.where(F.col("rsvp_id").isNotNull()).select(
        F.col("venue.venue_id").alias("venue_id"), F.col("mtime"),
        F.col("venue.venue_name").alias("venue_name"), F.col("venue.lat").alias("lat"),
        F.col("venue.lon").alias("lon"))


def current_venues(raw: DataFrame) -> DataFrame:
    """Latest name and coordinates of every venue, (0, 0) included."""
    return latest_by_key(venue_versions(raw), "venue_id", ["venue_name", "lat", "lon"])


def _latest_sql(select_rows: str, key: str, values: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["mtime", *values])
    cols = ", ".join([key, *values])
    return f"""
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn
  FROM ({select_rows}) WHERE {key} IS NOT NULL
) WHERE rn = 1
"""


# Reference SQL (DuckDB): the same winners by an explicit ordered window.
CURRENT_RSVPS_SQL = _latest_sql(
    """SELECT rsvp_id, "event".event_id AS event_id, "group".group_id AS group_id,
              member.member_id AS member_id, venue.venue_id AS venue_id, guests, mtime, response,
              visibility FROM rsvp_archive""",
    "rsvp_id", ["event_id", "group_id", "member_id", "venue_id", "guests", "mtime", "response",
                "visibility"])
CURRENT_MEMBERS_SQL = _latest_sql(
    """SELECT member.member_id AS member_id, mtime, member.member_name AS member_name,
              member.photo AS photo FROM rsvp_archive WHERE rsvp_id IS NOT NULL""",
    "member_id", ["member_name", "photo"])
CURRENT_GROUPS_SQL = _latest_sql(
    """SELECT "group".group_id AS group_id, mtime, "group".group_name AS group_name,
              "group".group_urlname AS group_urlname, "group".group_city AS group_city,
              "group".group_state AS group_state, "group".group_country AS group_country,
              "group".group_lat AS group_lat, "group".group_lon AS group_lon,
              coalesce(list_transform("group".group_topics, lambda t: t.urlkey), []::VARCHAR[]) AS urlkeys
       FROM rsvp_archive WHERE rsvp_id IS NOT NULL""",
    "group_id", GROUP_VALUE_COLUMNS)
CURRENT_EVENTS_SQL = _latest_sql(
    """SELECT "event".event_id AS event_id, mtime, "event".event_name AS event_name,
              "event".event_url AS event_url, "event"."time" AS "time"
       FROM rsvp_archive WHERE rsvp_id IS NOT NULL""",
    "event_id", ["event_name", "event_url", '"time"'])
CURRENT_VENUES_SQL = _latest_sql(
    """SELECT venue.venue_id AS venue_id, mtime, venue.venue_name AS venue_name, venue.lat AS lat,
              venue.lon AS lon FROM rsvp_archive WHERE rsvp_id IS NOT NULL""",
    "venue_id", ["venue_name", "lat", "lon"])
