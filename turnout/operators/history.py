"""Histories from the versions in the archive: how an event's attendance built up, which
versions of members, events, groups and venues held when, and a weekly digest per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators import current
from turnout.operators.rankings import feed_kind

DAY_MS = 86_400_000

#: Entity: its versions, its key and its other columns, the name first.
DIMENSIONS = {
    "member": (current.member_versions, "member_id", ["member_name", "photo"]),
    "event": (current.event_versions, "event_id", ["event_name", "event_url", "time"]),
    "group": (current.group_versions, "group_id", current.GROUP_VALUE_COLUMNS),
    "venue": (current.venue_versions, "venue_id", ["venue_name", "lat", "lon"]),
}


def attendance_history(raw: DataFrame) -> DataFrame:
    """``event_id, days_before, yes, attendance``: what each event could expect so many days
    before its start, for every day on which an answer to it came in.

    Each version of an answer counts from its own time to that of the next one.  It is booked
    as a plus on the first day and a minus on the other, and the sums run towards the start.
    """
    versions = current.rsvp_versions(raw).where("mtime is not null")
    values = [name for name in current.RSVP_COLUMNS if name not in ("rsvp_id", "mtime")]
    state = versions.groupBy("rsvp_id", "mtime").agg(F.max(F.struct(*values)).alias("state"))
    following = F.lead("mtime").over(Window.partitionBy("rsvp_id").orderBy("mtime"))
    held = state.select("mtime", following.alias("until"), "state.*").where("response = 'yes' and event_id is not null")
    people = 1 + F.coalesce("guests", F.lit(0))
    changes = (held.select("event_id", "mtime", F.lit(1).alias("yes"), people.alias("attendance"))
               .unionByName(held.where("until is not null").select(
                   "event_id", F.col("until").alias("mtime"), F.lit(-1).alias("yes"), (-people).alias("attendance")))
               .withColumn("named", F.lit(False))
               .unionByName(versions.select("event_id", "mtime", F.lit(0).alias("yes"), F.lit(0).alias("attendance"),
                                            F.lit(True).alias("named"))))
    starts = current.current_events(raw).where("time is not null").select("event_id", "time")
    days = (changes.join(starts, "event_id").where("mtime <= time")
            .groupBy("event_id", F.floor((F.col("time") - F.col("mtime")) / DAY_MS).alias("days_before"))
            .agg(F.sum("yes").alias("yes"), F.sum("attendance").alias("attendance"), F.max("named").alias("named")))
    so_far = Window.partitionBy("event_id").orderBy(F.desc("days_before")).rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumns({name: F.sum(name).over(so_far) for name in ("yes", "attendance")}).where("named")
            .select("event_id", "days_before", "yes", "attendance"))


def dimension_history(raw: DataFrame, entity: str) -> DataFrame:
    """Every version of the members, events, groups or venues: the key, ``valid_from``,
    ``valid_to`` (null for the last one) and all attributes.

    A version begins where an attribute differs from the state before.  States are compared
    within a day first.  Only those that open a day or differ there are compared across days,
    so a key with very many records isn't read by one task.
    """
    read, key, values = DIMENSIONS[entity]
    states = (read(raw).where(F.col(key).isNotNull() & F.col("mtime").isNotNull())
              .withColumn("day", F.floor(F.col("mtime") / DAY_MS))
              .repartition(key, "day")  # serves the aggregate and the comparison within the day
              .groupBy(key, "day", "mtime").agg(F.max(F.struct(*values)).alias("state")))
    changed = _changes(_changes(states, key, "day"), key)
    until = F.lead("mtime").over(Window.partitionBy(key).orderBy("mtime"))
    return changed.select(key, F.col("mtime").alias("valid_from"), until.alias("valid_to"), "state.*")


def _changes(states: DataFrame, *keys: str) -> DataFrame:
    """The first state of each of the ``keys`` and every state that differs from the one before."""
    before = F.lag("state").over(Window.partitionBy(*keys).orderBy("mtime"))
    return (states.withColumn("before", before)
            .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("state"))).drop("before"))


def weekly_group_digest(raw: DataFrame) -> DataFrame:
    """Yes answers, new and returning members, comments and photos per group and week."""
    def weekly(rows: DataFrame, group: str, time: str, *more: str) -> DataFrame:
        week = F.to_date(F.date_trunc("week", F.timestamp_millis(time)))
        return rows.select(F.col(group).alias("group_id"), week.alias("week"), *more).where("group_id is not null and week is not null")

    yes = weekly(current.current_rsvps(raw).where("response = 'yes'"), "group_id", "mtime", "member_id")
    members = yes.where("member_id is not null").distinct()
    first = members.groupBy("group_id", "member_id").agg(F.min("week").alias("week"))
    kinds = raw.withColumn("kind", feed_kind())
    parts = [
        yes.groupBy("group_id", "week").agg(F.count(F.lit(1)).alias("yes")),
        members.groupBy("group_id", "week").agg(F.count(F.lit(1)).alias("members")),
        first.groupBy("group_id", "week").agg(F.count(F.lit(1)).alias("new_members")),
        weekly(kinds.where("kind = 'comment'"), "group.id", "mtime", "id").groupBy("group_id", "week").agg(
            F.countDistinct("id").alias("comments")),
        weekly(kinds.where("kind = 'photo'"), "photo_album.group.id", "ctime", "photo_id").groupBy("group_id", "week").agg(
            F.countDistinct("photo_id").alias("photos"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    names = ("yes", "members", "new_members", "comments", "photos")
    digest = rows.groupBy("group_id", "week").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names))
    groups = current.current_groups(raw).select("group_id", "group_name")
    return digest.join(groups, "group_id", "left").select(
        "group_id", "week", "group_name", "yes", "new_members", (F.col("members") - F.col("new_members")).alias("returning_members"),
        "comments", "photos")


# Reference SQL (DuckDB) over the archive view.
ATTENDANCE_HISTORY_SQL = f"""
WITH versions AS (
  SELECT rsvp_id, "event".event_id AS event_id, "group".group_id AS group_id, member.member_id AS member_id,
         venue.venue_id AS venue_id, guests, mtime, response, visibility
  FROM rsvp_archive WHERE rsvp_id IS NOT NULL AND mtime IS NOT NULL),
starts AS (SELECT event_id, "time" FROM ({current.CURRENT_EVENTS_SQL}) WHERE "time" IS NOT NULL),
days AS (
  SELECT DISTINCT v.event_id, (s."time" - v.mtime) // {DAY_MS} AS days_before, s."time" AS start
  FROM versions v JOIN starts s USING (event_id) WHERE v.mtime <= s."time"),
touched AS (SELECT DISTINCT event_id, rsvp_id FROM versions),
standing AS (
  SELECT d.event_id AS event, d.days_before, v.*,
         row_number() OVER (PARTITION BY d.event_id, d.days_before, v.rsvp_id ORDER BY v.mtime DESC,
           v.event_id DESC NULLS LAST, v.group_id DESC NULLS LAST, v.member_id DESC NULLS LAST, v.venue_id DESC NULLS LAST,
           v.guests DESC NULLS LAST, v.response DESC NULLS LAST, v.visibility DESC NULLS LAST) AS place
  FROM days d JOIN touched t ON t.event_id = d.event_id
  JOIN versions v ON v.rsvp_id = t.rsvp_id AND v.mtime <= d.start - d.days_before * {DAY_MS})
SELECT event AS event_id, days_before,
       count(*) FILTER (place = 1 AND event_id = event AND response = 'yes') AS yes,
       coalesce(sum(1 + coalesce(guests, 0)) FILTER (place = 1 AND event_id = event AND response = 'yes'), 0) AS attendance
FROM standing GROUP BY ALL
"""
_YES_SQL = f"""
SELECT group_id, member_id, date_trunc('week', make_timestamp(mtime * 1000))::DATE AS week
FROM ({current.CURRENT_RSVPS_SQL}) WHERE response = 'yes' AND group_id IS NOT NULL AND mtime IS NOT NULL
"""
WEEKLY_GROUP_DIGEST_SQL = f"""
WITH yes AS ({_YES_SQL}),
firsts AS (SELECT group_id, member_id, min(week) AS first FROM yes WHERE member_id IS NOT NULL GROUP BY ALL),
all_rows AS (
  SELECT group_id, week, 'yes' AS kind, member_id AS id, first FROM yes LEFT JOIN firsts USING (group_id, member_id)
  UNION ALL
  SELECT "group".id, date_trunc('week', make_timestamp(mtime * 1000))::DATE, 'comment', id, NULL
  FROM rsvp_archive WHERE rsvp_id IS NULL AND (id IS NOT NULL OR comment IS NOT NULL)
  UNION ALL
  SELECT photo_album."group".id, date_trunc('week', make_timestamp(ctime * 1000))::DATE, 'photo', photo_id, NULL
  FROM rsvp_archive WHERE rsvp_id IS NULL AND id IS NULL AND comment IS NULL AND photo_id IS NOT NULL)
SELECT a.group_id, a.week, any_value(g.group_name) AS group_name, count(*) FILTER (kind = 'yes') AS yes,
       count(DISTINCT a.id) FILTER (kind = 'yes' AND first = week) AS new_members,
       count(DISTINCT a.id) FILTER (kind = 'yes' AND first < week) AS returning_members,
       count(DISTINCT a.id) FILTER (kind = 'comment') AS comments, count(DISTINCT a.id) FILTER (kind = 'photo') AS photos
FROM all_rows a LEFT JOIN ({current.CURRENT_GROUPS_SQL}) g ON g.group_id = a.group_id
WHERE a.group_id IS NOT NULL AND a.week IS NOT NULL GROUP BY a.group_id, a.week
"""


def _history_sql(entity: str, rows: str, key: str, values: list[str]) -> str:
    order = ", ".join(f"{column} DESC NULLS LAST" for column in values)
    columns = ", ".join(values)
    return f"""
SELECT '{entity}' AS entity, id::VARCHAR AS id, mtime AS valid_from, lead(mtime) OVER (PARTITION BY id ORDER BY mtime) AS valid_to, name
FROM (SELECT {key} AS id, mtime, {values[0]} AS name, row({columns}) AS state,
             lag(row({columns})) OVER w AS before, row_number() OVER w AS place
      FROM (SELECT *, row_number() OVER (PARTITION BY {key}, mtime ORDER BY {order}) AS rn FROM ({rows})
            WHERE {key} IS NOT NULL AND mtime IS NOT NULL)
      WHERE rn = 1 WINDOW w AS (PARTITION BY {key} ORDER BY mtime))
WHERE place = 1 OR state IS DISTINCT FROM before
"""


DIMENSION_HISTORY_SQL = " UNION ALL ".join(_history_sql(entity, rows, key, values) for entity, rows, key, values in (
    ("member", "SELECT member.member_id AS member_id, mtime, member.member_name AS member_name, member.photo AS photo "
     "FROM rsvp_archive WHERE rsvp_id IS NOT NULL", "member_id", ["member_name", "photo"]),
    ("event", "SELECT event.event_id AS event_id, mtime, event.event_name AS event_name, event.event_url AS event_url, "
     "event.time AS start FROM rsvp_archive WHERE rsvp_id IS NOT NULL", "event_id", ["event_name", "event_url", "start"]),
    ("group", 'SELECT "group".group_id AS group_id, mtime, "group".group_name AS group_name, "group".group_urlname AS urlname, '
     '"group".group_city AS city, "group".group_state AS state_, "group".group_country AS country, "group".group_lat AS lat, '
     '"group".group_lon AS lon, coalesce(list_transform("group".group_topics, lambda t: t.urlkey), []::VARCHAR[]) AS urlkeys '
     "FROM rsvp_archive WHERE rsvp_id IS NOT NULL", "group_id",
     ["group_name", "urlname", "city", "state_", "country", "lat", "lon", "urlkeys"]),
    ("venue", "SELECT venue.venue_id AS venue_id, mtime, venue.venue_name AS venue_name, venue.lat AS lat, venue.lon AS lon "
     "FROM rsvp_archive WHERE rsvp_id IS NOT NULL", "venue_id", ["venue_name", "lat", "lon"])))
