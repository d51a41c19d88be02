"""Joins, rankings and summaries over the normalised tables.

The rankings count RSVP rows per member or group *version*.  Instead of
joining every RSVP to every version of its member (a join whose hot member
lands in one task) they count first and join the small per-key counts, which
gives the same numbers: a version group's count is (number of versions with
that name) x (RSVPs of the key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators import current, tables

TOP_K = 20


def member_rsvps(members: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Every RSVP row paired with each stored version of its member."""
    m = members.where(F.col("member_id").isNotNull()).select("member_id", "member_name", "name", "photo")
    r = rsvps.select("member_id", "rsvp_id", "event_id", "group_id", "venue_id", "guests", "mtime",
                     "response", "visibility")
    return m.join(r, "member_id", "inner")


def group_yes_rsvps(groups: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Every yes RSVP paired with each stored version of its group."""
    g = groups.where(F.col("group_id").isNotNull()).select("group_id", "group_name", "group_urlname",
                                                          "group_city")
    r = (rsvps.where(F.col("response") == "yes")
         .select("group_id", "rsvp_id", "member_id", "event_id", "guests", "mtime"))
    return g.join(r, "group_id", "inner")


def most_active_members(members: DataFrame, rsvps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Members with the most RSVPs of any answer, counted over member versions."""
    per_member = (rsvps.where(F.col("member_id").isNotNull()).groupBy("member_id")
                  .agg(F.count("rsvp_id").alias("n")))
    versions = (members.where(F.col("member_id").isNotNull()).groupBy("member_id", "member_name")
                .agg(F.count(F.lit(1)).alias("v")))
    return (versions.join(per_member, "member_id")
            .select("member_id", "member_name", (F.col("n") * F.col("v")).alias("num_rsvp"))
            .orderBy(F.desc("num_rsvp"), F.asc("member_id"), F.asc_nulls_first("member_name"))
            .limit(k))


def most_popular_groups(groups: DataFrame, rsvps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Groups with the most yes RSVPs, counted over group versions; guests not added."""
    per_group = (rsvps.where((F.col("response") == "yes") & F.col("group_id").isNotNull())
                 .groupBy("group_id").agg(F.count("rsvp_id").alias("n")))
    versions = (groups.where(F.col("group_id").isNotNull())
                .groupBy("group_id", "group_name", "group_urlname").agg(F.count(F.lit(1)).alias("v")))
    return (versions.join(per_group, "group_id")
            .select("group_id", "group_name", "group_urlname",
                    (F.col("n") * F.col("v")).alias("rsvp_yes"))
            .orderBy(F.desc("rsvp_yes"), F.asc("group_id"), F.asc_nulls_first("group_name"),
                     F.asc_nulls_first("group_urlname"))
            .limit(k))


def topic_group_counts(groups_topics: DataFrame) -> DataFrame:
    """Number of groups listing each topic tag, most common first."""
    return (groups_topics.groupBy("urlkey").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_first("urlkey")))


def top_topics(groups_topics: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most widely used topic tags by number of groups."""
    return topic_group_counts(groups_topics).limit(k)


def most_active_members_latest(raw: DataFrame, k: int = TOP_K) -> DataFrame:
    """Members ranked by RSVPs counted once each, in their latest version."""
    counts = (current.current_rsvps(raw).where(F.col("member_id").isNotNull())
              .groupBy("member_id").agg(F.count(F.lit(1)).alias("num_rsvp")))
    names = current.current_members(raw).select("member_id", "member_name")
    return (counts.join(names, "member_id", "left")
            .select("member_id", "member_name", "num_rsvp")
            .orderBy(F.desc("num_rsvp"), F.asc("member_id")).limit(k))


def topic_dictionary(raw: DataFrame) -> DataFrame:
    """Per topic tag: its latest display name and the number of groups using it."""
    occ = (raw.select("mtime", F.col("group.group_id").alias("group_id"),
                      F.explode("group.group_topics").alias("t"))
           .select("mtime", "group_id", F.col("t.urlkey").alias("urlkey"),
                   F.col("t.topic_name").alias("topic_name"))
           .where(F.col("urlkey").isNotNull()))
    return (occ.groupBy("urlkey")
            .agg(F.max(F.struct("mtime", "topic_name")).alias("_w"),
                 F.countDistinct("group_id").alias("groups"))
            .select("urlkey", F.col("_w.topic_name").alias("topic_name"), "groups"))


def topic_rsvp_counts(raw: DataFrame) -> DataFrame:
    """Yes RSVPs (latest versions) reached by each tag through the groups listing it."""
    # current_rsvps holds one row per rsvp_id and each row has one group, so
    # per-group row counts are distinct RSVP counts and add up exactly.
    per_group = (current.current_rsvps(raw)
                 .where((F.col("response") == "yes") & F.col("group_id").isNotNull())
                 .groupBy("group_id").agg(F.count(F.lit(1)).alias("n")))
    gt = tables.table_groups_topics(raw).where(F.col("group_id").isNotNull())
    return (gt.join(per_group, "group_id")
            .groupBy("urlkey").agg(F.sum("n").alias("rsvp_yes"), F.countDistinct("group_id").alias("groups")))


def event_response_summary(raw: DataFrame) -> DataFrame:
    """Per event: current answers by kind, guests of yes answers, distinct yes members."""
    cur = current.current_rsvps(raw)
    is_yes = F.col("response") == "yes"
    is_no = F.col("response") == "no"
    return cur.groupBy("event_id").agg(
        F.count(F.when(is_yes, 1)).alias("yes"),
        F.count(F.when(is_no, 1)).alias("no"),
        F.count(F.when(~F.coalesce(is_yes | is_no, F.lit(False)), 1)).alias("other"),
        F.coalesce(F.sum(F.when(is_yes, F.coalesce("guests", F.lit(0)))), F.lit(0)).cast("bigint")
        .alias("yes_guests"),
        F.countDistinct(F.when(is_yes, F.col("member_id"))).alias("yes_members"))


def feed_kind() -> Column:
    """Feed kind of an archived record."""
    return (F.when(F.col("rsvp_id").isNotNull(), "rsvp")
            .when(F.col("id").isNotNull() | F.col("comment").isNotNull(), "comment")
            .when(F.col("photo_id").isNotNull(), "photo").otherwise("other"))


def record_kind(raw: DataFrame) -> DataFrame:
    """Feed kind and record time (epoch ms) of every archived record."""
    return raw.select(feed_kind().alias("kind"), "rsvp_id", "id", "photo_id", "mtime", "ctime")


def hourly_feed_counts(raw: DataFrame) -> DataFrame:
    """Records and distinct record ids per UTC hour and feed kind."""
    k = record_kind(raw)
    t = (F.when(F.col("kind") == "photo", F.coalesce("ctime", "mtime"))
         .otherwise(F.coalesce("mtime", "ctime")))
    rid = (F.when(F.col("kind") == "rsvp", F.col("rsvp_id"))
           .when(F.col("kind") == "comment", F.col("id"))
           .when(F.col("kind") == "photo", F.col("photo_id")))
    return (k.select("kind", F.date_trunc("hour", F.timestamp_millis(t)).alias("hour"), rid.alias("rid"))
            .groupBy("hour", "kind")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("rid").alias("ids"))
            .select("hour", "kind", "records", "ids"))


# Reference SQL (DuckDB) over the archive view; the tables are rebuilt as CTEs.
_TABLES_CTE = f"""
WITH rsvps AS ({tables.TABLE_RSVPS_SQL}),
members AS ({tables.TABLE_MEMBERS_SQL}),
groups AS ({tables.TABLE_GROUPS_SQL}),
groups_topics AS ({tables.TABLE_GROUPS_TOPICS_SQL})
"""
MEMBER_RSVPS_SQL = _TABLES_CTE + """
SELECT m.member_id, m.member_name, m.name, m.photo, r.rsvp_id, r.event_id, r.group_id, r.venue_id,
       r.guests, r.mtime, r.response, r.visibility
FROM members m JOIN rsvps r ON m.member_id = r.member_id
"""
GROUP_YES_RSVPS_SQL = _TABLES_CTE + """
SELECT g.group_id, g.group_name, g.group_urlname, g.group_city, r.rsvp_id, r.member_id, r.event_id,
       r.guests, r.mtime
FROM groups g JOIN rsvps r ON g.group_id = r.group_id WHERE r.response = 'yes'
"""
MOST_ACTIVE_MEMBERS_SQL = _TABLES_CTE + """
SELECT m.member_id, m.member_name, count(r.rsvp_id) AS num_rsvp
FROM members m JOIN rsvps r ON m.member_id = r.member_id
GROUP BY m.member_id, m.member_name
ORDER BY num_rsvp DESC, m.member_id, m.member_name NULLS FIRST LIMIT 20
"""
MOST_POPULAR_GROUPS_SQL = _TABLES_CTE + """
SELECT g.group_id, g.group_name, g.group_urlname, count(r.rsvp_id) AS rsvp_yes
FROM groups g JOIN rsvps r ON g.group_id = r.group_id WHERE r.response = 'yes'
GROUP BY g.group_id, g.group_name, g.group_urlname
ORDER BY rsvp_yes DESC, g.group_id, g.group_name NULLS FIRST, g.group_urlname NULLS FIRST LIMIT 20
"""
TOPIC_GROUP_COUNTS_SQL = _TABLES_CTE + """
SELECT urlkey, count(*) AS count FROM groups_topics GROUP BY urlkey
ORDER BY count DESC, urlkey NULLS FIRST
"""
TOP_TOPICS_SQL = TOPIC_GROUP_COUNTS_SQL + " LIMIT 20"
MOST_ACTIVE_MEMBERS_LATEST_SQL = f"""
WITH cr AS ({current.CURRENT_RSVPS_SQL}), cm AS ({current.CURRENT_MEMBERS_SQL})
SELECT c.member_id, cm.member_name, c.num_rsvp FROM
  (SELECT member_id, count(*) AS num_rsvp FROM cr WHERE member_id IS NOT NULL GROUP BY member_id) c
  LEFT JOIN cm ON c.member_id = cm.member_id
ORDER BY num_rsvp DESC, member_id LIMIT 20
"""
TOPIC_DICTIONARY_SQL = """
WITH occ AS (
  SELECT mtime, "group".group_id AS group_id, t.urlkey AS urlkey, t.topic_name AS topic_name
  FROM (SELECT mtime, "group", unnest("group".group_topics) AS t FROM rsvp_archive)
  WHERE t.urlkey IS NOT NULL)
SELECT w.urlkey, w.topic_name, g.groups FROM
  (SELECT urlkey, topic_name, row_number() OVER (PARTITION BY urlkey ORDER BY mtime DESC NULLS LAST,
                                                  topic_name DESC NULLS LAST) AS rn FROM occ) w
  JOIN (SELECT urlkey, count(DISTINCT group_id) AS groups FROM occ GROUP BY urlkey) g USING (urlkey)
WHERE w.rn = 1
"""
TOPIC_RSVP_COUNTS_SQL = f"""
WITH cr AS ({current.CURRENT_RSVPS_SQL}), gt AS ({tables.TABLE_GROUPS_TOPICS_SQL})
SELECT gt.urlkey, count(DISTINCT cr.rsvp_id) AS rsvp_yes, count(DISTINCT cr.group_id) AS groups
FROM cr JOIN gt ON cr.group_id = gt.group_id
WHERE cr.response = 'yes' AND cr.group_id IS NOT NULL
GROUP BY gt.urlkey
"""
EVENT_RESPONSE_SUMMARY_SQL = f"""
WITH cr AS ({current.CURRENT_RSVPS_SQL})
SELECT event_id,
       count(*) FILTER (WHERE response = 'yes') AS yes,
       count(*) FILTER (WHERE response = 'no') AS no,
       count(*) FILTER (WHERE response IS NULL OR response NOT IN ('yes', 'no')) AS other,
       CAST(coalesce(sum(coalesce(guests, 0)) FILTER (WHERE response = 'yes'), 0) AS BIGINT) AS yes_guests,
       count(DISTINCT member_id) FILTER (WHERE response = 'yes') AS yes_members
FROM cr GROUP BY event_id
"""
HOURLY_FEED_COUNTS_SQL = """
WITH k AS (
  SELECT CASE WHEN rsvp_id IS NOT NULL THEN 'rsvp'
              WHEN id IS NOT NULL OR comment IS NOT NULL THEN 'comment'
              WHEN photo_id IS NOT NULL THEN 'photo' ELSE 'other' END AS kind,
         rsvp_id, id, photo_id, mtime, ctime FROM rsvp_archive),
t AS (
  SELECT kind,
         CASE WHEN kind = 'photo' THEN coalesce(ctime, mtime) ELSE coalesce(mtime, ctime) END AS ms,
         CASE kind WHEN 'rsvp' THEN rsvp_id WHEN 'comment' THEN id WHEN 'photo' THEN photo_id END AS rid
  FROM k)
SELECT make_timestamp((ms // 3600000) * 3600000000) AS hour, kind,
       count(*) AS records, count(DISTINCT rid) AS ids
FROM t GROUP BY ALL
"""
