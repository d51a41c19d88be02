"""Tables, joins, rankings and current state against reference SQL in DuckDB."""

from __future__ import annotations

import random

import pytest

from conftest import assert_same
from turnout import schema
from turnout.operators import audit, current, history, rankings, recommend, tables
from turnout.plans import archive_jobs as jobs

CASES = [
    (jobs.table_rsvps, tables.TABLE_RSVPS_SQL),
    (jobs.table_members, tables.TABLE_MEMBERS_SQL),
    (jobs.table_events, tables.TABLE_EVENTS_SQL),
    (jobs.table_topics, tables.TABLE_TOPICS_SQL),
    (jobs.table_venues, tables.TABLE_VENUES_SQL),
    (jobs.table_groups, tables.TABLE_GROUPS_SQL),
    (jobs.table_groups_topics, tables.TABLE_GROUPS_TOPICS_SQL),
    (jobs.member_rsvps, rankings.MEMBER_RSVPS_SQL),
    (jobs.group_yes_rsvps, rankings.GROUP_YES_RSVPS_SQL),
    (jobs.most_active_members, rankings.MOST_ACTIVE_MEMBERS_SQL),
    (jobs.most_popular_groups, rankings.MOST_POPULAR_GROUPS_SQL),
    (jobs.topic_group_counts, rankings.TOPIC_GROUP_COUNTS_SQL),
    (jobs.top_topics, rankings.TOP_TOPICS_SQL),
    (jobs.current_rsvps, current.CURRENT_RSVPS_SQL),
    (jobs.current_members, current.CURRENT_MEMBERS_SQL),
    (jobs.current_groups, current.CURRENT_GROUPS_SQL),
    (jobs.current_events, current.CURRENT_EVENTS_SQL),
    (jobs.current_venues, current.CURRENT_VENUES_SQL),
    (jobs.most_active_members_latest, rankings.MOST_ACTIVE_MEMBERS_LATEST_SQL),
    (jobs.topic_dictionary, rankings.TOPIC_DICTIONARY_SQL),
    (jobs.topic_rsvp_counts, rankings.TOPIC_RSVP_COUNTS_SQL),
    (jobs.event_response_summary, rankings.EVENT_RESPONSE_SUMMARY_SQL),
    (jobs.hourly_feed_counts, rankings.HOURLY_FEED_COUNTS_SQL),
    (jobs.key_audit, audit.KEY_AUDIT_SQL),
    (jobs.attendance_history, history.ATTENDANCE_HISTORY_SQL),
    (jobs.weekly_group_digest, history.WEEKLY_GROUP_DIGEST_SQL),
    (jobs.dimension_history, history.DIMENSION_HISTORY_SQL),
    (jobs.group_recommendations, recommend.RECOMMEND_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_history_moves_every_state_once(spark):
    """Made-up venues whose names change within a day, at midnight, back again or not at all."""
    day = history.DAY_MS
    named = [(1, day - 2, "a"), (1, day - 1, "a"), (1, day, "a"), (1, day + 1, "b"), (1, day + 1, "a"), (1, 3 * day, "b"),
             (1, 3 * day + 5, None), (1, 5 * day, "b"), (1, 5 * day, "b"), (2, 7, None), (2, day + 7, None), (2, None, "x"), (None, 7, "x")]
    rows = [{"rsvp_id": i, "mtime": mtime, "venue": {"venue_id": venue, "venue_name": name}} for i, (venue, mtime, name) in enumerate(named)]
    rows.append({"rsvp_id": None, "mtime": 8, "venue": {"venue_id": 2, "venue_name": "x"}})
    found = history.dimension_history(spark.createDataFrame(rows, schema.ARCHIVE), "venue")
    assert sorted(tuple(row)[:4] for row in found.select("venue_id", "valid_from", "valid_to", "venue_name").collect()) == [
        (1, day - 2, day + 1, "a"), (1, day + 1, 3 * day + 5, "b"), (1, 3 * day + 5, 5 * day, None), (1, 5 * day, None, "b"),
        (2, 7, None, None)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan") == 1 and "Join" not in plan
    shuffles = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].count("Exchange ")
    assert shuffles == 2  # every state by key and day, then the changes by key


def test_busy_members_bring_few_candidates(spark):
    """Made-up members, of whom some attend nearly all groups, compared in blocks of any size."""
    rng = random.Random(5)
    groups = {member: set(rng.sample(range(80), 70 if member < 4 else rng.randint(1, 6))) for member in range(60)}
    attended = spark.createDataFrame([(m, g) for m, own in groups.items() for g in own], "member_id long, group_id long")
    members = {g: {m for m, own in groups.items() if g in own} for g in range(80)}
    want = {}
    for member, own in groups.items():
        for group in own:
            near = sorted((-len(members[group] & members[g]) / len(members[group] | members[g]), g)
                          for g in range(80) if g not in own and members[group] & members[g])
            want |= {(member, group, g): -similarity for similarity, g in near[:3]}
    for block in (recommend.BLOCK_ATTENDANCES, 50):
        got = {(r.member_id, r.because, r.group_id): r.similarity for r in recommend.candidates(attended, 3, block).collect()}
        assert got.items() >= want.items()
    assert {*recommend.candidates(attended, 3).select("member_id", "because", "group_id").collect()} == want.keys()


def test_candidates_are_shuffled_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(recommend, "RANKED_CANDIDATES", 50)  # more than one task ranks them
    plan = jobs.group_recommendations(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    ranking = plan.split("MapInArrow")[0]
    assert ranking.count("Exchange ") == 1 and "hashpartitioning(member_id" in ranking
