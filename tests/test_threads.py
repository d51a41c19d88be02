"""Comment threads against a plain search.  All comments are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from turnout import schema
from turnout.operators import threads
from turnout.plans import archive_jobs


def plain_threads(parents):
    """Thread, size, depth and replies of each comment, given what each one answers."""
    near = {}
    for comment, parent in parents.items():
        near.setdefault(comment, set())
        if parent is not None:
            near[comment].add(parent)
            near.setdefault(parent, set()).add(comment)
    replies, thread = Counter(parents.values()), {}
    for comment in sorted(parents):
        if comment not in thread:
            open_, seen = [comment], {comment}
            while open_:
                open_ += (more := near[open_.pop()] - seen)
                seen |= more
            thread |= dict.fromkeys(seen, comment)
    sizes, rows = Counter(thread[comment] for comment in parents), set()
    for comment in parents:
        depth, at, seen = 0, comment, set()
        while parents.get(at) in parents and at not in seen:
            seen.add(at)
            depth, at = depth + 1, parents[at]
        depth = None if at in seen else depth
        rows.add((comment, thread[comment], sizes[thread[comment]], depth, replies[comment]))
    return rows


def test_threads_with_missing_parents_loops_and_a_long_chain(spark):
    rng = random.Random(2)
    parents = {i: rng.choice([None, rng.randrange(150), 1000 + rng.randrange(9)]) for i in range(100)}
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 204} | {i: i - 1 for i in range(301, 500)}
    rows = [(comment, 5, parent) for comment, parent in parents.items()] + [(7, 1, 8), (9, None, 99)] + [(3, 5, parents[3])] * 2
    given = spark.createDataFrame(rows, "id long, mtime long, in_reply_to long")
    raw = spark.createDataFrame([], schema.ARCHIVE).unionByName(given, allowMissingColumns=True)
    found = threads.comment_threads(raw)
    assert {tuple(row) for row in found.collect()} == plain_threads(parents)
    # Tables as large as the comments don't pass through Spark's driver.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_threads_of_the_archive(spark, sf001):
    latest = {}
    for row in archive_jobs.archive(spark, sf001).where("rsvp_id is null and id is not null").select("id", "mtime", "in_reply_to").collect():
        version = tuple(-1 if value is None else value for value in (row.mtime, row.in_reply_to))
        latest[row.id] = max(latest.get(row.id, (-2,)), version)
    parents = {comment: None if parent == -1 else parent for comment, (_, parent) in latest.items()}
    assert {tuple(row) for row in archive_jobs.comment_threads(spark, sf001).collect()} == plain_threads(parents)
