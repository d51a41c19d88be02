"""Metric series against brute force over the same messages."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import pandas as pd

from turnout import schema
from turnout.operators import series
from turnout.plans import series_jobs as J


def _metrics(data_dir):
    m = pd.read_parquet(os.path.join(data_dir, "metric_messages.parquet"))
    m["arrival"] = m["arrival"].dt.tz_convert("UTC").dt.tz_localize(None)
    return m.sort_values(["arrival", "kafka_partition", "kafka_offset"])


def _body(v):
    try:
        return json.loads(v)
    except (ValueError, TypeError):
        return None


def _int(b, name):
    x = b.get(name) if isinstance(b, dict) else None
    return x if isinstance(x, int) and not isinstance(x, bool) else None


def _points(m, topic, name):
    out = []
    for r in m[m.topic == topic].itertuples():
        v = _int(_body(r.value), name)
        if v is not None:
            out.append((int(r.kafka_partition), int(r.kafka_offset), r.arrival.to_pydatetime(), v))
    return out


def test_last_n_points(spark, sf001):
    m = _metrics(sf001)
    want = set()
    for topic, name in [("recent_count", "count"), ("score", "score")]:
        for p, o, a, v in _points(m, topic, name)[-10:]:
            want.add((topic, p, o, a.strftime("%b-%d %H:%M:%S"), v))
    got = {(r.series, r.kafka_partition, r.kafka_offset, r.label, r.value)
           for r in J.last_n_points(spark, sf001).collect()}
    assert got == want


def test_rolling_mean_and_signed(spark, sf001):
    pts = _points(_metrics(sf001), "score", "score")
    want = {}
    for i, (p, o, a, v) in enumerate(pts):
        window = [x[3] for x in pts[max(0, i - 19):i + 1]]
        want[(p, o)] = sum(window) / len(window)
    got = {(r.kafka_partition, r.kafka_offset): r.mean for r in J.rolling_mean(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k]) for k in want)
    signed = {(r.kafka_partition, r.kafka_offset): r.positive for r in J.signed_points(spark, sf001).collect()}
    assert signed == {(p, o): v > 0 for p, o, a, v in pts[-20:]}


def _throttle(m, gaps):
    out = set()
    for topic, gap in gaps.items():
        rows = [r for r in m[m.topic == topic].itertuples() if _body(r.value) != {}]
        if not rows:
            continue
        last = rows[0].arrival
        for r in rows:
            if (r.arrival - last).total_seconds() > gap:
                out.add((topic, int(r.kafka_partition), int(r.kafka_offset)))
                last = r.arrival
    return out


def test_throttle_matches_sequential(spark, sf001):
    m = _metrics(sf001)
    got = {(r.series, r.kafka_partition, r.kafka_offset) for r in J.throttle_updates(spark, sf001).collect()}
    assert got == _throttle(m, series.THROTTLE_GAPS)


def test_throttle_small_chunks_and_example(spark):
    # Updates at 0, 2, 3, 4, 7 and 8 s with a 3 s gap emit those at 4 and 8;
    # the later ones at 12.5 and 16.6 s are emitted too, whatever the chunk size.
    t0 = dt.datetime(2017, 6, 1)
    secs = [0, 2, 3, 4, 7, 8, 9, 12.5, 13, 16.6]
    rows = [("recent_top", 0, i, t0 + dt.timedelta(seconds=s), '{"a": 1}') for i, s in enumerate(secs)]
    msgs = spark.createDataFrame(rows, schema.MESSAGE)
    for chunk in (1000, 4, 1):
        got = sorted(r.kafka_offset for r in series.throttle_updates(msgs, {"recent_top": 3.0}, chunk).collect())
        assert got == [3, 5, 7, 9], chunk


def test_merge_top_updates(spark, sf001):
    m = _metrics(sf001)
    first = {}
    for r in m[m.topic == "recent_top"].itertuples():
        b = _body(r.value)
        if not isinstance(b, dict) or not b:
            continue
        tick = math.floor(r.arrival.timestamp() / 3) * 3
        for label, v in b.items():
            first.setdefault((tick, label), v)
    per_tick = defaultdict(list)
    for (tick, label), v in first.items():
        per_tick[tick].append((-v, label.encode(), label, v))
    want = {(tick, rank, it[2], it[3]) for tick, items in per_tick.items()
            for rank, it in enumerate(sorted(items)[:5], 1)}
    got = {(int(r.tick_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.rank, r.label, r.value)
           for r in J.merge_top_updates(spark, sf001).collect()}
    assert got == want


def test_response_breakdown(spark, sf001):
    m = _metrics(sf001)
    rows = [r for r in m[m.topic == "response_count"].itertuples()
            if isinstance(_body(r.value), dict) and _body(r.value)]
    want = _body(rows[-1].value) if rows else {}
    got = {r.label: r.value for r in J.response_breakdown(spark, sf001).collect()}
    assert got == want
