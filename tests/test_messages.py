"""Message decoding, landing, schema report and stream metrics against
brute-force Python over the same messages, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from conftest import norm
from turnout import schema
from turnout.operators import decode, schema_report, tables
from turnout.plans import stream_jobs as S
from turnout.sources import archive
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType


def _messages(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "feed_messages.parquet"))


def _unwrap(value):
    """(text, parsed or None, ok) for one body, decoding one string literal."""
    try:
        v = json.loads(value)
    except (ValueError, TypeError):
        return value, None, False
    if isinstance(v, str):
        text = v
        try:
            return text, json.loads(text), True
        except ValueError:
            return text, None, False
    return value, v, True


def _conforms(v, dtype):
    if v is None:
        return True
    if isinstance(dtype, StructType):
        return isinstance(v, dict) and all(_conforms(v.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return isinstance(v, list) and all(_conforms(e, dtype.elementType) for e in v)
    if isinstance(dtype, LongType):
        return isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63
    if isinstance(dtype, DoubleType):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if isinstance(dtype, StringType):
        return isinstance(v, str)
    raise TypeError(dtype)


def _reason(value):
    text, v, ok = _unwrap(value)
    if not ok:
        return "not_json"
    if not isinstance(v, dict):
        return "not_object"
    if not _conforms(v, schema.RSVP):
        return "bad_type"
    return None


def _valid_rsvps(data_dir):
    m = _messages(data_dir)
    m = m[m.topic == "rsvps"]
    out = []
    for row in m.itertuples():
        if _reason(row.value) is None:
            out.append((row, _unwrap(row.value)[1]))
    return out


def test_rejects_and_decoded_split_the_topic(spark, sf001):
    m = _messages(sf001)
    m = m[m.topic == "rsvps"]
    want = Counter((int(r.kafka_partition), int(r.kafka_offset), _reason(r.value)) for r in m.itertuples()
                   if _reason(r.value) is not None)
    got = Counter((r.kafka_partition, r.kafka_offset, r.reason)
                  for r in S.message_rejects(spark, sf001).collect())
    assert got == want
    decoded = S.decode_messages(spark, sf001)
    assert decoded.count() + sum(got.values()) == len(m)
    keys = {(r.kafka_partition, r.kafka_offset) for r in decoded.select(*decode.MESSAGE_KEYS[:2]).collect()}
    assert not keys & {(p, o) for p, o, _ in got}


def test_decoded_fields_match_json(spark, sf001):
    want = Counter()
    for row, obj in _valid_rsvps(sf001):
        ev = obj.get("event") or {}
        want[(int(row.kafka_offset), obj.get("rsvp_id"), obj.get("response"), ev.get("event_id"),
              ev.get("event_name"))] += 1
    got = Counter((r.kafka_offset, r.rsvp_id, r.response, r.event and r.event.event_id,
                   r.event and r.event.event_name)
                  for r in S.decode_messages(spark, sf001).collect())
    assert got == want


# Made-up message bodies for the edge cases of decoding.
EDGE_BODIES = [
    ('{"rsvp_id": 1, "response": "yes"}', None),
    ('"{\\"rsvp_id\\": 1, \\"response\\": \\"yes\\"}"', None),
    ("{bad", "not_json"), ("", "not_json"), ("[1]", "not_object"), ("null", "not_object"),
    ('"just text"', "not_json"), ("{}", None), ('{"event": null}', None),
    ('{"rsvp_id": "seven"}', "bad_type"), ('{"guests": 1.5}', "bad_type"),
    ('{"response": {"a": 1}}', "bad_type"), ('{"response": 5}', "bad_type"),
    ('{"group": {"group_topics": [{"urlkey": 3}]}}', "bad_type"),
    ('{"venue": {"lat": 1, "lon": 2.5}}', None),
    ('  "{\\"rsvp_id\\": 2}"  ', None),
]


def test_edge_bodies(spark):
    rows = [("rsvps", 0, i, dt.datetime(2017, 6, 1), body) for i, (body, _) in enumerate(EDGE_BODIES)]
    msgs = spark.createDataFrame(rows, schema.MESSAGE)
    got = {r.kafka_offset: r.reason for r in decode.message_rejects(msgs).collect()}
    for i, (body, reason) in enumerate(EDGE_BODIES):
        assert got.get(i) == reason, body
        assert _reason(body) == reason, body
    kept = decode.decode_messages(msgs).where("kafka_offset = 15").first()
    assert kept.rsvp_id == 2


def test_one_whole_value_per_body(spark):
    """Made-up bodies: whatever stands around the first value makes a body no JSON."""
    bodies = ["{} {}", "{}x", "{},", "{}, 1", "{}],[{}", '{}},{"v":{}', '{},"w":{}', ",{}", "{}}", "{", '{"guests": 01}', '{"a": "\\q"}', None]
    bodies += [json.dumps(body) for body in bodies[:-1]]
    rows = [("rsvps", 0, i, dt.datetime(2017, 6, 1), body) for i, body in enumerate([*bodies, " {} \n", '{"a": 1, "a": "b"}'])]
    msgs = spark.createDataFrame(rows, schema.MESSAGE)
    assert {r.kafka_offset: r.reason for r in decode.message_rejects(msgs).collect()} == dict.fromkeys(range(len(bodies)), "not_json")
    assert {r.kafka_offset for r in decode.decode_messages(msgs).collect()} == {len(bodies), len(bodies) + 1}


def test_decoding_costs_what_is_read(spark, sf0001):
    read = S.decode_messages(spark, sf0001).select("response", "event.event_id")
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # the body and the text in it
    assert "rsvp_id,LongType" not in plan and "venue_id,LongType" not in plan


def test_landing_matches_brute_force(spark, sf001):
    want_land, want_rej = Counter(), Counter()
    for r in _messages(sf001).itertuples():
        try:
            v = json.loads(r.value)
        except (ValueError, TypeError):
            v = ValueError
        key = (r.topic, int(r.kafka_partition), int(r.kafka_offset))
        if isinstance(v, str):
            want_land[key + (v,)] += 1
        elif isinstance(v, dict):
            want_land[key + (r.value,)] += 1
        else:
            want_rej[key] += 1
    landed = S.archive_landing(spark, sf001)
    got = Counter((r.topic, r.kafka_partition, r.kafka_offset, r.line) for r in landed.collect())
    assert got == want_land
    assert all(r.year == "2017" and len(r.hour) == 2 for r in landed.select("year", "hour").collect())


def _walk(v, path, kinds):
    if isinstance(v, dict):
        for k, x in v.items():
            p = f"{path}.{k}" if path else k
            kinds[p].add(_kind(x))
            _walk(x, p, kinds)
    elif isinstance(v, list):
        for x in v:
            kinds[path + "[]"].add(_kind(x))
            _walk(x, path + "[]", kinds)


def _kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "bool"
    if isinstance(x, int):
        return "int"
    if isinstance(x, float):
        return "frac"
    if isinstance(x, str):
        return "string"
    return "object" if isinstance(x, dict) else "array"


def test_schema_report_matches_brute_force(spark, sf001):
    kinds = defaultdict(set)
    for r in _messages(sf001).itertuples():
        text, v, ok = _unwrap(r.value)
        if ok and isinstance(v, dict):
            _walk(v, "", kinds)
    want = {}
    conflict = set()
    for p, ks in kinds.items():
        scal = ks & {"int", "frac", "bool", "string"}
        if ("object" in ks or "array" in ks) and scal or {"object", "array"} <= ks:
            want[p] = "string"
            conflict.add(p)
        elif "object" in ks or "array" in ks:
            if "array" in ks and p + "[]" not in kinds:
                want[p + "[]"] = "string"
        elif scal <= {"int"} and scal:
            want[p] = "bigint"
        elif scal <= {"int", "frac"} and scal:
            want[p] = "double"
        elif scal == {"bool"}:
            want[p] = "boolean"
        else:
            want[p] = "string"
    want = {p: t for p, t in want.items()
            if not any(p.startswith(c + ".") or p.startswith(c + "[") for c in conflict)}
    got = {r.path: r.type for r in S.archive_schema_report(spark, sf001).collect()}
    assert got == want


def test_schema_report_rules(spark):
    # Made-up objects exercising the merge rules.
    bodies = ['{"a": 1, "b": {"c": 1}, "d": [], "e": null, "f": 1}',
              '{"a": 2.5, "b": 3, "d": [], "f": true, "g": [{"h": "x"}, {"h": 1}]}']
    rows = [("t", 0, i, dt.datetime(2017, 6, 1), b) for i, b in enumerate(bodies)]
    got = {r.path: r.type for r in schema_report.schema_report(
        spark.createDataFrame(rows, schema.MESSAGE)).collect()}
    assert got == {"a": "double", "b": "string", "d[]": "string", "e": "string", "f": "string",
                   "g[].h": "string"}


def _window_starts(ts):
    s = math.floor(ts.timestamp())
    return range(s - 299, s + 1)


def test_message_count_windows(spark, sf001):
    m = _messages(sf001)
    want = Counter()
    for ts in m[m.topic == "rsvps"].arrival:
        for s in _window_starts(ts.to_pydatetime()):
            want[s] += 1
    got = {int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()): r["count"]
           for r in S.windowed_rsvp_count(spark, sf001).collect()}
    assert got == dict(want)
    filled = S.rsvp_count_zero_filled(spark, sf001).collect()
    lo, hi = min(want) + 299, max(want)
    assert len(filled) == hi - lo + 300
    assert sum(r["count"] for r in filled) == sum(want.values())


def test_running_totals_and_payload(spark, sf001):
    c = Counter()
    for _, obj in _valid_rsvps(sf001):
        r = obj.get("response")
        c["yes" if r == "yes" else "no" if r == "no" else "other"] += 1
    row = S.running_response_totals(spark, sf001).first()
    assert (row.yes, row.no, row.other) == (c["yes"], c["no"], c["other"])
    assert json.loads(S.response_payload(spark, sf001).first().value) == dict(c)


def test_batch_stream_union_law(spark, sf001):
    rows = S.batch_stream_union(spark, sf001).collect()
    archive = pd.read_parquet(os.path.join(sf001, "rsvp_archive.parquet"), columns=["rsvp_id", "mtime"])
    before = archive[archive.rsvp_id.notna() & archive.mtime.notna() & (archive.mtime < S.LIVE_CUTOFF_MS)]
    live = [o for _, o in _valid_rsvps(sf001) if o.get("mtime") is not None and o["mtime"] >= S.LIVE_CUTOFF_MS]
    assert sum(r.yes + r.no + r.other for r in rows) == len(before) + len(live)
    assert len({r.day for r in rows}) == len(rows)


def test_republish_round_trip(spark, sf001):
    from turnout.plans.archive_jobs import archive
    from pyspark.sql import functions as F
    raw = archive(spark, sf001)
    out = decode.republish_rsvps(raw).withColumn("obj", F.from_json(
        F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>")[0], schema.RSVP))
    back = out.select("obj.*")
    want = raw.where("rsvp_id IS NOT NULL").select(
        "rsvp_id", "mtime", "guests", "response", "visibility", "event",
        F.struct(*[F.col(f"member.{c}").alias(c) for c in ["member_id", "member_name", "photo", "other_services"]])
        .alias("member"), "venue",
        F.struct(*[F.col(f"group.{f.name}").alias(f.name) for f in schema.RSVP_GROUP.fields]).alias("group"))
    got = Counter(tuple(norm(v) for v in r) for r in back.select(want.columns).collect())
    assert got == Counter(tuple(norm(v) for v in r) for r in want.collect())


def test_text_after_the_value_and_wrong_shapes_are_rejected(spark):
    """Bodies made up for the test."""
    bodies = {'{"rsvp_id":1} xyz': "not_json", '{"rsvp_id":1}{"rsvp_id":2}': "not_json", '{"rsvp_id":1},"a":{}': "not_json",
              '{"rsvp_id":1,"event":5}': "bad_type", '{"rsvp_id":1,"event":[1]}': "bad_type",
              '{"rsvp_id":1,"group":"x"}': "bad_type", '{"rsvp_id":1,"group":{"group_topics":{"a":1}}}': "bad_type",
              '{"rsvp_id":1,"group":{"group_topics":[5]}}': "bad_type", '{"rsvp_id":1,"group":{"group_topics":[]}}': None,
              '{"rsvp_id":1,"event":null}': None}
    rows = [("rsvps", 0, i, dt.datetime(2017, 6, 1), body) for i, body in enumerate(bodies)]
    msgs = spark.createDataFrame(rows, schema.MESSAGE)
    got = {r.kafka_offset: r.reason for r in decode.message_rejects(msgs).collect()}
    assert [got.get(i) for i in range(len(bodies))] == list(bodies.values())


def _table_counts(lines):
    """Rows of the seven tables and the rejects, from plain JSON objects."""
    distinct, topics, rejects = defaultdict(set), 0, 0
    for line in lines:
        try:
            record = json.loads(line)
        except ValueError:
            record = None
        if not isinstance(record, dict) or not _conforms(record, schema.ARCHIVE):
            rejects += 1
            continue
        event, member, venue, group = (record.get(name) or {} for name in ("event", "member", "venue", "group"))
        services = member.get("other_services")
        if services is not None:
            services = tuple(None if services.get(f.name) is None else (services[f.name].get("identifier"),)
                             for f in schema.OTHER_SERVICES.fields)
        ids = [row.get(key) for row, key in ((event, "event_id"), (group, "group_id"), (member, "member_id"), (venue, "venue_id"))]
        distinct["rsvps"].add((record.get("rsvp_id"), *ids, *map(record.get, ("guests", "mtime", "response", "visibility"))))
        distinct["members"].add((*map(member.get, ("member_id", "member_name", "name", "photo")), services))
        distinct["events"].add(tuple(map(event.get, ("event_id", "event_name", "event_url", "time"))))
        distinct["venues"].add(tuple(map(venue.get, ("venue_id", "venue_name", "lat", "lon"))))
        distinct["groups"].add(tuple(map(group.get, tables.GROUP_COLUMNS)))
        listed = group.get("group_topics") or []
        topics += len(listed)
        distinct["groups_topics"] |= {(group.get("group_id"), (topic or {}).get("urlkey")) for topic in listed}
    return {**{name: len(distinct[name]) for name in tables.TABLE_NAMES}, "topics": topics, "rejects": rejects}


def test_landed_lines_give_the_tables(spark, sf001):
    lines = [row.line for row in S.archive_landing(spark, sf001).select("line").collect()]
    got = {row.table_name: row.row_count for row in S.landed_lines_etl(spark, sf001).collect()}
    assert got == _table_counts(lines) and got["rejects"] > 0


def test_lines_of_wrong_kinds_are_kept_with_a_reason(spark, tmp_path):
    """Lines made up for the test."""
    kinds = {"": "not_json", "{bad": "not_json", '{"id":1}{}': "not_json", "[{}]": "not_object", "null": "not_object", '"{}"': "not_object",
             '{"id":1.0}': "bad_type", '{"id":1e3}': "bad_type", '{"id":9223372036854775808}': "bad_type",
             '{"photo_album":{"event":{"id":"x"}}}': "bad_type", '{"photo_album":{"event":[]}}': "bad_type",
             '{"group":{"group_topics":[null,3]}}': "bad_type", '{"member":{"other_services":{"flickr":"x"}}}': "bad_type",
             "{}": None, ' {"ID":"x","other":[1]} ': None, '{"group":{"group_topics":[null,{"urlkey":"a"}]}}': None,
             '{"id":9223372036854775807,"venue":{"lat":1,"lon":null}}': None}
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "a.txt").write_text("".join(line + "\n" for line in kinds))
    got = {row.table_name: row.row_count for row in S.lines_etl(spark, str(tmp_path / "lines"), str(tmp_path / "out"), "run").collect()}
    assert got == _table_counts(kinds) and got["rejects"] == sum(reason is not None for reason in kinds.values())
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects" / "run")).collect()
    assert {row.line: row.reason for row in rejects} == {line: reason for line, reason in kinds.items() if reason}
    assert archive.read_archive(spark, str(tmp_path / "lines"), "json").count() == 4


def test_feed_union_lists_every_record(spark, sf001):
    def at(record, path):
        for name in path.split("."):
            record = (record or {}).get(name)
        return record

    want = Counter()
    for row in S.archive_landing(spark, sf001).select("topic", "line").collect():
        try:
            record = json.loads(row.line)
        except ValueError:
            continue
        if isinstance(record, dict) and _conforms(record, schema.ARCHIVE):
            event = at(record, "photo_album.event.id") if row.topic == "photos" else at(record, "event.event_id")
            want[(row.topic, at(record, {"rsvps": "rsvp_id", "comments": "id", "photos": "photo_id"}[row.topic]),
                  at(record, "ctime" if row.topic == "photos" else "mtime"), at(record, "member.member_id"),
                  None if event is None else str(event),
                  at(record, {"rsvps": "group.group_id", "comments": "group.id", "photos": "photo_album.group.id"}[row.topic]))] += 1
    got = Counter(map(tuple, S.feed_union(spark, sf001).collect()))
    events = pd.read_parquet(os.path.join(sf001, "open_events.parquet"), columns=["record_id", "event", "group"])
    assert {row: n for row, n in got.items() if row[0] != "open_events"} == want
    assert sorted((row[1], row[4]) for row in got if row[0] == "open_events") == sorted(
        (record, (event or {}).get("event_id")) for record, event in zip(events["record_id"], events["event"]))


def test_landing_spreads_the_text_of_one_file(spark, tmp_path, monkeypatch):
    """Made-up messages, all in one file, are landed by several tasks."""
    rows = spark.range(4000).selectExpr("'rsvps' as topic", "0 as kafka_partition", "id as kafka_offset",
                                        "timestamp_seconds(id) as arrival", "concat('{\"a\": \"', sha2(string(id), 512), '\"}') as value")
    names = [field.name for field in schema.MESSAGE]
    rows.select(*(F.col(name).cast(schema.MESSAGE[name].dataType) for name in names)).coalesce(1).write.parquet(str(tmp_path / "feed_messages.parquet"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        landed = S.archive_landing(spark, str(tmp_path))
    finally:
        spark.conf.set(size, before)
    assert landed.count() == 4000
    assert len(landed.inputFiles()) > 1
