"""Decoding raw feed messages: typed RSVP records, rejects, landed archive
lines, the union schema report and the producer-side wrapping.

All of these are column expressions over the message columns, so the same
function serves a batch table or a stream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout import schema
from turnout.functions import messages as M

MESSAGE_KEYS = ["kafka_partition", "kafka_offset", "arrival"]
RSVP_FIELDS = [f.name for f in schema.RSVP.fields]


def classify_rsvp_messages(msgs: DataFrame) -> DataFrame:
    """Attach ``_reason`` (null for a valid RSVP object) and ``_rec`` (the typed record).

    Reasons: ``not_json`` (the unwrapped text is not JSON), ``not_object``
    (JSON but not an object) and ``bad_type`` (a field of the RSVP schema
    holds a value of the wrong kind).  Each body is parsed at most twice (the
    outer literal, then its content) and cast once; every stage is its own
    column so later checks reuse it instead of re-parsing.
    """
    ws_quote = F.col("value").rlike('^[ \\t\\r\\n]*"')
    staged = (msgs.withColumn("_v1", M.parsed(F.col("value")))
              .withColumn("_lit", F.coalesce(ws_quote & F.col("_v1").isNotNull(), F.lit(False)))
              .withColumn("_text", F.when(F.col("_lit"), F.call_function(
                  "variant_get", F.col("_v1"), F.lit("$"), F.lit("string"))).otherwise(F.col("value")))
              .withColumn("_v", F.when(F.col("_lit"), M.parsed(F.col("_text"))).otherwise(F.col("_v1"))))
    return _typed(staged, schema.RSVP)


def _typed(parsed: DataFrame, record: StructType) -> DataFrame:
    """Attach ``_reason`` and ``_rec`` to rows with a text ``_text`` and its VARIANT ``_v``."""
    staged = (parsed.withColumn("_obj", F.col("_v").isNotNull() & F.col("_text").rlike("^[ \\t\\r\\n]*\\{"))
              .withColumn("_leaves", F.when(F.col("_obj"), M.leaf_variants(F.col("_v"), record))))
    reason = (F.when(F.col("_v").isNull(), "not_json")
              .when(~F.col("_obj"), "not_object")
              .when(~M.leaves_conform(F.col("_leaves"), record)
                    | ~M.shapes_conform(F.col("_v"), F.col("_leaves"), record), "bad_type"))
    return (staged.withColumn("_reason", reason)
            .withColumn("_rec", F.when(F.col("_reason").isNull(), M.as_struct(F.col("_v"), record))))


def typed_lines(lines: DataFrame, record: StructType = schema.ARCHIVE) -> DataFrame:
    """Archive lines as records: ``line``, ``reason`` and ``record``.

    A line is a record if it is one JSON object whose known fields are null or of the
    declared kind at every depth; unknown fields are ignored.  Every other line has
    a reason, as in ``classify_rsvp_messages``, and no record.
    """
    typed = _typed(lines.select("line", F.col("line").alias("_text"), M.parsed(F.col("line")).alias("_v")), record)
    return typed.select("line", F.col("_reason").alias("reason"), F.col("_rec").alias("record"))


def decode_messages(msgs: DataFrame, topic: str | None = "rsvps") -> DataFrame:
    """Valid RSVP messages as typed records with their bus coordinates."""
    if topic is not None:
        msgs = msgs.where(F.col("topic") == topic)
    c = classify_rsvp_messages(msgs)
    # Exploding a zero- or one-element array keeps the valid rows; unlike a
    # filter, it is not pushed below the parsing, so every body is parsed once.
    # Each field is cast on its own, so a job pays for those it reads.
    kept = c.select(*MESSAGE_KEYS, F.explode(F.when(F.col("_reason").isNull(), F.array("_v"))).alias("_r"))
    return kept.select(*MESSAGE_KEYS, *[M.typed_field(F.col("_r"), f).alias(f.name) for f in schema.RSVP])


def message_rejects(msgs: DataFrame, topic: str | None = "rsvps") -> DataFrame:
    """RSVP messages that cannot be decoded, with the reason."""
    if topic is not None:
        msgs = msgs.where(F.col("topic") == topic)
    c = classify_rsvp_messages(msgs)
    return c.select("kafka_partition", "kafka_offset", "arrival", "value",
                    F.explode(F.when(F.col("_reason").isNotNull(), F.array("_reason"))).alias("reason"))


def landing(msgs: DataFrame) -> DataFrame:
    """Archive lines of every message, with ``lands`` telling landed from rejected.

    A JSON string literal lands as its decoded content, whatever it is; a JSON
    object lands unchanged; anything else is rejected.  Raw line breaks,
    which a JSON text can only hold as insignificant white space, become
    spaces so that every record stays on one line.
    """
    parsed = msgs.withColumn("_v1", M.parsed(F.col("value")))
    ok = F.col("_v1").isNotNull()
    lit = F.coalesce(F.col("value").rlike('^[ \\t\\r\\n]*"') & ok, F.lit(False))
    obj = F.coalesce(F.col("value").rlike("^[ \\t\\r\\n]*\\{") & ok, F.lit(False))
    line = (F.when(lit, F.call_function("variant_get", F.col("_v1"), F.lit("$"), F.lit("string")))
            .when(obj, F.col("value")))
    t = F.col("arrival")
    return parsed.select(
        "topic", "kafka_partition", "kafka_offset", "arrival", "value",
        F.regexp_replace(line, "\r\n|\r|\n", " ").alias("line"),
        F.date_format(t, "yyyy").alias("year"), F.date_format(t, "MM").alias("month"),
        F.date_format(t, "dd").alias("day"), F.date_format(t, "HH").alias("hour"),
        (lit | obj).alias("lands"))


def landed_rows(msgs: DataFrame) -> DataFrame:
    """The messages that land, in the archive-landing columns."""
    return (landing(msgs).where("lands")
            .select("topic", "kafka_partition", "kafka_offset", "arrival", "line",
                    "year", "month", "day", "hour"))


def landing_rejects(msgs: DataFrame) -> DataFrame:
    """The messages that do not land (not a string literal or an object)."""
    return (landing(msgs).where(~F.col("lands"))
            .select("topic", "kafka_partition", "kafka_offset", "arrival", "value"))


def json_string_literal(text):
    """Wrap JSON text in a JSON string literal (escape backslashes and quotes).

    Generated JSON text holds no raw control characters, so escaping the two
    characters is a complete encoding.
    """
    return F.concat(F.lit('"'), F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', r'\\"'),
                    F.lit('"'))


def republish_rsvps(raw: DataFrame) -> DataFrame:
    """RSVP records of the archive wrapped twice in JSON like the original producer.

    ``to_json`` leaves null fields out at every depth and keeps empty lists.
    """
    rsvp = raw.where(F.col("rsvp_id").isNotNull())
    record = F.struct(*[F.col(f) for f in RSVP_FIELDS])
    return rsvp.select("rsvp_id", "mtime", json_string_literal(F.to_json(record)).alias("value"))


#: Where the records of each feed keep what the activity log lists.
ACTIVITY = {
    "rsvps": {"record_id": "rsvp_id", "time": "mtime", "member_id": "member.member_id", "event_id": "event.event_id",
              "group_id": "group.group_id"},
    "comments": {"record_id": "id", "time": "mtime", "member_id": "member.member_id", "event_id": "event.event_id",
                 "group_id": "group.id"},
    "photos": {"record_id": "photo_id", "time": "ctime", "member_id": "member.member_id", "event_id": "photo_album.event.id",
               "group_id": "photo_album.group.id"},
    "open_events": {"record_id": "record_id", "time": "mtime", "event_id": "event.event_id", "group_id": "group.group_id"},
}


def feed_records(msgs: DataFrame, topic: str) -> DataFrame:
    """The valid records of one feed topic, with the fields of the archive."""
    typed = typed_lines(landing(msgs.where(F.col("topic") == topic)))
    return typed.select(F.explode(F.when(F.col("reason").isNull(), F.array("record"))).alias("r")).select("r.*")


def feed_union(feeds: dict[str, DataFrame]) -> DataFrame:
    """One activity log of separate feeds: ``feed``, ``record_id``, ``time``, ``member_id``,
    ``event_id`` and ``group_id`` of every record.  ``feeds`` maps names of ``ACTIVITY`` to records."""
    def listed(feed: str) -> DataFrame:
        places = ACTIVITY[feed]
        return feeds[feed].select(F.lit(feed).alias("feed"), *(
            (F.col(places[name]) if name in places else F.lit(None)).cast("string" if name == "event_id" else "long").alias(name)
            for name in ("record_id", "time", "member_id", "event_id", "group_id")))

    return reduce(DataFrame.unionByName, map(listed, feeds))
