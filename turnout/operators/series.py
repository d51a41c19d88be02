"""Chart series built from the metric topics: newest points, throttled
updates, merged top lists, the response breakdown, a rolling mean and signed
points.

Every series is ordered by ``(arrival, kafka_partition, kafka_offset)``.
Nothing here gathers a whole series into one task: top-k filters are applied
per partition before the shuffle, the rolling mean uses global positions
from a range-partitioned sort, and the throttle follows links inside chunks of
rows and then between them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions import messages as M
from turnout.functions.ordering import with_running_total, with_sorted_index
from turnout.session import written

ORDER = ["arrival", "kafka_partition", "kafka_offset"]
LABEL_FORMAT = "MMM-dd HH:mm:ss"
THROTTLE_GAPS = {"recent_count": 0.3, "recent_top": 3.0, "response_count": 3.0}
CHUNK_ROWS = 1 << 16


def body(value: Column | None = None) -> Column:
    """The parsed JSON body (``value`` column by default) as a VARIANT."""
    return M.parsed(F.col("value") if value is None else value)


def int_field(v: Column, name: str) -> Column:
    """The integer field ``name`` of a parsed body; null when absent or not an integer."""
    node = M.field(v, name)
    return F.when(M.kind(node).isin(M.INTEGER_KINDS), F.call_function(
        "variant_get", node, F.lit("$"), F.lit("bigint")))


def is_empty_object(v: Column) -> Column:
    return F.coalesce(M.kind(v) == "OBJECT<>", F.lit(False))


def numeric_points(msgs: DataFrame, fields: dict[str, str]) -> DataFrame:
    """``series, kafka_partition, kafka_offset, arrival, value`` for topics whose
    body holds the integer field named in ``fields`` (topic -> field)."""
    rows = msgs.where(F.col("topic").isin(list(fields))).withColumn("_v", body())
    value = None
    for topic, name in fields.items():
        value = (F.when(F.col("topic") == topic, int_field(F.col("_v"), name)) if value is None
                 else value.when(F.col("topic") == topic, int_field(F.col("_v"), name)))
    return (rows.select(F.col("topic").alias("series"), "kafka_partition", "kafka_offset", "arrival",
                        value.alias("value"))
            .where(F.col("value").isNotNull()))


def last_n_points(msgs: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` points of the count and score series with a time label."""
    pts = numeric_points(msgs, {"recent_count": "count", "score": "score"})
    newest = Window.partitionBy("series").orderBy(*[F.desc(c) for c in ORDER])
    return (pts.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
            .select("series", "kafka_partition", "kafka_offset", "arrival",
                    F.date_format("arrival", LABEL_FORMAT).alias("label"), "value"))


def score_points(msgs: DataFrame) -> DataFrame:
    return numeric_points(msgs, {"score": "score"}).drop("series")


def signed_points(msgs: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` score points from old to new, each marked positive (> 0) or not."""
    return (score_points(msgs).orderBy(*[F.desc(c) for c in ORDER]).limit(n).orderBy(*ORDER)
            .select("kafka_partition", "kafka_offset", "arrival", "value",
                    (F.col("value") > 0).alias("positive")))


def rolling_mean(msgs: DataFrame, n: int = 20, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Mean of each score and up to ``n - 1`` scores just before it.

    Rows get global positions and are averaged in chunks of positions.  The last rows of a
    chunk also go to the next one, which needs them for its first means.
    """
    pts = with_sorted_index(score_points(msgs), ORDER, "pos")
    chunk = F.floor(F.col("pos") / chunk_rows)
    chunks = F.array_distinct(F.array(chunk, F.floor((F.col("pos") + n - 1) / chunk_rows)))
    before = Window.partitionBy("chunk").orderBy("pos").rowsBetween(1 - n, 0)
    return (pts.select("*", F.explode(chunks).alias("chunk")).withColumn("mean", F.avg("value").over(before))
            .where(F.col("chunk") == chunk).select("kafka_partition", "kafka_offset", "arrival", "value", "mean"))


def merge_top_updates(msgs: DataFrame, tick_s: int = 3, k: int = 5) -> DataFrame:
    """Per tick, the first value seen for each label, then the k largest."""
    rows = (msgs.where(F.col("topic") == "recent_top").withColumn("_v", body())
            .where(M.kind(F.col("_v")).startswith("OBJECT") & ~is_empty_object(F.col("_v"))))
    entries = rows.select(
        (F.floor(F.unix_micros("arrival") / F.lit(1_000_000 * tick_s)) * tick_s).cast("long").alias("tick"),
        F.struct(*ORDER).alias("_o"),
        F.explode(F.call_function("try_variant_get", F.col("_v"), F.lit("$"),
                                  F.lit("map<string,bigint>"))).alias("label", "value"))
    first = entries.groupBy("tick", "label").agg(F.min_by("value", "_o").alias("value"))
    best = Window.partitionBy("tick").orderBy(F.desc("value"), F.asc("label"))
    return (first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.timestamp_seconds("tick").alias("tick_start"), F.col("rank").cast("int"), "label",
                    "value"))


def response_breakdown(msgs: DataFrame) -> DataFrame:
    """Label and value rows of the newest non-empty response totals."""
    rows = (msgs.where(F.col("topic") == "response_count").withColumn("_v", body())
            .where(M.kind(F.col("_v")).startswith("OBJECT") & ~is_empty_object(F.col("_v"))))
    newest = rows.agg(F.max_by("value", F.struct(*ORDER)).alias("value"))
    return (newest.where(F.col("value").isNotNull())
            .select(F.explode(F.call_function("try_variant_get", body(), F.lit("$"),
                                              F.lit("map<string,bigint>"))).alias("label", "value")))


# --- throttle -----------------------------------------------------------------

def throttle_updates(msgs: DataFrame, gaps: dict[str, float] | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Rows emitted when more than the series' gap has passed since the last emission.

    Whatever was emitted before, an emission at one row leads to the first row more than a gap
    later.  So every row links to one later row, and the emitted rows are those that the
    series' first row leads to.  Chunks of rows follow their own links and keep only where
    each row leaves the chunk; the way through the chunks is then found by doubling steps.
    """
    gaps = {topic: round(gap * 1_000_000) for topic, gap in (gaps or THROTTLE_GAPS).items()}
    gap = F.create_map(*(F.lit(part) for pair in gaps.items() for part in pair))
    rows = (msgs.where(F.col("topic").isin(list(gaps))).withColumn("_v", body())
            .where(~is_empty_object(F.col("_v")))
            .select(F.col("topic").alias("series"), "kafka_partition", "kafka_offset", "arrival",
                    F.unix_micros("arrival").alias("t"), F.lit(1).alias("is_row")))
    # A probe one gap after each row counts the rows up to there, which numbers the next one.
    probes = rows.withColumns({"t": F.col("t") + gap[F.col("series")], "is_row": F.lit(0)})
    counted = with_running_total(rows.unionByName(probes), ["series", "t", F.desc("is_row"), *ORDER[1:]], "is_row", "count")
    keys = ["series", *ORDER[1:], "arrival"]
    links = written(counted.groupBy(*keys).agg(
        F.max(F.when(F.col("is_row") == 1, F.col("count") - 1)).alias("row"),
        F.max(F.when(F.col("is_row") == 0, F.col("count"))).alias("next")), "throttle-links")
    ends = links.groupBy("series").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    links = (links.join(F.broadcast(ends), "series")  # one row per series
             .withColumn("next", F.when(F.col("next") <= F.col("last"), F.col("next")).otherwise(-1))
             .withColumn("chunk", F.floor(F.col("row") / chunk_rows)))

    def leave(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        return pd.DataFrame({"row": rows["row"], "next": chunk_exits(rows["row"].to_numpy(), rows["next"].to_numpy())})

    exits = written(links.groupBy("chunk").applyInPandas(leave, "row long, next long"), "throttle-exits")
    entries = ends.select(F.col("first").alias("row"))
    steps = written(exits.join(exits.select(F.col("next").alias("row")).unionByName(entries).distinct(), "row", "left_semi"),
                    "throttle-steps")
    while True:
        # Rows reached in up to n steps lead to all reached in up to 2n.
        more = entries.join(steps, "row").where("next >= 0").select(F.col("next").alias("row"))
        entries = written(entries.unionByName(more).distinct(), "throttle-entries")
        ahead = steps.select(F.col("row").alias("next"), F.col("next").alias("after"))
        steps = written(steps.join(ahead, "next").where("after >= 0").select("row", F.col("after").alias("next")), "throttle-steps")
        if steps.isEmpty():
            break

    def emit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        reached = chunk_path(rows["row"].to_numpy(), rows["next"].to_numpy(), rows["entry"].to_numpy())
        return rows.loc[reached & (rows["row"] != rows["first"]).to_numpy(), keys]

    entered = links.join(entries.select("row", F.lit(True).alias("entry")), "row", "left").fillna(False, ["entry"])
    return (entered.groupBy("chunk")
            .applyInPandas(emit, "series string, kafka_partition int, kafka_offset long, arrival timestamp"))


def _own_links(rows: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Places in ``rows`` that the links lead to; a row whose link leaves them stays put."""
    place = np.minimum(np.searchsorted(rows, following), len(rows) - 1)
    return np.where(rows[place] == following, place, np.arange(len(rows)))


def chunk_exits(rows: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The first row outside the chunk that each row leads to.  Links only lead forward."""
    last = _own_links(rows, following)
    while (last != last[last]).any():
        last = last[last]
    return following[last]


def chunk_path(rows: np.ndarray, following: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Which rows of the chunk the entries lead to, themselves included."""
    link, reached = _own_links(rows, following), entry.astype(bool)
    while True:
        reached[link[reached]] = True
        further = link[link]
        if (further == link).all():
            return reached
        link = further
