"""Modelling rows and group tag lists: features, the distinct lists all tag
clustering works on, and profiles of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.ordering import with_sorted_index
from turnout.operators.current import topic_keys

HEAD_ROWS = 1000
COMMON_TAGS = 100
HISTOGRAM_BINS = 10


def rsvp_features(raw: DataFrame, sep: str = "") -> DataFrame:
    """Event name, group name, tag list, combined text and a yes flag per record.

    ``all_text`` is event name, group name and the non-null tags joined by
    spaces, concatenated with ``sep`` (nothing by default) between the parts;
    a missing name counts as empty text.
    """
    urlkeys = topic_keys(F.col("group.group_topics"))
    event_name = F.col("event.event_name")
    group_name = F.col("group.group_name")
    text = F.concat_ws(sep, F.coalesce(event_name, F.lit("")), F.coalesce(group_name, F.lit("")),
                       F.array_join(urlkeys, " "))
    return raw.select(event_name.alias("event_name"), group_name.alias("group_name"),
                      urlkeys.alias("urlkeys"), text.alias("all_text"),
                      F.when(F.col("response") == "yes", 1).otherwise(0).cast("long").alias("response"))


def distinct_tag_lists(features: DataFrame) -> DataFrame:
    """Distinct tag lists numbered in lexicographic order (``[a, b]`` and ``[b, a]`` differ)."""
    lists = features.select("urlkeys").distinct()
    return with_sorted_index(lists, ["urlkeys"], "id").select("id", "urlkeys")


def head_sample(lists: DataFrame, n: int = HEAD_ROWS) -> DataFrame:
    """The first ``n`` lists of the lexicographic order (a deterministic head)."""
    return lists.where(F.col("id") < n).select("id", "urlkeys")


def tag_sets(lists: DataFrame) -> DataFrame:
    """Each list's tag set: its distinct non-null tags, sorted."""
    return lists.select("id", F.array_sort(F.array_distinct(
        F.filter("urlkeys", lambda x: x.isNotNull()))).alias("tags"))


def tag_count_histogram(lists: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of list lengths (repeats counted) in equal-width bins.

    Bin i spans ``[lo + i*w, lo + (i+1)*w)`` and the last also holds ``hi``.
    Bin membership is decided in integers, so lengths on an edge never slip.
    """
    spark = lists.sparkSession
    lengths = lists.select(F.size("urlkeys").alias("len"))
    b = lengths.agg(F.min("len").alias("lo"), F.max("len").alias("hi")).first()
    lo, hi = (b["lo"], b["hi"]) if b["lo"] is not None else (0, 0)
    if lo == hi:
        lo_e, hi_e = lo - 0.5, hi + 0.5
        # Every length equals lo, which sits in the middle bin.
        bin_col = F.lit(int((0.5 * bins) // 1)).cast("int")
    else:
        lo_e, hi_e = float(lo), float(hi)
        bin_col = F.least(F.floor((F.col("len") - lo) * bins / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    w = (hi_e - lo_e) / bins
    counts = lengths.groupBy(bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo_e) + F.col("bin") * F.lit(w)).alias("lo"),
                    F.when(F.col("bin") == bins - 1, F.lit(hi_e))
                    .otherwise(F.lit(lo_e) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def tag_list_counts(lists: DataFrame) -> DataFrame:
    """Per tag, the number of lists whose tag set holds it."""
    return (tag_sets(lists).select(F.explode("tags").alias("urlkey"))
            .groupBy("urlkey").agg(F.count(F.lit(1)).alias("n")))


def common_tags(lists: DataFrame, k: int = COMMON_TAGS) -> DataFrame:
    """The k tags found in the most lists, ties by tag; ranked 1..k."""
    top = tag_list_counts(lists).orderBy(F.desc("n"), F.asc("urlkey")).limit(k)
    # At most k rows remain, so a global window here is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("urlkey")))
    return top.select(rank.cast("int").alias("rank"), "urlkey", "n")


def vocabulary(lists: DataFrame) -> DataFrame:
    """All distinct non-null tags with their 0-based index in binary order."""
    terms = tag_sets(lists).select(F.explode("tags").alias("term")).distinct()
    return with_sorted_index(terms, ["term"], "index").select("term", F.col("index").cast("int"))


def tag_vectors(lists: DataFrame) -> DataFrame:
    """Binary bag of tags: one ``(id, term, index)`` row per distinct tag of a list."""
    rows = tag_sets(lists).select("id", F.explode("tags").alias("term"))
    return rows.join(vocabulary(lists), "term").select("id", "term", "index")
