"""Delete passages of whole lines that earlier documents already have.

A window is the shortest run of lines from one line on, or up to one line, that
holds ``min_words`` words.  Two documents that share a passage of that many words
share at least one window, and hence the window's smallest line hash: its
fingerprint.  Only windows whose fingerprint occurs in several places are looked
at further: those of the same content are grouped, and the first place of each
group keeps its lines.  Every other place that doesn't overlap the first one
loses them.  Windows begin and end at every line, so together they cover the
whole of a longer shared passage.

All steps are joins, windows and aggregates over line hashes and positions; texts
are only read to hash their lines and once more to cut them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.storage import stored

MIN_WORDS = 50


def _line_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """All windows of the texts (``doc``, ``text``): first and last line, the key of
    their content, and their fingerprint with its line."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")))
    lines = (texts.groupBy("doc").agg(F.first(lines).alias("lines"))
             .select("doc", F.posexplode("lines").alias("line", "at"))
             .select("doc", "line", "at.hash", F.col("at.words").cast("long").alias("words")).where("words > 0"))
    by_doc = Window.partitionBy("doc")
    lines = lines.withColumn("end", F.sum("words").over(by_doc.orderBy("line")))
    lines = lines.withColumn("begin", F.col("end") - F.col("words"))

    def window(span) -> Column:
        return F.struct(
            F.min("line").over(span).alias("first"), F.max("line").over(span).alias("last"),
            F.sum("words").over(span).alias("words"), F.xxhash64(F.collect_list("hash").over(span)).alias("content"),
            F.min(F.struct("hash", "line")).over(span).alias("least"))

    both = F.array_distinct(F.array(window(by_doc.orderBy("begin").rangeBetween(0, min_words - 1)),
                                    window(by_doc.orderBy("end").rangeBetween(1 - min_words, 0))))
    return (lines.select("doc", both.alias("windows")).select("doc", F.inline("windows"))
            .where(F.col("words") >= min_words).drop("words"))


def repeated_runs(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc, first, last``: runs of lines of ``texts`` (``doc``, ``text``) that occur
    at an earlier place, apart from them.  Places are ordered by ``doc`` and line."""
    runs = stored(_line_windows(texts, min_words), "line-windows")
    place = F.struct("doc", "least.line")
    shared = (runs.groupBy(F.col("least.hash").alias("fingerprint"))
              .agg(F.min(place).alias("one"), F.max(place).alias("other")).where("one != other").select("fingerprint"))
    runs = runs.withColumn("fingerprint", F.col("least.hash")).join(shared, "fingerprint", "left_semi")
    original = runs.groupBy("content").agg(F.min(F.struct("doc", "first", "last")).alias("original"), F.count("*").alias("n"))
    # In text of repeating lines, a run may overlap its own original, which has to stay.
    apart = ~F.col("doc").eqNullSafe(F.col("original.doc")) | (F.col("first") > F.col("original.last"))
    return runs.join(original.where("n > 1"), "content").where(apart).select("doc", "first", "last")


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all its columns, repeated passages cut from ``text``, and the
    number of cut lines in a new last column ``n_cut_lines``.

    ``docs`` needs ``doc_id`` and ``text``.  Earlier means a smaller ``doc_id``,
    then a higher line.  Null and empty texts stay as they are.  Rows that repeat
    both id and text count as one document and are cut alike.  A column that is
    already named ``n_cut_lines`` is replaced.
    """
    names = [name for name in docs.columns if name != "n_cut_lines"]
    rows = docs.select(F.struct(*names).alias("row")).withColumn(
        "doc", F.struct(F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("text")))
    cuts = repeated_runs(rows.where("row.text is not null").select("doc", F.col("row.text").alias("text")), min_words)

    # What lies between the cut runs stays.
    before = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    cuts = cuts.withColumn("from", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
    between = F.when(F.col("first") > F.col("from"), F.struct("from", (F.col("first") - F.col("from")).alias("n")))
    kept = cuts.groupBy("doc").agg(F.sort_array(F.collect_list(between)).alias("kept"),
                                   (F.max("last") + 1).alias("rest"))
    lines = F.split("row.text", "\n")
    left = F.concat(F.flatten(F.transform("kept", lambda run: F.slice(lines, run["from"] + 1, run["n"]))),
                    F.slice(lines, F.col("rest") + 1, F.size(lines)))
    joined = rows.join(kept, "doc", "left").select(
        "row", F.when(F.col("rest").isNotNull(), F.struct(
            F.array_join(left, "\n").alias("text"), (F.size(lines) - F.size(left)).alias("n"))).alias("cut"))
    return joined.select(
        *(F.coalesce("cut.text", "row.text").alias(name) if name == "text" else F.col("row").getField(name).alias(name)
          for name in names),
        F.coalesce("cut.n", F.lit(0)).alias("n_cut_lines"))
