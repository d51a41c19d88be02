"""Rebuild the discussions in the comment feed from the comments' references.

All tables have about as many rows as there are comments, and there are many joins.  They are
joined by shuffles: broadcast tables would all pass through Spark's driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.graph import connected_components
from turnout.operators.rankings import feed_kind
from turnout.session import written


def comment_threads(raw: DataFrame) -> DataFrame:
    """``comment_id, thread_id, thread_size, depth, replies`` of every comment.

    A comment answers the one that its latest version names, which may be missing from the
    archive but still holds its replies together.  ``depth`` counts the steps up to a comment
    that answers none of the archive; it is null where the steps run in a loop.
    """
    latest = F.max(F.struct("mtime", "in_reply_to"))
    comments = written(raw.where((feed_kind() == "comment") & F.col("id").isNotNull()).groupBy("id").agg(latest.alias("last"))
                       .select("id", F.col("last.in_reply_to").alias("parent")), "comments")
    answers = comments.where("parent is not null")
    nodes = comments.select("id").unionByName(answers.select(F.col("parent").alias("id"))).distinct()
    threads = connected_components(nodes, answers.select(F.col("id").alias("a"), F.col("parent").alias("b"))).join(
        comments.select("id").hint("merge"), "id")
    sizes = threads.groupBy("component").agg(F.min("id").alias("thread_id"), F.count(F.lit(1)).alias("thread_size"))
    replies = answers.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("replies"))
    return (threads.join(sizes.hint("merge"), "component").join(_depths(comments).hint("merge"), "id")
            .join(replies.hint("merge"), "id", "left")
            .select(F.col("id").alias("comment_id"), "thread_id", "thread_size", "depth",
                    F.coalesce("replies", F.lit(0)).alias("replies")))


def _depths(comments: DataFrame) -> DataFrame:
    """Steps from each comment to the top.  Every round adds the steps of the comment reached and
    goes on from where that one leads, so the reach doubles; what still goes on after more
    steps than there are comments runs in a loop."""
    known = comments.select(F.col("id").alias("parent"), F.lit(1).alias("step"))
    way = written(comments.join(known.hint("merge"), "parent", "left").select(
        "id", F.when(F.col("step") == 1, F.col("parent")).alias("up"), F.coalesce("step", F.lit(0)).cast("long").alias("depth")), "depths")
    total = comments.count()
    for step in count():
        if 2 ** step > total or way.where("up is not null").isEmpty():
            return way.select("id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))
        ahead = way.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        way = written(way.join(ahead.hint("merge"), "up", "left").select(
            "id", F.col("further").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
