"""Predict a record's density-cluster label from its tags.

A naive Bayes classifier kept as two tables: how many lists each cluster has, and how many
of them carry each tag.  A list is scored against the clusters that share a tag with it, by a
join on the tag; of all others only the likeliest one for its number of tags can win.  So
neither table holds a row for a cluster and a tag that don't occur together, and nothing is
collected, however many clusters there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.tags import tag_sets
from turnout.session import written

SMOOTHING = 0.1
#: A tag speaks for at most this many clusters: those where most lists carry it.
CLUSTERS_PER_TAG = 1000
FOLDS = 5


@dataclass
class TagModel:
    """``tags`` has ``tag, cluster, weight``; ``clusters`` has ``cluster, prior, per_tag``."""

    tags: DataFrame
    clusters: DataFrame


def fit(lists: DataFrame, labels: DataFrame, smoothing: float = SMOOTHING,
        clusters_per_tag: int = CLUSTERS_PER_TAG) -> TagModel:
    """Count the labelled lists (``id, urlkeys`` and ``id, cluster``).

    A tag's chance in a cluster is its smoothed share of the tags there.  ``per_tag`` is the
    logarithm of that chance for a tag the cluster lacks, and ``weight`` what the cluster
    gains by having it.
    """
    rows = tag_sets(lists).join(labels.select("id", "cluster"), "id")
    sizes = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("lists"), F.sum(F.size("tags")).alias("n_tags"))
    counts = rows.select("cluster", F.explode("tags").alias("tag")).groupBy("tag", "cluster").agg(F.count(F.lit(1)).alias("n"))
    total = max(1, rows.count())
    vocabulary = max(1, counts.select("tag").distinct().count())
    clusters = sizes.select("cluster", F.log(F.col("lists") / total).alias("prior"),
                            F.log(smoothing / (F.col("n_tags") + smoothing * vocabulary)).alias("per_tag"))
    strongest = Window.partitionBy("tag").orderBy(F.desc(F.col("n") / F.col("lists")), "cluster")
    weights = (counts.join(sizes, "cluster").withColumn("place", F.row_number().over(strongest))
               .where(F.col("place") <= clusters_per_tag)
               .select("tag", "cluster", F.log1p(F.col("n") / smoothing).alias("weight")))
    return TagModel(written(weights, "classifier-tags"), written(clusters, "classifier-clusters"))


def label_lists(model: TagModel, lists: DataFrame) -> DataFrame:
    """``id, cluster``: the likeliest cluster of each list (``id, urlkeys``), the smaller one on ties."""
    def best(score: Column) -> Column:
        return F.max_by("cluster", F.struct(score, -F.col("cluster")))

    sets = tag_sets(lists).select("id", "tags", F.size("tags").alias("n"))
    score = F.col("prior") + F.col("n") * F.col("per_tag")
    # Lists have a few dozen different numbers of tags.
    numbers = [row["n"] for row in sets.select("n").distinct().collect()]
    by_number = (model.clusters.select("*", F.explode(F.array(*map(F.lit, numbers)).cast("array<int>")).alias("n"))
                 .groupBy("n").agg(best(score).alias("cluster"), F.max(score).alias("score")))
    sharing = (sets.select("id", "n", F.explode("tags").alias("tag")).join(model.tags, "tag")
               .groupBy("id", "n", "cluster").agg(F.sum("weight").alias("weight")).join(model.clusters, "cluster")
               .select("id", "cluster", (score + F.col("weight")).alias("score")))
    return (sharing.unionByName(sets.select("id", "n").join(F.broadcast(by_number), "n").drop("n"))
            .groupBy("id").agg(best(F.col("score")).alias("cluster")))


def held_out_accuracy(lists: DataFrame, labels: DataFrame, folds: int = FOLDS) -> float | None:
    """Share of right labels in one fold of the lists, learnt from the others; null without lists."""
    held = F.pmod(F.xxhash64("id"), F.lit(folds)) == 0
    model = fit(lists.where(~held), labels)
    found = label_lists(model, lists.where(held)).withColumnRenamed("cluster", "found")
    return found.join(labels, "id").agg(F.avg((F.col("found") == F.col("cluster")).cast("int"))).first()[0]


def label_records(model: TagModel, records: DataFrame) -> DataFrame:
    """``records`` with the predicted ``cluster`` of their ``urlkeys``; null counts as no tags.
    Each distinct tag set is scored once."""
    tags = F.array_sort(F.array_distinct(F.filter(F.coalesce("urlkeys", F.array().cast("array<string>")), lambda tag: tag.isNotNull())))
    keyed = records.withColumn("_tags", tags)
    sets = keyed.select(F.col("_tags").alias("urlkeys")).distinct().withColumn("id", F.col("urlkeys"))
    found = label_lists(model, sets).select(F.col("id").alias("_tags"), "cluster")
    return keyed.join(found, "_tags", "left").drop("_tags")
