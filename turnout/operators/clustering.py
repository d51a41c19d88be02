"""Density clustering (DBSCAN) of tag lists under Jaccard distance, its
silhouette score and cluster reports.

Both work on the sparse table of overlapping pairs: two lists that share no
tag are at distance 1, which is beyond any radius below 1 and contributes a
known constant to the silhouette sums, so the quadratic distance matrix is
never built.  Distances are compared exactly in integers:
``(union - common) / union <= eps`` with ``eps = num / den`` becomes
``(den - num) * union <= den * common``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.graph import connected_components
from turnout.operators.similarity import cluster_similarity
from turnout.operators.tags import tag_sets

EPS = 0.7
MIN_SAMPLES = 6
TOP_CLUSTERS = 10
TOP_KEYWORDS = 10
NOISE = -1


def within(eps: float) -> Column:
    """Predicate on ``common``/``union_size``: Jaccard distance <= eps, exactly."""
    if eps >= 1:
        raise ValueError("radii of 1 or more link lists that share nothing; use eps < 1")
    f = Fraction(str(eps))
    return (f.denominator - f.numerator) * F.col("union_size") <= f.denominator * F.col("common")


def dbscan(ids: DataFrame, pairs: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """``(id, cluster, is_core)`` for every id; see ``dbscan_grid``."""
    return dbscan_grid(ids, pairs, [(eps, min_samples)]).drop("setting")


def dbscan_grid(ids: DataFrame, pairs: DataFrame, settings: list[tuple[float, int]]) -> DataFrame:
    """``(setting, id, cluster, is_core)`` for every id and setting (Ester et al., 1996).

    A list neighbours itself and the lists within ``eps``; a core list has at
    least ``min_samples`` neighbours.  Linked core lists form a cluster named
    by its smallest id; a non-core list next to a core list joins the smallest
    such cluster; everything else is noise (-1).

    ``settings`` has ``(eps, min_samples)`` pairs.  Neighbours are counted once per radius, and
    the clusters of all settings are found together, as parts of one graph that has a node
    for each setting and list.
    """
    radii, n = sorted({eps for eps, _ in settings}), len(settings)
    of_radius = F.array(*(F.array(*(F.lit(i) for i, (eps, _) in enumerate(settings) if eps == radius)) for radius in radii))
    least = F.array(*(F.lit(min_samples) for _, min_samples in settings))

    near = pairs.select("a", "b", F.explode(F.array_compact(F.array(*(F.when(within(radius), i) for i, radius in enumerate(radii)))))
                        .alias("radius"))
    both = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "radius"))
    degree = both.groupBy(F.col("a").alias("id"), "radius").agg(F.count(F.lit(1)).alias("nb"))
    every = ids.select("id", F.explode(F.array(*map(F.lit, range(len(radii))))).alias("radius"))
    nodes = (every.join(degree, ["id", "radius"], "left")
             .select("id", F.coalesce("nb", F.lit(0)).alias("nb"), F.explode(of_radius[F.col("radius")]).alias("setting"))
             .select((F.col("id") * n + F.col("setting")).alias("node"), "id", "setting",
                     (F.col("nb") + 1 >= least[F.col("setting")]).alias("is_core")))
    core = nodes.where("is_core").select("node")
    links = both.select("a", "b", F.explode(of_radius[F.col("radius")]).alias("setting")).select(
        (F.col("a") * n + F.col("setting")).alias("a"), (F.col("b") * n + F.col("setting")).alias("b"))
    to_core = links.join(core.withColumnRenamed("node", "b"), "b")
    comp = connected_components(core.withColumnRenamed("node", "id"), to_core.where("a < b").join(core.withColumnRenamed("node", "a"), "a"))
    comp = comp.withColumnRenamed("id", "node")
    border = to_core.join(comp.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
        F.min("component").alias("near_cluster"))
    cluster = F.floor(F.coalesce("component", "near_cluster") / n)
    return (nodes.join(comp, "node", "left").join(border, "node", "left")
            .select("setting", "id", F.coalesce(cluster, F.lit(NOISE)).cast("long").alias("cluster"), "is_core"))


def silhouette(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """``score``: the silhouette of one clustering; see ``silhouettes``."""
    found = silhouettes(labels.select("id", "cluster", F.lit(0).alias("setting")), pairs)
    return found.agg(F.first("score").alias("score"))


def silhouettes(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(setting, score)``: mean silhouette (Rousseeuw, 1987) of each ``setting`` of ``labels``
    under Jaccard distance.

    For list i in cluster C the total distance to C's other members is
    ``(|C| - 1) - sum of similarities to them``, where only overlapping pairs
    have a similarity; a cluster without any edge to i is at mean distance 1.
    Noise (-1) counts as an ordinary cluster.  Null with fewer than two
    clusters or as many clusters as lists.
    """
    sim = pairs.select("a", "b", (F.col("common") / F.col("union_size")).alias("s"))
    both = sim.unionByName(sim.select(F.col("b").alias("a"), F.col("a").alias("b"), "s"))
    lab = labels.select("setting", "id", "cluster")
    to_cluster = (both.join(lab.select(F.col("id").alias("b"), "setting", F.col("cluster").alias("cb")), "b")
                  .groupBy(F.col("a").alias("id"), "setting", "cb").agg(F.sum("s").alias("ssum")))
    return _scores(lab, to_cluster)


def list_silhouettes(labels: DataFrame, lists: DataFrame) -> DataFrame:
    """The same scores from the tag lists themselves, without a table of their pairs."""
    lab = labels.select("setting", "id", "cluster")
    return _scores(lab, cluster_similarity(tag_sets(lists), lab))


def _scores(lab: DataFrame, to_cluster: DataFrame) -> DataFrame:
    """``(setting, score)`` by each list's sum of similarities ``ssum`` to the clusters ``cb``."""
    sizes = lab.groupBy("setting", "cluster").agg(F.count(F.lit(1)).alias("size"))
    totals = sizes.groupBy("setting").agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("k"))
    per = (to_cluster.join(lab, ["setting", "id"])
           .join(sizes.select("setting", F.col("cluster").alias("cb"), F.col("size").alias("nb")), ["setting", "cb"]))
    own = per.where(F.col("cb") == F.col("cluster")).select("setting", "id", "ssum")
    other = (per.where(F.col("cb") != F.col("cluster"))
             .groupBy("setting", "id").agg(F.min((F.col("nb") - F.col("ssum")) / F.col("nb")).alias("b_edge"),
                                           F.count(F.lit(1)).alias("touched")))
    # One row per setting.
    rows = (lab.join(sizes, ["setting", "cluster"]).join(own, ["setting", "id"], "left").join(other, ["setting", "id"], "left")
            .join(F.broadcast(totals), "setting"))
    a = F.when(F.col("size") > 1, (F.col("size") - 1 - F.coalesce("ssum", F.lit(0.0))) / (F.col("size") - 1))
    untouched = F.coalesce("touched", F.lit(0)) < F.col("k") - 1
    b = F.when(untouched, F.least(F.coalesce("b_edge", F.lit(1.0)), F.lit(1.0))).otherwise(F.col("b_edge"))
    m = F.greatest(a, b)
    s = F.when((F.col("size") <= 1) | (m == 0), 0.0).otherwise((b - a) / m)
    valid = (F.col("k") >= 2) & (F.col("k") < F.col("n"))
    return rows.groupBy("setting").agg(F.avg(F.when(valid, s)).alias("score"))


def cluster_sizes(labels: DataFrame, k: int = TOP_CLUSTERS) -> DataFrame:
    """The k labels with the most lists (noise counts as a label)."""
    return (labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
            .orderBy(F.desc("size"), F.asc("cluster")).limit(k))


def cluster_keywords(lists: DataFrame, labels: DataFrame, k_clusters: int = TOP_CLUSTERS,
                     k_words: int = TOP_KEYWORDS) -> DataFrame:
    """The most frequent tags inside each of the largest clusters."""
    top = cluster_sizes(labels, k_clusters).select("cluster")
    rows = (tag_sets(lists).join(labels.select("id", "cluster"), "id").join(top, "cluster")
            .select("cluster", F.explode("tags").alias("urlkey"))
            .groupBy("cluster", "urlkey").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("n"), F.asc("urlkey")))
    return (rows.withColumn("rank", rank).where(F.col("rank") <= k_words)
            .select("cluster", F.col("rank").cast("int").alias("rank"), "urlkey", "n"))


def cluster_members(lists: DataFrame, labels: DataFrame, cluster: int | None = None) -> DataFrame:
    """The lists labelled ``cluster`` (default: the largest non-noise label)."""
    if cluster is None:
        first = (cluster_sizes(labels).where(F.col("cluster") != NOISE)
                 .orderBy(F.desc("size"), F.asc("cluster")).select("cluster").first())
        cluster = first["cluster"] if first is not None else NOISE - 1
    ids = labels.where(F.col("cluster") == cluster).select("id")
    return lists.join(ids, "id").select("id", "urlkeys")
