"""Jobs over the group tag lists: features, distinct lists, similarity,
density clustering and cluster reports.

The distinct lists are numbered once (a checkpointed, range-partitioned
sort) and the close pairs are checkpointed before they feed several
steps, so every job reads each stage once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import classifier, clustering, linkage, similarity, tags
from turnout.plans.archive_jobs import archive

GRID_EPS = [0.5, 0.6, 0.7, 0.8]
GRID_MIN_SAMPLES = [4, 6, 8]


def rsvp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling rows of every archived record."""
    return tags.rsvp_features(archive(spark, data_dir))


def distinct_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tag lists numbered in lexicographic order."""
    return tags.distinct_tag_lists(tags.rsvp_features(archive(spark, data_dir)))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1000 distinct tag lists."""
    return tags.head_sample(distinct_tag_lists(spark, data_dir))


def tag_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of tag-list lengths in ten equal-width bins."""
    return tags.tag_count_histogram(distinct_tag_lists(spark, data_dir))


def common_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 tags found in the most distinct lists."""
    return tags.common_tags(distinct_tag_lists(spark, data_dir))


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary bag-of-tags rows over the sorted vocabulary."""
    return tags.tag_vectors(distinct_tag_lists(spark, data_dir))


def jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jaccard distance of every overlapping pair of distinct lists."""
    return similarity.jaccard_pairs(distinct_tag_lists(spark, data_dir))


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cityblock, Hamming and Jaccard distances of overlapping pairs."""
    lists = distinct_tag_lists(spark, data_dir)
    v = tags.vocabulary(lists).count()
    return similarity.pairwise_distances(lists, v)


def condensed_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense condensed Jaccard vector of the modelling sample."""
    return similarity.condensed_distances(head_sample(spark, data_dir))


def approx_tag_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of non-empty lists within Jaccard distance 0.3 (prefix-filtered join)."""
    return similarity.near_duplicates(distinct_tag_lists(spark, data_dir), 3)


def tag_overlap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, vocabulary, mean size, top-tag shares and sharing pairs of the lists."""
    lists = distinct_tag_lists(spark, data_dir)
    sets = tags.tag_sets(lists)
    base = sets.agg(F.count(F.lit(1)).alias("lists"), F.avg(F.size("tags")).alias("mean_tags")).first()
    counts = tags.common_tags(lists, 100).select("rank", "n")
    top = {r["rank"]: r["n"] for r in counts.where(F.col("rank").isin(1, 100)).collect()}
    vocab = tags.tag_list_counts(lists).count()
    pairs = similarity.overlap_pairs(sets).count()
    n = base["lists"]
    row = [(n, vocab, float(base["mean_tags"]) if base["mean_tags"] is not None else None,
            top[1] / n if 1 in top and n else None, top[100] / n if 100 in top and n else None, pairs)]
    return spark.createDataFrame(row, "lists bigint, vocabulary bigint, mean_tags double, top_share double, "
                                      "share_100 double, sharing_pairs bigint")


def _clusters(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lists = distinct_tag_lists(spark, data_dir)
    # Only lists within the radius are ever paired.
    pairs = similarity.close_pairs(lists, round(10 * clustering.EPS)).checkpoint(eager=True)
    return lists, clustering.dbscan(lists, pairs).checkpoint(eager=True)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """DBSCAN labels (eps 0.7, min_samples 6) of all distinct lists."""
    return _clusters(spark, data_dir)[1]


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the density clustering, noise as a label."""
    lists, labels = _clusters(spark, data_dir)
    return clustering.list_silhouettes(labels.withColumn("setting", F.lit(0)), lists).agg(F.first("score").alias("score"))


def cluster_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters, noise and silhouette for twelve DBSCAN settings on one table of close pairs."""
    lists = distinct_tag_lists(spark, data_dir)
    pairs = similarity.overlap_pairs(tags.tag_sets(lists)).where(clustering.within(max(GRID_EPS))).checkpoint(eager=True)
    return grid_search(lists, pairs, GRID_EPS, GRID_MIN_SAMPLES)


def grid_search(lists: DataFrame, pairs: DataFrame, radii: list[float], min_samples: list[int]) -> DataFrame:
    """One row of figures for each radius and number of samples.  ``pairs`` has all pairs of lists
    within the largest radius."""
    settings = [(eps, least) for eps in radii for least in min_samples]
    labels = clustering.dbscan_grid(lists, pairs, settings).checkpoint(eager=True)
    noise = F.col("cluster") == clustering.NOISE
    counts = labels.groupBy("setting").agg(F.countDistinct(F.when(~noise, F.col("cluster"))).alias("clusters"),
                                           F.count(F.when(noise, 1)).alias("noise"))
    names = lists.sparkSession.createDataFrame([(i, *setting) for i, setting in enumerate(settings)],
                                               "setting int, eps double, min_samples int")
    found = names.join(counts, "setting", "left").join(clustering.list_silhouettes(labels, lists), "setting", "left")
    return found.select("eps", "min_samples", F.coalesce("clusters", F.lit(0)).alias("clusters"),
                        F.coalesce("noise", F.lit(0)).alias("noise"), F.col("score").alias("silhouette"))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest density clusters."""
    return clustering.cluster_sizes(_clusters(spark, data_dir)[1])


def cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten tags in each of the ten largest density clusters."""
    lists, labels = _clusters(spark, data_dir)
    return clustering.cluster_keywords(lists, labels)


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lists of the largest non-noise density cluster."""
    lists, labels = _clusters(spark, data_dir)
    return clustering.cluster_members(lists, labels)


def cluster_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the density clusters from tags and label every archived record.  ``accuracy`` is
    the share of right labels among lists held out from learning."""
    lists, labels = _clusters(spark, data_dir)
    records = tags.rsvp_features(archive(spark, data_dir)).select("event_name", "group_name", "urlkeys")
    labelled = classifier.label_records(classifier.fit(lists, labels), records)
    return labelled.withColumn("accuracy", F.lit(classifier.held_out_accuracy(lists, labels)).cast("double"))


def linkage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tree of all distinct lists by average linkage."""
    lists = distinct_tag_lists(spark, data_dir)
    return linkage.linkage_tree(lists, similarity.overlap_pairs(tags.tag_sets(lists)))


def linkage_tree_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tree of all distinct lists by complete linkage."""
    lists = distinct_tag_lists(spark, data_dir)
    return linkage.linkage_tree(lists, similarity.overlap_pairs(tags.tag_sets(lists)), complete=True)


def agglomerative_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clusters of the lists that have tags, by average linkage."""
    lists = distinct_tag_lists(spark, data_dir)
    tagged = lists.where(F.exists("urlkeys", lambda tag: tag.isNotNull()))
    return linkage.flat_clusters(tagged, similarity.overlap_pairs(tags.tag_sets(lists)))


def dendrogram_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf order and branch of every list in the average-linkage tree."""
    lists = distinct_tag_lists(spark, data_dir)
    return linkage.branches(lists, similarity.overlap_pairs(tags.tag_sets(lists)))
