"""Jobs over the combined event, group and tag text: TF-IDF, NMF topics,
their top words and the topic of every document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import tags, topics
from turnout.plans.archive_jobs import archive


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.documents(tags.rsvp_features(archive(spark, data_dir)))


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the distinct combined texts."""
    return topics.tfidf(_docs(spark, data_dir))


def _nmf(spark: SparkSession, data_dir: str):
    weights = topics.tfidf(_docs(spark, data_dir)).checkpoint(eager=True)
    return topics.nmf(weights)


def nmf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-term weights of a ten-topic NMF with L1 and L2 penalties."""
    _, h, terms, _ = _nmf(spark, data_dir)
    return spark.createDataFrame(topics.topic_terms(h, terms), "topic int, term string, weight double")


def topic_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten heaviest terms of each NMF topic."""
    return topics.top_words(nmf_topics(spark, data_dir))


def topic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's NMF topic of largest weight; null for documents without a kept term."""
    w, _, _, _ = _nmf(spark, data_dir)
    return _docs(spark, data_dir).select("id").join(topics.assign_topics(w), "id", "left")
