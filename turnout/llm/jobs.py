"""The jobs over a data folder: each takes ``(spark, data_dir)``.

They set production parameters, read whole tables and return one row per
document, page or match.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm import (byte_bpe, decontamination, language_id, license_scan, line_dedup, packing, pseudonyms,
                         quality_model, quality_rules, set_join, url_filter)
from turnout.llm.storage import stored
from turnout.session import configure

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}
QUALITY_THRESHOLD = 0.3
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside
    the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    statistics = stored(quality_model.document_statistics(docs), "document-statistics")
    model = quality_model.fit_quality(statistics, labels.where(~held_out(5, 0)))
    return quality_model.score_quality(statistics, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL by host rules and telling terms."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read(spark, data_dir, "documents")
    model = language_id.fit_language_filter(docs.where(~held_out(4, 2)))
    return language_id.predict_language(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, compression figures and verdict of every document."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"))


def tokenizer_ranks(spark: SparkSession) -> dict[bytes, int]:
    """The multilingual byte-level ranks of the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def digest_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return byte_bpe.digest_texts(read(spark, data_dir, "documents"), tokenizer_ranks(spark))


def delete_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_lines(docs)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document's set of four-word shingles and the group of documents
    that links of at least 85 percent similarity join it to."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    groups = set_join.similar_documents(docs, shingle_words=4, min_percent=85)
    return set_join.count_shingles(docs, shingle_words=4).join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def pack_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_ranks(spark))


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms.  The key
    comes from the setting ``turnout.pseudonym.key``; releases that share a key share
    pseudonyms.  Without the setting each run takes a random key of its own, so that
    nobody can undo the pseudonyms."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.replace_personal_data(docs, spark.conf.get("turnout.pseudonym.key", None) or secrets.token_hex(32))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = license_scan.scan_licenses(read(spark, data_dir, "documents"), LICENSE_PHRASES)
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), F.col("first_phrase").alias("first_word"),
                        F.col("last_phrase").alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
