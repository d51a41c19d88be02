"""Text topics of the combined event, group and tag text: TF-IDF weights,
non-negative matrix factorisation, top words and topic assignment.

TF-IDF is plain DataFrame work (tokenise, count, join the capped vocabulary).

The factorisation X ~ W H never stores the document factors W while it runs.  For a given
H, the best row of W depends on its own document alone.  So X is written once, one sparse row
per document; every pass reads it, solves for W a block of documents at a time and returns only
the two small products that H needs.  H itself (at most 10 x 1000 by default) is solved on the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.ordering import with_sorted_index
from turnout.session import written

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
MAX_FEATURES = 1000
MIN_DF = 2
MAX_DF = 0.95
TOPICS = 10
TOP_WORDS = 10
BLOCK_DOCS = 4096


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def documents(features: DataFrame) -> DataFrame:
    """Distinct ``all_text`` values numbered in binary order."""
    docs = features.select(F.col("all_text").alias("text")).where(F.col("text").isNotNull()).distinct()
    return with_sorted_index(docs, ["text"], "id").select("id", "text")


def term_counts(docs: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """``(id, term, tf)``: lower-cased runs of two or more word characters."""
    stop = english_stop_words() if stop_words is None else stop_words
    tokens = docs.select("id", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0))
                         .alias("term"))
    if stop:
        tokens = tokens.where(~F.col("term").isin(stop))
    return tokens.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf(docs: DataFrame, stop_words: list[str] | None = None, min_df: int = MIN_DF,
          max_df: float = MAX_DF, max_features: int = MAX_FEATURES) -> DataFrame:
    """``(id, term, weight)``: smoothed TF-IDF, L2-normalised per document.

    Terms need ``min_df <= df <= max_df * N``; of those the ``max_features``
    with the largest total count are kept (ties by term).  The weight is
    ``tf * (ln((1 + N) / (1 + df)) + 1)`` over the document's Euclidean norm.
    """
    n = docs.count()
    tf = term_counts(docs, stop_words)
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    vocab = (stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n)))
             .orderBy(F.desc("total"), F.asc("term")).limit(max_features)
             .select("term", (F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).alias("idf")))
    # The vocabulary is capped at max_features rows, so broadcasting it is bounded.
    raw = tf.join(F.broadcast(vocab), "term").select("id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = raw.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return (raw.join(norms, "id").select("id", "term", (F.col("w") / F.col("norm")).alias("weight"))
            .where(F.col("weight") > 0))


def _entries(weights: DataFrame, index: DataFrame) -> DataFrame:
    """The TF-IDF table by document: its ``id`` and the ``columns`` and ``weights`` of its entries."""
    # The term index has at most max_features rows.
    docs = (weights.join(F.broadcast(index), "term").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("j", "weight"))).alias("x")))
    return written(docs.select("id", F.col("x.j").alias("columns"), F.col("x.weight").alias("weights")), "tfidf-entries")


def _blocks(batches: Iterator[pa.RecordBatch], block_docs: int) -> Iterator[dict[str, np.ndarray]]:
    """Up to ``block_docs`` documents at a time: the ids, where each document's entries end, and
    the columns and weights of all entries."""
    for batch in batches:
        for at in range(0, len(batch), block_docs):
            docs = batch.slice(at, block_docs)
            yield {"ids": docs["id"].to_numpy(zero_copy_only=False),
                   "ends": np.cumsum(docs["columns"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))} | {
                       name: docs[name].flatten().to_numpy(zero_copy_only=False) for name in ("columns", "weights")}


def best_factor(targets: np.ndarray, gram: np.ndarray, l1: float, l2: float, start: np.ndarray | None = None,
                sweeps: int = 500, tol: float = 1e-10) -> np.ndarray:
    """The non-negative F that minimises ``1/2 ||X - F G||^2 + l1 |F|_1 + l2/2 ||F||^2``, where
    ``targets`` is ``X G'`` and ``gram`` is ``G G'``.  One column after the other is solved
    for all rows at once until nothing moves."""
    factor = np.zeros_like(targets) if start is None else start.copy()
    scale = max(float(np.abs(targets).max(initial=0.0)), 1e-300)
    for _ in range(sweeps):
        moved = 0.0
        for t in range(gram.shape[0]):
            curve = gram[t, t] + l2
            if curve > 0:
                new = np.maximum(0.0, factor[:, t] + (targets[:, t] - factor @ gram[:, t] - l1 - l2 * factor[:, t]) / curve)
                moved = max(moved, float(np.abs(new - factor[:, t]).max(initial=0.0)) * curve)
                factor[:, t] = new
        if moved <= tol * scale:
            break
    return factor


def _solved(block: dict[str, np.ndarray], h: np.ndarray, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's document factors, its products with H and the document of each entry."""
    ends, columns = block["ends"], block["columns"]
    starts = np.concatenate([[0], ends[:-1]])
    targets = np.add.reduceat(block["weights"][:, None] * h.T[columns], starts, axis=0)
    return best_factor(targets, h @ h.T, l1, l2), targets, np.repeat(np.arange(len(ends)), ends - starts)


def nmf(weights: DataFrame, k: int = TOPICS, alpha: float = 0.1, l1_ratio: float = 0.5,
        max_iter: int = 60, tol: float = 1e-4, seed: int = 1, block_docs: int = BLOCK_DOCS):
    """Factor the TF-IDF table into W (documents x k) and H (k x terms).

    Minimises ``1/2 ||X - WH||^2 + a*r*(|W|_1 + |H|_1) + a*(1-r)/2 (||W||^2 + ||H||^2)`` by
    solving for W and H in turn.  Returns ``(W, H, terms, objective per pass)`` where W is
    a DataFrame ``(id, w)``, H a NumPy array and terms the column order of H.
    """
    spark = weights.sparkSession
    l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    terms = [r["term"] for r in weights.select("term").distinct().orderBy("term").collect()]
    index = spark.createDataFrame([(t, i) for i, t in enumerate(terms)], "term string, j int")
    v = len(terms)
    docs = _entries(weights, index)
    h = np.random.default_rng(seed).random((k, v)) / max(1, v) ** 0.5
    history = []

    def statistics(batches: Iterator[pa.RecordBatch], h: np.ndarray) -> Iterator[pa.RecordBatch]:
        wtx, wtw, loss = np.zeros((k, v)), np.zeros((k, k)), 0.0
        for block in _blocks(batches, block_docs):
            w, targets, doc = _solved(block, h, l1, l2)
            entries = block["weights"]
            for t in range(k):
                wtx[t] += np.bincount(block["columns"], entries * w[doc, t], v)
            own = w.T @ w
            wtw += own
            loss += 0.5 * (entries @ entries - 2 * (w * targets).sum() + (own * (h @ h.T)).sum()) + l1 * w.sum() + l2 / 2 * (w * w).sum()
        yield pa.RecordBatch.from_pydict({"place": np.arange(k * v + k * k + 1), "value": np.concatenate([wtx.ravel(), wtw.ravel(), [loss]])})

    for _ in range(max_iter if v else 0):
        sums = (docs.mapInArrow(lambda batches, h=h: statistics(batches, h), "place long, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")["value"].to_numpy())
        wtx, wtw, loss = sums[:k * v].reshape(k, v), sums[k * v:-1].reshape(k, k), sums[-1]
        history.append(loss + l1 * h.sum() + l2 / 2 * (h * h).sum())
        if len(history) > 1 and history[-2] - history[-1] <= tol * max(history[0], 1e-12):
            break
        h = best_factor(wtx.T, wtw, l1, l2, h.T).T

    def factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_docs):
            yield pa.RecordBatch.from_pydict({"id": block["ids"], "w": _solved(block, h, l1, l2)[0].tolist()})

    return docs.mapInArrow(factors, "id long, w array<double>"), h, terms, history


def topic_terms(h: np.ndarray, terms: list[str]) -> pd.DataFrame:
    rows = [(t, terms[j], float(h[t, j])) for t in range(h.shape[0]) for j in range(h.shape[1])]
    return pd.DataFrame(rows, columns=["topic", "term", "weight"])


def top_words(topic_weights: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The k heaviest terms of each topic, ties by term."""
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), F.asc("term"))
    return (topic_weights.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("topic", F.col("rank").cast("int"), "term", "weight"))


def assign_topics(w: DataFrame) -> DataFrame:
    """Each document's topic of largest weight (smallest topic on ties)."""
    best = F.array_position("w", F.array_max("w")) - 1
    return w.select("id", best.cast("int").alias("topic"), F.array_max("w").alias("weight"))
