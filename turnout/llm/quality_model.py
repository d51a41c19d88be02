"""Score document quality with gradient-boosted trees over text statistics.

Every text is reduced to a short row of statistics in one pass.  The trees are
grown on histograms of those statistics: each value is replaced by its bin once,
and a split is found from sums per bin.  All trees have the same depth and lie in
flat arrays, so that scoring a batch is one array lookup per level for all rows
and trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.text_arrays import TextBuffer, mix, small_slices, windows

#: At most this many labelled documents are used to grow the trees.
MAX_TRAINING_ROWS = 20_000
STATISTICS = (
    "log_words", "word_bytes", "different_words", "repeated_runs", "line_bytes", "lower", "upper", "digits", "breaks",
    "blanks", "exclamations", "symbols", "stops", "punctuation", "high_bytes")

_CLASSES = ("lower", "upper", "digits", "breaks", "blanks", "exclamations", "symbols", "stops", "punctuation",
            "high_bytes")
_CLASS = np.full(256, _CLASSES.index("punctuation"), np.uint8)
for _name, _bytes in (
        ("lower", range(97, 123)), ("upper", range(65, 91)), ("digits", range(48, 58)), ("breaks", b"\n"),
        ("blanks", b"\t\x0b\x0c\r "), ("exclamations", b"!?"), ("symbols", b"#*$%&|<>"), ("stops", b".,;:"),
        ("high_bytes", range(128, 256))):
    _CLASS[list(_bytes)] = _CLASSES.index(_name)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; a text without words has zeros."""
    buffer = TextBuffer(texts)
    starts, ends, firsts = buffer.words()
    n_words, n_bytes = np.diff(firsts), np.maximum(np.diff(buffer.bounds), 1)
    owner = np.repeat(np.arange(buffer.n_texts), n_words)
    hashes = buffer.hash_spans(starts, ends)
    salt = mix(owner.astype(np.uint64) + np.uint64(1))

    def different(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        _, first = np.unique(values, return_index=True)
        return np.bincount(of[first], minlength=buffer.n_texts)

    runs, at = windows(hashes, firsts, 3)
    n_runs = np.bincount(owner[at], minlength=buffer.n_texts)
    classes = np.bincount(
        np.repeat(np.arange(buffer.n_texts), np.diff(buffer.bounds)) * len(_CLASSES) + _CLASS[buffer.data],
        minlength=buffer.n_texts * len(_CLASSES)).reshape(buffer.n_texts, len(_CLASSES))
    words = np.maximum(n_words, 1)
    rows = np.column_stack([
        np.log1p(n_words), np.bincount(owner, ends - starts, buffer.n_texts) / words,
        different(hashes ^ salt, owner) / words, 1 - different(runs ^ salt[at], owner[at]) / np.maximum(n_runs, 1),
        np.log1p(n_bytes / (1 + classes[:, _CLASSES.index("breaks")])), classes / n_bytes[:, None]])
    return np.where(n_words[:, None] > 0, rows, 0).astype(np.float32)


@dataclass
class BoostedTrees:
    """``feature`` and ``limit`` have a row per tree with its inner nodes level by
    level; the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``.  ``leaf``
    has the trees' leaf values, ``base`` the log-odds they start from."""

    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        n_trees, n_inner = self.feature.shape
        node = np.zeros((len(rows), n_trees), np.int64)
        tree, row = np.arange(n_trees), np.arange(len(rows))[:, None]
        while n_trees and len(rows) and node[0, 0] < n_inner:
            right = rows[row, self.feature[tree, node]] > self.limit[tree, node]
            node = 2 * node + 1 + right
        total = self.leaf[tree, node - n_inner].sum(axis=1) if n_trees else np.zeros(len(rows))
        return 1 / (1 + np.exp(-(self.base + total)))


def grow_trees(rows: np.ndarray, labels: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.1,
               n_bins: int = 64, ridge: float = 2.0) -> BoostedTrees:
    """Boosted trees for labels 0 and 1.  With no rows every score is one half;
    with a single label the trees are flat."""
    rate_of_one = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(rate_of_one / (1 - rate_of_one)))
    n_features, n_inner = rows.shape[1], 2 ** depth - 1
    feature = np.zeros((n_trees, n_inner), np.int64)
    limit = np.full((n_trees, n_inner), np.inf, np.float32)
    leaf = np.zeros((n_trees, n_inner + 1))
    if not len(rows):
        return BoostedTrees(feature, limit, leaf, base)
    edges = np.quantile(rows, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0, method="lower").astype(np.float32)
    bins = np.column_stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(n_features)])
    cells = bins + np.arange(n_features) * n_bins
    raw = np.full(len(rows), base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            key = ((node - first)[:, None] * (n_features * n_bins) + cells).ravel()
            sums = [np.bincount(key, np.repeat(x, n_features), width * n_features * n_bins)
                    .reshape(width, n_features, n_bins).cumsum(axis=2) for x in (slope, curve)]
            (left_s, left_c), (all_s, all_c) = sums, (x[:, :, -1:] for x in sums)
            gain = (left_s ** 2 / (left_c + ridge) + (all_s - left_s) ** 2 / (all_c - left_c + ridge)
                    - all_s ** 2 / (all_c + ridge))[:, :, :-1].reshape(width, -1)
            best = gain.argmax(axis=1)
            chosen, cut = best // (n_bins - 1), best % (n_bins - 1)
            useful = gain[np.arange(width), best] > 1e-9
            feature[tree, first:first + width] = chosen
            limit[tree, first:first + width] = np.where(useful, edges[cut, chosen], np.inf)
            at = node
            node = 2 * at + 1 + (rows[np.arange(len(rows)), feature[tree, at]] > limit[tree, at])
        ends = node - n_inner
        sums = [np.bincount(ends, x, n_inner + 1) for x in (slope, curve)]
        leaf[tree] = rate * sums[0] / (sums[1] + ridge)
        raw += leaf[tree, ends]
    return BoostedTrees(feature, limit, leaf, base)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` for every row of ``docs`` (``doc_id``,
    ``text``; other columns are ignored)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_slices(batches):
            found = text_statistics(rows.column("text"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "statistics": pa.ListArray.from_arrays(
                    np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, statistics array<float>")


def fit_quality(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Trees for ``labels`` (``doc_id``, ``label``), grown on at most ``max_rows``
    labelled documents that a hash of the id picks.  Null labels are left out."""
    known = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    picked = (statistics.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
              .select("statistics", "label").toArrow())
    rows = np.array(picked.column("statistics").to_pylist(), np.float32).reshape(-1, len(STATISTICS))
    return grow_trees(rows, picked.column("label").to_numpy().astype(float))


def score_quality(statistics: DataFrame, model: BoostedTrees) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``document_statistics``."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            values = rows.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "score": shared.value.score(values)})

    return statistics.select("doc_id", "statistics").mapInArrow(score, "doc_id long, score double")
