"""Connected components of an edge table by repeated contraction.

Each round gives the nodes a fresh random order, merges every node into the first of
itself and its neighbours, and rewrites the edges between what is left.  The last node
of the order always goes, and on average a fixed share of all nodes does, so the
graph shrinks quickly even if it is one long chain.  What is left of a graph with no more
than ``SMALL`` edges is merged in one step.  Reading the merges backwards
leads every node to its component.  Each round is a grouped minimum, so a node with
very many edges is reduced before the shuffle, and two joins with the merges.

Merges are joined by shuffles.  They shrink round by round, so most would pass for small
tables; broadcasting them all would fill the memory of Spark's driver as the graph grows.
Edges and merges are written to the shared work folder every round.  That cuts the
lineage; a checkpoint would also keep the filters' constraints, which pile up until
planning takes longer than the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnout.session import written

#: Edges that one task merges at once, in a few dozen megabytes.
SMALL = 1 << 20


def _written(rows: DataFrame) -> DataFrame:
    return written(rows, "components")


def _first_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the nodes ``0..n-1`` that edges lead to from each."""
    first = np.arange(n)
    while len(a):
        np.minimum.at(first, np.maximum(a, b), np.minimum(a, b))
        while (first[first] != first).any():
            first = first[first]
        a, b = first[a], first[b]
        a, b = a[a != b], b[a != b]
    return first


def _merge_rest(links: DataFrame) -> DataFrame:
    """Merges ``a, into`` of every node into the smallest of its component."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        names = pc.unique(pa.chunked_array(table["a"].chunks + table["b"].chunks))
        names = names.take(pc.sort_indices(names))
        a, b = (pc.index_in(table[end], names).to_numpy() for end in ("a", "b"))
        first = names.take(pa.array(_first_reached(a, b, len(names))))
        yield from pa.table({"a": names, "into": first}).to_batches(max_chunksize=1 << 16)

    node = links.schema["a"].dataType
    return links.repartition(1).mapInArrow(merge, T.StructType().add("a", node).add("into", node))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` where ``component`` is the smallest id of the node's component.

    ``nodes`` has ``id``; ``edges`` has ``a`` and ``b`` (both directions are used).
    """
    links = _written(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    merges = []
    for seed in count():
        left = links.count()
        if left <= SMALL:
            if left:
                merges.append(_written(_merge_rest(links)))
            break

        def place(node: str) -> Column:
            return F.struct(F.xxhash64(node, F.lit(seed)).alias("place"), F.col(node).alias("id"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = _written(both.groupBy("a").agg(F.min(place("b")).alias("first"))
                          .select("a", F.least("first", place("a"))["id"].alias("into")))
        merges.append(merged)
        links = _written(links.join(merged.hint("merge"), "a").select("b", F.col("into").alias("from"))
                         .join(merged.withColumnRenamed("a", "b").hint("merge"), "b").where("from != into")
                         .select(F.least("from", "into").alias("a"), F.greatest("from", "into").alias("b")).distinct())

    ends = nodes.select("id").where("id is not null").distinct()
    if not merges:
        return _written(ends.withColumn("component", F.col("id")))
    last = merges.pop().select("a", F.col("into").alias("end"))
    for merged in reversed(merges):
        last = (merged.join(last.withColumnRenamed("a", "into").hint("merge"), "into", "left")
                .select("a", F.coalesce("end", "into").alias("end")))
    ends = _written(ends.join(last.withColumnRenamed("a", "id").hint("merge"), "id", "left")
                    .select("id", F.coalesce("end", "id").alias("end")))
    if not seed:
        return ends.withColumnRenamed("end", "component")
    smallest = ends.groupBy("end").agg(F.min("id").alias("component"))
    return _written(ends.join(smallest.hint("merge"), "end").select("id", "component"))
