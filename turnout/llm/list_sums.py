"""Sums along a linked list that is spread over many tasks.

Every partition first follows its own links and skips ahead to where its chains leave it.
Only the arcs at which a chain of another partition arrives stay in the list.  While that
list is long, arcs toss coins, and an arc with heads takes up a following one with tails;
a fourth of the list goes each time.  What is left, a bounded number of arcs, is summed in
one task.  Read backwards, the skips give the sum at every arc.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.ordered import whole_partition
from turnout.llm.storage import stored

#: Arcs that one task may sum; a longer list is shortened first.
TASK_ARCS = 1 << 20
END = -1


def follow_links(arc: np.ndarray, following: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every arc, the first arc outside ``arc`` that its links lead to, and the sum of the
    values before it.  ``arc`` is sorted."""
    link = np.minimum(np.searchsorted(arc, following), len(arc) - 1)
    target, sums = following.copy(), values.copy()
    open_ = np.flatnonzero(arc[link] == following)
    going = np.zeros(len(arc), bool)
    going[open_] = True
    while len(open_):
        ahead = link[open_]
        sums[open_] += sums[ahead]
        target[open_], link[open_] = target[ahead], link[ahead]
        going[open_] = going[ahead]
        open_ = open_[going[open_]]
    return target, sums


def _skips(arcs: DataFrame, values: list[str]) -> DataFrame:
    """Every arc with the arc that its partition leads to and the sums before that one."""

    def skip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is not None:
            arc = rows.column("arc").to_numpy()
            target, sums = follow_links(arc, rows.column("next").to_numpy(),
                                        np.stack([rows.column(name).to_numpy() for name in values], 1))
            yield from pa.table({"arc": arc, "next": target, **dict(zip(values, sums.T.copy()))}).to_batches(1 << 16)

    return arcs.sortWithinPartitions("arc").mapInArrow(skip, arcs.schema)


def _take_up(arcs: DataFrame, values: list[str], seed: int) -> tuple[DataFrame, DataFrame]:
    """The arcs taken up, and the shorter list."""
    heads = F.xxhash64("arc", F.lit(seed)) % 2 == 0
    tails = arcs.where(~heads)
    ahead = tails.select(F.col("arc").alias("next"), F.col("next").alias("after"),
                         *(F.col(name).alias(f"{name}_ahead") for name in values))
    joined = stored(arcs.where(heads).join(ahead, "next", "left"), "list-pairs")
    taken = joined.where("after is not null")
    gone = taken.select(F.col("next").alias("arc"), F.col("after").alias("next"),
                        *(F.col(f"{name}_ahead").alias(name) for name in values))
    longer = joined.select("arc", F.coalesce("after", "next").alias("next"),
                           *((F.col(name) + F.coalesce(f"{name}_ahead", F.lit(0))).alias(name) for name in values))
    return gone, longer.unionByName(tails.join(gone.select("arc"), "arc", "left_anti"))


def list_sums(arcs: DataFrame, values: list[str], task_arcs: int = TASK_ARCS) -> DataFrame:
    """For every arc of a list, the sums of ``values`` over it and all arcs after it.

    ``arcs`` has ``arc`` (a distinct number of 0 or more), ``next`` (END for the last one) and
    the long columns ``values``.  Arcs with near numbers should often follow each other.
    """
    arcs = arcs.select("arc", "next", *values)
    levels = [stored(_skips(arcs.repartitionByRange("arc"), values), "list-skips")]
    arrivals = levels[0].select(F.col("next").alias("arc")).distinct()
    left = stored(levels[0].join(arrivals, "arc", "left_semi"), "list-rest")
    for seed in count():
        if left.count() <= task_arcs:
            break
        gone, shorter = _take_up(left, values, seed)
        levels.append(gone)
        left = stored(shorter, "list-rest")
    sums = stored(_skips(left.repartition(1), values), "list-sums").drop("next")
    for level in reversed(levels):
        ahead = sums.select(F.col("arc").alias("next"), *(F.col(name).alias(f"{name}_ahead") for name in values))
        own = level.join(ahead, "next", "left").select(
            "arc", *((F.col(name) + F.coalesce(f"{name}_ahead", F.lit(0))).alias(name) for name in values))
        # The first level has every arc, the later ones only those that they took up.
        sums = own if level is levels[0] else stored(sums.unionByName(own), "list-sums")
    return sums
