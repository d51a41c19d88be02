"""Rows in one global order, worked through partition by partition.

A conversation, or any other run of rows, may be longer than one task can take.  So
the rows are sorted across all partitions, each partition is read on its own, and only
a short summary of every partition is led from one to the next.  What passes through
the driver is bounded by the number of partitions, not by the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_order(rows: DataFrame, keys: list[Column | str]) -> DataFrame:
    """``rows`` sorted by ``keys`` over all partitions, with ``part``, the number of the
    partition.  They are kept in the checkpoint folder, so that a later pass sees the same
    partitions even if executors are lost."""
    return rows.orderBy(*keys).withColumn("part", F.spark_partition_id()).checkpoint()


def whole_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a partition, or None if there are none."""
    full = [batch for batch in batches if batch.num_rows]
    return pa.Table.from_batches(full).combine_chunks() if full else None


def joined_sha256(rows: DataFrame, group: list[str], order: list[str], text: str, separator: str) -> DataFrame:
    """SHA-256 of the texts of each group, joined in order: the columns ``group`` and ``sha256``.

    The texts stream through the hash in sorted order, so no group is held in memory.  The
    order within one digest can't be split, so each group is hashed by one task.
    """
    ordered = rows.select(*group, *order, text).repartition(*group).sortWithinPartitions(*group, *order)
    schema = ordered.select(*group).schema.add("sha256", "string")
    glue = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, value in zip(*(batch.column(name).to_pylist() for name in (*group, text))):
                if key == current:
                    state.update(glue)
                else:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(value.encode())
            yield _rows(done, batch, group)
        if current is not None:
            yield _rows([(*current, state.hexdigest())], batch, group)

    return ordered.mapInArrow(digest, schema)


def _rows(found: list[tuple], like: pa.RecordBatch, group: list[str]) -> pa.RecordBatch:
    kinds = [*(like.schema.field(name).type for name in group), pa.string()]
    columns = zip(*found) if found else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*group, "sha256"])
