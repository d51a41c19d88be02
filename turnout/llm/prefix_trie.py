"""The trie of conversation beginnings, and what sharing them saves.

Conversations that begin with the same turns share a path from the root.  A model that
reads a shared turn once instead of once per conversation saves its words; the trie says
how many, for every node and everything below it.

Turns stand in one order over all partitions, and a running hash of each conversation
names the node of every beginning.  The tree is then walked once around as an Euler tour:
an arc enters each node and another leaves it.  Sorting children behind their parents gives
every arc the one that follows it.  Sums along this list, at the arcs that enter and leave
a node, differ by what lies in its subtree, however deep or uneven the tree is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.ordering import with_sorted_index
from turnout.llm.list_sums import END, list_sums
from turnout.llm.ordered import in_order, joined_sha256, whole_partition
from turnout.llm.storage import stored

#: Odd multipliers of the two running hashes.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
ENDS_PER_TEXT = 1 << 16

_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ["depth", "hash_a", "hash_b"]


def running_hash(values: np.ndarray, firsts: np.ndarray, multiplier: int, before: int) -> np.ndarray:
    """``h = h * multiplier + value`` for each value, modulo 2**64.  ``firsts`` has the place
    where the run of each value began, which sets h to 0, or -1 if it goes on from ``before``."""
    n = len(values)
    powers = np.cumprod(np.full(n, multiplier, np.uint64))
    inverses = np.cumprod(np.full(n, pow(multiplier, -1, 1 << 64), np.uint64))
    sums = np.cumsum(values * inverses, dtype=np.uint64)
    start = np.where(firsts >= 0, sums[firsts], np.uint64(-before % (1 << 64)))
    return (sums - start) * powers


def _states(rows: pa.Table, before: tuple[int, int, int]) -> list[np.ndarray]:
    """Depth and both hashes at every row, given those of the row before."""
    head = rows.column("head").to_numpy()
    place = np.arange(len(head))
    firsts = np.maximum.accumulate(np.where(head, place, -1))
    depth = np.where(firsts >= 0, place - firsts, place + 1 + before[0])
    return [depth, *(running_hash(np.where(head, 0, rows.column(name).to_numpy()).view(np.uint64), firsts, multiplier, start)
                     for name, multiplier, start in zip(("said", "said_again"), MULTIPLIERS, before[1:]))]


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each beginning of each conversation: its node, the node above, and whether the
    conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(False).alias("head"), F.col("turn").cast("long").alias("turn"),
        role.alias("role"), F.xxhash64(role, text).alias("said"), F.xxhash64(text, F.lit(1), role).alias("said_again"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"))
    heads = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).unionByName(said.select("conv_id"))
             .distinct().select("conv_id", F.lit(True).alias("head"), *(F.lit(0).cast("long").alias(name) for name in (
                 "said", "said_again", "words"))))
    ordered = in_order(said.unionByName(heads, allowMissingColumns=True),
                       ["conv_id", F.desc("head"), "turn", "role", "said", "said_again"]).drop("turn", "role")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is not None:
            head = rows.column("head")
            yield pa.RecordBatch.from_pydict({
                "part": rows.column("part")[:1].combine_chunks(), "begins": pa.array([head[0].as_py()]),
                "goes_on": pa.array([not pc.any(head).as_py()]), "n": pa.array([rows.num_rows], pa.int64()),
                "state": pa.array([[int(values[-1].astype(np.int64)) for values in _states(rows, (0, 0, 0))]])})

    parts = sorted(ordered.mapInArrow(
        summarise, "part int, begins boolean, goes_on boolean, n long, state array<long>").collect())
    around, state = {}, (0, 0, 0)
    for row, following in zip(parts, [*parts[1:], None]):
        around[row.part] = state, following is None or following.begins
        depth, *hashes = row.state
        if row.goes_on:
            depth += state[0]
            hashes = [h + start * pow(m, row.n, 1 << 64) for h, start, m in zip(hashes, state[1:], MULTIPLIERS)]
        state = depth, *(h % (1 << 64) for h in hashes)

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is None:
            return
        before, ends = around[rows.column("part")[0].as_py()]
        depth, *hashes = _states(rows, before)
        above = [np.where(depth > 0, np.concatenate([np.array([start], np.uint64), h[:-1]]).view(np.int64), 0)
                 for start, h in zip(before[1:], hashes)]
        yield from pa.table({
            "conv_id": rows.column("conv_id"), "depth": depth, "hash_a": hashes[0].view(np.int64),
            "hash_b": hashes[1].view(np.int64), "above_a": above[0], "above_b": above[1], "words": rows.column("words"),
            "ends": np.concatenate([rows.column("head").to_numpy()[1:], [ends]])}).to_batches(1 << 16)

    return ordered.mapInArrow(begin, "conv_id long, depth long, hash_a long, hash_b long, above_a long, above_b long, "
                                     "words long, ends boolean")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the Euler tour.  Node n is entered by arc 2n and left by arc 2n + 1.  Every
    arc but the root's last has its values, and the one that leaves a node its parent."""
    # Each parent stands before its children, which stand in order of their numbers.
    child = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("above_a").alias("hash_a"), F.col("above_b").alias("hash_b"),
        F.lit(True).alias("child"), "node", "conv_id", F.lit(0).cast("long").alias("saved"))
    parent = nodes.select(*_NODE, F.lit(False).alias("child"), "node", "conv_id", "saved")
    ordered = in_order(parent.unionByName(child), [*_NODE, "child", "node"]).drop(*_NODE)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is not None:
            parents = rows.filter(pc.invert(rows.column("child")))
            last = parents.slice(max(0, parents.num_rows - 1)).to_pylist()
            yield pa.RecordBatch.from_pylist([{
                "part": rows.column("part")[0].as_py(), "child": rows.column("child")[0].as_py(),
                "node": rows.column("node")[0].as_py(), "parent": last[0]["node"] if last else None,
                "parent_conv_id": last[0]["conv_id"] if last else None}], schema=pa.schema([
                    ("part", pa.int32()), ("child", pa.bool_()), *((name, pa.int64()) for name in (
                        "node", "parent", "parent_conv_id"))]))

    parts = ordered.mapInArrow(summarise, "part int, child boolean, node long, parent long, parent_conv_id long").collect()
    around, above = {}, (END, None)
    parts.sort(key=lambda row: row.part)
    for row, following in zip(parts, [*parts[1:], None]):
        around[row.part] = above, following.node if following and following.child else None
        above = above if row.parent is None else (row.parent, row.parent_conv_id)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is None:
            return
        (above, above_conv), sibling = around[rows.column("part")[0].as_py()]
        child, node = rows.column("child").to_numpy(), rows.column("node").to_numpy()
        # A node's parent is the last parent before it; the first place stands for the partitions before.
        place = np.maximum.accumulate(np.where(child, 0, np.arange(1, len(node) + 1)))
        parent = np.concatenate([[above], node])[place]
        parent_conv = pa.concat_arrays([pa.array([above_conv], pa.int64()), rows.column("conv_id").combine_chunks()]).take(
            pa.array(place))
        down = np.concatenate([child[1:], [sibling is not None]])
        after = np.concatenate([node[1:], [sibling or 0]])
        yield from pa.table({
            "arc": 2 * node + child, "next": np.where(down, 2 * after, 2 * np.where(child, parent, node) + 1),
            "leaves": (~child & ~down).astype(np.int64), "saved": rows.column("saved"),
            "parent": pa.array(parent, pa.int64(), mask=~child),
            "parent_conv_id": pc.if_else(pa.array(child), parent_conv, None)}).to_batches(1 << 16)

    return ordered.mapInArrow(link, "arc long, next long, leaves long, saved long, parent long, parent_conv_id long")


def build_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ``conversations`` has ``conv_id``
    and may name conversations without turns; other columns are ignored.  A node is named by
    ``conv_id``, its smallest conversation, and ``depth``, its turns.  ``n_convs`` conversations
    begin with it, ``n_children`` nodes stand right below it and ``n_leaves`` of its subtree
    have none below them.  ``saved_tokens`` counts the words of the subtree's turns once for
    each conversation but the first.  ``ends_sha256`` is the hash of the conversations that
    end there, in order and joined by commas.

    A null role or text counts as empty.  Turns go by number, a null number first, those of
    one number by role and then in a fixed order; repeated rows are repeated turns.  A null
    ``conv_id`` is a conversation that no node is named by.  Empty tables give an empty result.
    """
    rows = stored(_beginnings(turns, conversations), "trie-beginnings")
    found = rows.groupBy(*_NODE, "above_a", "above_b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"))
    nodes = stored(with_sorted_index(found.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")),
                                     ["conv_id", "depth"], "node"), "trie-nodes")
    tour = stored(_tour(nodes), "trie-tour")
    last = nodes.where("depth = 0").select((2 * F.col("node") + 1).alias("arc"), F.lit(END).cast("long").alias("next"),
                                           *(F.lit(0).cast("long").alias(name) for name in ("leaves", "saved")))
    sums = list_sums(tour.select("arc", "next", "leaves", "saved").unionByName(last), ["leaves", "saved"])

    # What the sums lose between entering and leaving a node lies in its subtree.
    sign = 1 - 2 * (F.col("arc") % 2)
    below = (sums.select(F.floor(F.col("arc") / 2).alias("node"), (sign * F.col("leaves")).alias("n_leaves"),
                         (sign * F.col("saved")).alias("saved_tokens"))
             .unionByName(tour.where("parent is not null").select(F.floor(F.col("arc") / 2).alias("node"), "parent_conv_id"),
                          allowMissingColumns=True)
             .unionByName(tour.where("parent is not null").select(F.col("parent").alias("node"), F.lit(1).alias("n_children")),
                          allowMissingColumns=True)
             .groupBy("node").agg(F.max("parent_conv_id").alias("parent_conv_id"),
                                  F.coalesce(F.sum("n_children"), F.lit(0)).alias("n_children"),
                                  F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    # Neighbouring numbers are joined first, so that a node where very many end has few texts.
    ends = (rows.where("ends and conv_id is not null")
            .groupBy(*_NODE, F.floor(F.col("conv_id") / ENDS_PER_TEXT).alias("stretch"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    digests = joined_sha256(ends, _NODE, ["stretch"], "ids", ",")
    return (nodes.join(below, "node").join(digests, _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
