"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or alternates between user and assistant, begins with the
user and ends with the assistant; one system turn may come first.  Turns can be kept,
given another role or deleted, and empty turns inserted.  Among the cheapest repairs, the
one whose audit (the initials of its edits in order) comes first in the alphabet is taken.

All conversations stand behind each other in one order, with an end mark after each.  A
state between two turns says what may follow, so a repair is a path through the states.
For every pair of states, the cheapest path over one turn is known.  Two neighbouring
stretches combine into one of twice the length: the costs add up, and among the cheapest
paths the pair of the halves' ranks gives the rank of the whole audit.  The state in the
middle is kept as a pointer.  Followed from the longest stretch down to single turns, the
pointers give the state before each turn, and with it the edits.  Stretches double inside
a block, then over the blocks of a partition and over the partitions, so a conversation of
any length is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.ordered import in_order, joined_sha256, whole_partition
from turnout.llm.storage import stored

#: What an edit costs.  A truncated turn that stays costs TRUNCATED more.
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK_TURNS = 1 << 13

#: States: no turn stays; the system turn is next; the first user turn is next; the
#: assistant is next; all pairs are complete.
EMPTY, SYSTEM, FIRST, ANSWER, PAIRED = range(5)
_AFTER_TURN = {FIRST: ("user", ANSWER), ANSWER: ("assistant", PAIRED), PAIRED: ("user", ANSWER)}
_NEVER = 1 << 40
_SPACES = " \t\n\x0b\x0c\r"
SOUND, CUT_OFF, REPEATED, BLANK = range(4)
END = 16


def turn_edits(role: int, fault: int) -> Iterator[tuple[int, int, int, str, tuple[str, ...]]]:
    """All ways to deal with a turn: state before, state after, cost, edits, inserted roles.
    ``role`` is 0 for system, 1 for user, 2 for assistant and 3 for others."""
    for before in range(5):
        state, inserted = before, ()
        while len(inserted) <= 2:
            cost, edits = INSERT * len(inserted), "I" * len(inserted)
            yield before, state, cost + DELETE, edits + "D", inserted
            if fault < REPEATED:
                cost += TRUNCATED * (fault == CUT_OFF)
                if state == SYSTEM and role == 0:
                    yield before, FIRST, cost, edits + "K", inserted
                if state in _AFTER_TURN:
                    name, after = _AFTER_TURN[state]
                    same = name == ("system", "user", "assistant", "")[role]
                    yield before, after, cost + RENAME * (not same), edits + ("K" if same else "R"), inserted
            if state not in _AFTER_TURN:
                break
            name, state = _AFTER_TURN[state]
            inserted += (name,)


def end_edits() -> Iterator[tuple[int, int, int, str, tuple[str, ...]]]:
    """The ways to end a conversation, each leading to any beginning of the next."""
    for before, inserted in ((EMPTY, ()), (PAIRED, ()), (ANSWER, ("assistant",)), (FIRST, ("user", "assistant"))):
        for after in (EMPTY, SYSTEM, FIRST):
            yield before, after, INSERT * len(inserted), "I" * len(inserted), inserted


@cache
def edit_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cost, rank of the audit, audit and inserted roles of the best edits, by the code of a
    turn (4 * fault + role, or END) and the states before and after."""
    best = {}
    for code in range(END + 1):
        for before, after, cost, edits, inserted in end_edits() if code == END else turn_edits(code % 4, code // 4):
            place = code, before, after
            best[place] = min(best.get(place, (_NEVER,)), (cost, edits, ",".join(inserted)))
    order = {edits: rank for rank, edits in enumerate(sorted({edits for _, edits, _ in best.values()}))}
    cost, rank = np.full((END + 1, 5, 5), _NEVER), np.zeros((END + 1, 5, 5), np.int64)
    audit, roles = np.full((END + 1, 5, 5), "", object), np.full((END + 1, 5, 5), "", object)
    for place, (least, edits, inserted) in best.items():
        cost[place], rank[place], audit[place], roles[place] = least, order[edits], edits, inserted
    return cost, rank, audit, roles


def double(cost: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Combine neighbouring stretches until one is left: its costs and ranks by the states
    before and after it, and for each doubling the states in the middle."""
    middles = []
    while len(cost) > 1:
        if len(cost) % 2:  # a stretch of no turns fills the last pair
            cost = np.concatenate([cost, np.where(np.eye(5, dtype=bool), 0, _NEVER)[None]])
            rank = np.concatenate([rank, np.zeros((1, 5, 5), np.int64)])
        costs = cost[::2, :, :, None] + cost[1::2, None, :, :]
        cost = costs.min(axis=2)
        pairs = np.where(costs == cost[:, :, None], rank[::2, :, :, None] * 64 + rank[1::2, None, :, :], _NEVER)
        middles.append(pairs.argmin(axis=2).astype(np.int8))
        cost, pairs = np.minimum(cost, _NEVER), pairs.min(axis=2).reshape(-1, 25)
        order = pairs.argsort(axis=1)
        ranked = np.take_along_axis(pairs, order, 1)
        steps = np.cumsum(np.diff(ranked, axis=1, prepend=ranked[:, :1]) > 0, axis=1)
        rank = np.empty_like(steps)
        np.put_along_axis(rank, order, steps, 1)
        rank = rank.reshape(-1, 5, 5)
    return cost[0], rank[0], middles


def follow(middles: list[np.ndarray], count: int, before: int, after: int) -> np.ndarray:
    """The states before, between and after ``count`` stretches on the best path."""
    states = np.array([before, after])
    for middle in reversed(middles):
        longer = np.empty(2 * len(middle) + 1, np.int64)
        longer[::2] = states[:len(middle) + 1]
        longer[1::2] = middle[np.arange(len(middle)), states[:len(middle)], states[1:len(middle) + 1]]
        states = longer
    return states[:count + 1]


def _blocks(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cost, rank = edit_tables()[:2]
    blocks = [double(cost[codes[at:at + BLOCK_TURNS]], rank[codes[at:at + BLOCK_TURNS]])[:2]
              for at in range(0, len(codes), BLOCK_TURNS)]
    return tuple(np.stack(values) for values in zip(*blocks))


def best_states(codes: np.ndarray, before: int, after: int) -> np.ndarray:
    """The states around each turn of a partition, given those around the partition."""
    cost, rank = edit_tables()[:2]
    around = follow(double(*_blocks(codes))[2], -(-len(codes) // BLOCK_TURNS), before, after)
    states = [np.array([before])]
    for at, enter, leave in zip(range(0, len(codes), BLOCK_TURNS), around, around[1:]):
        block = codes[at:at + BLOCK_TURNS]
        states.append(follow(double(cost[block], rank[block])[2], len(block), enter, leave)[1:])
    return np.concatenate(states)


def _thin(turns: DataFrame) -> DataFrame:
    """Turns with their text reduced to hashes and a fault."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    worded = F.rtrim(text, F.lit(_SPACES))
    initial = F.substring(role, 1, 1)
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("said"), F.xxhash64(text, F.lit(1), role).alias("said_again"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("kind"),
        F.when(worded == "", BLANK).when(F.substring(worded, -1, 1).isin(".", "!", "?"), SOUND)
        .otherwise(CUT_OFF).alias("fault"), text.alias("text"))


_TURN = ["conv_id", "turn", "said", "said_again"]
_EDITS = ("conv_id long, turn long, said long, said_again long, fault int, copies long, part int, place long, edits string, "
          "inserted string, new_role string, audit string, cost long, illegal long")


def plan_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The edits of every different turn, and of the end of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Conversations that only ``conversations`` (``conv_id``) names have no turns but an end.  Turns go by
    number, a null number first; those of one number go by role and then in a fixed order.
    A null role or text counts as empty, and a null ``conv_id`` is a conversation like any
    other.  Equal rows are one row here, with ``copies``; all but the first are deleted.
    """
    thin = (_thin(turns).withColumn("conv_id", F.col("conv_id").cast("long"))
            .groupBy(*_TURN, "role", "kind", "fault").agg(F.count(F.lit(1)).alias("copies")))
    said = ["conv_id", "said", "said_again"]
    first = (thin.groupBy(*said).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first"))
             .select(F.struct("conv_id", "first.turn", "said", "said_again").alias("key"), F.lit(True).alias("is_first")))
    judged = (thin.join(first, F.struct(*_TURN) == first["key"], "left")
              .withColumn("fault", F.when((F.col("fault") != BLANK) & F.col("is_first").isNull(), REPEATED)
                          .otherwise(F.col("fault"))).drop("key", "is_first"))
    ends = (conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
            .unionByName(thin.select("conv_id")).distinct())
    rows = judged.withColumn("code", 4 * F.col("fault") + F.col("kind")).unionByName(
        ends.withColumn("code", F.lit(END)), allowMissingColumns=True)
    ordered = in_order(rows, ["conv_id", F.col("code") == END, "turn", "role", "said", "said_again"]).drop("role", "kind")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is not None:
            codes = rows.column("code").to_numpy()
            cost, rank, _ = double(*_blocks(codes))
            yield pa.RecordBatch.from_pydict({
                "part": rows.column("part")[:1].combine_chunks(), "last": pa.array([codes[-1]], pa.int32()),
                "cost": pa.array([cost.ravel()]), "rank": pa.array([rank.ravel()])})

    parts = sorted(ordered.mapInArrow(
        summarise, "part int, last int, cost array<long>, rank array<long>").collect())
    around = {}
    if parts:
        # An end mark before the first conversation leads to each of its beginnings.
        cost, rank = (np.stack([table[END], *(np.reshape(part[name], (5, 5)) for part in parts)])
                      for table, name in zip(edit_tables(), ("cost", "rank")))
        states = follow(double(cost, rank)[2], len(cost), EMPTY, EMPTY).tolist()
        before = [END, *(part["last"] for part in parts)]
        around = {part["part"]: (*states[i + 1:i + 3], before[i]) for i, part in enumerate(parts)}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = whole_partition(batches)
        if rows is not None:
            yield from _edited(rows, *around[rows.column("part")[0].as_py()]).to_batches(1 << 16)

    return ordered.mapInArrow(repair, _EDITS)


def _edited(rows: pa.Table, before: int, after: int, code_before: int) -> pa.Table:
    cost, _, audit, inserted = edit_tables()
    codes = rows.column("code").to_numpy()
    copies = pc.fill_null(rows.column("copies"), 1).to_numpy()
    states = best_states(codes, before, after)
    place = codes, states[:-1], states[1:]
    edits = audit[place]
    for at in np.flatnonzero(copies > 1):
        edits[at] += "D" * int(copies[at] - 1)
    renamed = np.char.find(audit[place].astype("U3"), "R") >= 0
    kinds = np.concatenate([[code_before], codes])
    kinds = np.where(kinds == END, END, kinds % 4)
    pairs = kinds[:-1] * 32 + kinds[1:]
    legal = np.isin(pairs, [0 * 32 + 1, 1 * 32 + 2, 2 * 32 + 1]) | (kinds[:-1] == END) | (kinds[1:] == END)
    # The audit of each conversation, or of its part in this partition, stands at its last row.
    ids = pc.fill_null(rows.column("conv_id"), 0).to_numpy()
    last = np.concatenate([(ids[1:] != ids[:-1]) | (codes[:-1] == END), [True]])
    audits, begin = np.full(len(codes), None, object), 0
    for at in np.flatnonzero(last):
        audits[at], begin = "".join(edits[begin:at + 1]), at + 1
    return pa.table({
        **{name: rows.column(name) for name in (*_TURN, "fault")}, "copies": pa.array(copies, pa.int64()),
        "part": rows.column("part"), "place": np.arange(len(codes)), "edits": pa.array(edits, pa.string()),
        "inserted": pa.array(inserted[place], pa.string()),
        "new_role": pa.array(np.where(states[1:] == ANSWER, "user", "assistant"), pa.string(), mask=~renamed),
        "audit": pa.array(audits, pa.string()), "cost": cost[place] + DELETE * (copies - 1),
        "illegal": (~legal).astype(np.int64) + copies - 1})


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, part, place, step, role, text`` of every turn after the repairs that
    ``plan_repairs`` gave.  ``part``, ``place`` and ``step`` give the order."""
    texts = _thin(turns).withColumn("conv_id", F.col("conv_id").cast("long")).select(
        F.struct(*_TURN).alias("key"), "role", "text")
    stay = repairs.where(F.col("edits").rlike("[KR]"))
    kept = (stay.join(texts, F.struct(*_TURN) == texts["key"])
            .select("key", "conv_id", "part", "place", F.lit(9).alias("step"),
                    F.coalesce("new_role", "role").alias("role"), "text").dropDuplicates(["key"]).drop("key"))
    new = repairs.where("inserted != ''").select(
        "conv_id", "part", "place", F.posexplode(F.split("inserted", ",")).alias("step", "role"), F.lit("").alias("text"))
    return kept.unionByName(new)


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of the two tables: missing turn numbers (``gaps``),
    faults by kind, ``illegal`` neighbours, the ``cost`` and ``audit`` of the repair and the
    SHA-256 of the repaired turns, each written as ``role:text`` in a line.

    A conversation without turns has zeros, an empty audit and the hash of no text.  See
    ``plan_repairs`` for null and repeated rows; an empty table gives an empty result.
    """
    repairs = stored(plan_repairs(turns, conversations), "conversation-repairs")
    extra, fault = F.col("copies") - 1, F.col("fault")
    pieces = F.array_sort(F.collect_list(F.when(F.col("audit").isNotNull(), F.struct("part", "place", "audit"))))
    report = repairs.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(fault == BLANK, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(fault == REPEATED, F.col("copies")).when(fault != BLANK, extra).otherwise(0)).alias("duplicate"),
        F.sum(F.when(fault == CUT_OFF, 1).otherwise(0)).alias("truncated"),
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(pieces, lambda piece: piece["audit"]), "").alias("audit"))
    lines = repaired_turns(turns, repairs).withColumn("line", F.concat("role", F.lit(":"), "text"))
    digests = joined_sha256(lines, ["conv_id"], ["part", "place", "step"], "line", "\n")
    return (report.join(digests.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left")
            .drop("id").withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("sha256"))
