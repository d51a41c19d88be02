"""Recommend groups to members by the groups that their fellow members attend.

Two groups are as similar as the share of their members that they have in common.  For a
member, only the first ten groups that they don't attend among those similar to an attended
group can be among the best ten.  They are picked where the groups are compared, so neither
the pairs of similar groups nor the long lists of popular groups are ever written out.

Groups are dealt into blocks, and each two blocks are compared by a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators import current
from turnout.operators.similarity import dealt

GROUPS_PER_MEMBER = 10
#: Attendances that a task looks groups up in.
BLOCK_ATTENDANCES = 1 << 22
#: Candidates that a task ranks, about.
RANKED_CANDIDATES = 1 << 18
#: Attendances that are counted at once.
BATCH = 1 << 20


def attendance(raw: DataFrame) -> DataFrame:
    """``member_id, group_id`` of every group that a member's current answers say yes to."""
    answers = current.current_rsvps(raw).where("response = 'yes' and member_id is not null and group_id is not null")
    return answers.select("member_id", "group_id").distinct()


def _pick(members: np.ndarray, groups: pa.Array, others: pa.Array, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``member, row of others, similarity, row of groups`` for the first ``k`` of ``others`` that
    the members of each group don't attend, by similarity and then by row.

    ``members`` has the ids of all members in ``others``, sorted.  The quotient of two whole
    numbers is rounded once, so equal shares stay equal and different ones apart for groups of
    up to tens of millions of members.
    """
    sizes = others.value_lengths().to_numpy(zero_copy_only=False)
    code = np.searchsorted(members, others.flatten().to_numpy(zero_copy_only=False))
    attended = np.repeat(np.arange(len(others)), sizes)[np.argsort(code, kind="stable")]
    uses = np.bincount(code, minlength=len(members))
    first = np.cumsum(uses) - uses

    for row in range(len(groups)):
        own = groups[row].values.to_numpy(zero_copy_only=False)
        code = np.minimum(np.searchsorted(members, own), len(members) - 1)
        n = np.where(members[code] == own, uses[code], 0)
        # A group with very many members is looked up in parts.
        cuts = np.flatnonzero(np.diff(np.cumsum(n + k) // BATCH, prepend=-1))
        parts = [slice(*ends) for ends in zip(cuts, [*cuts[1:], len(own)])]

        def places(part: slice) -> np.ndarray:
            ends = np.cumsum(n[part])
            return attended[np.arange(ends[-1]) + np.repeat(first[code[part]] - (ends - n[part]), n[part])]

        common = sum(np.bincount(places(part), minlength=len(others)) for part in parts)
        near = np.flatnonzero(common)
        similarity = common[near] / (len(own) + sizes[near] - common[near])
        order = np.argsort(-similarity, kind="stable")
        near, similarity = near[order], similarity[order]
        rank = np.empty(len(others), np.int64)
        rank[near] = np.arange(len(near))
        for part in parts:
            # Among the first n + k similar groups, k at least are not attended.
            width = n[part] + k
            begin = np.cumsum(width) - width
            place, room, start = rank[places(part)], np.repeat(width, n[part]), np.repeat(begin, n[part])
            free = np.ones(width.sum(), bool)
            free[(start + place)[place < room]] = False
            free = np.flatnonzero(free)
            member = np.repeat(np.arange(len(width)), width)[free]
            place = free - begin[member]
            keep = (np.arange(len(free)) - np.searchsorted(free, begin)[member] < k) & (place < len(near))
            member, place = member[keep], place[keep]
            yield own[part][member], near[place], similarity[place], np.full(len(place), row)


def candidates(attended: DataFrame, k: int = GROUPS_PER_MEMBER, block_attendances: int = BLOCK_ATTENDANCES) -> DataFrame:
    """``member_id, group_id, similarity, because`` with, for each attended group, the groups
    most similar to it that the member doesn't attend: the first ``k`` of each block.

    They are dealt by member, which serves both the best of each group and the ranks."""
    attendances = attended.count()
    n = math.ceil(attendances / block_attendances) or 1
    rows = max(n, 2 * attended.sparkSession.sparkContext.defaultParallelism)
    groups = attended.groupBy("group_id").agg(F.collect_list("member_id").alias("members"))

    def blocks(name: str, number: int) -> DataFrame:
        return (groups.groupBy(F.pmod(F.xxhash64("group_id"), F.lit(number)).alias("block"))
                .agg(F.array_sort(F.collect_list(F.struct("group_id", "members"))).alias(name)).select(name))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                groups, others = (batch[side].slice(at, 1).flatten() for side in ("groups", "others"))
                ids, other_ids = (side.field("group_id").to_numpy(zero_copy_only=False) for side in (groups, others))
                held = others.field("members")
                members = np.sort(pc.unique(held.flatten()).to_numpy(zero_copy_only=False))
                for member, other, similarity, group in _pick(members, groups.field("members"), held, k):
                    yield pa.RecordBatch.from_pydict({"member_id": member, "group_id": other_ids[other],
                                                      "similarity": similarity, "because": ids[group]})

    found = dealt(blocks("groups", rows).crossJoin(blocks("others", n)), rows * n).mapInArrow(
        compare, "member_id long, group_id long, similarity double, because long")
    return found.repartition(math.ceil(attendances * n * k / RANKED_CANDIDATES) or 1, "member_id")


def recommend_groups(raw: DataFrame, k: int = GROUPS_PER_MEMBER, block_attendances: int = BLOCK_ATTENDANCES) -> DataFrame:
    """Up to ``k`` groups for each member that they don't attend, by the greatest similarity to
    one that they do, which is named."""
    found = (candidates(attendance(raw).checkpoint(), k, block_attendances)
             .groupBy("member_id", "group_id").agg(F.max(F.struct("similarity", (-F.col("because")).alias("because"))).alias("best")))
    order = Window.partitionBy("member_id").orderBy(F.desc("best.similarity"), "group_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("member_id", "rank", "group_id", F.col("best.similarity").alias("score"),
                    (-F.col("best.because")).alias("because_group_id")))


# Reference SQL (DuckDB) over the archive view.
RECOMMEND_GROUPS_SQL = f"""
WITH attended AS (
  SELECT DISTINCT member_id, group_id FROM ({current.CURRENT_RSVPS_SQL})
  WHERE response = 'yes' AND member_id IS NOT NULL AND group_id IS NOT NULL),
sizes AS (SELECT group_id, count(*) AS size FROM attended GROUP BY ALL),
likeness AS (
  SELECT x.group_id AS a, y.group_id AS b, count(*) / (any_value(s.size) + any_value(t.size) - count(*)) AS similarity
  FROM attended x JOIN attended y ON x.member_id = y.member_id AND x.group_id != y.group_id
  JOIN sizes s ON s.group_id = x.group_id JOIN sizes t ON t.group_id = y.group_id GROUP BY x.group_id, y.group_id),
scored AS (
  SELECT m.member_id, s.b AS group_id, max(similarity) AS score, arg_min(s.a, (-similarity, s.a)) AS because_group_id
  FROM attended m JOIN likeness s ON s.a = m.group_id
  WHERE NOT EXISTS (FROM attended o WHERE o.member_id = m.member_id AND o.group_id = s.b) GROUP BY ALL)
SELECT member_id, rank, group_id, score, because_group_id
FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY score DESC, group_id)::INT AS rank FROM scored)
WHERE rank <= 10
"""
