"""Pairwise overlap of tag sets: Jaccard pairs, other distances, the dense
condensed vector of the modelling sample and near-duplicate search.

Lists are dealt into blocks of about ``block_rows``, and each two blocks are compared by a
task of their own.  It looks up the tags of one block in the posting lists (tag -> lists
holding it) of the other, so only lists that share a tag are ever compared, and counts
the common tags of each pair.  A popular tag costs no task more than one block's worth of
lists, and the pairs leave the task in small batches.

Near duplicates and other searches that join few tokens use ``co_occurring``.  Postings of a
popular token are split into blocks there too, and every pair of blocks is joined as its own
task (upper triangle of the block grid).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.tags import tag_sets

BLOCK_ROWS = 4096
#: Common tags that are counted at once, in some ten megabytes.
BATCH = 1 << 18


def co_occurring(postings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All pairs of postings rows with the same ``token`` and ``a.id < b.id``.

    ``postings`` has ``token``, ``id`` and ``tags``; the result has ``token``,
    ``a``, ``b``, ``tags_a`` and ``tags_b``.
    """
    freq = postings.groupBy("token").agg(F.count(F.lit(1)).alias("_f"))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_f") / F.lit(block_rows))).cast("long")
    blocked = (postings.join(freq, "token")
               .withColumn("_nb", nb)
               .withColumn("_b", F.pmod(F.xxhash64("id"), F.col("_nb"))))
    # Left copies go to blocks (b, x >= b), right copies to (x <= b, b).
    left = blocked.select("token", F.col("id").alias("a"), F.col("tags").alias("tags_a"),
                          F.col("_b").alias("lo"),
                          F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("hi"))
    right = blocked.select("token", F.col("id").alias("b"), F.col("tags").alias("tags_b"),
                           F.col("_b").alias("hi"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("_b"))).alias("lo"))
    joined = left.join(right, ["token", "lo", "hi"])
    # Inside a diagonal block both orders meet; across blocks each pair meets once.
    keep = (F.col("lo") < F.col("hi")) | (F.col("a") < F.col("b"))
    return (joined.where(keep & (F.col("a") != F.col("b")))
            .select("token", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                    F.when(F.col("a") < F.col("b"), F.col("tags_a")).otherwise(F.col("tags_b")).alias("tags_a"),
                    F.when(F.col("a") < F.col("b"), F.col("tags_b")).otherwise(F.col("tags_a")).alias("tags_b")))


def dealt(pairs: DataFrame, n: int) -> DataFrame:
    """``n`` rows of two blocks each, spread over tasks that hold a few of them at most."""
    return pairs.repartition(max(1, min(n, max(4 * pairs.sparkSession.sparkContext.defaultParallelism, n // 16))))


def shared_tags(rows: pa.ListArray, columns: pa.ListArray, starts: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, column, common`` of the tag sets that share a tag, by row and column, in batches.
    A batch ends before one of the rows ``starts`` (default: any)."""
    held = columns.flatten()
    names = pc.unique(held)
    code = pc.index_in(held, names).to_numpy(zero_copy_only=False)
    lists = np.repeat(np.arange(len(columns)), columns.value_lengths().to_numpy(zero_copy_only=False))[np.argsort(code, kind="stable")]
    uses = np.bincount(code, minlength=len(names))
    first = np.cumsum(uses) - uses
    found = pc.index_in(rows.flatten(), names)
    known = found.is_valid().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy(zero_copy_only=False))[known]
    tag = found.drop_null().to_numpy(zero_copy_only=False)
    ends = np.cumsum(uses[tag])
    cuts = np.searchsorted(row, np.arange(len(rows)) if starts is None else starts)
    cuts = np.append(cuts, len(row))
    before = np.concatenate([[0], ends])
    at = 0
    while at < len(row):
        later = cuts[np.searchsorted(cuts, at, "right"):]
        end = later[max(0, np.searchsorted(before[later], before[at] + BATCH, "right") - 1)]
        n = uses[tag[at:end]]
        place = np.arange(n.sum()) + np.repeat(first[tag[at:end]] - (np.cumsum(n) - n), n)
        key = np.repeat(row[at:end] * len(columns), n) + lists[place]
        key.sort()
        new = np.flatnonzero(np.diff(key, prepend=-1))
        yield *np.divmod(key[new], len(columns)), np.diff(new, append=len(key))
        at = end


def overlap_pairs(sets: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs ``a < b`` of tag sets sharing a tag, with ``common`` and ``union_size``."""
    n = math.ceil(sets.count() / block_rows) or 1
    blocks = (sets.where(F.size("tags") > 0).groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias("block"))
              .agg(F.collect_list(F.struct("id", "tags")).alias("lists")))
    pairs = blocks.select(F.col("block").alias("lo"), F.col("lists").alias("left")).join(
        blocks.select(F.col("block").alias("hi"), F.col("lists").alias("right")), F.col("lo") <= F.col("hi"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                left, right = (batch[side].slice(at, 1).flatten() for side in ("left", "right"))
                ids, others = (side.field("id").to_numpy(zero_copy_only=False) for side in (left, right))
                tags, other_tags = left.field("tags"), right.field("tags")
                sizes, other_sizes = (side.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for side in (tags, other_tags))
                alone = batch["lo"][at] == batch["hi"][at]
                for i, j, common in shared_tags(tags, other_tags):
                    if alone:  # both orders of a pair meet inside a block
                        keep = ids[i] < others[j]
                        i, j, common = i[keep], j[keep], common[keep]
                    a, b, size_a, size_b = ids[i], others[j], sizes[i], other_sizes[j]
                    turned = a > b
                    yield pa.RecordBatch.from_pydict({
                        "a": np.where(turned, b, a), "b": np.where(turned, a, b), "common": common,
                        "union_size": size_a + size_b - common,
                        "size_a": np.where(turned, size_b, size_a), "size_b": np.where(turned, size_a, size_b)})

    return dealt(pairs, n * (n + 1) // 2).mapInArrow(
        compare, "a long, b long, common long, union_size long, size_a long, size_b long")


def cluster_similarity(sets: DataFrame, labels: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``setting, id, cb, ssum``: what the Jaccard similarities of a tag set to the other members
    of a cluster ``cb`` add up to.  Clusters that share no tag with it have no row.

    ``labels`` has ``setting, id, cluster`` with a row for every setting and id.  The tasks that
    compare two blocks add up the pairs, so these are never written out.
    """
    count = sets.count()
    marks = labels.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("setting", "cluster"))).alias("marks"))
    marked = sets.where(F.size("tags") > 0).join(marks, "id")

    def blocks(name: str, rows: int) -> DataFrame:
        return (marked.groupBy(F.pmod(F.xxhash64("id"), F.lit(math.ceil(count / rows) or 1)).alias("block"))
                .agg(F.collect_list(F.struct("id", "tags", "marks")).alias(name)).select(name))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                left, right = (batch[side].slice(at, 1).flatten() for side in ("left", "right"))
                ids, others = (side.field("id").to_numpy(zero_copy_only=False) for side in (left, right))
                sizes, other_sizes = (side.field("tags").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for side in (left, right))
                marks = right.field("marks").flatten()
                settings = marks.field("setting").to_numpy(zero_copy_only=False)[:len(marks) // len(others)]
                clusters = marks.field("cluster").to_numpy(zero_copy_only=False).reshape(len(others), -1)
                coded = [np.unique(column, return_inverse=True) for column in clusters.T]
                for i, j, common in shared_tags(left.field("tags"), right.field("tags")):
                    apart = ids[i] != others[j]
                    i, j, common = i[apart], j[apart], common[apart]
                    similarity = common / (sizes[i] + other_sizes[j] - common)
                    found = []
                    for setting, (names, code) in zip(settings, coded):
                        # Sums of all clusters for some of the lists at a time.
                        part = i // max(1, BATCH // len(names))
                        cuts = np.flatnonzero(np.diff(part, prepend=-1))
                        for start, end in zip(cuts, [*cuts[1:], len(i)]):
                            sums = np.bincount((i[start:end] - i[start]) * len(names) + code[j[start:end]], similarity[start:end])
                            some = np.flatnonzero(sums)
                            found.append((np.full(len(some), setting), ids[i[start] + some // len(names)], names[some % len(names)], sums[some]))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)], ["setting", "id", "cb", "ssum"])

    # Blocks of many more lists on one side leave fewer sums.
    pairs = blocks("left", block_rows).crossJoin(blocks("right", 16 * block_rows))
    n = math.ceil(count / block_rows) * math.ceil(count / (16 * block_rows))
    return (dealt(pairs, n).mapInArrow(add_up, "setting int, id long, cb long, ssum double")
            .groupBy("setting", "id", "cb").agg(F.sum("ssum").alias("ssum")))


def jaccard_distance(common: Column, union: Column) -> Column:
    return (union - common) / union


def jaccard_pairs(lists: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Jaccard distance of every pair of lists whose tag sets share a tag."""
    p = overlap_pairs(tag_sets(lists), block_rows)
    return p.select("a", "b", "common", "union_size",
                    jaccard_distance(F.col("common"), F.col("union_size")).cast("double").alias("distance"))


def pairwise_distances(lists: DataFrame, vocabulary_size: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Cityblock, Hamming and Jaccard distances of the overlapping pairs."""
    p = overlap_pairs(tag_sets(lists), block_rows)
    city = F.col("size_a") + F.col("size_b") - 2 * F.col("common")
    return p.select("a", "b", city.cast("long").alias("cityblock"),
                    (city / F.lit(float(vocabulary_size))).alias("hamming"),
                    jaccard_distance(F.col("common"), F.col("union_size")).cast("double").alias("jaccard"))


def condensed_distances(sample: DataFrame) -> DataFrame:
    """Dense condensed Jaccard vector of a bounded sample with ids ``0..n-1``.

    Every pair ``a < b`` gets a row, at ``pos = n*a - a*(a+1)/2 + b - a - 1``;
    pairs sharing no tag (or with an empty set) are at distance 1.  The output
    is quadratic in ``n`` by definition, so the sample size is the caller's
    control.
    """
    n = sample.count()
    ids = sample.select(F.col("id").alias("a")).where(F.col("a") < n - 1)
    grid = ids.select("a", F.explode(F.sequence(F.col("a") + 1, F.lit(n - 1).cast("long"))).alias("b"))
    near = jaccard_pairs(sample).select("a", "b", "distance")
    pos = F.lit(n) * F.col("a") - (F.col("a") * (F.col("a") + 1)) / 2 + F.col("b") - F.col("a") - 1
    return (grid.join(near, ["a", "b"], "left")
            .select(pos.cast("long").alias("pos"), "a", "b",
                    F.coalesce("distance", F.lit(1.0)).alias("distance")))


def near_duplicates(lists: DataFrame, max_distance_tenths: int = 3, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``a, b, distance`` of the pairs that ``close_pairs`` finds."""
    pairs = close_pairs(lists, max_distance_tenths, block_rows)
    return pairs.select("a", "b", jaccard_distance(F.col("common"), F.col("union_size")).cast("double").alias("distance"))


def close_pairs(lists: DataFrame, max_distance_tenths: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pairs of non-empty tag sets with Jaccard distance at most ``max_distance_tenths / 10``,
    with ``common`` and ``union_size``.

    Prefix filtering (Bayardo et al., 2007; Vernica et al., 2010): tags are
    ordered rarest first, and two sets within the threshold must share one
    of the first ``|x| - ceil(t*|x|) + 1`` tags of each (t the similarity
    threshold).  Only those prefix tags are joined, a size filter drops pairs
    whose sizes are too far apart, and every candidate is verified exactly,
    so the result is exact while the join skips the popular tags.
    """
    t_num, t_den = 10 - max_distance_tenths, 10  # similarity threshold t = t_num / t_den
    sets = tag_sets(lists).where(F.size("tags") > 0)
    freq = sets.select(F.explode("tags").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("f"))
    ranked = (sets.select("id", "tags", F.explode("tags").alias("token")).join(freq, "token")
              .groupBy("id", "tags").agg(F.array_sort(F.collect_list(F.struct("f", "token"))).alias("order")))
    size = F.size("tags")
    prefix_len = size - F.floor((size * t_num + (t_den - 1)) / t_den) + 1
    prefixed = ranked.select("id", "tags", F.explode(F.slice(F.col("order").getField("token"), 1, prefix_len))
                             .alias("token"))
    cand = co_occurring(prefixed, block_rows).select("a", "b", "tags_a", "tags_b").distinct()
    common = F.size(F.array_intersect("tags_a", "tags_b"))
    union = F.size("tags_a") + F.size("tags_b") - common
    return (cand.where(F.least(F.size("tags_a"), F.size("tags_b")) * t_den
                       >= F.greatest(F.size("tags_a"), F.size("tags_b")) * t_num)
            .select("a", "b", common.cast("long").alias("common"), union.cast("long").alias("union_size"))
            .where(F.col("common") * t_den >= F.col("union_size") * t_num))
