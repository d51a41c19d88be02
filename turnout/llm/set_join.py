"""Link documents whose word shingles overlap and find the groups they form.

Two documents link when their shingle sets have a Jaccard similarity of at least
``min_percent`` percent.  All links count, but a group of copies is never spelt
out as all its pairs.

*Families.*  Sets that differ in at most ``d`` shingles agree in at least one of
more than ``d`` buckets that a hash deals their shingles to.  Every document sends a key
for each bucket; documents that share a key, directly or through others, form a
family.  No link leaves a family, and unrelated documents hardly ever meet in one,
even if they share frequent phrases.

*Token-group matrix.*  Inside a family, similar documents are put in groups, and
the matrix holds which shingles occur anywhere in a group.  A document's row times
the matrix bounds its overlap with every member of a group at once.  Only groups
that pass the bound are opened and compared member by member.

A long passage that very many documents quote can still join them into one large family.  Such
a family is dealt again by its rare shingles: however shingles are ordered, two linked
sets share one of the first few in that order, and rare ones come first.

Families that stay large are cut in parts of bounded size.  Some documents of the family are
added to every part, which joins most parts' results.  What is still apart is then
compared across parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.storage import stored
from turnout.llm.text_arrays import mix, shingle_sets, small_slices
from turnout.operators.graph import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Documents of a family that are compared in one task at a time.
PART_DOCS = 128
#: Documents of a large family that are added to each of its parts.
ANCHORS = 16
#: Counters for the shingles of large families; shingles that share one count as equally rare.
RARITY_SLOTS = 1 << 18
#: What a task counts less often than this is rare and not reported.
FREQUENT = 4
#: Marks for the ids whose texts are moved; ids that share one are told apart by a join.
MARKS = 1 << 24
_TOKEN_BLOCK = 1 << 14


def _size_bounds(largest: int, min_percent: int) -> np.ndarray:
    """Smallest size of each size class, to three classes past that of ``largest``.
    A class is a little wider than the sizes that can link, so links stay in a class or
    lead to the next.  The bounds depend on ``min_percent`` alone: sets that are never
    seen together must deal to the same buckets."""
    bounds, past = [1], 0
    while past < 3:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 102 // min_percent))
        past += bounds[-1] > largest
    return np.array(bounds)


def bucket_keys(sets: list[np.ndarray], min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two linked sets share at least one, and each key's set.

    A set deals its shingles to the buckets of its size class, and to those of later
    classes if it could link to a set there.  No linked set differs from it in more than
    ``differ`` buckets.  A set with more buckets of two shingles and more than that
    must share one of those, so only these give keys: a single shingle may well
    be a common phrase.  The first ``differ + 1`` of them are enough, since no more than
    ``differ`` come before the first one that is shared.  Any other set gives a key for each filled bucket, and one
    for each empty bucket too if no more than ``differ`` are filled.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    bounds = _size_bounds(int(sizes.max()), min_percent)
    classes = np.searchsorted(bounds, sizes, "right") - 1
    chosen, of_class = [], []
    for later in range(3):
        reached = np.flatnonzero((sizes > 0) & ((later == 0) | (
            sizes * 100 >= min_percent * bounds[classes + later])))
        chosen.append(reached)
        of_class.append(classes[reached] + later)
    chosen, of_class = np.concatenate(chosen), np.concatenate(of_class)
    largest = bounds[of_class + 1] - 1
    differ = 2 * largest * (100 - min_percent) // (100 + min_percent)
    n_buckets = np.where(differ > 0, differ + 4 + differ * 3 // 10, 1)
    first, total = np.cumsum(n_buckets) - n_buckets, int(n_buckets.sum())

    job = np.repeat(np.arange(len(chosen)), sizes[chosen])
    tokens = mix(np.concatenate([sets[i] for i in chosen]))
    bucket = first[job] + ((tokens >> np.uint64(33)) % n_buckets[job].astype(np.uint64)).astype(np.int64)
    # Sums of 32-bit halves stay exact in floating point.
    tokens = mix(tokens)
    low = np.bincount(bucket, tokens & np.uint64(0xFFFFFFFF), total).astype(np.uint64)
    high = np.bincount(bucket, tokens >> np.uint64(32), total).astype(np.uint64)
    held = np.bincount(bucket, minlength=total)
    owner = np.repeat(np.arange(len(chosen)), n_buckets)
    differ = np.minimum(differ, sizes[chosen] * (100 - min_percent) // min_percent)
    pairs = np.cumsum(held > 1)
    earlier = pairs - (held > 1) - (pairs[first] - (held[first] > 1))[owner]
    few_pairs = np.bincount(owner, held > 1, len(chosen)) <= differ
    few_filled = np.bincount(owner, held > 0, len(chosen)) <= differ
    kept = ((held > 1) & (earlier <= differ[owner])) | (few_pairs[owner] & (held > 0)) | few_filled[owner]
    place = (np.arange(total) - first[owner] + 1).astype(np.uint64) + mix(of_class.astype(np.uint64) + np.uint64(1))[owner]
    return mix(mix(mix(low) + high) + place)[kept], chosen[owner[kept]]


def overlap_links(sets: list[np.ndarray], min_percent: int, known: np.ndarray,
                  queries: np.ndarray) -> list[tuple[int, int]]:
    """Links that join sets not yet known to belong together, found through the
    token-group matrix.  ``known`` has a label for each set; sets with the same
    label count as joined.  ``queries`` marks the sets that search the others."""
    sizes = np.array([len(s) for s in sets])
    _, group = np.unique([s[0] if len(s) else 0 for s in sets], return_inverse=True)
    tokens, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    asking = np.flatnonzero(queries & (sizes > 0))
    line = np.full(len(sets), -1)
    line[asking] = np.arange(len(asking))
    bound = np.zeros((len(asking), group.max() + 1), np.float32)
    for begin in range(0, len(tokens), _TOKEN_BLOCK):
        here = (column >= begin) & (column < begin + _TOKEN_BLOCK)
        width = min(_TOKEN_BLOCK, len(tokens) - begin)
        matrix = np.zeros((bound.shape[1], width), np.float32)
        matrix[group[row[here]], column[here] - begin] = 1
        asked = np.zeros((len(asking), width), np.float32)
        ours = here & (line[row] >= 0)
        asked[line[row[ours]], column[ours] - begin] = 1
        bound += asked @ matrix.T

    root = {label: label for label in known.tolist()}

    def find(label):
        while root[label] != label:
            root[label] = label = root[root[label]]
        return label

    links = []
    members = [np.flatnonzero((group == g) & (sizes > 0)) for g in range(bound.shape[1])]
    for q, g in zip(*np.nonzero(100 * bound >= min_percent * sizes[asking][:, None])):
        i = asking[q]
        fitting = members[g][(100 * np.minimum(sizes[members[g]], sizes[i])
                              >= min_percent * np.maximum(sizes[members[g]], sizes[i]))]
        for j in fitting.tolist():
            a, b = find(known[i].item()), find(known[j].item())
            if a != b:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= min_percent * (sizes[i] + sizes[j] - both):
                    root[max(a, b)] = min(a, b)
                    links.append((int(i), j))
    return links


def _families(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """``doc_id`` and ``family`` of every document that shares a key with another."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for rows in small_slices([batch]):
                found, owner = bucket_keys(shingle_sets(rows.column("text"), shingle_words), min_percent)
                keys.append(found)
                owners.append(rows.column("doc_id").to_numpy()[owner])
            if not keys:
                continue
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            # Of the batch's documents with the same key only the first sends it on.
            order = np.lexsort((owners, keys))
            keys, owners = keys[order], owners[order]
            new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
            leader = owners[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(keys) else owners
            near = np.unique(np.column_stack([owners, leader])[~new], axis=0)
            yield pa.RecordBatch.from_pydict({
                "key": np.concatenate([keys[new].view(np.int64), near[:, 0]]),
                "doc_id": np.concatenate([owners[new], near[:, 0]]),
                "leader": pa.array(np.concatenate([np.zeros(new.sum(), np.int64), near[:, 1]]),
                                   mask=np.concatenate([np.ones(new.sum(), bool), np.zeros(len(near), bool)]))})

    sent = docs.mapInArrow(send, "key long, doc_id long, leader long")
    first = F.min(F.when(F.col("leader").isNull(), F.col("doc_id"))).over(Window.partitionBy("key"))
    edges = (sent.select(F.col("doc_id").alias("a"), F.coalesce("leader", first).alias("b"))
             .where("a != b").distinct())
    edges = stored(edges, "shared-keys")
    nodes = edges.select(F.col("a").alias("id")).union(edges.select("b"))
    return connected_components(nodes, edges).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def rare_keys(sets: list[np.ndarray], min_percent: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, of which any two linked sets share at least one, and
    each one's set.  ``counts`` says how frequent the shingles of each slot are."""
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for i, tokens in enumerate(sets):
        held = counts[mix(tokens) % np.uint64(len(counts))]
        # Linked sets have at least min_percent of this one's shingles in common with it.
        length = len(tokens) + 1 - -(-len(tokens) * min_percent // 100) if len(tokens) else 0
        first = np.lexsort((tokens, held))[:length]
        keys.append(tokens[first])
        owners.append(np.full(len(first), i))
    return np.concatenate(keys), np.concatenate(owners)


def _split_families(texts: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """``doc_id`` and ``family`` of the documents in ``texts`` that share a rare shingle with
    another, directly or through others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_SLOTS, np.int64)
        for rows in small_slices(batches):
            for tokens in shingle_sets(rows.column("text"), shingle_words):
                counts += np.bincount((mix(tokens) % np.uint64(RARITY_SLOTS)).astype(np.int64), minlength=RARITY_SLOTS)
        slots = np.flatnonzero(counts >= FREQUENT)
        yield pa.RecordBatch.from_pydict({"slot": slots, "n": counts[slots]})

    # One row per slot at most, whatever the input.
    held = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(RARITY_SLOTS, np.int64)
    counts[held["slot"]] = held["n"]
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_slices(batches):
            keys, owners = rare_keys(shingle_sets(rows.column("text"), shingle_words), min_percent, shared.value)
            yield pa.RecordBatch.from_pydict({"hash": keys.view(np.int64), "doc_id": rows.column("doc_id").to_numpy()[owners]})

    keys = texts.select("doc_id", "text").mapInArrow(send, "hash long, doc_id long").withColumn("family", F.lit(0))
    _, links = _link_copies(keys.distinct(), int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    links = stored(links.distinct(), "rare-links")
    nodes = links.select(F.col("a").alias("id")).union(links.select("b"))
    return connected_components(nodes, links).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))


def _compare(rows: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links ``a, b`` inside each group of ``rows`` (``family``, ``part``, ``block``,
    ``doc_id``, ``text``, ``known``, ``query``)."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("doc_id").to_numpy()
        sets = [s for rows in small_slices(table.to_batches()) for s in shingle_sets(rows.column("text"), shingle_words)]
        links = overlap_links(sets, min_percent, table.column("known").to_numpy(),
                              table.column("query").to_numpy(zero_copy_only=False))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    # The work of a group doesn't show in its bytes, so the number of tasks is set here.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "family", "part", "block").groupBy("family", "part", "block").applyInArrow(compare, "a long, b long")


def _link_copies(hashed: DataFrame, shares: int) -> tuple[DataFrame, DataFrame]:
    """``hashed`` (``family``, ``hash``, ``doc_id``) cut down to a few rows for each text, with
    the text's smallest id as ``known``, and links ``a, b`` that lead every copy there.

    The copies of a text are dealt to ``shares`` groups, whose first ones are then
    linked, so no task has to hold all copies of a frequent text."""
    share = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(shares))
    first = F.min("doc_id").over(Window.partitionBy("family", "hash", share))
    shared = stored(hashed.withColumn("known", first), "text-hashes")
    first = F.min("doc_id").over(Window.partitionBy("family", "hash"))
    firsts = stored(shared.where("doc_id = known").withColumn("known", first), "first-copies")
    copies = shared.unionByName(firsts).where("doc_id != known")
    return firsts, copies.select(F.col("doc_id").alias("a"), F.col("known").alias("b"))


def _in_parts(members: DataFrame) -> DataFrame:
    """``members`` (``family``, ``hash``, ``doc_id``) dealt to the parts of their families."""
    parts = members.groupBy("family").agg(F.ceil(F.count("*") / PART_DOCS).alias("parts"))
    return members.join(parts, "family").withColumns({
        "part": F.pmod(F.xxhash64("doc_id"), F.col("parts")), "known": F.col("doc_id")})


def _marked(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``docs`` without most of those whose id is not in ``members``.  The marks of the ids fit in
    a small table, whatever the input, so that no text has to be shuffled for this."""
    mark = F.pmod(F.xxhash64("doc_id", F.lit(4)), F.lit(MARKS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))
    marks = members.groupBy(F.floor(mark / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    return (docs.join(F.broadcast(marks), F.floor(mark / 64) == marks["word"])
            .where(F.col("bits").bitwiseAND(bit) != 0).select(docs.columns))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id`` and ``component_id`` of every document that links to another;
    ``component_id`` is the smallest id that links lead to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Null and
    blank texts link to nothing.  Rows that repeat an id count as one document,
    linked through all its texts.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    families = stored(_families(docs, shingle_words, min_percent), "families")

    # Equal texts are linked already; the one with the smallest id stands for all.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(families, "doc_id").distinct()
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts, copies = _link_copies(hashed, shares)

    # Who is compared with whom is settled before any text moves.
    members = stored(_in_parts(firsts.where("doc_id = known").drop("known")), "family-members")
    texts = stored(_marked(docs, members).withColumn("hash", F.xxhash64("text")).join(
        members.select("doc_id", "hash", (F.col("parts") > 1).alias("large")), ["doc_id", "hash"])
        .dropDuplicates(["doc_id", "hash"]), "member-texts")
    split = _split_families(texts.where("large"), shingle_words, min_percent)
    kept = members.where("parts = 1").select("family", "hash", "doc_id")
    members = stored(_in_parts(kept.unionByName(
        members.where("parts > 1").select("hash", "doc_id").join(split, "doc_id"))), "family-members")
    texts = texts.drop("large")
    rank = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("doc_id", F.lit(1))))
    anchors = (members.where("parts > 1").withColumn("rank", rank).where(F.col("rank") <= ANCHORS).drop("rank")
               .withColumn("home", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .where("part != home").drop("home"))
    inside = members.unionByName(anchors).withColumns({"block": F.lit(0), "query": F.lit(True)})
    inside = inside.join(texts, ["doc_id", "hash"])
    links = stored(_compare(inside, shingle_words, min_percent).unionByName(copies), "links")

    large = members.where("parts > 1")
    if large.limit(1).count():
        links = links.unionByName(stored(_across_parts(large, texts, links, shingle_words, min_percent), "links-across"))
    nodes = links.select(F.col("a").alias("id")).union(links.select("b"))
    return connected_components(nodes, links).select(
        F.col("id").alias("doc_id"), F.col("component").alias("component_id"))


def _across_parts(members: DataFrame, texts: DataFrame, links: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links between what is still apart in large families.  One end of such a link
    lies outside the family's largest component, so only documents there search."""
    nodes = members.select(F.col("doc_id").alias("id"))
    ends = links.join(nodes.withColumnRenamed("id", "a"), "a", "left_semi").join(
        nodes.withColumnRenamed("id", "b"), "b", "left_semi")
    joined = connected_components(nodes, ends).select(F.col("id").alias("doc_id"), F.col("component").alias("known"))
    members = members.drop("known").join(joined, "doc_id")
    largest = (members.groupBy("family", "known").count().groupBy("family")
               .agg(F.max_by("known", F.struct("count", "known")).alias("largest")))
    members = stored(members.join(largest, "family"), "apart")
    asking = members.where("known != largest")
    blocks = asking.groupBy("family").agg(F.ceil(F.count("*") / PART_DOCS).alias("blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    queries = asking.join(blocks, "family").select(
        "family", every.alias("part"), F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("blocks")).alias("block"),
        "doc_id", "hash", "known", F.lit(True).alias("query"))
    searched = members.join(blocks, "family").select(
        "family", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "doc_id", "hash", "known", F.lit(False).alias("query"))
    rows = queries.unionByName(searched).join(texts, ["doc_id", "hash"])
    return _compare(rows, shingle_words, min_percent)


def count_shingles(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``n_shingles``, the size of each text's shingle set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_slices(batches):
            sizes = [len(s) for s in shingle_sets(rows.column("text"), shingle_words)]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_shingles long")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           min_percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` without those that link, directly or through others, to a document
    with a smaller id.  Documents without an id come after all others in this order; of
    their exact copies one stays, and so do all those without words."""
    # Such documents go by a hash of their text above 2^62.
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND(2 ** 62 - 1).bitwiseOR(2 ** 62))
    groups = similar_documents(docs.select(key.alias("doc_id"), "text"), shingle_words, min_percent)
    extra = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("linked")), "linked-documents")
    kept = docs.join(extra, key == extra["linked"], "left_anti").select(docs.columns)
    unnamed = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.where(~unnamed).unionByName(kept.where(unnamed).dropDuplicates(["text"]))
