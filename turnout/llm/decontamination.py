"""Find test items that training documents contain, edited copies included.

Seeds are pairs of words that stand next to each other or have one word between
them.  A passage that is close enough to an item shares many of its pairs, so it is
enough to look for the item's rarest ones, as the corpus counts them: frequent
phrases lead nowhere, and still no copy is missed.  A document that has a seed must
also have enough of the item's other pairs.  Around the seeds, a Smith-Waterman
alignment of the words then finds the best matching passage; replaced, added and
missing words lower its score but don't end it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.text_arrays import TextBuffer, mix, small_slices

#: Share of the best possible score from which a passage counts as a copy.
MIN_SCORE = 0.5
#: Items are matched in blocks of about this much text; each block is sent to all executors.
BLOCK_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1
_FILTER_BITS = 22


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, without case and punctuation, and where each text begins.
    Upper case comes first because some letters, such as the dotless i, only meet there."""
    folded = [None if text is None else text.upper().casefold() for text in texts.to_pylist()]
    buffer = TextBuffer(pa.array(folded, pa.large_string()), fold=True)
    starts, ends, firsts = buffer.words()
    return buffer.hash_spans(starts, ends), firsts


def word_pairs(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of words that are neighbours or have one word between them,
    inside one text, and where each pair starts."""
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    found = []
    for step in (1, 2):
        at = np.flatnonzero(owner[step:] == owner[:-step])
        found.append((mix(hashes[at]) + hashes[at + step], at))
    pairs, at = map(np.concatenate, zip(*found))
    return pairs, at


def needed_links(n_words: int, min_score: float) -> int:
    """Pairs that any passage of ``min_score`` shares with an item of ``n_words`` words.

    Between two matches in a row that are further apart than a pair, at least two words
    are edited, which costs as much as a match brings.  So a score of ``2 + 2 * links``
    is the most that ``links`` closer ones allow, and each begins at another word."""
    return math.ceil(min_score * n_words - 1)


class Lookup:
    """Sorted hashes with a quick first test that most other hashes fail."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.near = np.zeros(1 << _FILTER_BITS, bool)
        self.near[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``asked`` and one in ``hashes`` with the same hash."""
        at = np.flatnonzero(self.near[asked >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(self.hashes, asked[at], "left")
        count = np.searchsorted(self.hashes, asked[at], "right") - low
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), np.repeat(low, count) + step


@dataclass
class Seeds:
    """The rare pairs of all items: where to look them up, and the item and the place
    that each comes from."""

    lookup: Lookup
    item: np.ndarray
    place: np.ndarray


def rare_seeds(items: list[np.ndarray], known: np.ndarray, counts: np.ndarray, min_score: float) -> Seeds:
    """The pairs at the rarest words of each item, as many as it takes for every
    passage of ``min_score`` to share one.  ``counts`` says how often the corpus
    has each of the sorted hashes ``known``."""
    found = []
    for number, words in enumerate(items):
        links = needed_links(len(words), min_score)
        if links < 1:
            continue
        pairs, at = word_pairs(words, np.array([0, len(words)]))
        cost = np.bincount(at, counts[np.searchsorted(known, pairs)], len(words) - 1)
        rare = np.argsort(cost, kind="stable")[:len(words) - links]
        chosen = np.isin(at, rare)
        found.append((pairs[chosen], np.full(chosen.sum(), number), at[chosen]))
    hashes, item, place = map(np.concatenate, zip(*found)) if found else (
        np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))
    order = np.argsort(hashes, kind="stable")
    return Seeds(Lookup(hashes[order]), item[order], place[order])


class HeldPairs:
    """Which word pairs each document of a slice has.  Hash clashes may add some, but
    none is missed."""

    def __init__(self, pairs: np.ndarray, owner: np.ndarray, n_docs: int):
        self.salt = mix(np.arange(1, n_docs + 1, dtype=np.uint64))
        bits = max(_FILTER_BITS, int(8 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.held = np.zeros(1 << bits, bool)
        self.held[mix(pairs ^ self.salt[owner]) >> self.shift] = True

    def count(self, doc: int, pairs: np.ndarray, at: np.ndarray) -> int:
        """At how many words of an item a pair begins that the document has."""
        return len(np.unique(at[self.held[mix(pairs ^ self.salt[doc]) >> self.shift]]))


def highest_score(passage: np.ndarray, item: np.ndarray) -> int:
    """A score that no local alignment exceeds: every item word that the passage has
    matches, and every other one between them costs the least it can."""
    total = np.cumsum(np.concatenate([[0], np.where(np.isin(item, passage), MATCH, max(MISMATCH, GAP))]))
    return int((total - np.minimum.accumulate(total)).max())


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the passage word it ends before."""
    slope = -GAP * np.arange(1, len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum.accumulate(np.maximum(row, 0) + slope) - slope
        above = np.concatenate([[0], row])
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax()) + 1
    return best, end


def matches_in(words: np.ndarray, item: np.ndarray, offsets: np.ndarray, min_score: float) -> tuple[float, int, int]:
    """Best score from ``min_score`` on and its span, for one item in one document.
    ``offsets`` says where the item would begin for each shared seed; near ones are
    aligned together."""
    offsets = np.unique(offsets)
    # A passage of that score has no more added or missing words than this.
    margin = math.ceil(2 * len(item) * (1 - min_score)) + 1
    best = (0.0, 0, 0)
    for group in np.split(offsets, np.flatnonzero(np.diff(offsets) > margin) + 1):
        begin = max(0, int(group[0]) - margin)
        passage = words[begin:int(group[-1]) + len(item) + margin]
        if highest_score(passage, item) / (MATCH * len(item)) < max(min_score, best[0]):
            continue
        score, end = align(passage, item)
        if score / (MATCH * len(item)) > best[0]:
            _, back = align(passage[:end][::-1], item[::-1])
            best = (score / (MATCH * len(item)), begin + end - back, begin + end)
    return best


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, item_id, score, first_word, end_word``, one row for each document
    that holds an item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  The span counts the document's words without
    punctuation.  Null and empty texts match nothing, nor do items of so few words
    that a single one reaches ``min_score`` (one or two at 0.5).  Repeated rows are matched each on its own.
    """
    items = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    found = None
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block)
        leaks = _leaks_of_block(docs, part, min_score)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _pair_counts(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often the documents have each of the sorted pair hashes ``known``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(shared.value)
        counts = np.zeros(len(shared.value), np.int64)
        for rows in small_slices(batches):
            pairs, _ = word_pairs(*word_hashes(rows.column("text")))
            counts += np.bincount(lookup.find(pairs)[1], minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": counts[seen]})

    totals = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(known), np.int64)
    counts[totals.column("pair").to_numpy()] = totals.column("n").to_numpy()
    return counts


def _leaks_of_block(docs: DataFrame, items: DataFrame, min_score: float) -> DataFrame:
    rows = items.toArrow()
    ids = rows.column("item_id").to_pylist()
    hashes, firsts = word_hashes(pa.array(rows.column("text").to_pylist(), pa.string()))
    words_of = [hashes[a:b] for a, b in zip(firsts, firsts[1:])]
    known = np.unique(word_pairs(hashes, firsts)[0])
    seeds = rare_seeds(words_of, known, _pair_counts(docs, known), min_score)
    shared = docs.sparkSession.sparkContext.broadcast((seeds, words_of, ids))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, words_of, ids = shared.value
        pairs_of = [word_pairs(words, np.array([0, len(words)])) for words in words_of]
        for slice_ in small_slices(batches):
            hashes, firsts = word_hashes(slice_.column("text"))
            pairs, at = word_pairs(hashes, firsts)
            owners = np.searchsorted(firsts, at, "right") - 1
            held = HeldPairs(pairs, owners, slice_.num_rows)
            hit, seed = seeds.lookup.find(pairs)
            position, owner = at[hit], owners[hit]
            candidate = owner * len(ids) + seeds.item[seed]
            order = np.argsort(candidate, kind="stable")
            found = []
            for hits in np.split(order, np.flatnonzero(np.diff(candidate[order])) + 1) if len(order) else ():
                doc, item = int(owner[hits[0]]), int(seeds.item[seed[hits[0]]])
                if held.count(doc, *pairs_of[item]) < needed_links(len(words_of[item]), min_score):
                    continue
                offsets = position[hits] - firsts[doc] - seeds.place[seed[hits]]
                score, begin, end = matches_in(hashes[firsts[doc]:firsts[doc + 1]], words_of[item], offsets,
                                               min_score)
                if score >= min_score:
                    found.append((slice_.column("doc_id")[doc].as_py(), ids[item], score, begin, end))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*found), _LEAK)], list(_LEAK_NAMES))

    return docs.mapInArrow(match, "doc_id long, item_id long, score double, first_word long, end_word long")


_LEAK_NAMES = ("doc_id", "item_id", "score", "first_word", "end_word")
_LEAK = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
