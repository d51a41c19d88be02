"""Predict a text's language from n-gram filters that hold all languages at once.

The filter is a Bloom filter whose slots are not single bits but masks with one
bit per language.  An n-gram of language ``l`` sets bit ``l`` in each of its
slots; the AND of an n-gram's slots is then the set of all languages that
contain it, read in one go.  A text's n-grams are looked up together, counted
per language, and corrected for the share of hits that the filter gives by
chance.  The language with the largest corrected share wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.text_arrays import TextBuffer, mix, small_slices

UNKNOWN = "und"
NGRAM_BYTES = 4
#: The filter learns from about this many documents of each language at most.
MAX_TEXTS_PER_LANGUAGE = 4000
#: and keeps this many n-grams of each, the most frequent ones.
NGRAMS_PER_LANGUAGE = 4000
SLOT_BITS = 18
N_SLOTS = 3

_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)


def letter_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte n-grams of every text and the text each belongs to.  Letters are
    lower-cased; everything else in ASCII counts as a gap, and n-grams may begin
    or end with one gap but not hold one inside."""
    texts = pa.array([None if t is None else f" {t.lower()} " for t in texts.to_pylist()], pa.large_string())
    buffer = TextBuffer(texts)
    data = _LETTER[buffer.data]
    n = len(data) - NGRAM_BYTES + 1
    if n <= 0:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    grams = np.zeros(n, np.uint32)
    for step in range(NGRAM_BYTES):
        grams = (grams << np.uint32(8)) | data[step:step + n]
    whole = np.ones(n, bool)
    for step in range(1, NGRAM_BYTES - 1):
        whole &= data[step:step + n] != 0
    at = np.flatnonzero(whole)
    return grams[at], np.searchsorted(buffer.bounds, at, "right") - 1


def slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The filter slots of each n-gram."""
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    for step in range(N_SLOTS):
        yield (hashes >> np.uint64(step * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


class LanguageFilter:
    """Slots with one bit per language and each language's rate of chance hits."""

    def __init__(self, ngrams: dict[str, np.ndarray]):
        self.languages = sorted(ngrams)
        self.masks = np.zeros((1 << SLOT_BITS, max(1, -(-len(self.languages) // 8))), np.uint8)
        for i, language in enumerate(self.languages):
            for slot in slots(ngrams[language]):
                self.masks[slot, i // 8] |= np.uint8(1 << (i % 8))
        bits = np.unpackbits(self.masks, axis=1, bitorder="little")[:, :len(self.languages)]
        self.chance = bits.mean(axis=0) ** N_SLOTS

    def shares(self, grams: np.ndarray, owners: np.ndarray, n_texts: int) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the
        language holds, less what chance alone gives."""
        found = None
        for slot in slots(grams):
            found = self.masks[slot] if found is None else found & self.masks[slot]
        bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        hits = [np.bincount(owners * 256 + found[:, i], minlength=n_texts * 256).reshape(n_texts, 256) @ bits
                for i in range(self.masks.shape[1])]
        hits = np.concatenate(hits, axis=1)[:, :len(self.languages)]
        n_grams = np.maximum(np.bincount(owners, minlength=n_texts), 1)[:, None]
        return np.clip((hits / n_grams - self.chance) / (1 - self.chance), 0, 1)


def fit_language_filter(labelled: DataFrame, max_texts: int = MAX_TEXTS_PER_LANGUAGE,
                        n_ngrams: int = NGRAMS_PER_LANGUAGE) -> LanguageFilter:
    """Learn the filter from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Reads about ``max_texts`` documents of each language, chosen by a hash of
    their id, and keeps the ``n_ngrams`` n-grams found in most of them.  Rows
    without text or language teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageFilter({})
    share = F.create_map(*(F.lit(x) for row in sizes for x in (row["lang"], max_texts / row["count"])))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_slices(batches):
            grams, owners = letter_ngrams(rows.column("text"))
            codes = rows.column("lang").dictionary_encode()
            names, code = codes.dictionary.to_pylist(), codes.indices.to_numpy()
            pairs = np.unique((owners.astype(np.uint64) << np.uint64(32)) | grams)
            of = code[(pairs >> np.uint64(32)).astype(np.int64)]
            for i, name in enumerate(names):
                found, n = np.unique(pairs[of == i] & np.uint64(0xFFFFFFFF), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([name] * len(found), pa.string()), "ngram": found.astype(np.int64), "n": n})

    counts = picked.select("text", "lang").mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(
        F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    best: dict[str, list[int]] = {}
    for row in counts.withColumn("rank", rank).where(F.col("rank") <= n_ngrams).collect():
        best.setdefault(row["lang"], []).append(row["ngram"])
    return LanguageFilter({language: np.array(ngrams, np.uint32) for language, ngrams in best.items()})


def predict_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``,
    ``text``; other columns are ignored).

    ``score`` is the winner's corrected share of n-grams, from 0 to 1.  Null
    texts and texts without a letter are ``und`` with score 0.  Equal shares go
    to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows in small_slices(batches):
            texts = rows.column("text")
            grams, owners = letter_ngrams(texts)
            lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()])
            if model.languages:
                shares = model.shares(grams, owners, len(texts))
                best = shares.argmax(axis=1)
                names = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
                score = np.where(lettered, shares[np.arange(len(texts)), best], 0.0)
            else:
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id"), "lang_pred": pa.array(names, pa.string()), "score": score})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
