"""Quality rules: word counts, repetition and compression bands.

Text that repeats itself compresses far below the usual ratio; random strings,
encoded data and keyboard noise compress far above it.  The usual ratio falls
with length, so the limits fall with it.  The whole document is
compressed once and its chunks of a fixed size once more, because a long clean
document can hide a long run of one of the two.  A few neighbouring bad chunks are
such a run, however long the rest is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.text_arrays import TextBuffer, mix, small_slices, windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CHUNK_BYTES = 4096
#: At this many bytes: the lowest and the highest accepted compressed share.  Between two
#: lengths the limits follow the logarithm of the length.  The lowest ones lie 0.01 below
#: what documents of good quality reach; the highest leave room for other scripts.
RATIO_BANDS = (
    (16, 0.60, 2.50), (128, 0.60, 1.10), (256, 0.59, 0.85), (512, 0.53, 0.78), (1024, 0.495, 0.70), (2048, 0.455, 0.64),
    (4096, 0.44, 0.60), (8192, 0.415, 0.57), (16384, 0.40, 0.56), (131072, 0.36, 0.55), (1048576, 0.30, 0.55))
#: A document fails if chunks outside their band hold more than this share of its bytes,
MAX_BAD_CHUNKS = 0.2
#: or if neighbouring ones hold more bytes than this many full chunks.
MAX_BAD_RUN = 1.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_WORD_CHAR = (np.arange(256) & 0xC0) != 0x80  # all but the later bytes of a character
_WORD_CHAR[[9, 10, 11, 12, 13, 32]] = False
_MEASURES = pa.schema([
    *((name, pa.int64()) for name in (
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    ("zstd_ratio", pa.float64()), ("n_chunks", pa.int64()), ("n_bad_chunks", pa.int64()),
    ("band_failed", pa.bool_())])


@lru_cache(1 << 16)
def ratio_limits(size: int, bands: tuple[tuple[int, float, float], ...] = RATIO_BANDS) -> tuple[float, float]:
    """Lowest and highest accepted compressed share of a text of ``size`` bytes."""
    sizes, low, high = zip(*bands)
    at, places = math.log2(size), np.log2(sizes)
    return float(np.interp(at, places, low)), float(np.interp(at, places, high))


def _repeats(hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once."""
    ordered = np.sort(hashes)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(hashes), bool)
    return again[np.minimum(np.searchsorted(again, hashes), len(again) - 1)] == hashes


def text_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts that the base rules read, for every text of a slice."""
    buffer = TextBuffer(texts)
    starts, ends, firsts = buffer.words()
    owner = np.repeat(np.arange(buffer.n_texts), np.diff(firsts)).astype(np.uint64)
    rolled, at = windows(buffer.hash_spans(starts, ends), firsts, 3)
    repeated = at[_repeats(rolled ^ mix(owner[at] + np.uint64(1)))]
    covered = np.zeros(len(starts) + 1, bool)
    for step in range(3):
        covered[repeated + step] = True

    return {
        "n_words": np.diff(firsts),
        "word_chars": buffer.per_text(_WORD_CHAR[buffer.data]),
        "n_symbols": buffer.per_text(_SYMBOL[buffer.data]),
        "n_repeat_words": np.diff(np.concatenate([[0], np.cumsum(covered)])[firsts]),
    }


def count_repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    worded = [line for line in text.split(b"\n") if line.strip()]
    return len(worded) - len(set(worded))


def compression_measures(text: bytes, packer: zstandard.ZstdCompressor, chunk_bytes: int = CHUNK_BYTES,
                         bands=RATIO_BANDS, max_bad_chunks: float = MAX_BAD_CHUNKS) -> tuple[float, int, int, bool]:
    """Compressed share of the text, chunks, chunks outside the band of their length,
    and whether the text fails.  A text of one chunk is only judged as a whole.  Empty text has the share 1 and doesn't fail."""
    if not text:
        return 1.0, 0, 0, False
    ratio = len(packer.compress(text)) / len(text)
    low, high = ratio_limits(len(text), bands)
    chunks = bad = bad_bytes = run = longest = 0
    if len(text) > chunk_bytes:
        view = memoryview(text)
        for at in range(0, len(text), chunk_bytes):
            chunk = view[at:at + chunk_bytes]
            chunk_low, chunk_high = ratio_limits(len(chunk), bands)
            outside = not chunk_low <= len(packer.compress(chunk)) / len(chunk) <= chunk_high
            chunks += 1
            bad += outside
            bad_bytes += outside * len(chunk)
            run = run + len(chunk) if outside else 0
            longest = max(longest, run)
    failed = (not low <= ratio <= high or bad_bytes > max_bad_chunks * len(text)
              or longest > MAX_BAD_RUN * chunk_bytes)
    return ratio, chunks, bad, failed


def quality_measures(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bands=RATIO_BANDS,
                     max_bad_chunks: float = MAX_BAD_CHUNKS) -> DataFrame:
    """One row of counts and compression figures for each row of ``docs``
    (``doc_id``, ``text``; other columns are ignored)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for rows in small_slices(batches):
            counts = text_measures(rows.column("text"))
            texts = [text or b"" for text in rows.column("text").cast(pa.binary()).to_pylist()]
            packed = [compression_measures(text, packer, chunk_bytes, bands, max_bad_chunks) for text in texts]
            columns = {"doc_id": rows.column("doc_id"), **counts,
                       "n_dup_lines": [count_repeated_lines(text) for text in texts],
                       **dict(zip(("zstd_ratio", "n_chunks", "n_bad_chunks", "band_failed"), zip(*packed)))}
            yield pa.RecordBatch.from_pydict(columns, schema=_MEASURES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        measure, from_arrow_schema(_MEASURES))


def judge_quality(docs: DataFrame, min_words: int = MIN_WORDS,
                  max_repeat_percent: int = MAX_REPEAT_PERCENT, **limits) -> DataFrame:
    """The measures of every document with ``base_failed`` and ``kept``.

    Null and empty texts have no words, so they fail the base rule.  Repeated
    rows are judged each on its own.  An empty table gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measures = quality_measures(docs, **limits).withColumn("base_failed", failed)
    return measures.withColumn("kept", ~F.col("base_failed") & ~F.col("band_failed"))
