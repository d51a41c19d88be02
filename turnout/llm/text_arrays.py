"""Words and shingles of a text column as flat numpy arrays.

The texts of an Arrow batch lie end to end in one byte buffer.  These helpers
find and hash words over the whole buffer at once, so that jobs that
look at every word of a corpus run without a Python step per word.  Words are
runs of bytes other than the ASCII white space 0x09-0x0D and 0x20.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FOLD = np.where([chr(b).isalnum() or b > 127 for b in range(256)], _LOWER, 32).astype(np.uint8)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S29, _S32 = np.uint64(29), np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that later sums and comparisons see even bits."""
    values = values * _M1
    values ^= values >> _S29
    values *= _M2
    values ^= values >> _S32
    return values


def small_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                 max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``max_bytes`` (a longer
    text comes alone), which bounds the arrays built from a slice."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            used = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, used + max_bytes, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


class TextBuffer:
    """The texts of one slice: ``data`` holds their bytes, text ``i`` lies
    between ``bounds[i]`` and ``bounds[i + 1]``.  A null text counts as empty.
    ``lower`` lower-cases A-Z, ``fold`` also makes ASCII punctuation blank."""

    def __init__(self, texts: pa.Array, lower: bool = False, fold: bool = False):
        joined = pc.fill_null(texts.cast(pa.large_string()), "")
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
        raw = joined.buffers()[2]
        size = int(bounds[-1] - bounds[0])
        data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if size else np.empty(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.data = _FOLD[data] if fold else _LOWER[data] if lower else data
        self.n_texts = len(joined)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the byte flags are set in each text."""
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[self.bounds])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and where each text's words begin."""
        if not len(self.data):
            none = np.empty(0, np.int64)
            return none, none, np.zeros(self.n_texts + 1, np.int64)
        space = _SPACE[self.data]
        before = np.concatenate([[True], space[:-1]])
        after = np.concatenate([space[1:], [True]])
        inner = self.bounds[(self.bounds > 0) & (self.bounds < len(space))]
        before[inner] = True
        after[inner - 1] = True
        starts = np.flatnonzero(~space & before)
        ends = np.flatnonzero(~space & after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, read eight at a time."""
        if not len(starts):
            return np.empty(0, np.uint64)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), "<u8", buffer=padded, strides=(1,))
        left = ends - starts
        hashes = mix((eights[starts] & _KEEP[np.minimum(left, 8)]) ^ (left.astype(np.uint64) * _M2))
        going, done = np.flatnonzero(left > 8), 8
        while len(going):
            piece = eights[starts[going] + done] & _KEEP[np.minimum(left[going] - done, 8)]
            hashes[going] = mix(hashes[going] ^ piece) + _M1
            done += 8
            going = going[left[going] > done]
        return hashes


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie inside one text, and where
    each run starts; ``firsts`` is where each text's words begin."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = hashes[:n].copy()
    for step in range(1, size):
        rolled = mix(rolled) + hashes[step:step + n]
    inside = np.ones(n, bool)
    for back in range(1, size):
        cut = firsts[1:-1] - back
        inside[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(inside)
    return rolled[at], at


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's set of ``size``-word shingles as sorted hashes, A-Z lower-cased.
    A text with fewer words has its whole word sequence as one shingle, a text
    without words none."""
    buffer = TextBuffer(texts, lower=True)
    starts, ends, firsts = buffer.words()
    hashes = buffer.hash_spans(starts, ends)
    rolled, at = windows(hashes, firsts, size)
    cuts = np.searchsorted(at, firsts)
    sets = []
    for i in range(buffer.n_texts):
        n_words = firsts[i + 1] - firsts[i]
        if n_words >= size:
            found = np.sort(rolled[cuts[i]:cuts[i + 1]])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif n_words:
            whole = np.full(1, n_words, np.uint64)
            for h in hashes[firsts[i]:firsts[i + 1]]:
                whole = mix(whole ^ h)
            sets.append(whole)
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
