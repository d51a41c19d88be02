"""Byte-level BPE encoding and decoding of whole texts.

A rank file gives every token's bytes and rank; the rank is also its id.  A text
is split by a pattern, and each piece is merged by itself.  All different new
pieces of a batch are merged together: pieces of similar length are the rows of
one padded matrix of token ids, and in each round every row merges its leftmost
pair of lowest rank.  A pair's merged id comes from a hash table in two arrays,
and the matrix is compacted once half of its rows have no pair left.  A worker
remembers what each piece became, so that common words are merged once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.text_arrays import small_slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer pieces are merged one by one with a heap: a padded row would be all work for few merges.
LONG_PIECE = 256
#: A worker forgets its pieces when it would remember more than this many.
MAX_REMEMBERED = 400_000
_MATRIX_CELLS = 1 << 20
_NONE = np.int64(2 ** 31)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a line has base64 bytes and a number.
    ``path`` may lie on the driver's machine or on storage that Spark reads."""
    try:
        with open(path, "rb") as file:
            content = file.read()
    except FileNotFoundError:
        content = spark.read.format("binaryFile").load(path).first()["content"]
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, bytes(content).splitlines())}


class PairTable:
    """Merged id of a pair of ids, looked up for whole arrays in a hash table
    that moves a pair on by one slot until it finds a free one."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(4, int(np.ceil(np.log2(4 * len(pairs) + 4))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, _NONE)
        keys = (left << np.int64(32)) | right
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.merged[slot[placed]] = merged[placed]
            keys, merged, slot = keys[~placed], merged[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).view(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, or a number above every rank where the pair doesn't merge;
        a missing neighbour (-1) never does."""
        keys = (left.astype(np.int64) << np.int64(32)) | right
        slot = self._slot(keys)
        stored = self.keys[slot]
        found = np.where(stored == keys, self.merged[slot], _NONE)
        going = np.flatnonzero((stored != keys) & (stored >= 0))
        while len(going):
            slot[going] = (slot[going] + 1) & ((1 << self.bits) - 1)
            stored = self.keys[slot[going]]
            hit = stored == keys[going]
            found[going[hit]] = self.merged[slot[going[hit]]]
            going = going[~hit & (stored >= 0)]
        return found


class ByteBpe:
    """Encodes texts by ranks and turns ids back into bytes.  ``finish`` is applied
    to the ids of each piece before they are remembered."""

    def __init__(self, ranks: dict[bytes, int], finish: Callable[[ByteBpe, tuple[int, ...]], Any] | None = None):
        self.ranks = ranks
        self.split = regex.compile(PATTERN).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.finish = finish or (lambda _, ids: ids)
        self.remembered: dict[str, Any] = {}

    def _merge_rows(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of pieces of similar length, merged as one padded matrix.

        The matrix stands on its side: a piece is a column, so that the lowest
        pairs of all pieces are found line by line.  ``lowest`` holds, where a
        pair begins, its merged id and place in one number; ``after`` and
        ``before`` lead from a token to its neighbours past merged ones.
        """
        lengths = np.array([len(piece) for piece in pieces])
        width, n = int(lengths.max()), len(pieces)
        inside = np.arange(width + 1) < lengths[:, None]
        ids = np.full((n, width + 1), -1, np.int32)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ids = np.ascontiguousarray(ids.T)
        place = np.arange(width + 1)[:, None]
        lowest = np.full((width + 1, n), _NONE << 9)
        row, col = np.nonzero(ids[1:] >= 0)
        lowest[row, col] = (self.pairs(ids[row, col], ids[row + 1, col]) << 9) | row
        after = np.minimum(np.broadcast_to(place + 1, ids.shape), width).astype(np.int16)
        before = np.broadcast_to(place - 1, ids.shape).astype(np.int16)
        done: list[tuple[int, ...]] = [()] * n
        name = np.arange(n)

        def finish(columns: np.ndarray) -> None:
            left = ids[:, columns].T
            ends = np.cumsum((left >= 0).sum(axis=1)).tolist()
            flat, begin = left[left >= 0].tolist(), 0
            for i, end in zip(name[columns].tolist(), ends):
                done[i] = tuple(flat[begin:end])
                begin = end

        while True:
            best = lowest.min(axis=0)
            going = best < _NONE << 9
            live = np.flatnonzero(going)
            if 2 * len(live) <= len(name):
                finish(np.flatnonzero(~going))
                if not len(live):
                    return done
                ids, lowest, after, before = (x[:, live] for x in (ids, lowest, after, before))
                name, best, live = name[live], best[live], np.arange(len(live))
            best = best[live]
            at, merged = best & 511, (best >> 9).astype(np.int32)
            gone = after[at, live]
            right, left = after[gone, live], before[at, live]
            ids[at, live], ids[gone, live] = merged, -1
            after[at, live], before[right, live] = right, at
            lowest[gone, live] = _NONE << 9
            # Only the pairs on both sides of the merged token have changed.
            new = self.pairs(merged, ids[right, live])
            lowest[at, live] = (new << 9) | at
            has = np.flatnonzero(left >= 0)
            left, live = left[has], live[has]
            lowest[left, live] = (self.pairs(ids[left, live], merged[has]) << 9) | left

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one long piece, with the pairs in a heap by rank and place."""
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        ranks, end = self.ranks, len(piece)
        heap = [(rank, i, 2) for i in range(end - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i] if parts[i] else end
            if j == end or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[j] < end:
                before[after[j]] = i
            for a in (before[i], i):
                if a >= 0 and (b := after[a]) < end and (rank := ranks.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (rank, a, len(parts[a]) + len(parts[b])))
        return tuple(ranks[part] for part in parts if part)

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Ids of different pieces."""
        found: dict[str, tuple[int, ...]] = {}
        rows: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                found[piece] = (rank,)
            elif len(raw) > LONG_PIECE:
                found[piece] = self._merge_long(raw)
            else:
                rows.setdefault(-(-len(raw) // 4), []).append((piece, raw))
        for length, bucket in rows.items():
            step = max(1, _MATRIX_CELLS // (4 * length))
            for i in range(0, len(bucket), step):
                names, raw = zip(*bucket[i:i + step])
                found.update(zip(names, self._merge_rows(list(raw))))
        return found

    def encode_batch(self, texts: list[str]) -> list[list]:
        """For each text what its pieces became, in order."""
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.remembered)
        if len(self.remembered) + len(new) > MAX_REMEMBERED:
            self.remembered, new = {}, set().union(*split)
        self.remembered.update((piece, self.finish(self, ids)) for piece, ids in self.encode_pieces(new).items())
        return [list(map(self.remembered.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_worker: dict[str, Any] = {}


def _encoder(ranks: dict[bytes, int], finish: Callable) -> ByteBpe:
    """This Python worker's encoder, built once for the same ranks and use."""
    if _worker.get("ranks") is not ranks or _worker.get("finish") != finish.__name__:
        _worker.update(ranks=ranks, finish=finish.__name__, encoder=ByteBpe(ranks, finish))
    return _worker["encoder"]


def _as_array(_: ByteBpe, ids: tuple[int, ...]) -> np.ndarray:
    return np.array(ids, np.int32)


def _as_digest_parts(encoder: ByteBpe, ids: tuple[int, ...]) -> tuple[int, bytes, bytes]:
    return len(ids), b",".join(b"%d" % i for i in ids), encoder.decode(ids)


def token_arrays(texts: list[str | None], ranks: dict[bytes, int]) -> list[np.ndarray]:
    """Ids of each text, for use inside a task."""
    nothing = np.empty(0, np.int32)
    return [np.concatenate(parts) if parts else nothing
            for parts in _encoder(ranks, _as_array).encode_batch([text or "" for text in texts])]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) for every row of ``docs``
    (``doc_id``, ``text``; other columns are ignored).  Null and empty texts
    have no ids; repeated rows are encoded each."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_slices(batches):
            ids = token_arrays(rows.column("text").to_pylist(), shared.value)
            bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "ids": pa.ListArray.from_arrays(bounds, np.concatenate(ids))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``text`` for every row of ``encoded`` (``doc_id``, ``ids``).
    Null ids give a null text; bytes that aren't valid UTF-8 are replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in shared.value.items()}
        for rows in batches:
            texts = [None if ids is None else b"".join(map(tokens.__getitem__, ids)).decode(errors="replace")
                     for ids in rows.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def digest_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every text.

    ``ids_sha256`` is taken of the decimal ids joined by commas,
    ``decoded_sha256`` of the bytes that the ids decode to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, _as_digest_parts)
        for rows in small_slices(batches):
            found = []
            for parts in encoder.encode_batch([text or "" for text in rows.column("text").to_pylist()]):
                sizes, names, raw = zip(*parts) if parts else ((), (), ())
                found.append((sum(sizes), hashlib.sha256(b",".join(names)).hexdigest(),
                              hashlib.sha256(b"".join(raw)).hexdigest()))
            sizes, ids_sha256, decoded_sha256 = zip(*found)
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "n_tokens": pa.array(sizes, pa.int64()),
                "ids_sha256": ids_sha256, "decoded_sha256": decoded_sha256})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
