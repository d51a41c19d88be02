"""Pack tokenised documents into rows of equal length for training.

Documents are encoded and packed in the task that reads them, so tokens never
cross the network.  A document longer than a row is cut into row-sized pieces.
The pieces of a block of documents are placed from the longest to the shortest,
each into the row where the least room stays free.  A segment tree over the free
room finds that row in a logarithmic number of steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.byte_bpe import PATTERN, token_arrays
from turnout.llm.text_arrays import small_slices

ROW_TOKENS = 2048
#: Documents are packed together in blocks of about this many tokens, which bounds a task's memory.
BLOCK_TOKENS = 4_000_000
#: The tokenizer library runs out of stack on very long white space, so texts with that much go another way.
_LONG_SPACE = re.compile(r"\s{20000}")


class FreeRoom:
    """Rows by their free room, with a search for the least room that suffices.

    Leaf ``r`` of the tree tells whether a row with ``r`` free tokens exists, an
    inner node whether any of its leaves does."""

    def __init__(self, most: int):
        self.first = 1 << most.bit_length()
        self.any = bytearray(2 * self.first)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        node = room + self.first
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a row and its room, the least that holds ``size``."""
        node = size + self.first
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.first:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.first
        row = self.rows[room].pop()
        if not self.rows[room]:
            while node:
                self.any[node] = 0
                if node > 1 and self.any[node ^ 1]:
                    break
                node >>= 1
        return row, room


def best_fit(sizes: list[int], row_tokens: int) -> list[list[int]]:
    """Numbers of the pieces in each row, by best fit in order of falling size."""
    rows: list[list[int]] = []
    free = FreeRoom(row_tokens)
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = free.take(sizes[piece])
        if found is None:
            found = len(rows), row_tokens
            rows.append([])
        rows[found[0]].append(piece)
        free.add(found[0], found[1] - sizes[piece])
    return rows


def _pack(pieces: list[tuple[int, int, np.ndarray]], row_tokens: int, pad: int, width: str) -> pa.RecordBatch:
    packed = []
    for row in best_fit([len(ids) for _, _, ids in pieces], row_tokens):
        docs, begins, ids = zip(*(pieces[i] for i in row))
        ends = np.cumsum([0, *map(len, ids)])
        tokens = np.full(row_tokens, pad, width)
        tokens[:ends[-1]] = np.concatenate(ids)
        positions = np.arange(row_tokens)
        positions -= np.repeat([*ends[:-1], ends[-1]], np.diff([*ends, row_tokens]))
        packed.append((docs, begins, ends.astype(np.int32), tokens.tobytes(), positions.astype("<u4").tobytes()))
    columns = zip(*packed)
    kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds)],
        ["doc_ids", "doc_offsets", "cumulative_lengths", "token_ids", "position_ids"])


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], row_tokens: int = ROW_TOKENS, pad: int = 0,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each packed row of ``row_tokens`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Of the result,
    ``doc_ids`` and ``doc_offsets`` name each piece's document and its first token
    there, ``cumulative_lengths`` the pieces' ends after a leading 0.  ``token_ids``
    holds the row's ids as little-endian numbers of two bytes, or of four for
    vocabularies over 65,536, with ``pad`` at the end; ``position_ids`` holds
    four-byte positions that start again at 0 for each piece and the padding.  Null
    and empty texts have no tokens and appear in no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    width = "<u2" if max(ranks.values()) < 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        pieces, held = [], 0
        for rows in small_slices(batches):
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                text = text or ""
                ids = (token_arrays([text], shared.value)[0].astype(width) if _LONG_SPACE.search(text)
                       else np.array(encoding.encode_ordinary(text), width))
                pieces += [(doc_id, at, ids[at:at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                held += len(ids)
            if held >= block_tokens:
                yield _pack(pieces, row_tokens, pad, width)
                pieces, held = [], 0
        if pieces:
            yield _pack(pieces, row_tokens, pad, width)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pack, "doc_ids array<long>, doc_offsets array<long>, cumulative_lengths array<int>, "
              "token_ids binary, position_ids binary")
