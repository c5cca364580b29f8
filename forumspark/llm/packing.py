"""Packing tokenised documents into training rows of fixed length.

Documents are placed in decreasing length, each in the open row whose free
space fits it best; a segment tree over free space finds that row.  A document
longer than a row is cut into full rows and a rest, so that no token is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forumspark.llm.pieces import WordTable, model_path, slices
from forumspark.sources.tables import read_table, stored

ROW_TOKENS = 2048
# Tokens held and packed together in one task; larger blocks fill rows slightly better.
BLOCK_TOKENS = 4_000_000


class FreeSpace:
    """A segment tree over free-space values that counts the open rows of each."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, space: int, by: int) -> None:
        node = self.size + space
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, space: int, row: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (space, row) with the smallest space of at least ``least``."""
        node = self.size + least
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.size
        self._add(space, -1)
        return space, self.rows[space].pop()


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers: best fit in decreasing length, ties in given order."""
    rows: list[list[int]] = []
    free = FreeSpace(capacity)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        space, row = free.take(lengths[piece]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if space > lengths[piece]:
            free.put(space - lengths[piece], row)
    return rows


PACKED = ("block string, row int, n_tokens int, token_bytes binary, segment_ends array<int>, "
          "position_resets array<int>, doc_ids array<long>, doc_starts array<int>")
_PACKED_ARROW = pa.schema([
    ("block", pa.string()), ("row", pa.int32()), ("n_tokens", pa.int32()), ("token_bytes", pa.binary()),
    ("segment_ends", pa.list_(pa.int32())), ("position_resets", pa.list_(pa.int32())),
    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32()))])


def _pack(held: list[tuple[int | None, np.ndarray]], row_tokens: int, pad_id: int, width: str, block: str) -> Iterator[pa.RecordBatch]:
    pieces = [(doc, start, ids[start:start + row_tokens]) for doc, ids in held for start in range(0, len(ids), row_tokens)]
    out = []
    for number, row in enumerate(best_fit([len(p[2]) for p in pieces], row_tokens)):
        inside = [pieces[i] for i in row]
        ends = np.cumsum([len(p[2]) for p in inside])
        ids = np.full(row_tokens, pad_id, width)
        ids[:ends[-1]] = np.concatenate([p[2] for p in inside])
        out.append({"block": block, "row": number, "n_tokens": int(ends[-1]), "token_bytes": ids.tobytes(),
                    "segment_ends": [0, *ends.tolist()], "position_resets": [0, *ends[:-1].tolist()],
                    "doc_ids": [p[0] for p in inside], "doc_starts": [p[1] for p in inside]})
        if len(out) == 500:
            yield pa.RecordBatch.from_pylist(out, _PACKED_ARROW)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, _PACKED_ARROW)


def pack_documents(docs: DataFrame, model_file: str | None = None, row_tokens: int = ROW_TOKENS,
                   block_tokens: int = BLOCK_TOKENS, pad_id: int = 0) -> DataFrame:
    """Packed training rows of all documents.

    Every row holds ``row_tokens`` ids in ``token_bytes``, padded with
    ``pad_id`` after its ``n_tokens`` tokens: little-endian, of two bytes each,
    or four when the vocabulary has over 65,536 pieces.  ``segment_ends`` has the cumulative segment lengths
    from 0, ``position_resets`` the places where positions start again at 0,
    and ``doc_ids`` with ``doc_starts`` name each segment's document and its
    offset there.  Each document ends with the model's end id, so a null or
    empty text is one token.  Blocks of ``block_tokens`` are packed apart, in
    the task that reads them, and nothing is shuffled; ``block`` is named after
    the task's split and the block's number in it.  A longer document forms a
    block by itself.  Repeated and null doc_ids are packed as they come;
    further columns are not read.  No rows give no rows.
    """
    with open(model_file or model_path(), "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        split = TaskContext.get().partitionId()
        table = WordTable(model)
        end = np.array([table.model.eos_id()], np.int32)
        width = "<u2" if table.model.vocab_size() <= 1 << 16 else "<u4"
        held, tokens, block = [], 0, 0
        for batch in slices(batches):
            for doc, ids in zip(batch.column(0).to_pylist(), table.encode_all(batch.column(1).to_pylist())):
                ids = np.concatenate([ids, end])
                if held and tokens + len(ids) > block_tokens:
                    yield from _pack(held, row_tokens, pad_id, width, f"{split}-{block}")
                    held, tokens, block = [], 0, block + 1
                held.append((doc, ids))
                tokens += len(ids)
        if held:
            yield from _pack(held, row_tokens, pad_id, width, f"{split}-{block}")

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)


def write_packed(packed: DataFrame, name: str = "packed-tokens") -> DataFrame:
    """Write packed rows under the shared folder; returns the written table.

    One Parquet row holds one matrix row, so a loader maps ``token_bytes`` to a
    vector without decoding lists.
    """
    return stored(packed, name)


def packed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed training rows, written and read back."""
    return write_packed(pack_documents(read_table(spark, data_dir, "documents")))
