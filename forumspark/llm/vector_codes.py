"""Compression of vectors to one code byte per part, with codebooks searched through a near-neighbour tree.

Components become whole numbers, so that every distance and every tie is
exact.  Each vector is cut into equal parts and each part is written as the
number of its codebook's nearest entry.  The entries are searched through a
geometric near-neighbour access tree: a node keeps, for each of its split points, the
range of distances to the entries under every other one, and a query's
distance to a split point rules out all subtrees whose range lies too far away.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.operators.broadcast import broadcast_if_small
from forumspark.sources.tables import read_table, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
# Whole components beyond this have no code: squared distances would leave 64 bits.
LARGEST = 1 << 24
# Split points of a tree node, and components held as whole numbers at a time.
SPLITS = 8
COMPONENTS = 1 << 21


@dataclass
class Node:
    """``splits`` are entry numbers; ``low`` and ``high`` [i, j] bound the distances from split i to all entries under split j."""
    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    below: list[Node | None]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """The tree over the rows of ``entries``, split points far from each other."""
    members = np.arange(len(entries)) if members is None else members
    chosen, nearest = [0], _squares(entries[members], entries[members[0]])
    away = [nearest]
    while len(chosen) < min(SPLITS, len(members)):
        nearest = np.where(np.isin(np.arange(len(members)), chosen), -1, nearest)
        chosen.append(int(nearest.argmax()))
        away.append(_squares(entries[members], entries[members[chosen[-1]]]))
        nearest = np.minimum(nearest, away[-1])
    away = np.array(away)
    owner = away.argmin(axis=0)
    owner[chosen] = np.arange(len(chosen))
    far = np.sqrt(away.astype(np.float64))
    groups = [np.flatnonzero(owner == j) for j in range(len(chosen))]
    low = np.column_stack([far[:, g].min(axis=1) for g in groups])
    high = np.column_stack([far[:, g].max(axis=1) for g in groups])
    rest = [members[g[~np.isin(g, chosen)]] for g in groups]
    return Node(members[chosen], low, high, [build_tree(entries, r) if len(r) else None for r in rest])


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every query the nearest entry's number, the lowest among equals, and its squared distance."""
    best = np.zeros(len(queries), np.int64)
    least = np.full(len(queries), np.iinfo(np.int64).max)
    pending = [(tree, np.arange(len(queries)))]
    while pending:
        node, rows = pending.pop()
        open_to = np.ones((len(rows), len(node.splits)), bool)
        for i, entry in enumerate(node.splits):
            at = np.flatnonzero(open_to[:, i])
            who = rows[at]
            square = _squares(queries[who], entries[entry])
            closer = (square < least[who]) | ((square == least[who]) & (entry < best[who]))
            best[who[closer]], least[who[closer]] = entry, square[closer]
            away, reach = np.sqrt(square.astype(np.float64))[:, None], np.sqrt(least[who].astype(np.float64))[:, None]
            # The slack outweighs all rounding, so that an entry at the very same distance is never ruled out.
            slack = 1e-9 * (1 + away + reach)
            open_to[at] &= (node.low[i] - away <= reach + slack) & (away - node.high[i] <= reach + slack)
        pending += [(child, rows[open_to[:, j]]) for j, child in enumerate(node.below) if child is not None and open_to[:, j].any()]
    return best, least


def _whole(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors (its last column) as rows of whole numbers."""
    step = max(1, COMPONENTS // width)
    for start in range(0, batch.num_rows, step):
        piece = batch.slice(start, step)
        values = piece.column(piece.num_columns - 1).flatten().to_numpy().astype(np.float64)
        yield piece, np.floor(values * SCALE).astype(np.int64).reshape(-1, width)


def _coder(books: list[np.ndarray]) -> Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """A function that gives each part of whole vectors with its entry numbers and squared distances."""
    trees = [build_tree(b) for b in books]
    ends = np.cumsum([0, *(b.shape[1] for b in books)])

    def code(vectors):
        for book, tree, start, end in zip(books, trees, ends, ends[1:]):
            part = np.ascontiguousarray(vectors[:, start:end])
            yield part, *nearest_entries(tree, book, part)
    return code


def _sums(books: list[np.ndarray]) -> Callable:
    """Per task: count and component sums of the parts at every codebook entry that is used."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, width = _coder(books), sum(b.shape[1] for b in books)
        total = [np.zeros((len(b), 1 + b.shape[1]), np.int64) for b in books]
        for batch in batches:
            for _, vectors in _whole(batch, width):
                for into, (part, entry, _) in zip(total, code(vectors)):
                    order = np.argsort(entry, kind="stable")
                    used, first = np.unique(entry[order], return_index=True)
                    rows = np.column_stack([np.ones(len(part), np.int64), part])
                    into[used] += np.add.reduceat(rows[order], first, axis=0)
        for number, sums in enumerate(total):
            used = np.flatnonzero(sums[:, 0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), number, np.int32)), pa.array(used.astype(np.int32)),
                 pa.array(list(sums[used]), pa.list_(pa.int64()))], ["part", "entry", "sums"])
    return run


def _codes(books: list[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, width = _coder(books), sum(b.shape[1] for b in books)
        for batch in batches:
            for piece, vectors in _whole(batch, width):
                found = list(code(vectors))
                numbers = np.column_stack([entry for _, entry, _ in found]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(1), pa.array([row.tobytes().hex() for row in numbers]),
                     pa.array(sum(square for _, _, square in found))], ["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors and the codebooks: ((vec_id, label, code, error), one array of entries per part).

    ``vectors`` has (vec_id, embedding, label).  Rows without a vector, or with a
    null or non-finite component, are dropped.  The vector length is that of the
    smallest vec_id kept; vectors of another length, empty ones and those with
    a component beyond 16,384 keep their row with a null code and error.  When the
    length doesn't divide by ``parts``, the first parts are one longer.  Codebooks start as the parts of the
    ``entries`` (256 at most) smallest vec_ids, equal ids in order of their vectors and null ones last.
    Repeated rows count each time; no rows give no rows and no codebooks; further columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.abs(x) < LARGEST // SCALE)
    order = F.col("vec_id").asc_nulls_last(), F.col("embedding")
    first = kept.where(usable).orderBy(*order).select("embedding").first()
    missing = F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")
    if first is None:
        return kept.select("vec_id", "label", *missing), []
    usable &= F.size("embedding") == len(first.embedding)
    rows = kept.where(usable)
    # The first vectors alone reach Spark's driver: as many as a codebook has entries.
    start = np.array([r.embedding for r in rows.orderBy(*order).limit(entries).select("embedding").collect()], np.float64)
    books = [np.ascontiguousarray(b) for b in np.array_split(np.floor(start * SCALE).astype(np.int64), parts, axis=1)]
    for _ in range(rounds):
        found = (rows.select("embedding").mapInArrow(_sums(books), "part int, entry int, sums array<long>")
                 .select("part", "entry", F.posexplode("sums").alias("place", "x"))
                 .groupBy("part", "entry", "place").agg(F.sum("x").alias("x")))
        sums = [np.zeros((len(b), 1 + b.shape[1]), np.int64) for b in books]
        for r in found.collect():  # one row per component of the codebooks
            sums[r.part][r.entry, r.place] = r.x
        books = [np.where(s[:, :1] > 0, s[:, 1:] // np.maximum(s[:, :1], 1), b) for s, b in zip(sums, books)]
    coded = rows.select("vec_id", "label", "embedding").mapInArrow(
        _codes(books), f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, code string, error long")
    return coded.union(kept.where(~usable).select("vec_id", "label", *missing)), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and squared error of every vector, the errors summed per label, and the codebooks' digest."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(broadcast_if_small(per_label), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")))
