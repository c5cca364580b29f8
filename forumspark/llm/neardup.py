"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its five-word shingles.  Documents with equal sets
form one class.  The signature of each class is written in many value orders,
one per tree; sorted by such an order, similar classes lie side by side.  Pairs
with a long common prefix are candidates: all pairs of a small region, while a
crowded region is searched at a greater depth and linked through its direct
neighbours.  Signatures discard unlike pairs, and links are confirmed on the
full shingle sets.  What crowded regions leave apart is compared by an exact
join on each set's rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumspark.operators.broadcast import broadcast_if_small
from forumspark.operators.graph import connected_components
from forumspark.sources.tables import read_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.75
TREES = 32
VALUES = 128
# Leading signature values that a candidate pair shares in some tree, and those that a tree sorts by.
LEAST_DEPTH, DEPTH = 4, 8
# Classes in a region up to which all its pairs are candidates.
REGION = 16
# Four standard errors of the similarity that a signature estimates.
SLACK = 0.15
# Document ids sent whole to every task at most (8 bytes each).
MAX_IDS = 4_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Distinct 64-bit hashes of a text's five-word shingles, in ascending order.

    A-Z is lower-cased and words are split at ASCII white space.  Fewer than
    five words are one shingle; without words there is none.
    """
    from xxhash import xxh3_64_intdigest
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    each = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    with np.errstate(over="ignore"):
        mixed = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ each[i:len(mixed) + i]) * _STEP
            mixed ^= mixed >> np.uint64(29)
        mixed *= _MIX
        return np.unique(mixed ^ (mixed >> np.uint64(32)))


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the smallest hash under each of 128 functions."""
    low = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(shingles), 512):
            np.minimum(low, (shingles[start:start + 512, None] * _FACTORS).min(axis=0), out=low)
        return ((low * _MIX) >> np.uint64(48)).astype(">u2").tobytes()


def _texts(batches: Iterator[pa.RecordBatch], rows: int = 64) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Pieces of the batches, small enough that long texts and their sets fit in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            yield piece, piece.column(1).cast(pa.binary()).to_pylist()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh3_128_digest
    for batch, texts in _texts(batches):
        # One set at a time: those of many long texts would not fit.
        rows = []
        for text in texts:
            shingles = shingle_hashes(text)
            rows.append((len(shingles), *((xxh3_128_digest(shingles.tobytes()), signature(shingles)) if len(shingles) else (None, None))))
        sizes, keys, signatures = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _texts(batches):
        sets = [shingle_hashes(t).view(np.int64) for t in texts]
        ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(sets))], ["id", "shingles"])


def prefix_neighbours(keys: np.ndarray, region: int = REGION) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers that are candidates among sorted keys of ``DEPTH`` values.

    A pair counts when it shares a prefix of at least ``LEAST_DEPTH`` values
    and the rows that share this prefix number ``region`` at most; direct
    neighbours count in larger regions too.
    """
    n = len(keys)
    if n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    common = (np.cumprod(keys[1:] == keys[:-1], axis=1)).sum(axis=1)
    crowd = np.zeros((DEPTH + 1, n), np.int64)
    for depth in range(LEAST_DEPTH, DEPTH + 1):
        run = np.concatenate([[0], np.cumsum(common < depth)])
        crowd[depth] = np.bincount(run)[run]
    left, right = [], []
    at, shared = np.arange(n - 1), common
    for gap in range(1, region):
        keep = shared >= LEAST_DEPTH
        at, shared = at[keep], shared[keep]
        if not len(at):
            break
        good = at if gap == 1 else at[crowd[shared, at] <= region]
        left.append(good)
        right.append(good + gap)
        inside = at + gap < n - 1
        at, shared = at[inside], shared[inside]
        shared = np.minimum(shared, common[at + gap])
    return np.concatenate(left or [at]), np.concatenate(right or [at])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among rows sorted by (tree, key); the last rows of a batch are seen again with the next."""
    keys, ids = np.empty((0, DEPTH + 1), ">u2"), np.empty(0, np.int64)
    for batch in batches:
        tree = batch.column(0).to_numpy().astype(">u2")
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u2").reshape(-1, DEPTH)
        keys = np.concatenate([keys, np.column_stack([tree, values])])
        ids = np.concatenate([ids, batch.column(2).to_numpy()])
        # Rows of different trees share nothing: the tree's number stands in for every value then.
        apart = keys[:, 1:].astype(np.uint32) + (keys[:, :1].astype(np.uint32) << np.uint32(16))
        a, b = prefix_neighbours(apart)
        pair = np.unique(np.stack([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b])], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1])], ["a", "b"])
        keys, ids = keys[-REGION:], ids[-REGION:]


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            one, two = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, VALUES) for i in (2, 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array((one == two).mean(axis=1))], ["a", "b", "guess"])


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach ``similarity``."""
    other = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = other.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    # Whole numbers, so that a pair at the very threshold counts.
    percent = F.lit(round(similarity * 100))
    return both.where(shared * 100 >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _apart(pairs: DataFrame, group: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends are in different components."""
    return (pairs.join(group.select(F.col("node").alias("a"), F.col("component").alias("group_a")), "a")
            .join(group.select(F.col("node").alias("b"), F.col("component").alias("group_b")), "b")
            .where("group_a != group_b").select("a", "b"))


def _rarest_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """Enough of each set's rarest shingles that two sets within ``similarity`` have one in common: (id, size, turn, spread, shingle).

    ``turn`` is the shingle's place in its set, rarest first.  ``spread`` is the mean number of sets that a set's shingles stand in.
    Shingles of one set only are left out.
    """
    each = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counted = each.join(each.groupBy("shingle").agg(F.count("*").alias("n")), "shingle")
    of_set = Window.partitionBy("id")
    # Two such sets share at least this part of either, rounded up.
    shared = F.ceil(F.col("size") * round(similarity * 100) / 100)
    return (counted.withColumns({"turn": F.row_number().over(of_set.orderBy("n", "shingle")), "spread": F.avg("n").over(of_set)})
            .where((F.col("turn") <= F.col("size") - shared + 1) & (F.col("n") > 1)).select("id", "size", "turn", "spread", "shingle"))


def _central_pairs(rare: DataFrame, group: DataFrame) -> DataFrame:
    """Each set with the most widely shared one among those that have a rare shingle in common with it.

    Edited copies of one original meet in it, so that few pairs link them.
    """
    centre = rare.groupBy("shingle").agg(F.max_by("id", F.struct("spread", -F.col("id"))).alias("centre"))
    pairs = rare.join(centre, "shingle").where("id != centre")
    return _apart(pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct(), group)


def _remaining_pairs(rare: DataFrame, group: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different components that may reach ``similarity`` by their rarest shingle in common.

    Two sets that need n shingles in common have at least n - 1 others behind
    the rarest of these, in either set.  Edited copies that are too far from
    their original differ from each other before they come to its shingles, so
    they rarely meet here.
    """
    rows = stored(rare.join(group, F.col("id") == F.col("node")).select("shingle", "id", "size", "turn", "component"), "rare-shingles")
    # Sets of a shingle's largest component are met by the others only, never by each other.
    largest = (rows.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.min("size").alias("least")).groupBy("shingle")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.min("least").alias("least"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    percent = round(similarity * 100)

    def enough(size: Column, other_size: Column, left: Column) -> Column:
        """Whether ``left`` shingles in common suffice for two sets of these sizes."""
        return left * (100 + percent) >= (size + other_size) * percent

    # A partner has at least the smallest size there is, and the part of this one's that the similarity asks for.
    left = F.col("size") - F.col("turn") + 1
    partner = F.greatest("least", F.ceil(F.col("size") * percent / 100))
    rows = rows.join(largest, "shingle").where(enough(F.col("size"), partner, left)).withColumn("left", left)
    others = rows.where("component != largest").select(
        "shingle", F.col("id").alias("other"), F.col("size").alias("other_size"), F.col("left").alias("other_left"), F.col("component").alias("other_component"))
    near = enough(F.col("size"), F.col("other_size"), F.least("left", "other_left"))
    once = (F.col("component") == F.col("largest")) | (F.col("id") < F.col("other"))
    return (others.join(rows, "shingle").where((F.col("component") != F.col("other_component")) & once & near)
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group near-duplicate documents: (doc_id, n_shingles, component_id, kept).

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``similarity``; ``component_id`` is the smallest doc_id reachable over
    links and ``kept`` marks that document.  A pair at 0.75 shares four leading
    values in one of the 32 trees with a probability above 0.9999; where more
    than 16 classes share them, all that are still apart are compared.  A text that
    is null or has no word is linked with nothing and kept.  Rows that repeat a
    doc_id with one text come out alike; a null doc_id keeps its row, unlinked.
    Further columns are not read.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures")
    named = signed.where("doc_id is not null and set_key is not null")
    classes = stored(named.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature")), "classes")

    # One row per class and tree; the tree's order starts at its own four values and wraps around.
    width = 2 * DEPTH
    round_trip = F.concat("signature", F.substring("signature", 1, width))
    forest = (classes.select("id", round_trip.alias("values"), F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
              .select("tree", F.expr(f"substring(values, tree * {2 * VALUES // TREES} + 1, {width})").alias("key"), "id"))
    pairs = (forest.repartitionByRange("tree", "key", "id").sortWithinPartitions("tree", "key", "id")
             .mapInArrow(_candidates, "a long, b long").distinct())
    signs = classes.select("id", "signature")
    guessed = stored(pairs.join(signs.select(F.col("id").alias("a"), F.col("signature").alias("of_a")), "a")
                     .join(signs.select(F.col("id").alias("b"), F.col("signature").alias("of_b")), "b")
                     .select("a", "b", "of_a", "of_b").mapInArrow(_estimate, "a long, b long, guess double")
                     .where(F.col("guess") >= similarity - SLACK), "candidate-pairs")

    region = forest.select("tree", F.expr(f"substring(key, 1, {2 * LEAST_DEPTH})").alias("start"), "id")
    crowded = stored(region.groupBy("tree", "start").count().where(F.col("count") > REGION).select("tree", "start"), "crowded-regions")
    crowd = stored(region.join(broadcast_if_small(crowded), ["tree", "start"], "left_semi").select("id").distinct(), "crowded-ids")

    ids = stored(guessed.select(F.col("a").alias("doc_id")).union(guessed.select("b")).union(crowd).distinct(), "candidate-ids")
    sets = stored(docs.select("doc_id", "text").join(broadcast_if_small(ids, MAX_IDS), "doc_id", "left_semi")
                  .mapInArrow(_shingles, "id long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")
    # First each class with its likeliest partner; then only pairs that this leaves in different components.
    first = guessed.groupBy("b").agg(F.max_by("a", F.struct("guess", -F.col("a"))).alias("a")).select("a", "b")
    links = stored(_confirmed(first, sets, similarity), "links")
    group = connected_components(ids.select(F.col("doc_id").alias("node")), links)
    group = stored(group, "groups")
    apart = _apart(guessed, group)
    any_crowd = not crowd.isEmpty()
    if any_crowd:
        rare = stored(_rarest_shingles(sets.join(broadcast_if_small(crowd, MAX_IDS), "id", "left_semi"), similarity), "rarest-shingles")
        apart = apart.union(_central_pairs(rare, group)).distinct()
    links = stored(links.union(_confirmed(apart, sets, similarity)), "links")
    group = stored(connected_components(ids.select(F.col("doc_id").alias("node")), links), "groups")
    if any_crowd:
        links = links.union(_confirmed(_remaining_pairs(rare, group, similarity), sets, similarity))
        group = stored(connected_components(ids.select(F.col("doc_id").alias("node")), links), "groups")

    found = stored(classes.join(group, F.col("id") == F.col("node"), "left")
                   .select("set_key", F.coalesce("component", "id").alias("component_id")), "class-components")
    return (signed.drop("signature").join(found, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component_id")), "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
