"""Removing passages that repeat across documents, word by word.

A window is 20 consecutive words.  Every window contains an anchor phrase that
its own words choose, so a window can recur only where its anchor does.  Anchors
are counted first, and only windows with a recurring one are compared, by two
hashes of 96 bits in all: among 10^13 windows, chance makes two different ones
equal about once in a thousand corpora.  The words of a window seen earlier are
taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumspark.sources.tables import read_table, stored

WINDOW = 20
ANCHOR = 10
# Bits of a map of recurring hashes that goes to every task: 8 MB at any input size.
MAP_BITS = 1 << 26
# Stands in for a null doc_id, which comes before all others.
NO_ID = -(1 << 63)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _grams(each: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` word hashes."""
    with np.errstate(over="ignore"):
        out = np.full(len(each) - width + 1, width, np.uint64)
        for i in range(width):
            out = (out ^ each[i:len(out) + i]) * _STEP
            out ^= out >> np.uint64(29)
        return out * _MIX


def _anchors(each: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor hashes, and for every window the place of its anchor's hash."""
    grams = _grams(each, ANCHOR)
    span = WINDOW - ANCHOR + 1
    return grams, np.lib.stride_tricks.sliding_window_view(grams, span).argmin(axis=1) + np.arange(len(each) - WINDOW + 1)


def _checks(each: np.ndarray) -> np.ndarray:
    """A further 32-bit hash of every window, which is equal by chance independently of the first."""
    return (_grams(~each, WINDOW) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int | None, list[bytes]]]:
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
        yield doc, (text or b"").split()


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int | None, np.ndarray]]:
    from xxhash import xxh3_64_intdigest
    for doc, words in _words(batch):
        if len(words) >= WINDOW:
            yield doc, np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.empty(0, np.uint64)]
        for _, each in _hashed(batch):
            grams, at = _anchors(each)
            found.append(grams[np.unique(at)])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["hash"])


def _hash_map(recurring: DataFrame, bits: int) -> np.ndarray:
    """A bit map of the hashes in column ``hash``.

    Its size is fixed.  A fuller map lets more rows through to the exact
    comparison that follows, and never fewer.
    """
    spot = F.pmod("hash", F.lit(bits))
    words = (recurring.groupBy((spot / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {bits}) % 64 as int))")).alias("bits")))
    out = np.zeros(bits // 64, np.int64)
    for batch in words.toArrow().to_batches():  # at most bits / 64 rows
        out[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return out


def _in_map(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spot = hashes.view(np.int64) % (64 * len(known))
    return ((known[spot >> 6] >> (spot & 63)) & 1).astype(bool)


def _window_rows(anchors):
    """Windows with a recurring anchor: (hash, check, doc_id, start); the hash is null for a repeat in its own document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, docs, starts, again = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
            checks = [np.empty(0, np.int32)]
            for doc, each in _hashed(batch):
                grams, at = _anchors(each)
                start = np.flatnonzero(_in_map(anchors.value, grams)[at])
                found = _grams(each, WINDOW)[start]
                repeat = np.ones(len(found), bool)
                repeat[np.unique(found, return_index=True)[1]] = False
                hashes.append(found)
                checks.append(_checks(each)[start])
                docs.append(np.full(len(found), NO_ID if doc is None else doc))
                starts.append(start)
                again.append(repeat)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64), mask=np.concatenate(again)), pa.array(np.concatenate(checks)),
                 pa.array(np.concatenate(docs)), pa.array(np.concatenate(starts).astype(np.int32))], ["hash", "check", "doc_id", "start"])
    return run


def _likely(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_in_map(windows.value, batch.column(0).to_numpy())))
    return run


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of the windows that begin at ``starts`` out of each text."""
    for batch in batches:
        counts, gone, texts = [], [], []
        for (_, words), starts in zip(_words(batch), batch.column(2)):
            edge = np.zeros(len(words) + 1, np.int64)
            if starts.is_valid:
                begin = starts.values.to_numpy()
                begin = begin[begin <= len(words) - WINDOW]
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + WINDOW, -1)
            keep = edge.cumsum()[:-1] == 0
            counts.append(len(words))
            gone.append(len(words) - int(keep.sum()))
            texts.append(b" ".join(compress(words, keep.tolist())).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_words", "n_removed", "kept_text"])


def later_windows(windows: DataFrame, map_bits: int = MAP_BITS) -> DataFrame:
    """The windows (doc_id, start) whose hash and check also stand in a document with a smaller doc_id, or that repeat in their own."""
    known = windows.where("hash is not null")
    first = stored(known.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first != last").select("hash", "check", "first"), "first-windows")
    likely = known.mapInArrow(_likely(windows.sparkSession.sparkContext.broadcast(_hash_map(first, map_bits))), windows.schema)
    later = likely.join(first, ["hash", "check"]).where("doc_id != first").select("doc_id", "start")
    return later.union(windows.where("hash is null").select("doc_id", "start"))


def remove_repeated_passages(docs: DataFrame, map_bits: int = MAP_BITS) -> DataFrame:
    """Documents without the words of windows seen earlier: (doc_id, n_words, n_removed, kept_text).

    Words are split at ASCII white space and compared unchanged.  A window was
    seen earlier when the same 20 words start in a document with a smaller
    doc_id or further ahead in the same one, judged on the texts as given.
    ``kept_text`` joins the remaining words by one space.  A null text has no
    words, and fewer than 20 words hold no window; an empty table gives none.  A null doc_id comes before
    all others.  Rows that repeat a doc_id count as one document: they keep what
    they share and lose the words at the same places.  Further columns are not
    read.
    """
    docs = docs.select("doc_id", "text")
    sc = docs.sparkSession.sparkContext
    recurring = docs.mapInArrow(_anchor_rows, "hash long").groupBy("hash").count().where("count > 1")
    anchors = sc.broadcast(_hash_map(recurring, map_bits))
    windows = stored(docs.mapInArrow(_window_rows(anchors), "hash long, check int, doc_id long, start int"), "passage-windows")
    gone = stored(later_windows(windows, map_bits)
                  .groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("start").alias("starts")), "repeated-starts")
    return (docs.join(gone, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("of"), "left").select("doc_id", "text", "starts")
            .mapInArrow(_strip, "doc_id long, n_words long, n_removed long, kept_text string"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digest of what is left of every document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
