"""Removing lines that many documents share, small differences included.

Lines are compared by edit distance.  A line is cut into one segment more than
the edits allowed, so that a line within reach holds one segment unchanged; an
index of segments by line length is probed with the substrings that can stand
there.  Lines that share a key but differ in too many neighbouring characters
never become a pair.  Pairs found are verified by a banded bit-parallel edit
distance, and linked lines form a class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from forumspark.operators.broadcast import broadcast_if_small
from forumspark.operators.graph import connected_components
from forumspark.operators.membership import keep_likely
from forumspark.sources.tables import read_table, stored

EDITS = 2
# Shorter lines are headings, bullets or brackets: they always stay, and only equal ones form a class.
LEAST_CHARS = 20
# A class may stand in so many places; of a more frequent one only the first line stays.
PLACES = 6
# Line keys sent whole to every task at most (8 bytes each).
MAX_KEYS = 4_000_000
# Bytes of line numbers sent whole to every task at most.
MAX_BYTES = 32 << 20
# Characters hashed in one go; this many stay in a processor's cache.
HASHED_CHARS = 1 << 16
# Texts held as Python strings at a time.
TEXTS = 64


def within(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most ``edits`` insertions, deletions and replacements apart.

    Bit d of the state for e edits says that, after t characters of ``b``,
    t + d - edits characters of ``a`` can be matched; only this band is kept.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(a):
        places[c] |= 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    state = [((1 << (e + 1)) - 1) << edits & band for e in range(edits + 1)]
    for t, c in enumerate(b):
        match = places.get(c, 0) >> t & band
        new = [state[0] & match]
        for e in range(1, edits + 1):
            new.append((state[e] & match | state[e - 1] >> 1 | state[e - 1] | new[e - 1] << 1) & band)
        state = new
        if not state[edits]:
            return False
    return bool(state[edits] >> (len(a) - len(b) + edits) & 1)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))


class LineHashes:
    """Hashes of substrings of many lines at once, from running sums of their characters.

    Equal substrings have equal hashes; others meet by chance only, and every
    candidate is verified later.
    """

    BASE = 0x9E3779B97F4A7C15
    NEXT = 0xC2B2AE3D27D4EB4F

    def __init__(self, lines: list[str]):
        self.codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.lengths = np.array([len(x) for x in lines], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        size = len(self.codes) + 1
        # In sizes of powers of two, so that most calls find them made.
        powers, self.undo = (_powers(base, 1 << size.bit_length())[:size] for base in (self.BASE, pow(self.BASE, -1, 1 << 64)))
        self.sums = np.append(np.uint64(0), np.cumsum(self.codes * powers[:-1]))

    def keys(self, start: np.ndarray, size: np.ndarray, length: np.ndarray, segment: int) -> np.ndarray:
        """Keys of the substrings at ``start``, as segment number ``segment`` of lines of ``length``."""
        at = self.starts + start
        mixed = (self.sums[at + size] - self.sums[at]) * self.undo[at] + (length * 64 + segment).astype(np.uint64) * np.uint64(self.NEXT)
        return (mixed ^ mixed >> np.uint64(31)) * np.uint64(self.BASE)

    def sketches(self) -> np.ndarray:
        """64 bits for each line: the parities of its neighbouring characters' counts, by hash.

        One edit touches two neighbourhoods before and two after, so it flips at most four bits.
        """
        mixed = self.codes[:-1] * np.uint64(self.BASE) + self.codes[1:] * np.uint64(self.NEXT)
        bits = np.append(np.uint64(1) << (mixed >> np.uint64(58)), np.uint64(0))
        bits[self.starts + self.lengths - 1] = 0
        return np.bitwise_xor.reduceat(bits, self.starts)


def index_keys(lines: LineHashes, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(line numbers, keys) for each segment; a key is made from the line's length, the segment's number and its text."""
    every, parts = np.arange(len(lines.lengths)), edits + 1
    for i in range(parts):
        a, b = i * lines.lengths // parts, (i + 1) * lines.lengths // parts
        yield every, lines.keys(a, b - a, lines.lengths, i)


def probe_keys(lines: LineHashes, edits: int, own: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(line numbers, keys) under which lines of this length or up to ``edits`` shorter may be indexed.

    Edits before a segment shift it, and those behind it bound the shift from
    the other side, so few starts are possible.  Without ``own`` the line's own
    segments are left out, for callers that have them in an index already.
    """
    every, parts = np.arange(len(lines.lengths)), edits + 1
    for more in range(parts):
        length = lines.lengths - more
        for i in range(parts):
            a, b = i * length // parts, (i + 1) * length // parts
            for shift in range(max(-i, more - edits + i), min(i, more + edits - i) + 1):
                if not (own or more or shift):
                    continue
                fits = (length >= 0) & (a + shift >= 0) & (b + shift <= lines.lengths)
                found = lines.keys(np.where(fits, a + shift, 0), np.where(fits, b - a, 0), length, i)
                yield every[fits], found[fits]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, TEXTS) for batch in batches for start in range(0, batch.num_rows, TEXTS))


def _lines(batch: pa.RecordBatch, least: int) -> Iterator[tuple[int | None, int, str, int]]:
    """(doc_id, number, line, key) of all lines that are long enough."""
    from xxhash import xxh3_64_intdigest
    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        for number, line in enumerate((text or "").split("\n")):
            if len(line) >= least:
                yield doc, number, line, _signed(xxh3_64_intdigest(line))


def _places(shortest: int, least: int):
    """The place of every line of ``shortest`` characters or more; ``long`` marks those of ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            rows = [(doc, number, key, len(line) >= least) for doc, number, line, key in _lines(batch, shortest)]
            columns = list(zip(*rows)) or [(), (), (), ()]
            types = pa.int64(), pa.int32(), pa.int64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "number", "line", "long"])
    return run


KEYED = "key long, line long, sketch long"


def _keyed(keys_of, edits: int, least: int):
    """Rows (key, line, sketch) of each distinct line in a batch."""
    def rows(part: dict[int, str]) -> pa.RecordBatch:
        hashes = LineHashes(list(part.values()))
        numbers, keys = map(np.concatenate, zip(*keys_of(hashes, edits)))
        names, sketches = np.fromiter(part, np.int64, len(part)), hashes.sketches().view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view(np.int64), names[numbers], sketches[numbers])], ["key", "line", "sketch"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, chars, seen = {}, 0, set()
            for _, _, line, key in (row for piece in _pieces([batch]) for row in _lines(piece, least)):
                if key in seen:
                    continue
                seen.add(key)
                part[key] = line
                chars += len(line)
                if chars >= HASHED_CHARS:
                    yield rows(part)
                    part, chars = {}, 0
            if part:
                yield rows(part)
    return run


def _texts(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            found = {key: line for _, _, line, key in _lines(batch, least)}
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.string())], ["line", "text"])
    return run


def _verified(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [within(a, b, edits) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))
    return run


def linked_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS) -> DataFrame:
    """Pairs (a, b) of keys of different lines within ``edits`` of each other, a < b."""
    docs = docs.select("doc_id", "text")
    least = max(least, edits + 1)
    index = stored(docs.mapInArrow(_keyed(index_keys, edits, least), KEYED).distinct(), "line-index")
    # Most substrings stand in no index: those rows end where they are made.
    others = partial(probe_keys, own=False)
    probe = index.union(keep_likely(docs.mapInArrow(_keyed(others, edits, least), KEYED), "key", index.select("key")))
    flips = F.bit_count(F.col("sketch").bitwiseXOR(F.col("other_sketch")))
    pairs = stored(index.withColumnsRenamed({"line": "other", "sketch": "other_sketch"}).join(probe, "key")
                   .where((F.col("line") != F.col("other")) & (flips <= 4 * edits))
                   .select(F.least("line", "other").alias("a"), F.greatest("line", "other").alias("b")).distinct(), "line-pairs")
    wanted = broadcast_if_small(stored(pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct(), "line-keys"), MAX_KEYS)
    texts = stored(docs.mapInArrow(_texts(least), "line long, text string").join(wanted, "line", "left_semi").dropDuplicates(["line"]), "line-texts")
    return (pairs.join(texts.select(F.col("line").alias("a"), F.col("text").alias("of_a")), "a")
            .join(texts.select(F.col("line").alias("b"), F.col("text").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(_verified(edits), "a long, b long"))


def _classified(docs: DataFrame, edits: int, least: int, shortest: int) -> tuple[DataFrame, DataFrame]:
    """All line places (doc_id, number, line, long), and every distinct line (line, long, n, first, links, class)."""
    docs = docs.select("doc_id", "text")
    found = stored(docs.mapInArrow(_places(shortest, least), "doc_id long, number int, line long, long boolean"), "line-places")
    links = stored(linked_lines(docs, edits, least), "line-links")
    ends = links.select(F.col("a").alias("node")).union(links.select("b"))
    classes = connected_components(ends, links).join(ends.groupBy("node").agg(F.count("*").alias("links")), "node")
    classes = stored(classes, "line-classes")
    each = found.groupBy("line").agg(F.max("long").alias("long"), F.count("*").alias("n"), F.min(F.struct("doc_id", "number")).alias("first"))
    return found, stored(each.join(classes, F.col("line") == F.col("node"), "left").select(
        "line", "long", "n", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "line").alias("class")), "line-counts")


def _small(of_documents: DataFrame) -> DataFrame:
    """Marked for broadcast when small enough, at 4 bytes a line number; else the texts are shuffled to it."""
    rows, count = of_documents.agg(F.count("*"), F.coalesce(F.sum(F.size("removed")), F.lit(0))).first()
    return F.broadcast(of_documents) if 48 * rows + 4 * count <= MAX_BYTES else of_documents


def _removed(found: DataFrame, each: DataFrame, places: int) -> DataFrame:
    frequent = each.where("long").groupBy("class").agg(F.sum("n").alias("n"), F.min("first").alias("first")).where(F.col("n") > places)
    frequent = stored(each.where("long").select("line", "class").join(frequent, "class").select("line", "first"), "frequent-lines")
    return stored(found.join(frequent, "line").where(~F.struct("doc_id", "number").eqNullSafe(F.col("first")))
                     .groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set("number")).alias("removed")), "removed-lines")


def frequent_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS, places: int = PLACES) -> DataFrame:
    """Numbers of the lines to take out of each document: (of, removed), for documents with any.

    Lines are split at newlines and counted from 0; those of ``least`` characters
    or more fall into classes, linked when at most ``edits`` apart.  Of a class
    that stands in more than ``places`` places only the first line stays, in
    order of doc_id and line.  Null doc_ids come first; rows that repeat a
    doc_id are counted one by one and share their line numbers.
    """
    least = max(least, edits + 1)
    return _small(_removed(*_classified(docs, edits, least, least), places))


def text_without(text: str, removed: str) -> Column:
    """The text in column ``text`` without the line numbers in column ``removed``; unchanged where that is null."""
    # As a lambda's variable the split text is made once, not once per line.
    parts = F.array(F.struct(F.split(text, "\n").alias("lines"), F.col(removed).alias("gone")))
    numbers = lambda p: F.array_except(F.sequence(F.lit(0), F.size(p["lines"]) - 1), p["gone"])
    kept = F.transform(parts, lambda p: F.array_join(F.transform(numbers(p), lambda i: F.get(p["lines"], i)), "\n"))
    return F.when(F.col(removed).isNull(), F.col(text)).otherwise(kept[0])


def remove_repeated_lines(docs: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS, places: int = PLACES) -> DataFrame:
    """Documents without frequent lines: (doc_id, n_lines, removed, kept_text, classes, n_links), one row per input row.

    See ``frequent_lines`` for what is removed.  ``classes`` has the (number,
    class) of every line whose class stands in two places or more, removed or
    not; shorter lines than ``least`` are in one class when equal, and empty
    ones in none.  ``n_links`` counts the different lines within ``edits`` of
    the document's lines, for each of them.  A null text stays null and has no
    lines.  Further columns are not read.
    """
    least = max(least, edits + 1)
    found, each = _classified(docs, edits, least, 1)
    removed = _removed(found, each, places)
    repeated = each.groupBy("class").agg(F.sum("n").alias("places")).where("places > 1")
    repeated = stored(each.join(repeated, "class").select("line", "class", "links"), "repeated-lines")
    item = F.struct("number", "class", "links")
    classes = stored(found.join(repeated, "line").groupBy(F.col("doc_id").alias("in")).agg(F.sort_array(F.collect_set(item)).alias("found")), "document-classes")
    none, no_class = F.array().cast("array<int>"), F.array().cast("array<struct<number:int,class:bigint>>")
    # The lists of classes grow with the texts: both sides meet by document, at every size alike.
    return (docs.select("doc_id", "text").join(removed.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .join(classes.hint("merge"), F.col("doc_id").eqNullSafe(F.col("in")), "left")
            .select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).alias("n_lines"),
                    F.coalesce("removed", none).alias("removed"), text_without("text", "removed").alias("kept_text"),
                    F.coalesce(F.transform("found", lambda x: F.struct(x["number"].alias("number"), x["class"].alias("class"))), no_class).alias("classes"),
                    F.coalesce(F.aggregate("found", F.lit(0).cast("long"), lambda a, x: a + x["links"]), F.lit(0)).alias("n_links")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of lines, the lines removed, the text left, its line classes and links."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
