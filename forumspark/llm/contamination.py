"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words, and a window into shingles of
three words.  A document that holds a window holds each of its shingles, so it
is enough to look for the rarest one; that shingle is the window's prefix.  At
every place where a document has it, the bounds of the text decide whether the
window fits there, and the words are compared in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from forumspark.operators.broadcast import broadcast_if_small
from forumspark.sources.tables import read_table, stored

WINDOW = 13
SHINGLE = 3
# Windows sent to every task at once, about 0.4 KB each; more are joined block by block.
BLOCK_WINDOWS = 100_000
# Document ids sent whole to every task at most (8 bytes each).
MAX_IDS = 4_000_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: str) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _shingles(words: Column, width: int) -> Column:
    """A hash of every run of ``width`` words (three at most), in order."""
    def runs(h: Column) -> Column:
        return F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))
    hashes = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), runs)[0]
    return F.slice(hashes, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Distinct windows of all items: (window, items, width), a shorter item being one window.

    ``width`` is the number of words in the window's shingles, three or all of
    a shorter window.
    """
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), _words("text").alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (words.where(F.size("words") > 0)
            .select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items"))
            .withColumn("width", F.least(F.size("window"), F.lit(SHINGLE))))


def _exploded(texts: DataFrame, widths: list[int], *keep: str) -> DataFrame:
    """One row per shingle of each width: its place ``at`` and hash, beside the columns ``keep``."""
    return reduce(DataFrame.union, [
        texts.select(*keep, F.lit(w).alias("width"), F.posexplode(_shingles(F.col("words"), w)).alias("at", "shingle")) for w in widths])


def _prefixes(windows: DataFrame, rarity: DataFrame, widths: list[int]) -> DataFrame:
    """Every window with its rarest shingle over all documents and that shingle's place in it.

    Windows with a shingle that no document has are left out.
    """
    each = _exploded(windows.select(F.col("window").alias("words"), "window", "items"), widths, "window", "items")
    each = each.where(F.col("width") == F.least(F.size("window"), F.lit(SHINGLE))).join(F.broadcast(rarity), ["width", "shingle"], "left")
    first = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), F.col("at").alias("offset"), "shingle", "width")).alias("p")
    return (each.groupBy("window").agg(first, F.first("items").alias("items")).where("p.count > 0")
            .select("window", "items", "p.offset", "p.shingle", "p.width"))


def contaminated_words(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Benchmark windows in documents: (doc_id, spans, items) for documents with any.

    ``spans`` has the (start, end) word places of all occurrences in ascending
    order, ``items`` the item ids as strings, sorted.  A null text has no words.
    An item without id is named "null".  Rows that repeat a doc_id are taken
    together; so are those with a null one.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    widths = [r.width for r in windows.select("width").distinct().collect()]  # of 1, 2 and 3
    blocks = -(-windows.count() // block_windows)
    texts = docs.select("doc_id", _words("text").alias("words"))
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        known = _exploded(part.withColumnRenamed("window", "words"), widths).select("width", "shingle").distinct()
        seen = stored(_exploded(texts, widths, "doc_id").join(F.broadcast(known), ["width", "shingle"])
                      .groupBy("doc_id", "width", "shingle").count(), "benchmark-shingles")
        rarity = seen.groupBy("width", "shingle").agg(F.sum("count").alias("count"))
        prefix = F.broadcast(stored(_prefixes(part, rarity, widths), "benchmark-prefixes"))
        likely = stored(seen.join(prefix, ["width", "shingle"], "left_semi").select(F.col("doc_id").alias("of")).distinct(), "likely-documents")
        likely = texts.join(broadcast_if_small(likely, MAX_IDS), F.col("doc_id").eqNullSafe(F.col("of")), "left_semi")
        start = F.col("at") - F.col("offset")
        fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
        equal = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
        found.append(_exploded(likely, widths, "doc_id", "words").join(prefix, ["width", "shingle"]).where(fits & equal)
                     .select("doc_id", F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("span"), "items"))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, spans array<struct<start:int,end:int>>, items array<string>")
    return (reduce(DataFrame.union, found).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("span")).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def judge_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Contamination of every document: (doc_id, n_words, n_hit, items, contaminated).

    ``n_hit`` counts the words inside any occurrence of a benchmark window; a
    document is contaminated when they make up 5% of its words or more.  An
    empty benchmark leaves every document clean.
    """
    found = stored(contaminated_words(docs, benchmark), "contamination")
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit"))
    covered = F.aggregate("spans", zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["hit"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("hit")))["hit"]
    hits = found.select(F.col("doc_id").alias("of"), covered.cast("long").alias("n_hit"), "items")
    count = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), SEPARATORS), "")).cast("long")
    return (docs.select("doc_id", count.alias("n_words")).join(hits, F.col("doc_id").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words, items and verdict of every document."""
    judged = judge_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
