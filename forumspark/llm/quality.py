"""Quality rules for documents.

Base rules count words, symbols, repeated lines and repeated phrases.  Then two
histograms of each document, of character classes and of common words, are
compared with its language's reference by Jensen-Shannon distance.  References
are the language's own totals over all documents that pass the base rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from forumspark.sources.tables import read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
PHRASE = 8
# Frequent short words per language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con"],
}
OTHER = "other"
# Documents with fewer characters or words are too short for a histogram to tell anything.
LEAST_CHARS, LEAST_WORDS = 300, 150
FARTHEST_CHARS, FARTHEST_WORDS = 0.30, 0.29


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def _covered(phrases: Column) -> Column:
    """Words covered by the phrases that have an equal one; ``phrases`` has a hash per first word."""
    def starts(ranked: Column) -> Column:
        twin = F.filter(ranked, lambda p, i: (F.get(ranked, i - 1)["hash"] == p["hash"]) | (F.get(ranked, i + 1)["hash"] == p["hash"]))
        return F.sort_array(F.transform(twin, lambda p: p["at"]))

    def length(at: Column) -> Column:
        return _total(F.transform(at, lambda p, i: F.coalesce(F.least(F.lit(PHRASE), F.get(at, i + 1) - p), F.lit(PHRASE)).cast("long")))

    ranked = F.sort_array(F.transform(phrases, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(phrases)) < F.size(phrases), _let(_let(ranked, starts), length)).otherwise(F.lit(0).cast("long"))


def _phrases(words: Column) -> Column:
    """A 64-bit hash of the eight words that begin at each word, from hashes of two and four."""
    def joined(gap: int) -> Callable[[Column], Column]:
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + gap)))
    eight = _let(_let(_let(F.transform(words, lambda w: F.xxhash64(w)), joined(1)), joined(2)), joined(4))
    return F.slice(eight, 1, F.greatest(F.size(words) - (PHRASE - 1), F.lit(0)))


def document_features(docs: DataFrame) -> DataFrame:
    """Counts of every document, with histograms of character classes and common words.

    (doc_id, language, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, char_classes, common_words).  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    language = F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise(OTHER)
    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    rest = docs.select("doc_id", language.alias("language"), text.alias("t0")).withColumn("words", F.array_remove(F.split("t0", SPACE), ""))
    # Each step takes one class away, so that later ones read a short rest.
    kinds = [r"[a-z\x20\x09-\x0D]+", "[A-Z]+", "[0-9]+", r"[#*$%&|<>]+", r"[\x21-\x7E]+"]
    for i, kind in enumerate(kinds):
        rest = rest.withColumn(f"t{i + 1}", F.regexp_replace(f"t{i}", kind, ""))
    rest = rest.select("doc_id", "language", "words", F.col("t0").alias("text"), F.length(F.array_join("words", "")).alias("word_chars"),
                       *[F.length(f"t{i}").alias(f"r{i}") for i in range(len(kinds) + 1)])
    taken = [F.col(f"r{i}") - F.col(f"r{i + 1}") for i in range(len(kinds))]
    spaces = F.col("r0") - F.col("word_chars")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    common = F.filter("words", lambda w: w.isin(every))
    counts = _let(common, lambda c: F.transform(lists[F.col("language")], lambda w: F.size(F.filter(c, lambda x: x == w)).cast("long")))
    long = lambda c: c.cast("long")
    return rest.select(
        "doc_id", "language", long(F.size("words")).alias("n_words"), long(F.col("word_chars")).alias("word_chars"),
        long(taken[3]).alias("n_symbols"),
        long(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        _let(_phrases(F.col("words")), _covered).alias("n_repeat_words"),
        F.array(*map(long, [spaces, taken[0] - spaces, *taken[1:], F.col("r5")])).alias("char_classes"),
        F.when(F.col("language") != OTHER, counts).otherwise(F.array().cast("array<long>")).alias("common_words"))


def js_distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms; null when one is empty."""
    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    def both(x: Column, y: Column) -> Column:
        return (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2

    def shares(h: Column) -> Column:
        return _let(_total(h), lambda n: F.when(n > 0, F.transform(h, lambda x: x / n)))
    apart = F.zip_with(shares(left), shares(right), both)
    return F.sqrt(F.greatest(F.aggregate(apart, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, one row each.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated
    phrases.  ``kept``: passed that, and neither histogram is farther from the
    language's reference than allowed.  Histograms are judged only for texts
    of 300 characters or 150 words and more.  An unknown or null language has
    no common words and is compared with the character classes of all such
    documents together.  A null text is empty and fails; null and repeated
    doc_ids keep their rows; further columns are not read.
    """
    seen = document_features(docs)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rest = F.array(F.col("n_words") - _total(F.col("common_words")))
    seen = stored(seen.withColumn("common_words", F.when(F.size("common_words") > 0, F.concat("common_words", rest)).otherwise(F.col("common_words")))
                  .withColumn("base_failed", failed), "document-features")
    # One row per known language and one for the others.
    sums = {c: F.array(*[F.coalesce(F.sum(F.get(F.col(c), F.lit(i))), F.lit(0)) for i in range(n)])
            for c, n in (("char_classes", 7), ("common_words", 1 + max(map(len, COMMON_WORDS.values()))))}
    reference = (seen.where("not base_failed").groupBy("language")
                 .agg(sums["char_classes"].alias("_chars"), sums["common_words"].alias("_words")))
    chars = F.when(_total(F.col("char_classes")) >= LEAST_CHARS, js_distance(F.col("char_classes"), F.col("_chars")))
    words = F.when((F.size("common_words") > 0) & (F.col("n_words") >= LEAST_WORDS), js_distance(F.col("common_words"), F.col("_words")))
    return (seen.join(F.broadcast(reference), "language", "left")
            .withColumn("char_distance", chars).withColumn("word_distance", words)
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("char_distance", F.lit(0.0)) <= FARTHEST_CHARS)
                        & (F.coalesce("word_distance", F.lit(0.0)) <= FARTHEST_WORDS))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "char_distance", "word_distance"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
