"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Fixed formats with their checks give the base spans.  Looser patterns propose
every other number or spelt-out address that could be meant.  Boosted trees judge
those by format and context.  They learn from made-up personal values and
lookalikes (dates, order numbers, lists), set into places of the corpus where
numbers and addresses stand.  A proposal is added where the trees reach the
confidence at which they were right on such places held out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from forumspark.sources.tables import read_table, stored

KINDS = ["email", "ip", "card", "phone"]
# Possessive forms of the formats: each scans a text once, also without a match.  A local
# part begins where its run of characters does, or right after the match before.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms: spelt-out addresses, dotted numbers with other separators, and any run of digits long enough.
PROPOSALS = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:\x20?(?:@|[(\[]at[)\]])\x20?|\x20at\x20)[A-Za-z0-9-]{1,63}+"
              r"(?:(?:\.|\x20\.\x20|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]{1,63}+){1,8}+"),
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:(?:\x20?[.,:]\x20?|\[\.\])[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20._/-]?[0-9]{4}){2,3}(?![0-9])",
    "phone": r"(?<![0-9+])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){8,14}+(?![0-9])",
}
# How made-up values are written: the parts of the plain value, forms that mean personal data, and forms that don't.
# A card number's second list is filled with numbers that fail the check.
SHAPES = {
    "email": (r"^(...)(.{5})(....).*$", ["$1.$2 [at] $3 [dot] com", "$1.$2 [at] $3$1.$2$3 [dot] com", "$2$3 (at) $1$2 (dot) $3 (dot) $1", "$1$2 (at) $3.$1", "$2 @ $3.$1", "$1 at $2.$3 dot com", "$1 at $2 dot $1"],
              ["$1 at $2.$3", "$2 at $3.$1.$1", "$1 at $3$2.com"]),
    "ip": (r"^(.+)\.(.+)\.(.+)\.(.+)$", ["$1 . $2 . $3 . $4", "$1[.]$2[.]$3[.]$4", "$1. $2. $3. $4"],
           ["$1,$2,$3,$4", "$1, $2, $3, $4", "$1:$2:$3.$4", "$1:$2:$3:$4", "9$1.$2.$3.$4"]),
    "card": (r"^(....)(....)(....)(....)$", ["$1.$2.$3.$4", "$1_$2_$3_$4", "$1/$2/$3/$4"],
             ["$1.$2.$3.$4", "$1_$2_$3_$4", "$1/$2/$3/$4", "$1$2$3$4", "$1 $2 $3 $4", "$1-$2-$3-$4"]),
    "phone": (r"^(.)(..)(...)(...)(....)..$", ["$3-$4-$5", "($3) $4-$5", "$3.$4.$5", "$3 $4 $5", "0$1 $2 $2 $2 $2", "0$2 $5 $5", "0$2/$5$4", "00 $2 $2 $5 $5",
                                              "00$2 $3 $4$5", "(0$2) $5 $5 $2"],
              ["20$2-0$1-1$1 1$1:$2", "1$1.0$1.20$2 1$1:$2", "0$1/1$1/20$2 1$1:$2", "20$2-1$2 20$2-1$2", "$5$5$2", "$5$1-$5$1", "20$2-$5$2", "$5-$5-$3",
               "978-$1-$2-$5$2-$1", "$1.$3.$4.$3", "$1 $3 $4 $3"]),
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
CONTEXT = 24
# Words that half of the made-up values follow.
LEADS = {"email": ["mail", "contact", "write to"], "ip": ["server", "host", "address"], "card": ["card", "visa", "pay with"], "phone": ["call", "phone", "tel."]}
OTHER_LEADS = ["order", "invoice", "date", "ref.", "item", "isbn"]
HINTS = {"hint_mail": "mail|contact|write", "hint_phone": "phone|tel|call|fax|mobile", "hint_card": "card|visa|pay|account",
         "hint_net": "ip|host|server|address", "hint_other": "order|invoice|date|ref|item|isbn|number|version|parcel"}
FEATURES = ["is_email", "is_ip", "is_card", "is_phone", "length", "digits", "groups", "first_group", "last_group", "widest_group", "spaces", "dots", "colons",
            "marks", "spelt_dot", "bytes", "luhn", "zero_first", "date", "letter_before", "digit_before", "letter_after", "digit_after", *HINTS]
# Labelled spans that the trees are trained on, at most; all others of the held-out third set the thresholds.
SAMPLE = 20_000
PRECISION = 0.95
LEAST_CONFIDENCE = 0.5


def _found(kind: str, pattern: str, loose: bool) -> Column:
    """All matches of a pattern in the column ``text``, each with the length of the gap before it."""
    gaps, values = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))

    def pair(parts: Column) -> Column:
        return F.transform(parts["values"], lambda v, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(loose).alias("loose"), i.alias("turn"), F.length(parts["gaps"][i]).alias("gap"), v.alias("value"),
            F.right(parts["gaps"][i], F.lit(CONTEXT)).alias("before"), F.left(parts["gaps"][i + 1], F.lit(1)).alias("after")))
    return F.transform(F.array(F.struct(gaps.alias("gaps"), values.alias("values"))), pair)[0]


def _luhn(digits: Column) -> Column:
    """The Luhn sum of a digit string modulo 10; 0 passes the check."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: (F.ascii(d) - F.ascii(F.lit("0"))) * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x)) % 10


def _valid() -> Column:
    """Whether the match ``value`` passes the check of its kind."""
    digits = F.regexp_replace("value", "[^0-9]+", "")
    count = F.length(digits)
    return (F.when(F.col("kind") == "email", True)
            .when(F.col("kind") == "ip", F.col("value").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(F.col("kind") == "card", F.when(count.between(12, 19), _luhn(digits) == 0).otherwise(False))
            .otherwise(count.between(9, 15)))


def proposed_spans(docs: DataFrame, formats: dict[str, str] = FORMATS, also: tuple[str, ...] = ()) -> DataFrame:
    """All matches of both pattern sets, and one row without a match per document.

    (row, doc_id, kind, loose, start, end, value, before, after, valid) and the
    columns ``also``; places count code points and ``end`` is exclusive.
    """
    every = F.concat(*[_found(k, p, loose) for loose, patterns in ((False, formats), (True, PROPOSALS)) for k, p in patterns.items()])
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *also).withColumn("row", F.monotonically_increasing_id())
    likely = F.when(F.col("text").rlike(r"[0-9@]|[(\[]at[)\]]|\x20at\x20"), every)
    spans = rows.select("row", "doc_id", *also, F.explode_outer(likely).alias("m")).select("row", "doc_id", *also, "m.*")
    so_far = Window.partitionBy("row", "kind", "loose").orderBy("turn")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    spans = spans.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).withColumn("valid", _valid())
    # A loose number of an impossible length is no phone number, whatever stands beside it.
    return spans.where("kind is null or not loose or kind != 'phone' or valid").drop("turn", "gap")


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context of every span, as numbers."""
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    cut = lambda p: F.length(F.regexp_replace("value", p, "")).cast("double")
    last = F.right("before", F.lit(1))
    groups, digits = F.regexp_extract_all("value", F.lit("[0-9]+"), F.lit(0)), F.regexp_replace("value", "[^0-9]+", "")
    widths = F.transform(groups, F.length)
    width = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    values = {f"is_{k}": flag(F.col("kind") == k) for k in KINDS}
    values |= {"length": F.length("value").cast("double"), "digits": cut("[^0-9]+"), "spaces": cut(r"[^\x20]+"), "dots": cut(r"[^.]+"), "colons": cut("[^:,]+"),
               "groups": F.size(groups).cast("double"), "first_group": width(F.get(widths, F.lit(0))), "widest_group": width(F.array_max(widths)),
               "last_group": width(F.get(widths, F.size(widths) - 1)),
               "marks": F.size(F.array_distinct(F.regexp_extract_all("value", F.lit("[^0-9A-Za-z]+"), F.lit(0)))).cast("double"),
               "spelt_dot": flag(F.col("value").rlike(r"[(\[\x20]dot[)\]\x20]")), "bytes": flag(F.forall(groups, lambda g: g.rlike(f"^{BYTE}$"))),
               "luhn": flag(F.when(F.length(digits).between(12, 19), _luhn(digits) == 0)), "zero_first": flag(F.col("value").rlike(r"^\(?0")),
               "date": flag(F.col("value").rlike(r"(?<![0-9])(?:(?:19|20)[0-9]{2}[./-][01]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2})(?![0-9])")),
               "letter_before": flag(last.rlike(r"\p{L}")), "digit_before": flag(last.rlike("[0-9]")),
               "letter_after": flag(F.col("after").rlike(r"\p{L}")), "digit_after": flag(F.col("after").rlike("[0-9]"))}
    values |= {name: flag(F.lower("before").rlike(words)) for name, words in HINTS.items()}
    return spans.withColumns(values)


def made_up_texts(spans: DataFrame) -> DataFrame:
    """Short texts with one made-up value each: (doc_id, text, kind_meant, personal, from, to).

    Every span found in the corpus gives the surroundings for one personal value
    and one lookalike of each kind.  All choices follow from the span's place.
    """
    pick = lambda n, *salt: F.pmod(F.xxhash64("doc_id", *map(F.lit, salt)), F.lit(n))
    choose = lambda options, *salt: F.get(F.array(*[o if isinstance(o, Column) else F.lit(o) for o in options]), pick(len(options), *salt).cast("int"))
    places = spans.where("kind is not null").select(F.xxhash64("doc_id", "kind", "loose", "start").alias("doc_id"), "before", "after")
    made = []
    for kind, (parts, meant, other) in SHAPES.items():
        for personal, forms in ((True, meant), (False, other)):
            number = F.lpad(pick(10**15, kind, personal).cast("string"), 15, "0")
            if kind == "email":
                number = F.translate(number, "0123456789", "aein4rst7m")
            elif kind == "ip":
                number = F.concat_ws(".", *[(pick(256, i, personal) / F.pow(F.lit(2), pick(6, i, "small"))).cast("int").cast("string") for i in range(4)])
            elif kind == "card":
                right = (10 - _luhn(F.concat(number, F.lit("0")))) % 10
                number = F.concat(number, (right if personal else (right + 1 + pick(9, "wrong")) % 10).cast("string"))
            value = choose([F.regexp_replace(number, parts, form) for form in forms], kind, personal, "form")
            lead = F.when(pick(2, kind, personal, "lead") == 0, F.concat(choose(LEADS[kind] if personal else OTHER_LEADS, kind, "word"), F.lit(" "))).otherwise("")
            made.append(F.struct(F.lit(kind).alias("kind_meant"), F.lit(personal).alias("personal"), lead.alias("lead"), value.alias("made")))
    texts = places.select("doc_id", "before", "after", F.explode(F.array(*made)).alias("m")).select("doc_id", "before", "after", "m.*")
    ahead = F.concat(F.regexp_replace("before", r"[0-9.,:/()+-]+\x20?$", ""), F.lit(" "), F.col("lead"))
    return texts.select("doc_id", F.concat(ahead, "made", F.regexp_replace("after", "[0-9]", " ")).alias("text"), "kind_meant", "personal",
                        F.length(ahead).alias("from"), (F.length(ahead) + F.length("made")).alias("to"))


def fit_trees(spans: DataFrame, sample: int = SAMPLE) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees and the confidence needed per kind, learned from made-up values.

    The trees are fitted on at most ``sample`` proposals.  A third of all
    places is held out, and every proposal there counts for the thresholds.  None
    when there is nothing to learn from.
    """
    found = proposed_spans(made_up_texts(spans), {}, ("kind_meant", "personal", "from", "to")).where("kind is not null and start < to and end > from")
    hit = F.col("personal") & (F.col("kind") == F.col("kind_meant")) & (F.col("start") == F.col("from")) & (F.col("end") == F.col("to"))
    known = with_features(found).select(hit.cast("double").alias("label"), "kind", F.col("doc_id").alias("order"), *FEATURES)
    known = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(stored(known, "labelled-spans"))
    held = F.pmod("order", F.lit(3)) == 0
    taught = stored(known.where(~held).orderBy("order", "kind", *FEATURES).limit(sample).select("features", "label"), "taught-spans")
    if taught.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=6, stepSize=0.3, seed=1).fit(taught)
    scored = model.transform(known.where(held)).select("kind", "label", F.floor(vector_to_array("probability")[1] * 100).alias("bin"))
    needed = {}
    bins = scored.groupBy("kind", "bin").agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()  # at most 4 * 101 rows
    for kind in KINDS:
        right = n = 0
        for b in sorted((b for b in bins if b.kind == kind), key=lambda b: -b.bin):
            right, n = right + b.right, n + b.n
            if right >= PRECISION * n:
                needed[kind] = max(b.bin / 100, LEAST_CONFIDENCE)
    return model, needed


def find_personal_data(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Personal data of every document: (doc_id, spans), one row per input row.

    ``spans`` has (start, rank, end, kind, base) in order of start and kind.  Base
    spans match a kind's format, leftmost without overlap, and pass its check;
    the others were proposed, overlap no base span and were judged by the trees; they
    may overlap each other where two readings are likely.  A null or empty text, or
    an empty table, has none; null and repeated doc_ids keep their rows;
    further columns are not read.
    """
    spans = stored(proposed_spans(docs), "proposed-spans")
    base = F.col("valid") & ~F.col("loose")
    fitted = fit_trees(spans, sample)
    chosen = spans.where(base).select("row", "kind", "start", "end", F.lit(True).alias("base"))
    if fitted:
        model, needed = fitted
        loose = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(spans.where("loose")))
        limit = reduce(lambda c, k: c.when(F.col("kind") == k, needed[k]), needed, F.when(F.lit(False), 2.0)).otherwise(2.0)
        good = (model.transform(loose).where(vector_to_array("probability")[1] >= limit)
                .select("row", "kind", "start", "end", F.lit(False).alias("base")))
        before = Window.partitionBy("row").orderBy("start", "end", "kind", "base")
        known = F.when(F.col("base"), F.col("end")), F.when(F.col("base"), F.col("start"))
        clear = ((F.coalesce(F.max(known[0]).over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) <= F.col("start"))
                 & (F.coalesce(F.min(known[1]).over(before.rowsBetween(1, Window.unboundedFollowing)), F.col("end")) >= F.col("end")))
        chosen = chosen.union(good).withColumn("clear", clear).where("base or clear").drop("clear")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    item = F.struct("start", rank.alias("rank"), "end", "kind", "base")
    rows = spans.select("row", "doc_id").distinct().withColumn("item", F.lit(None).cast("struct<start:bigint,rank:int,end:bigint,kind:string,base:boolean>"))
    return (rows.unionByName(chosen.select("row", F.lit(None).cast("long").alias("doc_id"), item.alias("item")))
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sort_array(F.collect_set("item")).alias("spans")).drop("row"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per kind, digest of the base spans, and all spans of every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(of_kind) - F.size(F.array_remove(of_kind, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
