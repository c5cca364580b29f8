"""Dealing documents into training shards of equal count, linked documents together.

Documents with equal texts are linked.  Labels spread in rounds: the part of a
group that lies in one shard moves to the shard where most of the group is,
as far as that shard has room for linked documents.  Unlinked documents then
fill the shards.  Last, all documents lie in one order, by shard and group, and
the order is cut into equal shares, so that counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumspark.sources.tables import read_table, stored

SHARDS = 40
ROUNDS = 8
FRAME_BYTES = 16


def _luck(*cols) -> F.Column:
    """A number in [0, 1) that depends on the columns' values only."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def spread_labels(parts: DataFrame, room: float, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Move parts of groups together under the quota ``room`` per shard.

    ``parts`` has (link, origin, shard, n): the n documents of a group that
    began in shard ``origin`` and are in ``shard`` now.  A part leaves its
    shard only for one that holds as much of the group or more and isn't full.
    Ends when no part wants to move, or after ``rounds``; only the number of
    links between shards depends on that, never which documents are dealt.
    """
    for turn in range(rounds):
        held = parts.groupBy("link", "shard").agg(F.sum("n").alias("held"))
        linked = dict(parts.groupBy("shard").agg(F.sum("n")).collect())  # one row per shard
        open_to = [s for s in range(shards) if linked.get(s, 0) < 0.99 * room]
        aims = (held.where(F.col("shard").isin(open_to)).groupBy("link")
                .agg(F.max(F.struct("held", F.xxhash64("link", "shard").alias("tie"), F.col("shard").alias("to"))).alias("aim")))
        moves = (held.join(aims, "link").where("shard != aim.to and held <= aim.held")
                 .select(F.col("link").alias("of"), F.col("shard").alias("at"), F.col("aim.to").alias("to"), "held"))
        moves = stored(moves, "label-moves")
        inflow = dict(moves.groupBy("to").agg(F.sum("held")).collect())  # one row per shard
        if not inflow:
            break
        share = F.create_map(*[F.lit(x) for s, n in inflow.items() for x in (s, max(0.0, room - linked.get(s, 0)) / n)])
        granted = moves.where(_luck("of", "at", F.lit(turn)) < share[F.col("to")]).select("of", "at", "to")
        parts = stored(parts.join(granted, (F.col("link") == F.col("of")) & (F.col("shard") == F.col("at")), "left")
                       .select("link", "origin", F.coalesce("to", "shard").alias("shard"), "n"), "label-parts")
    return parts


def number_rows(df: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, the row's number from 0 in the given order, without one global sort task.

    Rows are range-partitioned, sorted and written with their place in the
    partition; partition sizes, one row each, give the offsets.
    """
    spot = F.monotonically_increasing_id()
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_spot", spot), "numbered-rows")
    rows = rows.withColumn("_part", F.shiftright("_spot", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("_part").count()
               .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(offsets), "_part")
            .withColumn("place", F.col("_before") + F.col("_spot").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_spot", "_before"))


def deal_shards(docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Shard and slot of every document: (doc_id, size, text_crc32, link, shard, slot).

    ``size`` is the text's UTF-8 bytes plus a frame of 16; ``link`` is equal for
    equal texts, and a null text counts as an empty one.  Every row is dealt,
    with null and repeated doc_ids too.  Counts of shards differ by one at most
    and slots run from 0 without gaps.  With fewer documents than shards some
    shards are empty; no rows give no rows.  Further columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + FRAME_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"), F.pmod(F.xxhash64("doc_id", text), F.lit(shards)).cast("int").alias("origin")),
        "shard-rows")
    total = rows.count()
    parts = rows.groupBy("link", "origin").agg(F.count("*").alias("n"))
    groups = parts.groupBy("link").agg(F.sum("n").alias("_all")).where("_all > 1").select("link")
    parts = stored(parts.join(groups, "link").select("link", "origin", F.col("origin").alias("shard"), "n"), "label-parts")
    parts = spread_labels(parts, total / shards, shards, rounds)
    linked = dict(parts.groupBy("shard").agg(F.sum("n")).collect())  # one row per shard
    gaps = [max(0.0, total / shards - linked.get(s, 0)) for s in range(shards)]
    reached = [sum(gaps[:s + 1]) / (sum(gaps) or 1.0) for s in range(shards)]
    fill = F.size(F.filter(F.array(*map(F.lit, reached)), lambda x: x <= _luck("doc_id", "link")))
    # Unlinked documents lie at both ends of a shard's stretch, where the cuts fall.
    side = F.when(F.col("shard").isNotNull(), 1).otherwise(F.pmod("link", F.lit(2)) * 2)
    placed = (rows.join(parts.drop("n"), ["link", "origin"], "left")
              .select("doc_id", "size", "text_crc32", "link", F.coalesce("shard", F.least(fill, F.lit(shards - 1))).alias("label"),
                      side.alias("side")))
    # Whole-number division: shard s starts at place ceil(s * total / shards).
    return (number_rows(placed, "label", "side", "link", "doc_id")
            .withColumn("shard", F.expr(f"cast(place * {shards} div {max(total, 1)} as int)"))
            .select("doc_id", "size", "text_crc32", "link", "shard",
                    F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}").alias("slot")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot under the law of equal row counts."""
    return deal_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
