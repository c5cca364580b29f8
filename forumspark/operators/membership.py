"""Filters that keep the rows of a large set of ids, where the set is too large to send to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits that one bitmap of Spark's bitmap functions holds, bits per id, and bitmaps at most (128 MB in all).
BITMAP_BITS = 32768
BITS_PER_ID = 32
MAX_BITMAPS = 32768


def keep_likely(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` is among ``ids`` (one column), and about one in 32 of the others.

    The ids become bits in a broadcast table of bitmaps, so that rows are dropped
    where they are read.  Beyond some 30 million ids more other rows stay; none of
    the wanted ones ever goes.  An exact join must follow.
    """
    ids = ids.select(F.xxhash64(ids.columns[0]).alias("_hash"))
    count = ids.agg(F.approx_count_distinct("_hash")).first()[0]
    bitmaps = min(MAX_BITMAPS, count * BITS_PER_ID // BITMAP_BITS + 1)
    bucket = lambda h: F.pmod(h, F.lit(bitmaps)).cast("int")
    bit = lambda h: F.shiftrightunsigned(h, 49)
    table = ids.groupBy(bucket(F.col("_hash")).alias("_bucket")).agg(F.bitmap_construct_agg(bit(F.col("_hash"))).alias("_bits"))
    # As whole numbers a bitmap is read in place; as bytes it would be copied for every row.
    number = lambda i: F.conv(F.hex(F.substring("_bits", i * 8 + 1, F.lit(8))), 16, -10).cast("long")
    table = table.select("_bucket", F.transform(F.sequence(F.lit(0), F.lit(BITMAP_BITS // 64 - 1)), number).alias("_bits"))
    place = bit(F.xxhash64(key)).cast("int")
    # Bytes stand in a number from its high end, and bits in a byte from its low end.
    held = F.getbit(F.get("_bits", F.shiftright(place, 6)), place.bitwiseAND(63).bitwiseXOR(56)) == 1
    return (rows.join(F.broadcast(table), bucket(F.xxhash64(key)) == F.col("_bucket")).where(held).drop("_bucket", "_bits"))
