"""Finding the rows whose key occurs more than once, without shuffling the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the filter's bits: 2**27 bits are at most 16 MB of bitmaps to broadcast.
FILTER_BITS = 27
#: log2 of the bits in one bitmap of Spark's bitmap functions.
BITMAP_BITS = 15


def _place(key: Column) -> tuple[Column, Column]:
    """The bitmap of a key and its bit there."""
    slot = F.shiftrightunsigned(F.xxhash64(key), 64 - FILTER_BITS)
    return F.shiftrightunsigned(slot, BITMAP_BITS), slot.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))


def mark_repeats(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """``rows`` with the boolean column ``name``: whether another row has the same ``key``. Null keys don't repeat.

    Only the keys are shuffled to count them. The repeated ones set bits in bitmaps that every task gets;
    a row whose bit isn't set has a key of its own and stays where it is, the few others are compared with
    the repeated keys. The bitmaps have a fixed size: with very many repeated keys more rows are compared,
    and the result is exact at any size.
    """
    repeated = (rows.select(key.alias("__key")).where("__key is not null").groupBy("__key").count()
                .where("count > 1").select("__key"))
    part, bit = _place(F.col("__key"))
    bitmaps = repeated.select(part.alias("__part"), bit.alias("__bit")).groupBy("__part").agg(
        F.bitmap_construct_agg("__bit").alias("__bits"))
    keyed = rows.withColumn("__key", key).withColumns({"__at": part, "__bit": bit})
    tested = keyed.join(F.broadcast(bitmaps), F.col("__at") == F.col("__part"), "left")
    byte = F.expr("cast(conv(hex(substring(__bits, cast(shiftright(__bit, 3) + 1 as int), 1)), 16, 10) as int)")
    maybe = F.coalesce(F.getbit(byte, F.expr("cast(__bit & 7 as int)")) == 1, F.lit(False))
    alone = tested.where(~maybe).select(*rows.columns, F.lit(False).alias(name))
    others = tested.where(maybe).join(repeated.withColumn(name, F.lit(True)), "__key", "left").select(
        *rows.columns, F.coalesce(name, F.lit(False)).alias(name))
    return alone.union(others)
