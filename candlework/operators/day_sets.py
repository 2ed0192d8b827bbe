"""Bitmap encoding of each symbol's distinct dates, with 64 days per long.

Rows with the same symbol and 64-day *block* are combined into one ``days_held`` bitmask before the shuffle,
so the shuffled data is a small fraction of the distinct (symbol, date) pairs, let alone of the input rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_PER_BLOCK = 64


def pack_days(bars: DataFrame, *extra_aggs: Column, by: str = "ts_code") -> DataFrame:
    """Compute the ``days_held`` bitmask and any ``extra_aggs`` per group and ``block``. Null dates form a null block."""
    day = F.col("trade_date")
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), _block_offset(day))
    return bars.groupBy(by, _block_start(day).alias("block")).agg(
        F.bit_or(day_bit).alias("days_held"), *extra_aggs
    )


def unpack_days(blocks: DataFrame) -> DataFrame:
    """Expand packed blocks into distinct (``ts_code``, ``trade_date``) pairs."""
    bit_offsets = blocks.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_BLOCK - 1)))
    )
    set_bits = bit_offsets.filter(F.getbit("days_held", "place") == 1)
    return set_bits.select("ts_code", F.date_add("block", "place").alias("trade_date"))


def count_days() -> Column:
    """Return an aggregate expression that counts the days in packed blocks."""
    return F.coalesce(F.sum(F.bit_count("days_held")), F.lit(0))


def collect_day_set() -> Column:
    """Aggregate a symbol's packed blocks into a *day set*, a map of block to bitmask for :func:`contains_day`."""
    return F.map_from_entries(
        F.collect_list(F.when(F.isnotnull("block"), F.struct("block", "days_held")))
    )


def contains_day(day_set: Column, day: Column) -> Column:
    """Return whether ``day`` is in ``day_set``. The result is never null."""
    return F.getbit(
        F.try_element_at(day_set, _block_start(day)), _block_offset(day)
    ).eqNullSafe(1)


def _block_start(day: Column) -> Column:
    """Return the first date of the block containing ``day``, which serves as the block's key."""
    return F.date_sub(day, _block_offset(day))


def _block_offset(day: Column) -> Column:
    return F.unix_date(day).bitwiseAND(_DAYS_PER_BLOCK - 1)
