"""Parsing, validation and deduplication of bars, from raw text to one valid bar per symbol and day.

* *raw* bars have only string columns;
* *typed* bars have a date and finite doubles, or nulls;
* a *series* contains the valid typed bars with a non-null code, including duplicate dates;
* *daily* bars keep only the latest valid version for each symbol and day.

A symbol's daily bars are bounded by the number of calendar days, so they fit in one window partition
or array. Its series is unbounded and is processed with :mod:`candlework.operators.ordered`.
"""

import math
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.functions.values import finite, to_day, to_number
from candlework.operators.relational import block_filter_pushdown, get_latest_per_key
from candlework.schema import BAR_KEY, FEED_MEASURES

SERIES_ORDER = ("trade_date", "row_id")
DEFAULT_END = date(2025, 1, 1)
DEFAULT_LENGTH = 1000

# Parser for each raw column. Codes remain strings to preserve leading zeros.
COLUMN_PARSERS = {"trade_date": to_day} | dict.fromkeys(FEED_MEASURES, to_number)


def cast_bars(
    raw: DataFrame, columns: Collection[str] = tuple(COLUMN_PARSERS)
) -> DataFrame:
    """Cast the date and measure columns of raw bars, or only the given ``columns``. Other columns are unchanged."""
    return raw.withColumns(
        {
            name: COLUMN_PARSERS[name](raw[name])
            for name in raw.columns
            if name in columns
        }
    )


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in the measure columns of stored bars."""
    return bars.withColumns(
        {name: finite(bars[name]) for name in bars.columns if name in FEED_MEASURES}
    )


def is_valid() -> Column:
    """Return whether a bar has a finite positive close and a finite non-negative volume. Never null."""
    close, volume = F.col("close"), F.col("volume")
    # Simple comparisons are pushed down to the Parquet scan. NaN sorts above infinity, so they also reject it.
    in_range = (close > 0) & (close < math.inf) & (volume >= 0) & (volume < math.inf)
    return close.isNotNull() & volume.isNotNull() & in_range


def has_key() -> Column:
    """Return whether a bar's code and date are both non-null."""
    return F.isnotnull("ts_code") & F.isnotnull("trade_date")


def filter_valid_bars(typed: DataFrame) -> DataFrame:
    """Filter the output of :func:`cast_bars` to valid bars, without parsing any value twice."""
    return block_filter_pushdown(typed, "close", "volume").filter(is_valid())


def filter_series_bars(bars: DataFrame) -> DataFrame:
    """Return the valid bars with a non-null code. Duplicate and null dates are kept."""
    return nullify_non_finite(bars.filter(F.isnotnull("ts_code") & is_valid()))


def get_order_columns(series: DataFrame) -> list[str]:
    """Return the sort columns of a series. Tables from other tools may have one row per day and no ``row_id``."""
    return [name for name in SERIES_ORDER if name in series.columns]


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the bar with the highest ``row_id`` per code and date, whether or not its measures are valid."""
    return get_latest_per_key(bars.filter(has_key()), BAR_KEY, ["row_id"])


def get_daily_bars(bars: DataFrame) -> DataFrame:
    """Return the latest valid bar per code and date. An invalid correction never replaces a valid bar."""
    return deduplicate_bars(filter_series_bars(bars))


def get_latest_history(
    bars: DataFrame, end: date | None = DEFAULT_END, length: int = DEFAULT_LENGTH
) -> DataFrame:
    """Return each symbol's latest ``length`` bars up to and including ``end``, ranked by ``recency`` (1 is the latest).

    ``bars`` must have one row per code and date.
    """
    in_range = bars if end is None else bars.filter(F.col("trade_date") <= end)
    latest_first = Window.partitionBy("ts_code").orderBy(F.desc("trade_date"))
    # Repartition first to skip the pre-shuffle sort and limit: a task rarely holds more than `length` bars per symbol.
    ranked = in_range.repartition("ts_code").withColumn(
        "recency", F.row_number().over(latest_first)
    )
    return ranked.filter(F.col("recency") <= length)
