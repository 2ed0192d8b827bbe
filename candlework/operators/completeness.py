"""Completeness checks and gap detection for closing prices by symbol and trading day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.functions.ordering import lowest_first
from candlework.operators.calendar import Calendar
from candlework.operators.day_sets import (
    collect_day_set,
    contains_day,
    pack_days,
    unpack_days,
)
from candlework.operators.ranking import (
    quantile_bucket,
    with_rank,
    with_quantile_bucket,
)
from candlework.operators.relational import force_repartition, repartition_by_symbol
from candlework.scratch import materialize

HEATMAP_BINS = 100


def get_first_valid_dates(typed: DataFrame) -> DataFrame:
    """Return each symbol's earliest date with a close (a proxy for its listing date), or null if there is none."""
    return (
        _drop_null_codes(typed)
        .groupBy("ts_code")
        .agg(F.min(_date_with_close()).alias("first_valid_date"))
    )


def with_listing_order(symbols: DataFrame) -> DataFrame:
    """Add ``listing_order``, a 1-based rank by ``first_valid_date`` with nulls last."""
    return with_rank(symbols, _listing_sort_keys()).withColumnRenamed(
        "rank", "listing_order"
    )


def profile_symbols(typed: DataFrame) -> DataFrame:
    """Compute each symbol's row, missing-close and distinct-date counts, valid date range and close stddev."""
    valid_date = _date_with_close()
    by_symbol = _drop_null_codes(typed).groupBy("ts_code")
    return by_symbol.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("close")).alias("n_close_missing"),
        # The set is bounded by the calendar size and avoids the second shuffle of a distinct count.
        F.size(F.collect_set("trade_date")).cast("long").alias("n_dates"),
        F.min(valid_date).alias("first_valid_date"),
        F.max(valid_date).alias("last_valid_date"),
        F.stddev_samp("close").alias("close_stddev"),
    )


def build_missing_grid(typed: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one row per symbol and trading day, with an ``is_missing`` flag for the close.

    Only each symbol's set of dates is shuffled; it is exploded into the much larger grid afterwards.
    """
    return _explode_to_grid(_collect_present_dates(typed), calendar)


def ranked_missing_grid(typed: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the :func:`build_missing_grid` result with each symbol's ``listing_order``, its heatmap row."""
    return _explode_to_grid(with_listing_order(_collect_present_dates(typed)), calendar)


def build_missing_heatmap(
    typed: DataFrame, calendar: Calendar, bands: int = HEATMAP_BINS
) -> DataFrame:
    """Aggregate the :func:`build_missing_grid` result into at most ``bands`` by ``bands`` heatmap tiles.

    Symbols (in listing order) and trading days are each split into equal-sized buckets numbered from 1,
    so the result can be plotted for any number of symbols. Each tile has its date range, ``n_cells``,
    and the count and fraction of missing cells.
    """
    symbols = materialize(
        with_quantile_bucket(
            _collect_present_dates(typed), "symbol_band", bands, _listing_sort_keys()
        )
    )
    days = typed.sparkSession.range(1).select(
        F.posexplode(calendar.days).alias("date_index", "trade_date")
    )
    days = days.withColumn(
        "date_band", quantile_bucket(F.col("date_index"), F.size(calendar.days), bands)
    )
    # Count days with a close using bitmasks. The date-band masks are bounded by the calendar size,
    # so they are safe to broadcast.
    band_masks = F.broadcast(
        pack_days(days, by="date_band").withColumnRenamed("days_held", "band_days")
    )
    blocks = symbols.select(
        "symbol_band", F.explode("present").alias("block", "days_held")
    ).join(band_masks, "block")
    n_present = F.sum(F.bit_count(F.col("days_held").bitwiseAND(F.col("band_days"))))
    present_counts = blocks.groupBy("symbol_band", "date_band").agg(
        n_present.alias("n_present")
    )

    date_ranges = days.groupBy("date_band").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count("*").alias("n_dates"),
    )
    band_grid = (
        symbols.groupBy("symbol_band")
        .count()
        .withColumn("date_band", F.explode(F.sequence(F.lit(1), F.lit(bands))))
    )
    tiles = band_grid.join(date_ranges, "date_band").join(
        present_counts, ["symbol_band", "date_band"], "left"
    )
    n_cells = F.col("count") * F.col("n_dates")
    n_missing = n_cells - F.coalesce("n_present", F.lit(0))
    metrics = {
        "n_cells": n_cells,
        "n_missing": n_missing,
        "missing_share": n_missing / n_cells,
    }
    return tiles.withColumns(metrics).drop("count", "n_dates", "n_present")


def build_close_arrays(typed: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each symbol's ``listing_order`` and ``closes``, an array of each trading day's maximum close or null.

    Only non-null closes are shuffled. The matrix is mostly null, so the arrays are padded last.
    """
    by_symbol_and_date = _drop_null_codes(typed).groupBy(
        "ts_code", _date_with_close().alias("trade_date")
    )
    cell = F.when(F.isnotnull("trade_date"), F.struct("trade_date", "close"))
    symbols = materialize(
        by_symbol_and_date.agg(F.max("close").alias("close"))
        .groupBy("ts_code")
        .agg(
            F.min("trade_date").alias("first_valid_date"),
            F.collect_list(cell).alias("cells"),
        )
    )
    ranked_symbols = symbols.join(
        with_listing_order(symbols.drop("cells")).drop("first_valid_date"), "ts_code"
    )
    missing_dates = F.array_except(calendar.days, "cells.trade_date").alias(
        "trade_date"
    )
    null_cells = F.arrays_zip(
        missing_dates, F.array().cast("array<double>").alias("close")
    )
    closes = F.sort_array(F.concat("cells", null_cells))["close"]
    return ranked_symbols.select("ts_code", "listing_order", closes.alias("closes"))


def pivot_closes(typed: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the wide form of :func:`build_close_arrays`, with one ``yyyy-MM-dd`` column per requested date."""
    pivot_values = list(dict.fromkeys(day.isoformat() for day in dates))
    pivot_key = F.when(
        F.col("trade_date").isin(*dates), F.col("trade_date").cast("string")
    )
    return (
        _drop_null_codes(typed)
        .withColumn("day", pivot_key)
        .groupBy("ts_code")
        .pivot("day", pivot_values)
        .agg(F.max("close"))
    )


def find_gaps(typed: DataFrame, calendar: Calendar) -> DataFrame:
    """Find each run of consecutive trading days without a close, after a symbol's first close.

    Gaps are derived from adjacent closes, which avoids building the full symbol-by-day grid.
    """
    present_dates = unpack_days(
        repartition_by_symbol(pack_days(_select_dates_with_close(typed)))
    )
    n_days = F.size(calendar.days)
    next_index = F.lead("date_index").over(
        Window.partitionBy("ts_code").orderBy("date_index")
    )
    candidate_gaps = calendar.with_date_index(present_dates).select(
        "ts_code",
        (F.col("date_index") + 1).alias("start"),
        F.coalesce(next_index, n_days).alias("stop"),
    )
    start, stop = F.col("start"), F.col("stop")
    return candidate_gaps.filter(stop > start).select(
        "ts_code",
        F.get(calendar.days, start).alias("start_date"),
        F.get(calendar.days, stop - 1).alias("end_date"),
        (stop - start).cast("long").alias("n_dates"),
        (stop == n_days).alias("is_ongoing"),
    )


def forward_fill_closes(daily_bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Forward-fill each symbol's close over every trading day from its first bar to its last."""
    date_index = F.col("date_index")
    days_until_next = F.coalesce(
        F.lead(date_index).over(Window.partitionBy("ts_code").orderBy(date_index))
        - date_index,
        F.lit(1),
    )
    source_df = calendar.with_date_index(daily_bars).select(
        "ts_code",
        "close",
        F.col("trade_date").alias("source_date"),
        date_index,
        days_until_next.alias("days_held"),
    )
    covered_dates = F.explode(
        F.slice(calendar.days, date_index + 1, F.col("days_held"))
    )
    filled_df = source_df.select(
        "ts_code", covered_dates.alias("trade_date"), "close", "source_date"
    )
    return filled_df.withColumn("is_filled", F.col("source_date") < F.col("trade_date"))


def _collect_present_dates(typed: DataFrame) -> DataFrame:
    """Return each symbol's ``first_valid_date`` and ``present``, the day set of dates that have a close."""
    blocks = pack_days(
        _select_dates_with_close(typed), F.min("trade_date").alias("first")
    )
    return blocks.groupBy("ts_code").agg(
        F.min("first").alias("first_valid_date"), collect_day_set().alias("present")
    )


def _explode_to_grid(symbols: DataFrame, calendar: Calendar) -> DataFrame:
    passthrough_columns = [
        name for name in symbols.columns if name not in ("ts_code", "present")
    ]
    grid = force_repartition(symbols, "ts_code").select(
        "*", F.explode(calendar.days).alias("trade_date")
    )
    is_missing = ~contains_day(F.col("present"), F.col("trade_date"))
    return grid.select(
        "ts_code", "trade_date", *passthrough_columns, is_missing.alias("is_missing")
    )


def _listing_sort_keys() -> list[Column | str]:
    return [*lowest_first("first_valid_date"), "ts_code"]


def _select_dates_with_close(typed: DataFrame) -> DataFrame:
    return _drop_null_codes(typed).select(
        "ts_code", _date_with_close().alias("trade_date")
    )


def _drop_null_codes(typed: DataFrame) -> DataFrame:
    return typed.filter(F.isnotnull("ts_code"))


def _date_with_close() -> Column:
    return F.when(F.isnotnull("close"), F.col("trade_date"))
