"""Price dispersion and rebasing, for comparing symbols that trade at very different price levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.functions.ordering import highest_first, lowest_first
from candlework.operators.ranking import top_n
from candlework.scratch import materialize

DEFAULT_BASE = 100.0
DEFAULT_DISPERSION_TOP_N = 5


def compute_price_dispersion(typed: DataFrame) -> DataFrame:
    """Compute ``close_stddev``, the sample standard deviation of each symbol's closes (null if fewer than two)."""
    return (
        typed.filter(F.isnotnull("ts_code"))
        .groupBy("ts_code")
        .agg(F.stddev_samp("close").alias("close_stddev"))
    )


def top_n_by_dispersion(
    typed: DataFrame, n: int = DEFAULT_DISPERSION_TOP_N
) -> DataFrame:
    """Return the top ``n`` symbols by ``close_stddev``. Unlike volatility, this favours high-priced symbols."""
    return top_n(
        compute_price_dispersion(typed).dropna(),
        [*highest_first("close_stddev"), "ts_code"],
        n,
    )


def rebase(typed: DataFrame, base: float = DEFAULT_BASE) -> DataFrame:
    """Add ``rebased_close``, the close scaled so that each symbol's earliest close equals ``base``.

    Rows with a null date sort last. If the earliest close is null or zero, the whole series is
    null. Rows with a null code are dropped.
    """
    return _rebase_closes(typed, materialize(_get_first_closes(typed)), base)


def rebase_most_dispersed(
    typed: DataFrame, n: int = DEFAULT_DISPERSION_TOP_N
) -> DataFrame:
    """Return all rows of the :func:`top_n_by_dispersion` symbols, with ``close_stddev`` and ``rebased_close``.

    Intended for charting a few symbols, as the top ``n`` are collected to the driver.
    """
    stddev_by_code = dict(
        top_n_by_dispersion(typed, n).select("ts_code", "close_stddev").collect()
    )
    codes = F.lit(list(stddev_by_code)).cast("array<string>")
    stddevs = F.lit(list(stddev_by_code.values())).cast("array<double>")
    selected_bars = typed.filter(F.col("ts_code").isin(*stddev_by_code))
    bars_with_stddev = selected_bars.withColumn(
        "close_stddev", F.map_from_arrays(codes, stddevs)[F.col("ts_code")]
    )
    # Safe to broadcast: there are at most `n` first closes.
    return _rebase_closes(
        bars_with_stddev, F.broadcast(_get_first_closes(selected_bars)), DEFAULT_BASE
    )


def _get_first_closes(typed: DataFrame) -> DataFrame:
    first_close = F.min_by("close", F.struct(*lowest_first("trade_date"), "row_id"))
    return typed.groupBy("ts_code").agg(first_close.alias("first_close"))


def _rebase_closes(typed: DataFrame, first_closes: DataFrame, base: float) -> DataFrame:
    rebased_close = F.try_divide("close", "first_close") * base
    return typed.join(first_closes, "ts_code").select(
        *typed.columns, rebased_close.alias("rebased_close")
    )
