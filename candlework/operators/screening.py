"""Volatility screening: monthly selection, forward-return backtests and watchlist ranking."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlework.functions.values import relative_change
from candlework.operators.features import (
    DEFAULT_TOP_N,
    compute_daily_volatility,
    get_features_by_name,
    compute_mean_volatility,
    top_n_by_volatility,
    rank_by_volatility,
    with_daily_features,
)
from candlework.operators.market import index_level
from candlework.operators.ranking import with_quantile_bucket
from candlework.scratch import materialize


def select_monthly_leaders(
    daily_bars: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Select each month's most volatile symbols. Later months' bars are not used, so there is no look-ahead."""
    monthly_volatility = compute_mean_volatility(
        _compute_volatility_with_month(daily_bars), ["ts_code", "month_start"]
    )
    leaders = top_n_by_volatility(monthly_volatility, count, ["month_start"])
    return leaders.select(
        "month_start",
        "ts_code",
        "avg_volatility",
        F.col("n_rows").alias("n_bars"),
        "rank",
    )


def compute_decile_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute the mean next-month return per month and month-end volatility decile."""
    month_ends = _compute_monthly_forward_returns(
        daily_bars, F.max_by("vol_20d", "trade_date").alias("vol_20d")
    )
    candidates = month_ends.filter(F.isnotnull("vol_20d"))
    return (
        with_quantile_bucket(
            candidates, "decile", 10, ["vol_20d", "ts_code"], ["month_start"]
        )
        .groupBy("month_start", "decile")
        .agg(
            F.count("*").alias("n_symbols"),
            F.avg("vol_20d").alias("mean_volatility"),
            F.count("outcome").alias("n_outcomes"),
            F.avg("outcome").alias("mean_outcome"),
        )
    )


def backtest_leaders(daily_bars: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Backtest an equal-weighted portfolio of :func:`select_monthly_leaders`, held through the following month.

    Returns one row per selection month with ``n_chosen``, ``n_new`` (those not selected the previous month),
    the mean next-month return of the leaders and of all candidates that still trade that month, and both
    returns compounded from a base of 100.
    """
    monthly_returns = _compute_monthly_forward_returns(
        daily_bars, F.avg("vol_20d").alias("avg_volatility")
    )
    candidates = materialize(monthly_returns.filter(F.isnotnull("avg_volatility")))
    was_selected = (
        F.lag("month_start")
        .over(_monthly_window())
        .eqNullSafe(F.add_months("month_start", -1))
    )
    selected = top_n_by_volatility(candidates, count, ["month_start"]).withColumn(
        "is_new", ~was_selected
    )
    leader_returns = selected.groupBy("month_start").agg(
        F.count("*").alias("n_chosen"),
        F.count_if("is_new").alias("n_new"),
        F.avg("outcome").alias("leaders_return"),
    )
    market_returns = candidates.groupBy("month_start").agg(
        F.avg("outcome").alias("market_return")
    )
    levels = {
        f"{name}_level": index_level(f"{name}_return", "month_start")
        for name in ("leaders", "market")
    }
    return leader_returns.join(market_returns, "month_start").withColumns(levels)


def compute_volatility_by_valuation(
    quotes: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Compute mean volatility per board and P/E ratio quintile."""
    valuations = (
        quotes.select("ts_code", "board", "pe_ratio")
        .dropna()
        .join(compute_daily_volatility(daily_bars), "ts_code")
    )
    return (
        with_quantile_bucket(
            valuations, "quintile", 5, ["pe_ratio", "ts_code"], ["board"]
        )
        .groupBy("board", "quintile")
        .agg(
            F.count("*").alias("n_symbols"),
            F.min("pe_ratio").alias("min_pe"),
            F.max("pe_ratio").alias("max_pe"),
            F.avg("avg_volatility").alias("mean_volatility"),
        )
    )


def rank_watchlists(watchlists: DataFrame, volatility: DataFrame) -> DataFrame:
    """Rank each watchlist's distinct symbols by volatility, with nulls last."""
    entries = (
        watchlists.filter(F.isnotnull("ts_code"))
        .select("list_id", "ts_code")
        .distinct()
    )
    scored = entries.join(
        materialize(volatility.select("ts_code", "avg_volatility")), "ts_code", "left"
    )
    return rank_by_volatility(
        scored.select("list_id", "ts_code", "avg_volatility"), ["list_id"]
    )


def _compute_volatility_with_month(daily_bars: DataFrame) -> DataFrame:
    features = with_daily_features(daily_bars, get_features_by_name("vol_20d"))
    return features.withColumn("month_start", F.trunc("trade_date", "month"))


def _compute_monthly_forward_returns(
    daily_bars: DataFrame, volatility_agg: Column
) -> DataFrame:
    """Compute ``volatility_agg`` and the next-month return (``outcome``) per symbol and month."""
    grouped = _compute_volatility_with_month(daily_bars).groupBy(
        "ts_code", "month_start"
    )
    monthly_bars = grouped.agg(
        volatility_agg, F.max_by("close", "trade_date").alias("close")
    )
    has_next_month = F.lead("month_start").over(_monthly_window()) == F.add_months(
        "month_start", 1
    )
    forward_return = F.when(
        has_next_month,
        relative_change(F.lead("close").over(_monthly_window()), F.col("close")),
    )
    return monthly_bars.withColumn("outcome", forward_return).drop("close")


def _monthly_window() -> WindowSpec:
    return Window.partitionBy("ts_code").orderBy("month_start")
