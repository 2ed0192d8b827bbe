"""Equal-weight market statistics from daily bars, and each symbol's beta and correlation to the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.operators.distributions import compute_exact_median, to_weighted_sample
from candlework.operators.features import get_features_by_name, with_daily_features
from candlework.schema import BAR_KEY
from candlework.scratch import materialize

INDEX_BASE = 100.0
MIN_BETA_RETURNS = 20


def compute_daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for each daily bar, dropping bars without one, such as each symbol's first."""
    returns = with_daily_features(
        daily_bars, get_features_by_name("daily_return")
    ).select(*BAR_KEY, "daily_return")
    return returns.filter(F.isnotnull("daily_return"))


def index_level(return_col: str, period_col: str) -> Column:
    """Compound a column of returns into an index with base 100, treating nulls as zero returns.

    The DataFrame must have one row per ``period_col`` value, so that the calendar bounds this unpartitioned window.
    """
    cumulative_window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return INDEX_BASE * F.product(1 + F.coalesce(return_col, F.lit(0.0))).over(
        cumulative_window
    )


def summarize_trading_days(daily_bars: DataFrame) -> DataFrame:
    """Compute each trading day's advancers, decliners, volume, mean and median return, and equal-weight index."""
    returns = with_daily_features(daily_bars, get_features_by_name("daily_return"))
    bars = materialize(returns.select("trade_date", "volume", "daily_return"))
    daily_stats = bars.groupBy("trade_date").agg(
        F.count("*").alias("n_symbols"),
        F.count_if(F.col("daily_return") > 0).alias("n_up"),
        F.count_if(F.col("daily_return") < 0).alias("n_down"),
        F.sum("volume").alias("total_volume"),
        F.avg("daily_return").alias("mean_return"),
    )
    medians = compute_exact_median(
        to_weighted_sample(bars, "daily_return", ["trade_date"]), ["trade_date"]
    )
    summary = daily_stats.join(
        medians.select("trade_date", F.col("median").alias("median_return")),
        "trade_date",
        "left",
    )
    return summary.withColumn("index_level", index_level("mean_return", "trade_date"))


def compute_betas(
    daily_bars: DataFrame, min_returns: int = MIN_BETA_RETURNS
) -> DataFrame:
    """Compute each symbol's ``beta`` and ``correlation`` against the mean return of all symbols.

    Both are null if the market return is constant over the symbol's dates. Correlation is also null
    if the symbol's return is constant.
    """
    returns = materialize(compute_daily_returns(daily_bars))
    market_returns = returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )
    covariance = F.covar_pop("daily_return", "market_return")
    beta = F.try_divide(covariance, F.var_pop("market_return"))
    correlation = F.try_divide(
        covariance, F.stddev_pop("daily_return") * F.stddev_pop("market_return")
    )
    return (
        # Safe to broadcast: market returns have one row per trading day.
        returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("ts_code")
        .agg(
            F.count("*").alias("n_returns"),
            F.when(_has_variance("market_return"), beta).alias("beta"),
            F.when(
                _has_variance("market_return") & _has_variance("daily_return"),
                correlation,
            ).alias("correlation"),
        )
        .filter(F.col("n_returns") >= min_returns)
    )


def _has_variance(col_name: str) -> Column:
    return F.max(col_name) > F.min(col_name)
