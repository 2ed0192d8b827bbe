"""Per-symbol analytics on daily bars: resampling, moving average crossovers, volume spikes and risk metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlework.functions.values import relative_change
from candlework.operators.features import (
    by_day,
    get_features_by_name,
    with_daily_features,
)
from candlework.schema import BAR_KEY

# Treat moving averages within this tolerance as equal, so floating-point error cannot trigger a crossover.
CROSSOVER_TOLERANCE = 1e-6


def resample_bars(
    daily_bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample to one bar per symbol and ``week``, ``month``, ``quarter`` or ``year``. Weeks start on Monday."""
    period_starts = F.map_from_arrays(
        F.lit(list(periods)),
        F.array(*(F.trunc("trade_date", period) for period in periods)),
    )
    return (
        daily_bars.select("*", F.explode(period_starts).alias("period", "period_start"))
        .groupBy("ts_code", "period", "period_start")
        .agg(
            F.min_by("open", F.when(F.isnotnull("open"), F.col("trade_date"))).alias(
                "open"
            ),
            F.max_by("close", "trade_date").alias("close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
            F.count("*").alias("n_bars"),
        )
    )


def find_crossovers(
    daily_bars: DataFrame, fast_ma: str = "ma5", slow_ma: str = "ma20"
) -> DataFrame:
    """Find bars where the fast moving average crosses above (``up``) or below (``down``) the slow one.

    Bars where the two are equal are ignored, so each symbol's directions alternate.
    """
    spread = F.col(fast_ma) - F.col(slow_ma)
    direction = F.when(spread > CROSSOVER_TOLERANCE, "up").when(
        -spread > CROSSOVER_TOLERANCE, "down"
    )
    preceding_window = by_day().rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_daily_features(daily_bars, get_features_by_name(fast_ma, slow_ma))
        .withColumn("direction", direction)
        .withColumn(
            "side_before", F.last("direction", ignorenulls=True).over(preceding_window)
        )
        .filter(F.col("direction") != F.col("side_before"))
        .select(*BAR_KEY, "direction", "close", fast_ma, slow_ma)
    )


def find_volume_spikes(
    daily_bars: DataFrame, factor: float = 3.0, window_size: int = 5
) -> DataFrame:
    """Find bars whose volume exceeds ``factor`` times the mean of the previous ``window_size`` bars.

    That mean must be positive.
    """
    baseline_name = f"prior_vma{window_size}"
    has_history = F.row_number().over(by_day()) > window_size
    prior_mean = F.when(
        has_history, F.avg("volume").over(by_day().rowsBetween(-window_size, -1))
    )
    volume = F.col("volume")
    baseline = F.col(baseline_name)
    return (
        with_daily_features(daily_bars, get_features_by_name("daily_return"))
        .withColumn(baseline_name, prior_mean)
        .filter((baseline > 0) & (volume > factor * baseline))
        .select(
            *BAR_KEY,
            volume,
            baseline,
            (volume / baseline).alias("volume_ratio"),
            "daily_return",
        )
    )


def summarize_risk(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's total return, daily return standard deviation and 5th percentile, and max drawdown.

    Symbols without any daily returns are excluded.
    """
    running_peak = F.max("close").over(
        by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_daily_features(
            daily_bars.withColumn("peak", running_peak),
            get_features_by_name("daily_return"),
        )
        .groupBy("ts_code")
        .agg(
            F.count("daily_return").alias("n_returns"),
            relative_change(
                F.max_by("close", "trade_date"), F.min_by("close", "trade_date")
            ).alias("total_return"),
            F.stddev_samp("daily_return").alias("return_stddev"),
            F.percentile("daily_return", 0.05).alias("return_p05"),
            F.max((F.col("peak") - F.col("close")) / F.col("peak")).alias(
                "max_drawdown"
            ),
        )
        .filter(F.col("n_returns") > 0)
    )
