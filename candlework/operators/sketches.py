"""Single-pass approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.operators.bars import has_key
from candlework.operators.distributions import to_weighted_sample
from candlework.operators.relational import block_filter_pushdown
from candlework.session import get_target_parallelism

DEFAULT_PERCENTILES = (1, 25, 50, 75, 99)
# A rank error of 1/4,000 leaves headroom below 0.1% for the error added by merging sketches.
QUANTILE_ACCURACY = 4000
# 2 ** 14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

_ALL_PERIODS = "all"


def estimate_volume_quantiles(
    typed_bars: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Estimate volume quantiles per month and overall (``all``). Each is an observed value within 0.1% rank error."""
    # Each task emits one sketch per period, so scale the task count with the cluster size, not the data size.
    sample = to_weighted_sample(typed_bars, "volume", ["trade_date"]).coalesce(
        get_target_parallelism(typed_bars.sparkSession)
    )
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    is_total = F.grouping("month") == 1
    period_quantiles = (
        sample.withColumn("month", F.trunc("trade_date", "month"))
        .rollup("month")
        .agg(
            F.when(is_total, _ALL_PERIODS)
            .otherwise(_period_label(F.col("month"), "yyyy-MM"))
            .alias("period"),
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .filter(F.isnotnull("period"))
    )
    exploded = period_quantiles.select(
        "period", "n", F.explode("quantiles").alias("percent", "volume")
    )
    return exploded.select("period", "percent", "n", "volume")


def estimate_active_symbols(typed_bars: DataFrame) -> DataFrame:
    """Return the exact traded row count and approximate distinct symbol count per day, month, year and ``all``.

    HyperLogLog sketches are built once per day and then merged for the longer periods.
    """
    bars = block_filter_pushdown(typed_bars, "trade_date", "close", "volume")
    traded_bars = bars.filter(has_key() & (F.col("close") > 0) & (F.col("volume") > 0))
    # Hash the code first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ts_code"), HLL_PRECISION)
    daily_sketches = traded_bars.groupBy("trade_date").agg(
        F.count("*").alias("n_rows"), sketch.alias("sketch")
    )
    labels = [
        _period_label(F.col("trade_date"), pattern)
        for pattern in ("yyyy-MM-dd", "yyyy-MM", "yyyy")
    ]
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(F.lit(_ALL_PERIODS), *labels))
        )
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_symbols"),
        )
    )


def _period_label(date_col: Column, pattern: str) -> Column:
    """Format a date as a period label. ``pattern`` must be a prefix of ``yyyy-MM-dd``."""
    return date_col.cast("string").substr(1, len(pattern))
