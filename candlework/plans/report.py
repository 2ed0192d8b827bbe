"""Build the chart datasets for a stored feature table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.operators.bars import get_order_columns
from candlework.operators.distributions import (
    RETURN_BINS,
    compute_histogram,
    to_weighted_sample,
)
from candlework.operators.features import (
    TREND_COLUMNS,
    compute_mean_volatility,
    rank_by_volatility,
)
from candlework.plans.parallel import run_concurrently, write_views
from candlework.sources.tables import read_parquet


def run_report(
    spark: SparkSession, features_path: str, folder: str, symbol: str | None = None
) -> dict[str, DataFrame]:
    """Write three report views of a feature table and return them by name.

    ``ranking`` ranks symbols by mean volatility and flags the focus symbol: ``symbol`` if given, otherwise
    the top-ranked one. ``trend`` holds that symbol's close and moving averages by date, and ``return_histogram``
    bins all daily returns. Raises ``UnreadableTableError`` if the table cannot be read.
    """
    features = read_parquet(
        spark, features_path, required=[*TREND_COLUMNS, "daily_return", "vol_20d"]
    )
    symbol_views, return_views = run_concurrently(
        spark,
        partial(_write_symbol_views, features, folder, symbol),
        partial(_write_return_views, features, folder),
    )
    return symbol_views | return_views


def _write_symbol_views(
    features: DataFrame, folder: str, symbol: str | None
) -> dict[str, DataFrame]:
    is_focus = F.col("rank") == 1 if symbol is None else F.col("ts_code") == symbol
    ranking_df = rank_by_volatility(compute_mean_volatility(features)).withColumn(
        "is_focus", is_focus
    )
    focus_df = features.filter(
        F.col("ts_code") == ranking_df.filter("is_focus").select("ts_code").scalar()
    )
    trend_df = focus_df.orderBy(*get_order_columns(features)).select(*TREND_COLUMNS)
    return write_views(
        features.sparkSession,
        folder,
        ranking=lambda: ranking_df,
        trend=lambda: trend_df,
    )


def _write_return_views(features: DataFrame, folder: str) -> dict[str, DataFrame]:
    returns_df = to_weighted_sample(features, "daily_return")
    return write_views(
        features.sparkSession,
        folder,
        return_histogram=lambda: compute_histogram(returns_df, RETURN_BINS),
    )
