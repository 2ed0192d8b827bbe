"""Feature and report queries on the stored bars. Bars are not deduplicated, so every version of a day is included."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from candlework.functions.indicators import Indicator, lag_indicator
from candlework.operators import features
from candlework.operators.distributions import (
    RETURN_BINS,
    compute_histogram,
    to_weighted_sample,
)
from candlework.operators.relational import keep_symbols
from candlework.operators.screening import rank_watchlists
from candlework.plans.features import run_features
from candlework.plans.report import run_report
from candlework.queries.inputs import load_series_history
from candlework.queries.sql_terms import (
    FEATURE_COLUMNS,
    SERIES_FEATURES_CTE,
    STORED_COLUMNS,
)
from candlework.schema import BAR_KEY
from candlework.scratch import materialize, new_folder
from candlework.sources.tables import read_landed, table_path

_BAR_COLUMNS = ("row_id", *BAR_KEY, "close", "volume")
_PER_BAR = f"WITH {SERIES_FEATURES_CTE} SELECT {', '.join(_BAR_COLUMNS)}"
_OF_LEADERS = "vol_20d IS NOT NULL AND ts_code IN (SELECT ts_code FROM volatility WHERE rank <= 50)"
_TRENDS = f"""
WITH {SERIES_FEATURES_CTE}
SELECT row_id, ts_code, trade_date, close, ma5, ma20, ma60 FROM features WHERE vol_20d IS NOT NULL"""


def volatile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table for the 50 most volatile symbols."""
    return run_features(
        spark, table_path(data_dir, "bar_history"), new_folder(spark, "features")
    ).features


VOLATILE_FEATURES_SQL = f"""
WITH {SERIES_FEATURES_CTE}
SELECT row_id, ts_code, trade_date, {STORED_COLUMNS}, {FEATURE_COLUMNS} FROM features WHERE {_OF_LEADERS}
"""


def all_symbol_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous close and all features for every bar of every symbol, including warm-up rows."""
    return _compute_bar_indicators(
        spark, data_dir, {"prev_close": lag_indicator("close"), **features.FEATURES}
    )


ALL_SYMBOL_FEATURES_SQL = f"{_PER_BAR}, prev_close, {FEATURE_COLUMNS} FROM features"


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's previous close and its daily return as a fraction of that close."""
    return _compute_bar_indicators(
        spark,
        data_dir,
        {
            "prev_close": lag_indicator("close"),
            **features.get_features_by_name("daily_return"),
        },
    )


DAILY_RETURN_SQL = f"{_PER_BAR}, prev_close, daily_return FROM features"


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the last 20 returns, excluding each symbol's warm-up rows."""
    return features.drop_warm_up(
        _compute_bar_indicators(
            spark, data_dir, features.get_features_by_name("vol_20d")
        )
    )


ROLLING_VOLATILITY_SQL = f"{_PER_BAR}, vol_20d FROM features WHERE vol_20d IS NOT NULL"


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-, 20-, 60- and 120-bar moving averages of the close."""
    return _compute_bar_indicators(
        spark, data_dir, features.get_features_by_name("ma5", "ma20", "ma60", "ma120")
    )


MOVING_AVERAGES_SQL = f"{_PER_BAR}, ma5, ma20, ma60, ma120 FROM features"


def volume_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar moving average of volume."""
    return _compute_bar_indicators(
        spark, data_dir, features.get_features_by_name("vma5")
    )


VOLUME_MOVING_AVERAGE_SQL = f"{_PER_BAR}, vma5 FROM features"


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by mean rolling volatility."""
    return features.rank_by_volatility(
        features.compute_series_volatility(load_series_history(spark, data_dir))
    )


VOLATILITY_RANKING_SQL = f"WITH {SERIES_FEATURES_CTE} SELECT * FROM volatility"


def top_volatility(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most volatile symbols."""
    return features.top_n_by_volatility(
        features.compute_series_volatility(load_series_history(spark, data_dir)), count
    )


TOP_VOLATILITY_SQL = (
    f"WITH {SERIES_FEATURES_CTE} SELECT * FROM volatility WHERE rank <= 10"
)


def volatility_report(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Write the feature table and its three report views, and return the ranking."""
    folder = new_folder(spark, "report")
    run_features(spark, table_path(data_dir, "bar_history"), f"{folder}/features")
    return run_report(spark, f"{folder}/features", f"{folder}/report", symbol)[
        "ranking"
    ].drop("n_rows")


VOLATILITY_REPORT_SQL = f"""
WITH {SERIES_FEATURES_CTE} SELECT ts_code, avg_volatility, rank, rank = 1 AS is_focus FROM volatility WHERE rank <= 50
"""


def focus_symbol_trend(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return the close and moving averages of ``symbol``, defaulting to the most volatile symbol."""
    return features.compute_focus_trend(load_series_history(spark, data_dir), symbol)


FOCUS_SYMBOL_TREND_SQL = (
    f"{_TRENDS} AND ts_code IN (SELECT ts_code FROM volatility WHERE rank = 1)"
)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of daily returns for the 50 most volatile symbols, with 100 equal-width bins."""
    series_df = load_series_history(spark, data_dir)
    top_features_df = features.build_feature_table(
        series_df, features.select_most_volatile(series_df)
    )
    return compute_histogram(
        materialize(to_weighted_sample(top_features_df, "daily_return")), RETURN_BINS
    )


RETURN_HISTOGRAM_SQL = f"""
WITH {SERIES_FEATURES_CTE},
pooled AS (SELECT daily_return AS x, min(x) OVER () AS lo, max(x) OVER () AS hi FROM features WHERE {_OF_LEADERS}),
counts AS (
    SELECT least(floor(coalesce((x - lo) / nullif(hi - lo, 0) * 100, 0)), 99)::INTEGER AS bin, count(*) AS n
    FROM pooled GROUP BY ALL
)
SELECT bin, lo + bin * (hi - lo) / 100 AS lower, lo + (bin + 1) * (hi - lo) / 100 AS upper, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(100))::INTEGER AS bin FROM (SELECT DISTINCT lo, hi FROM pooled))
LEFT JOIN counts USING (bin)
"""


def watchlist_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close and moving averages of every symbol on at least one watchlist."""
    closes_df = load_series_history(spark, data_dir).select("row_id", *BAR_KEY, "close")
    return features.compute_trends(
        materialize(keep_symbols(closes_df, read_landed(spark, data_dir, "watchlists")))
    )


WATCHLIST_TRENDS_SQL = f"{_TRENDS} AND ts_code IN (SELECT ts_code FROM watchlists)"


def watchlist_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by volatility within each watchlist. Symbols with no history rank last."""
    volatility_df = features.compute_series_volatility(
        load_series_history(spark, data_dir)
    )
    return rank_watchlists(read_landed(spark, data_dir, "watchlists"), volatility_df)


WATCHLIST_RANKINGS_SQL = f"""
WITH {SERIES_FEATURES_CTE}
SELECT list_id, ts_code, avg_volatility,
    row_number() OVER (PARTITION BY list_id ORDER BY avg_volatility DESC NULLS LAST, ts_code) AS rank
FROM (SELECT DISTINCT list_id, ts_code FROM watchlists WHERE ts_code IS NOT NULL) LEFT JOIN volatility USING (ts_code)
"""


def _compute_bar_indicators(
    spark: SparkSession, data_dir: str, indicators: Mapping[str, Indicator]
) -> DataFrame:
    return features.with_features(
        load_series_history(spark, data_dir).select(*_BAR_COLUMNS), indicators
    )
