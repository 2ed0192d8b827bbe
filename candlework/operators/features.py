"""Feature table construction and selection of the most volatile symbols."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlework.functions.indicators import (
    Indicator,
    moving_average,
    rolling_volatility,
    simple_return,
)
from candlework.functions.ordering import highest_first
from candlework.functions.values import relative_change
from candlework.operators.bars import get_latest_history, get_order_columns
from candlework.operators.ordered import OrderedGroups
from candlework.operators.ranking import top_n, with_rank
from candlework.schema import BAR_KEY

DEFAULT_TOP_N = 50
# A standard deviation needs two returns, so it is first available on a symbol's third bar.
WARM_UP_ROWS = 2

VOLATILITY_WINDOW_SIZE = 20
# Maps each moving average's name to its source column and window size in bars.
MOVING_AVERAGE_SPECS = {
    f"ma{window_size}": ("close", window_size) for window_size in (5, 20, 60, 120)
} | {"vma5": ("volume", 5)}
FEATURES = {
    "daily_return": simple_return(),
    "vol_20d": rolling_volatility(VOLATILITY_WINDOW_SIZE),
    **{
        name: moving_average(column, window_size)
        for name, (column, window_size) in MOVING_AVERAGE_SPECS.items()
    },
}
MAX_FEATURE_LOOKBACK = max(indicator.reach for indicator in FEATURES.values())
TREND_AVERAGES = ("ma5", "ma20", "ma60")
TREND_COLUMNS = (*BAR_KEY, "close", *TREND_AVERAGES)


@dataclass(frozen=True)
class SymbolSelection:
    """A small list of symbols and, if known, the maximum number of bars per symbol."""

    codes: list[str]
    most_rows: int | None = None

    def bars(self, series: DataFrame) -> DataFrame:
        """Filter bars to the selected symbols, using a predicate that is pushed down to the Parquet scan."""
        return series.filter(F.col("ts_code").isin(*self.codes))


def get_features_by_name(*names: str) -> dict[str, Indicator]:
    """Return the named subset of :data:`FEATURES`."""
    return {name: FEATURES[name] for name in names}


def by_day() -> WindowSpec:
    """Return a window over each symbol's daily bars in date order. Partition size is bounded by the calendar."""
    return Window.partitionBy("ts_code").orderBy("trade_date")


def with_daily_features(
    daily_bars: DataFrame, features: Mapping[str, Indicator] = FEATURES
) -> DataFrame:
    """Add features to daily bars."""
    return _apply_indicators(daily_bars, by_day(), features)


def with_features(
    series: DataFrame,
    features: Mapping[str, Indicator] = FEATURES,
    most_rows: int | None = None,
) -> DataFrame:
    """Add features to series bars, where duplicate dates count as separate bars and rows per symbol are unbounded.

    Passing ``most_rows``, an upper bound on bars per symbol, can save a pass over the data.
    """
    lookback = max(indicator.reach for indicator in features.values())
    groups = OrderedGroups.of(
        series, ["ts_code"], get_order_columns(series), lookback, most_rows
    )
    return groups.with_trailing(
        lambda df, window: _apply_indicators(df, window, features)
    ).frame()


def compute_latest_features(daily_bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each symbol's latest date, close and features, plus any ``extra_aggs`` over the lookback period.

    Only the window frames ending on the latest bar are aggregated; those of earlier bars are skipped.
    """

    def mask_to_last_n(column: str, n_bars: int) -> Column:
        return F.when(F.col("recency") <= n_bars, F.col(column))

    prev_close = F.lead("close").over(
        Window.partitionBy("ts_code").orderBy(F.desc("trade_date"))
    )
    recent_bars = get_latest_history(
        daily_bars, end=None, length=MAX_FEATURE_LOOKBACK + 1
    )
    return (
        recent_bars.withColumn(
            "daily_return", relative_change(F.col("close"), prev_close)
        )
        .groupBy("ts_code")
        .agg(
            *(
                F.max(mask_to_last_n(name, 1)).alias(name)
                for name in ("trade_date", "close", "daily_return")
            ),
            F.stddev_samp(mask_to_last_n("daily_return", VOLATILITY_WINDOW_SIZE)).alias(
                "vol_20d"
            ),
            *(
                F.avg(mask_to_last_n(column, window_size)).alias(name)
                for name, (column, window_size) in MOVING_AVERAGE_SPECS.items()
            ),
            *extra_aggs,
        )
    )


def drop_warm_up(features_df: DataFrame) -> DataFrame:
    """Drop the rows with null volatility, which are each symbol's first two."""
    return features_df.filter(F.isnotnull("vol_20d"))


def compute_mean_volatility(
    features_df: DataFrame, keys: Sequence[str] = ("ts_code",)
) -> DataFrame:
    """Compute each symbol's mean rolling volatility, ``avg_volatility``, over its ``n_rows`` non-null values."""
    aggs = [F.count("*").alias("n_rows"), F.avg("vol_20d").alias("avg_volatility")]
    return drop_warm_up(features_df).groupBy(*keys).agg(*aggs)


def compute_series_volatility(series: DataFrame) -> DataFrame:
    """Apply :func:`compute_mean_volatility` to series bars, without computing any other feature."""
    return compute_mean_volatility(
        with_features(series, get_features_by_name("vol_20d"))
    )


def compute_daily_volatility(daily_bars: DataFrame) -> DataFrame:
    """Apply :func:`compute_mean_volatility` to daily bars, without computing any other feature."""
    return compute_mean_volatility(
        with_daily_features(daily_bars, get_features_by_name("vol_20d"))
    )


def rank_by_volatility(volatility_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` by ``avg_volatility`` descending, with nulls last and ties broken by code."""
    return with_rank(volatility_df, _volatility_sort_keys(), keys)


def top_n_by_volatility(
    volatility_df: DataFrame, n: int = DEFAULT_TOP_N, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of :func:`rank_by_volatility`."""
    return top_n(volatility_df, _volatility_sort_keys(), n, keys)


def select_most_volatile(series: DataFrame, n: int = DEFAULT_TOP_N) -> SymbolSelection:
    """Select the ``n`` most volatile symbols, in descending order of volatility.

    The ranking uses the full history, so it has look-ahead bias. For a point-in-time ranking, see
    :func:`candlework.operators.screening.select_monthly_leaders`.
    """
    top_rows = (
        compute_series_volatility(series)
        .orderBy(*_volatility_sort_keys())
        .limit(n)
        .collect()
    )
    max_row_count = max((row.n_rows for row in top_rows), default=0)
    return SymbolSelection(
        [row.ts_code for row in top_rows], max_row_count + WARM_UP_ROWS
    )


def build_feature_table(series: DataFrame, selection: SymbolSelection) -> DataFrame:
    """Compute all features for the selected symbols, excluding the warm-up rows."""
    return drop_warm_up(
        with_features(selection.bars(series), most_rows=selection.most_rows)
    )


def compute_trends(series: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Return the close and its short, medium and long moving averages, for the same rows as the feature table."""
    is_past_warm_up = Indicator(
        WARM_UP_ROWS, lambda window: F.row_number().over(window) > WARM_UP_ROWS
    )
    averages_df = with_features(
        series,
        {**get_features_by_name(*TREND_AVERAGES), "is_warm": is_past_warm_up},
        most_rows,
    )
    return averages_df.filter("is_warm").select("row_id", *TREND_COLUMNS)


def compute_focus_trend(series: DataFrame, symbol: str | None = None) -> DataFrame:
    """Compute the trend for ``symbol``, defaulting to the most volatile one. An unknown symbol returns no rows."""
    selection = (
        select_most_volatile(series, 1) if symbol is None else SymbolSelection([symbol])
    )
    return compute_trends(selection.bars(series), selection.most_rows)


def _apply_indicators(
    bars: DataFrame, window: WindowSpec, features: Mapping[str, Indicator]
) -> DataFrame:
    terms = {
        name: term
        for indicator in features.values()
        for name, term in indicator.terms.items()
    }
    bars_with_terms = bars.withColumns(
        {name: term(window) for name, term in terms.items()}
    )
    return bars_with_terms.withColumns(
        {name: indicator.over(window) for name, indicator in features.items()}
    ).drop(*terms)


def _volatility_sort_keys() -> list[Column | str]:
    return [*highest_first("avg_volatility"), "ts_code"]
