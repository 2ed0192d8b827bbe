"""Track bar revisions across polls, corrections and refetches, and reconcile data sources."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlework.functions.values import relative_change
from candlework.operators.bars import (
    get_daily_bars,
    nullify_non_finite,
    has_key,
    deduplicate_bars,
)
from candlework.operators.features import (
    by_day,
    get_features_by_name,
    with_daily_features,
)
from candlework.operators.klines import (
    LINE_VERSION_COLUMNS,
    deduplicate_lines,
    parse_lines,
)
from candlework.operators.ordered import OrderedGroups, next_non_null, row_number
from candlework.operators.relational import block_filter_pushdown
from candlework.schema import BAR_KEY

# The feed reports percent change to two decimal places, so allow just over 0.01.
CHANGE_TOLERANCE = 0.010001
# Well above the 20% daily price limit.
BAD_PRINT_FACTOR = 1.5


def deduplicate(typed_bars: DataFrame) -> DataFrame:
    """Return the latest full row per symbol and date, with ``n_versions``, the key's distinct row count."""
    latest_values = [
        F.max_by(name, "row_id").alias(name)
        for name in typed_bars.columns
        if name not in BAR_KEY
    ]
    keyed_bars = block_filter_pushdown(typed_bars, "trade_date").filter(has_key())
    return keyed_bars.groupBy(*BAR_KEY).agg(
        *latest_values, F.count_distinct("row_id").alias("n_versions")
    )


def build_version_history(typed_bars: DataFrame) -> DataFrame:
    """Build each bar's close and volume history, with a validity interval per version (SCD Type 2).

    A row with the same values as the previous one, such as a duplicate delivery, does not start a new version.
    """

    def filter_changed_rows(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_change = ~_close_and_volume().eqNullSafe(
            F.lag(_close_and_volume()).over(window)
        )
        return df.withColumn("is_change", is_change).filter("is_change")

    bars = typed_bars.select(
        *BAR_KEY, "row_id", "close", "volume", F.col("loaded_at").alias("valid_from")
    )
    versions = (
        OrderedGroups.of(
            block_filter_pushdown(bars, "trade_date").filter(has_key()),
            BAR_KEY,
            ["row_id"],
            reach=1,
        )
        .with_trailing(filter_changed_rows)
        .with_running(version_no=row_number(), valid_to=next_non_null("valid_from"))
    )
    return versions.frame().select(
        *BAR_KEY, "version_no", "row_id", "close", "volume", "valid_from", "valid_to"
    )


def find_restatements(stored_bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Find symbols whose stored closes were resent with different values, and the median new-to-old ratio."""
    existing = get_daily_bars(stored_bars).select(
        *BAR_KEY, F.col("row_id").alias("held_id"), F.col("close").alias("held_close")
    )
    resent = (
        get_daily_bars(updates)
        .join(existing, list(BAR_KEY))
        .filter(F.col("row_id") > F.col("held_id"))
    )
    is_changed = F.col("close") != F.col("held_close")
    summary = resent.groupBy("ts_code").agg(
        F.count("*").alias("n_resent"),
        F.count_if(is_changed).alias("n_changed"),
        F.min(F.when(is_changed, F.col("trade_date"))).alias("first_changed_date"),
        F.median(F.when(is_changed, F.col("close") / F.col("held_close"))).alias(
            "median_ratio"
        ),
    )
    return summary.filter(F.col("n_changed") > 0)


def reconcile(lines: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Count each symbol's feed-only, store-only, matching and mismatched dates.

    The latest close and volume from each side are compared using exact, null-safe equality.
    """
    feed = deduplicate_lines(
        parse_lines(lines).select(*BAR_KEY, *LINE_VERSION_COLUMNS, "close", "volume")
    )
    store = deduplicate_bars(nullify_non_finite(stored_bars))
    joined = feed.select(*BAR_KEY, _close_and_volume().alias("feed")).join(
        store.select(*BAR_KEY, _close_and_volume().alias("store")),
        list(BAR_KEY),
        "full",
    )
    return joined.groupBy("ts_code").agg(
        F.count_if(F.isnull("store")).alias("n_feed_only"),
        F.count_if(F.isnull("feed")).alias("n_store_only"),
        F.count_if(F.col("feed") == F.col("store")).alias("n_equal"),
        F.count_if(F.col("feed") != F.col("store")).alias("n_different"),
    )


def find_inconsistent_bars(
    daily_bars: DataFrame, tolerance: float = CHANGE_TOLERANCE
) -> DataFrame:
    """Find bars with inconsistent OHLC prices, or whose reported change differs from the computed return.

    Null values do not count as violations.
    """
    flags = {
        "range_bad": (F.col("low") > F.least("open", "close", "high"))
        | (F.col("high") < F.greatest("open", "close")),
        "change_bad": F.abs(F.col("change_pct") - 100 * F.col("daily_return"))
        > tolerance,
    }
    return (
        with_daily_features(daily_bars, get_features_by_name("daily_return"))
        .withColumns(
            {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
        )
        .filter(F.col("range_bad") | F.col("change_bad"))
        .select(*BAR_KEY, "row_id", "change_pct", "daily_return", *flags)
    )


def find_outlier_closes(
    daily_bars: DataFrame, factor: float = BAD_PRINT_FACTOR
) -> DataFrame:
    """Find closes that are more than ``factor`` times higher, or lower, than both the previous and next close.

    Real price moves persist, so these are most likely bad prints, and each inflates 21 rolling
    volatility values. ``likely_close`` is the geometric mean of the two adjacent closes.
    """
    close = F.col("close")
    prev_close = F.col("prev_close")
    next_close = F.col("next_close")
    adjacent_closes = {
        "prev_close": F.lag(close).over(by_day()),
        "next_close": F.lead(close).over(by_day()),
    }
    is_peak = (close > factor * prev_close) & (close > factor * next_close)
    is_trough = (factor * close < prev_close) & (factor * close < next_close)
    outliers = daily_bars.withColumns(adjacent_closes).filter(is_peak | is_trough)
    return outliers.select(
        *BAR_KEY,
        "row_id",
        close,
        prev_close,
        next_close,
        F.sqrt(prev_close * next_close).alias("likely_close")
    )


def compare_quotes_to_store(quotes: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """As-of join each quoted ``price`` to the symbol's latest stored bar on or before its ``crawl_date``.

    ``age_days`` measures how stale the store is, and ``price_gap`` is the price difference as a fraction
    of the close. Both are null if no bar matches. Quotes and bars are unioned and share one window per
    symbol, which avoids the fan-out of a range join.
    """
    bars = daily_bars.select(
        "ts_code",
        F.col("trade_date").alias("day"),
        F.struct("trade_date", "close").alias("bar"),
    )
    quote_rows = quotes.select(
        "ts_code", F.col("crawl_date").alias("day"), "crawl_date", "price"
    )
    as_of_window = Window.partitionBy("ts_code").orderBy(
        "day", F.asc_nulls_first("crawl_date")
    )
    latest_bar = F.last("bar", ignorenulls=True).over(
        as_of_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = bars.unionByName(quote_rows, allowMissingColumns=True).withColumn(
        "bar", latest_bar
    )
    matched = timeline.filter(F.isnotnull("crawl_date")).select(
        "ts_code", "crawl_date", "price", "bar.*"
    )
    return matched.withColumns(
        {
            "age_days": F.datediff("crawl_date", "trade_date"),
            "price_gap": relative_change(matched.price, matched.close),
        }
    )


def _close_and_volume() -> Column:
    return F.struct("close", "volume")
