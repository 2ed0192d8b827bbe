"""Queries that validate and update the typed bar store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import revisions
from candlework.operators.bars import (
    DEFAULT_END,
    DEFAULT_LENGTH,
    nullify_non_finite,
    get_latest_history,
    deduplicate_bars,
)
from candlework.operators.calendar import Calendar
from candlework.operators.completeness import forward_fill_closes
from candlework.operators.klines import extract_feed_lines
from candlework.operators.listing import get_quotes_by_crawl_date
from candlework.operators.relational import union_all
from candlework.plans.refresh import FeatureStore
from candlework.plans.upsert import BarStore
from candlework.queries.inputs import load_daily_history, load_series_history
from candlework.queries.sql_terms import (
    DAILY_CTE,
    DAILY_FEATURES_CTE,
    END_DATE_SQL,
    LISTING_ENTRIES_CTE,
    FEATURE_COLUMNS,
    KLINE_LINES_CTE,
    LATEST_LINE_PREDICATE,
    STORED_COLUMNS,
    UPDATED_FEATURES_CTE,
    latest_bars_subquery,
    finite_measures_subquery,
)
from candlework.schema import BAR_KEY, STORED_MEASURES
from candlework.scratch import new_folder
from candlework.sources.tables import read_landed

_NEWEST = f"""
newest AS (
    SELECT * FROM {finite_measures_subquery("bar_history")} WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY row_id DESC) = 1
)"""


def history_last_n(
    spark: SparkSession,
    data_dir: str,
    end: date = DEFAULT_END,
    length: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Return each symbol's latest ``length`` daily bars (1,000 by default) on or before ``end``."""
    recent_bars = get_latest_history(
        deduplicate_bars(
            nullify_non_finite(read_landed(spark, data_dir, "bar_history"))
        ),
        end,
        length,
    )
    return recent_bars.select(*BAR_KEY, "row_id", "recency", *STORED_MEASURES)


HISTORY_LAST_N_SQL = f"""
WITH {_NEWEST}
SELECT ts_code, trade_date, row_id,
    row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC)::INTEGER AS recency, {STORED_COLUMNS}
FROM newest WHERE trade_date <= {END_DATE_SQL} QUALIFY recency <= 1000
"""


def bars_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored bars with the pending updates, keeping duplicates."""
    batches = [
        read_landed(spark, data_dir, name) for name in ("bar_history", "bar_updates")
    ]
    return nullify_non_finite(union_all(batches)).drop("loaded_at")


BARS_UNION_SQL = f"SELECT * FROM {finite_measures_subquery('bar_history')} UNION ALL SELECT * FROM {finite_measures_subquery('bar_updates')}"


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a bar store, upsert the pending updates and return the stored table."""
    store = BarStore(spark, new_folder(spark, "bar_store"))
    store.load(read_landed(spark, data_dir, "bar_history"))
    store.merge(read_landed(spark, data_dir, "bar_updates"))
    return store.bars.read()


BARS_UPSERT_SQL = f"""
WITH {UPDATED_FEATURES_CTE},
held AS (SELECT ts_code, trade_date, true AS was_held FROM {latest_bars_subquery(finite_measures_subquery("bar_history"))})
SELECT ts_code, trade_date, row_id,
    CASE WHEN NOT is_update THEN 'unchanged' WHEN was_held THEN 'updated' ELSE 'inserted' END AS outcome,
    {STORED_COLUMNS}
FROM daily LEFT JOIN held USING (ts_code, trade_date)
"""


def features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature store from the history, apply the pending updates and return the refreshed rows."""
    store = FeatureStore(spark, new_folder(spark, "feature_store"))
    store.rebuild(read_landed(spark, data_dir, "bar_history"))
    return store.refresh(read_landed(spark, data_dir, "bar_updates"))


FEATURES_REFRESH_SQL = f"""
WITH {UPDATED_FEATURES_CTE}
SELECT ts_code, trade_date, close, volume, {FEATURE_COLUMNS} FROM features
QUALIFY bool_or(is_update) OVER (PARTITION BY ts_code ORDER BY trade_date) AND vol_20d IS NOT NULL
"""


def restated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose stored closes were restated by the feed, with the median ratio of new to old close."""
    history, updates = (
        read_landed(spark, data_dir, name) for name in ("bar_history", "bar_updates")
    )
    return revisions.find_restatements(history, updates)


RESTATED_SYMBOLS_SQL = f"""
WITH {DAILY_CTE},
resent AS (
    SELECT ts_code, trade_date, sent.close <> daily.close AS changed, sent.close / daily.close AS ratio
    FROM {latest_bars_subquery(finite_measures_subquery("bar_updates"))} sent JOIN daily USING (ts_code, trade_date) WHERE sent.row_id > daily.row_id
)
SELECT ts_code, count(*) AS n_resent, count(*) FILTER (changed) AS n_changed,
    min(trade_date) FILTER (changed) AS first_changed_date, median(ratio) FILTER (changed) AS median_ratio
FROM resent GROUP BY ts_code HAVING n_changed > 0
"""


def feed_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the store, counting matching, mismatched, feed-only and store-only dates per symbol."""
    lines = extract_feed_lines(read_landed(spark, data_dir, "kline_payloads"))
    return revisions.reconcile(lines, read_landed(spark, data_dir, "bar_history"))


FEED_STORE_RECONCILE_SQL = f"""
WITH {KLINE_LINES_CTE}, {_NEWEST},
dates AS (
    SELECT ts_code, response_id IS NOT NULL AS in_feed, row_id IS NOT NULL AS in_store,
        feed.close IS NOT DISTINCT FROM newest.close AND feed.volume IS NOT DISTINCT FROM newest.volume AS same
    FROM (SELECT * FROM lines WHERE trade_date IS NOT NULL QUALIFY {LATEST_LINE_PREDICATE}) feed
    FULL JOIN newest USING (ts_code, trade_date)
)
SELECT ts_code, count(*) FILTER (NOT in_store) AS n_feed_only, count(*) FILTER (NOT in_feed) AS n_store_only,
    count(*) FILTER (in_feed AND in_store AND same) AS n_equal,
    count(*) FILTER (in_feed AND in_store AND NOT same) AS n_different
FROM dates GROUP BY ts_code
"""


def bar_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with inconsistent OHLC prices or a ``change_pct`` that does not match the daily return."""
    return revisions.find_inconsistent_bars(load_daily_history(spark, data_dir))


BAR_CONSISTENCY_AUDIT_SQL = f"""
WITH {DAILY_FEATURES_CTE}
SELECT ts_code, trade_date, row_id, change_pct, daily_return,
    coalesce(low > open OR low > close OR low > high OR high < open OR high < close, false) AS range_bad,
    coalesce(abs(change_pct - 100 * daily_return) > 0.010001, false) AS change_bad
FROM returns WHERE range_bad OR change_bad
"""


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored closes that are outliers relative to both adjacent closes, with an estimate of the true close."""
    return revisions.find_outlier_closes(load_daily_history(spark, data_dir))


BAD_PRINTS_SQL = f"""
WITH {DAILY_CTE}
SELECT ts_code, trade_date, row_id, close, lag(close) OVER w AS prev_close, lead(close) OVER w AS next_close,
    sqrt(prev_close * next_close) AS likely_close
FROM daily WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
QUALIFY likely_close IS NOT NULL
    AND (close > 1.5 * greatest(prev_close, next_close) OR 1.5 * close < least(prev_close, next_close))
"""


def quote_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quotes with the latest stored close as of each crawl date, reporting staleness and price difference."""
    quotes = get_quotes_by_crawl_date(
        read_landed(spark, data_dir, "listing_payloads"), ["price"]
    )
    return revisions.compare_quotes_to_store(
        quotes, load_daily_history(spark, data_dir)
    )


QUOTE_STORE_CHECK_SQL = f"""
WITH {DAILY_CTE}, {LISTING_ENTRIES_CTE},
crawled AS (
    SELECT ts_code, make_timestamp(epoch_us(fetched_at))::DATE AS crawl_date, price FROM entries
    QUALIFY row_number() OVER (PARTITION BY crawl_date, ts_code ORDER BY response_id DESC, entry_no DESC) = 1
)
SELECT crawled.*, trade_date, close, (crawl_date - trade_date)::INTEGER AS age_days,
    (price - close) / close AS price_gap
FROM crawled ASOF LEFT JOIN daily ON crawled.ts_code = daily.ts_code AND crawl_date >= trade_date
"""


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each symbol to the common trading calendar, forward-filling its close across halts and gaps."""
    return forward_fill_closes(
        load_daily_history(spark, data_dir),
        Calendar.of(load_series_history(spark, data_dir)),
    )


CALENDAR_FILLED_CLOSES_SQL = f"""
WITH {DAILY_CTE},
spans AS (
    SELECT *, coalesce(lead(trade_date) OVER (PARTITION BY ts_code ORDER BY trade_date), trade_date + 1) AS next_date
    FROM daily
)
SELECT ts_code, day AS trade_date, close, spans.trade_date AS source_date, spans.trade_date < day AS is_filled
FROM spans JOIN (SELECT DISTINCT trade_date AS day FROM daily) ON day >= spans.trade_date AND day < next_date
"""
