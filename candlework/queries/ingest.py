"""Queries over the landed K-line responses."""

from pyspark.sql import DataFrame, SparkSession

from candlework.operators.bars import DEFAULT_END
from candlework.operators.klines import (
    find_failure_streaks,
    extract_feed_lines,
    summarize_fetch_status,
    parse_lines,
    explode_response_lines,
    find_stale_symbols,
)
from candlework.operators.listing import get_listed_symbols, select_universe
from candlework.operators.relational import keep_symbols, create_empty_df
from candlework.operators.responses import (
    KLINE_FEED,
    deduplicate_responses,
    is_usable,
    classify_responses,
)
from candlework.plans.ingest import run_ingest, validate_responses
from candlework.queries.sql_terms import (
    END_DATE_SQL,
    LISTING_ENTRIES_CTE,
    FEED_COLUMNS,
    KLINE_LINES_CTE,
    LATEST_LINE_PREDICATE,
    responses_subquery,
)
from candlework.schema import TYPED_BARS_SCHEMA
from candlework.scratch import new_folder
from candlework.sources.csv import read_typed_csv
from candlework.sources.tables import read_landed, read_landed_deduplicated


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest up to 1,000 daily bars per listed symbol into the raw bars CSV and read them back."""
    output_dir = new_folder(spark, "ingest")
    symbols = get_listed_symbols(read_landed(spark, data_dir, "listing_payloads"))
    result = run_ingest(
        read_landed(spark, data_dir, "kline_payloads"),
        symbols,
        f"{output_dir}/bars",
        f"{output_dir}/status",
    )
    return (
        read_typed_csv(spark, f"{output_dir}/bars")
        if result.n_done
        else create_empty_df(spark, TYPED_BARS_SCHEMA)
    )


INGEST_BARS_SQL = f"""
WITH {LISTING_ENTRIES_CTE}, {KLINE_LINES_CTE}
SELECT ts_code, trade_date, {FEED_COLUMNS}
FROM (
    SELECT * FROM lines WHERE trade_date <= {END_DATE_SQL} AND requested_code IN (SELECT ts_code FROM entries)
    QUALIFY {LATEST_LINE_PREDICATE}
)
QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) <= 1000
"""


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch status, response count and record count for each listed symbol."""
    klines = read_landed(spark, data_dir, "kline_payloads")
    symbols = get_listed_symbols(read_landed(spark, data_dir, "listing_payloads"))
    return summarize_fetch_status(
        symbols, klines, extract_feed_lines(klines, DEFAULT_END)
    )


INGEST_STATUS_SQL = f"""
WITH {LISTING_ENTRIES_CTE}, {KLINE_LINES_CTE},
counts AS (
    SELECT ts_code,
        (SELECT count(DISTINCT response_id) FROM kline_payloads k WHERE k.ts_code = q.ts_code) AS n_responses,
        (SELECT count(DISTINCT trade_date) FROM lines WHERE requested_code = q.ts_code AND trade_date <= {END_DATE_SQL}) AS n
    FROM quotes q
)
SELECT ts_code, CASE WHEN n > 0 THEN 'done' ELSE 'failed or empty' END AS status,
    n_responses, least(n, 1000) AS n_records
FROM counts
"""


def universe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the K-line responses whose requested symbol is in the universe."""
    universe = select_universe(read_landed(spark, data_dir, "listing_payloads"))
    return keep_symbols(read_landed(spark, data_dir, "kline_payloads"), universe)


UNIVERSE_HISTORY_SQL = f"WITH {LISTING_ENTRIES_CTE} SELECT * FROM kline_payloads WHERE ts_code IN (SELECT ts_code FROM universe)"


def payload_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested code, payload code and item count for each usable K-line response."""
    usable_responses = classify_responses(
        read_landed(spark, data_dir, "kline_payloads"), KLINE_FEED
    ).filter(is_usable())
    return deduplicate_responses(
        usable_responses.select("response_id", "ts_code", "data.code", "n_items")
    )


PAYLOAD_UNWRAP_SQL = f"""
SELECT response_id, ts_code, doc ->> '$.data.code' AS code, json_array_length(doc, '$.data.klines')::BIGINT AS n_items
FROM {responses_subquery("kline_payloads")}
WHERE http_status < 400 AND code IS NOT NULL AND json_type(doc, '$.data.klines') = 'ARRAY'
"""


def kline_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode usable K-line responses into one row per line, with numeric measures and the source response ID."""
    klines = read_landed_deduplicated(spark, data_dir, "kline_payloads", "response_id")
    return parse_lines(
        explode_response_lines(classify_responses(klines, KLINE_FEED))
    ).drop("requested_code")


KLINE_EXPLODE_SQL = f"WITH {KLINE_LINES_CTE} SELECT response_id, line_no, ts_code, date_text, {FEED_COLUMNS} FROM lines"


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each K-line and listing response, quarantining those that are not ``ok``."""
    klines, listing = (
        read_landed(spark, data_dir, name)
        for name in ("kline_payloads", "listing_payloads")
    )
    return validate_responses(klines, listing, new_folder(spark, "quarantine"))


RESPONSE_VALIDATION_SQL = f"""
WITH arrays AS (
    SELECT 'kline' AS source, response_id, http_status, doc,
        CASE WHEN (doc ->> '$.data.code') IS NOT NULL THEN json_extract(doc, '$.data.klines') END AS items
    FROM {responses_subquery("kline_payloads")}
    UNION ALL
    SELECT 'listing', response_id, http_status, doc, json_extract(doc, '$.data.diff')
    FROM {responses_subquery("listing_payloads")}
)
SELECT source, response_id,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(items) IS DISTINCT FROM 'ARRAY' THEN 'no_data'
        WHEN json_array_length(items) = 0 THEN 'empty'
        ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN json_array_length(items)::BIGINT ELSE 0 END AS n_items
FROM arrays
"""


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols with stale history and the number of bars to request for each."""
    symbols = get_listed_symbols(read_landed(spark, data_dir, "listing_payloads"))
    klines, history = (
        read_landed(spark, data_dir, name) for name in ("kline_payloads", "bar_history")
    )
    return find_stale_symbols(symbols, klines, history)


REFETCH_PLAN_SQL = f"""
WITH {LISTING_ENTRIES_CTE}, {KLINE_LINES_CTE},
known AS (
    SELECT ts_code, max(trade_date) AS last_date
    FROM (SELECT ts_code, trade_date FROM bar_history UNION ALL SELECT requested_code, trade_date FROM lines)
    WHERE trade_date <= {END_DATE_SQL} GROUP BY ts_code
),
behind AS (
    SELECT ts_code, last_date, (
        SELECT count(*) FROM (SELECT DISTINCT trade_date FROM bar_history WHERE trade_date <= {END_DATE_SQL})
        WHERE last_date IS NULL OR trade_date > last_date
    ) AS n_behind
    FROM quotes LEFT JOIN known USING (ts_code)
)
SELECT *, least(n_behind, 1000) AS request_length FROM behind WHERE n_behind > 0
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's streaks of unusable K-line responses and the response that ended each, if any."""
    return find_failure_streaks(read_landed(spark, data_dir, "kline_payloads"))


FAILURE_STREAKS_SQL = f"""
WITH attempts AS (
    SELECT *, CASE WHEN http_status < 400 AND (doc ->> '$.data.code') IS NOT NULL
        AND json_type(doc, '$.data.klines') = 'ARRAY' THEN response_id END AS usable_id
    FROM {responses_subquery("kline_payloads")} WHERE ts_code IS NOT NULL
)
SELECT ts_code, recovered_by, min(response_id) AS first_response_id, count(*) AS n_failures,
    min(fetched_at) AS first_failed_at, max(fetched_at) AS last_failed_at
FROM (SELECT *, min(usable_id) OVER (PARTITION BY ts_code ORDER BY response_id DESC) AS recovered_by FROM attempts)
WHERE usable_id IS NULL GROUP BY ts_code, recovered_by
"""
