"""Queries that clean the raw bars, end to end or one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from candlework.operators import cleaning, revisions
from candlework.operators.bars import filter_valid_bars
from candlework.plans.clean import (
    quarantine_rejects,
    run_cleaning,
    write_missing_report,
)
from candlework.queries.inputs import load_typed_raw_bars
from candlework.queries.sql_terms import (
    FEED_COLUMNS,
    STORED_COLUMNS,
    TYPED_CTE,
    VALID_BAR_PREDICATE,
    expand_template,
    number,
)
from candlework.schema import BAR_KEY, FEED_MEASURES, PRICE_COLUMNS, VOLUME_COLUMNS
from candlework.scratch import new_folder
from candlework.sources.tables import read_landed

_PERCENT = "round_even((count(*) - count(#)) / nullif(count(*), 0) * 100 * 100, 0) / 100 AS #_missing_percent"
_CARRIED = "CASE WHEN (SELECT #_gate FROM gates) THEN last_value(# IGNORE NULLS) OVER so_far ELSE # END AS #"
_ZEROED = "CASE WHEN (SELECT #_gate FROM gates) THEN coalesce(#, 0) ELSE # END AS #"
_CLEANED = f"""
{TYPED_CTE},
report AS (
    SELECT {expand_template("count(*) - count(#) AS #_missing_count", cleaning.CHECKED_COLUMNS)},
        {expand_template(_PERCENT, cleaning.CHECKED_COLUMNS)}
    FROM typed
),
gates AS (
    SELECT *, {expand_template("coalesce(#_missing_percent <= 5, false) AS #_gate", PRICE_COLUMNS)},
        {expand_template("coalesce(volume_missing_percent <= 1 AND turnover_missing_percent <= 1, false) AS #_gate", VOLUME_COLUMNS)}
    FROM report
),
kept AS (SELECT row_id, ts_code, trade_date, {STORED_COLUMNS} FROM typed WHERE {VALID_BAR_PREDICATE}),
cleaned AS (
    SELECT * REPLACE ({expand_template(_CARRIED, PRICE_COLUMNS)}, {expand_template(_ZEROED, VOLUME_COLUMNS)}) FROM kept
    WINDOW so_far AS (PARTITION BY ts_code ORDER BY trade_date NULLS FIRST, row_id ROWS UNBOUNDED PRECEDING)
)"""


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw bars, report missing values, drop invalid rows, fill nulls where allowed, and write the result."""
    folder = new_folder(spark, "cleaning")
    raw_df = read_landed(spark, data_dir, "raw_bars")
    return run_cleaning(
        spark, raw_df, f"{folder}/cleaned", f"{folder}/missing_report"
    ).cleaned


CLEAN_BARS_SQL = f"WITH {_CLEANED} SELECT * FROM cleaned"


def normalize_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and measure columns of the raw bars. Invalid values become null."""
    return load_typed_raw_bars(spark, data_dir).drop("loaded_at")


NORMALIZE_SCHEMA_SQL = f"WITH {TYPED_CTE} SELECT * EXCLUDE (loaded_at) FROM typed"


def valid_bar_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed bars with a positive close and non-negative volume, in stored column order, nulls unfilled."""
    return filter_valid_bars(load_typed_raw_bars(spark, data_dir)).select(
        *cleaning.CLEANED_COLUMNS
    )


VALID_BAR_FILTER_SQL = f"WITH {_CLEANED} SELECT * FROM kept"


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that cleaning drops, and return their raw close, raw volume and rejection reason."""
    rejected_df = quarantine_rejects(
        read_landed(spark, data_dir, "raw_bars"), new_folder(spark, "quarantine")
    )
    return rejected_df.select("row_id", *BAR_KEY, "close", "volume", "reason")


REJECTED_BARS_SQL = f"""
SELECT row_id, ts_code, trade_date, close, volume,
    CASE WHEN price IS NULL THEN 'close_missing' WHEN price <= 0 THEN 'close_not_positive'
        WHEN lots IS NULL THEN 'volume_missing' WHEN lots < 0 THEN 'volume_negative' END AS reason
FROM (SELECT *, {number("close")} AS price, {number("volume")} AS lots FROM raw_bars) WHERE reason IS NOT NULL
"""


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and the null count of each checked column."""
    return cleaning.count_missing(load_typed_raw_bars(spark, data_dir))


MISSING_COUNTS_SQL = f"WITH {_CLEANED} SELECT (SELECT count(*) FROM typed) AS n_rows, COLUMNS('_count$') FROM report"


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the counts and percentages of missing values in the eight checked columns."""
    return write_missing_report(
        load_typed_raw_bars(spark, data_dir), new_folder(spark, "missing_report")
    )


MISSING_REPORT_SQL = f"WITH {_CLEANED} SELECT * FROM report"


def gated_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the volume and turnover of valid bars if both columns are at most 1% null before filtering."""
    typed_df = load_typed_raw_bars(spark, data_dir)
    valid_df = filter_valid_bars(typed_df).select("row_id", *BAR_KEY, *VOLUME_COLUMNS)
    return cleaning.zero_fill_volumes(
        valid_df, cleaning.get_allowed_fills(cleaning.build_missing_report(typed_df))
    )


GATED_ZERO_FILL_SQL = (
    f"WITH {_CLEANED} SELECT row_id, ts_code, trade_date, volume, turnover FROM cleaned"
)


def gated_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each price column of the valid bars if it is at most 5% null before filtering."""
    typed_df = load_typed_raw_bars(spark, data_dir)
    valid_df = filter_valid_bars(typed_df).select("row_id", *BAR_KEY, *PRICE_COLUMNS)
    return cleaning.forward_fill_prices(
        valid_df, cleaning.get_allowed_fills(cleaning.build_missing_report(typed_df))
    )


GATED_FORWARD_FILL_SQL = f"WITH {_CLEANED} SELECT row_id, ts_code, trade_date, open, close, high, low FROM cleaned"


def fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, whether filling is allowed, how many values are null and how many get filled."""
    return cleaning.audit_fills(load_typed_raw_bars(spark, data_dir))


_AUDIT_ROW = """
SELECT '#' AS column_name, #_missing_percent AS missing_percent, #_gate AS gate_open,
    (SELECT count(*) - count(#) FROM kept) AS n_null,
    (SELECT count(#) FROM cleaned) - (SELECT count(#) FROM kept) AS n_filled
FROM gates"""
FILL_AUDIT_SQL = f"WITH {_CLEANED} {expand_template(_AUDIT_ROW, (*PRICE_COLUMNS, *VOLUME_COLUMNS), ' UNION ALL ')}"


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate typed bars by symbol and date, keeping the latest of any refetched, corrected or polled rows."""
    deduplicated_df = revisions.deduplicate(load_typed_raw_bars(spark, data_dir))
    return deduplicated_df.select(*BAR_KEY, "row_id", "n_versions", *FEED_MEASURES)


DEDUPE_BARS_SQL = f"""
WITH {TYPED_CTE}
SELECT ts_code, trade_date, row_id, count(DISTINCT row_id) OVER bar AS n_versions, {FEED_COLUMNS}
FROM typed WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL
WINDOW bar AS (PARTITION BY ts_code, trade_date) QUALIFY row_number() OVER (bar ORDER BY row_id DESC) = 1
"""


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each bar's close and volume, with each version's validity interval."""
    return revisions.build_version_history(load_typed_raw_bars(spark, data_dir))


BAR_REVISIONS_SQL = f"""
WITH {TYPED_CTE},
starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM typed WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL)
    WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY row_id)
    QUALIFY row_number() OVER w = 1
        OR close IS DISTINCT FROM lag(close) OVER w OR volume IS DISTINCT FROM lag(volume) OVER w
)
SELECT ts_code, trade_date, row_number() OVER w AS version_no, row_id, close, volume,
    loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY row_id)
"""
