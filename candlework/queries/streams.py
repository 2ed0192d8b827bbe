"""Queries that stream a landed table, process all available data and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from candlework.queries.sql_terms import (
    DAILY_FEATURES_CTE,
    FEATURE_COLUMNS,
    FEED_COLUMNS,
    FILE_BARS_CTE,
    KLINE_LINES_CTE,
    LATEST_LINE_PREDICATE,
    TYPED_CTE,
    UPDATED_FEATURES_CTE,
    VALID_BAR_PREDICATE,
    latest_bars_subquery,
    parse_date_sql,
    expand_template,
    number,
)
from candlework.schema import PRICE_COLUMNS, STORED_MEASURES, VOLUME_COLUMNS
from candlework.scratch import new_folder
from candlework.sources.tables import read_landed, stream_landed
from candlework.streaming.features import LatestFeatures, VolatilityLeaders
from candlework.streaming.ingest import CsvLoader, ResponseLoader
from candlework.streaming.monitors import DailyTotals, MissingValueMonitor

_LOAD_DATE = "make_timestamp(epoch_us(loaded_at))::DATE"


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream K-line responses and return the latest bar per symbol and date."""
    job = ResponseLoader(spark, new_folder(spark, "responses"))
    return job.catch_up(stream_landed(spark, data_dir, "kline_payloads"))


STREAM_INGEST_BARS_SQL = f"""
WITH {KLINE_LINES_CTE}
SELECT ts_code, trade_date, response_id, {FEED_COLUMNS} FROM lines WHERE trade_date IS NOT NULL QUALIFY {LATEST_LINE_PREDICATE}
"""


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files and return their valid, typed rows, each written exactly once."""
    return CsvLoader(spark, new_folder(spark, "files")).catch_up(
        stream_landed(spark, data_dir, "bar_files")
    )


STREAM_CSV_LOAD_SQL = f"""
WITH {FILE_BARS_CTE},
typed AS (
    SELECT file_id, ts_code, {parse_date_sql("trade_date")} AS trade_date, {expand_template(number("#") + " AS #", STORED_MEASURES)}
    FROM file_bars
)
SELECT * FROM typed WHERE {VALID_BAR_PREDICATE}
"""


def stream_missing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw bars, count missing values per load date and check them against the completeness thresholds."""
    return MissingValueMonitor(spark, new_folder(spark, "missing")).catch_up(
        stream_landed(spark, data_dir, "raw_bars")
    )


STREAM_MISSING_MONITOR_SQL = f"""
WITH {TYPED_CTE}
SELECT {_LOAD_DATE} AS load_date, count(*) AS n_rows, {expand_template("count(*) - count(#) AS #_missing", (*PRICE_COLUMNS, *VOLUME_COLUMNS))},
    {expand_template("100 * #_missing <= 5 * n_rows", PRICE_COLUMNS, " AND ")} AS prices_ok,
    {expand_template("100 * #_missing <= n_rows", VOLUME_COLUMNS, " AND ")} AS volumes_ok
FROM (SELECT DISTINCT * FROM typed) GROUP BY load_date
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain market totals per trading day as late, polled and corrected bars replace earlier versions."""
    return DailyTotals(spark, new_folder(spark, "totals")).catch_up(
        stream_landed(spark, data_dir, "raw_bars")
    )


STREAM_DAILY_TOTALS_SQL = f"""
WITH {TYPED_CTE}
SELECT trade_date, count(*) AS n_symbols, sum(volume) AS total_volume, sum(coalesce(turnover, 0)) AS total_turnover,
    count(*) FILTER ({_LOAD_DATE} > trade_date) AS n_late
FROM {latest_bars_subquery("typed")} GROUP BY trade_date
"""


def stream_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest return, volatility and moving averages, handling out-of-order bars."""
    return LatestFeatures(spark, new_folder(spark, "latest")).catch_up(
        stream_landed(spark, data_dir, "bar_history")
    )


STREAM_LATEST_FEATURES_SQL = f"""
WITH {DAILY_FEATURES_CTE}
SELECT ts_code, trade_date, close, {FEATURE_COLUMNS} FROM features
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code)
"""


def stream_volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the job with the stored history, stream the updates and return the 50 most volatile symbols."""
    job = VolatilityLeaders(spark, new_folder(spark, "leaders"))
    job.seed(read_landed(spark, data_dir, "bar_history"))
    return job.catch_up(stream_landed(spark, data_dir, "bar_updates"))


STREAM_VOLATILITY_LEADERS_SQL = f"""
WITH {UPDATED_FEATURES_CTE} SELECT ts_code, avg_volatility, rank FROM volatility WHERE rank <= 50
"""
