"""Queries that run multiple stages of the study pipeline in sequence."""

from pyspark.sql import DataFrame, SparkSession

from candlework.plans.study import Study
from candlework.queries.sql_terms import (
    END_DATE_SQL,
    LISTING_ENTRIES_CTE,
    KLINE_LINES_CTE,
    LATEST_LINE_PREDICATE,
    TYPED_CTE,
    VALID_BAR_PREDICATE,
    features,
)
from candlework.scratch import new_folder
from candlework.sources.tables import read_landed


def end_to_end_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the full study pipeline on the landed responses and return the final volatility ranking."""
    study = Study(spark, folder or new_folder(spark, "study"))
    study.run(
        read_landed(spark, data_dir, "listing_payloads"),
        read_landed(spark, data_dir, "kline_payloads"),
    )
    return study.table("report/ranking").select(
        "ts_code", "avg_volatility", "n_rows", "rank"
    )


END_TO_END_RUN_SQL = f"""
WITH {LISTING_ENTRIES_CTE}, {KLINE_LINES_CTE},
ingested AS (
    SELECT *, response_id AS row_id
    FROM (
        SELECT * FROM lines WHERE trade_date <= {END_DATE_SQL} AND requested_code IN (SELECT ts_code FROM universe)
        QUALIFY {LATEST_LINE_PREDICATE}
    )
    QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) <= 1000
),
cleaned AS (SELECT * FROM ingested WHERE {VALID_BAR_PREDICATE}),
{features("cleaned")}
SELECT ts_code, avg_volatility, n_rows, rank FROM volatility WHERE rank <= 50
"""


def staged_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after the cleaning stage, resume it and return the row count of each stored table."""
    output_dir = new_folder(spark, "study")
    raw_bars = read_landed(spark, data_dir, "raw_bars")
    Study(spark, output_dir).build_tables(raw_bars, stop_after="cleaned")
    resumed_study = Study(spark, output_dir)
    resumed_study.build_tables(raw_bars, resume=True)
    return resumed_study.row_counts()


STAGED_RUN_RESTART_SQL = f"""
WITH {TYPED_CTE},
cleaned AS (SELECT * FROM typed WHERE {VALID_BAR_PREDICATE}),
series AS (SELECT * FROM cleaned WHERE ts_code IS NOT NULL),
{features("series")}
SELECT 'raw' AS stage, count(*) AS n_rows FROM raw_bars
UNION ALL SELECT 'cleaned', count(*) FROM cleaned
UNION ALL SELECT 'features', coalesce(sum(n_rows), 0)::BIGINT FROM volatility WHERE rank <= 50
"""
