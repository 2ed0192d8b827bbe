"""Cleaning job: convert raw bars into the typed table used to build features, and report missing values."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlework.operators.bars import cast_bars
from candlework.operators.cleaning import (
    CLEANED_COLUMNS,
    DEFAULT_FILL_THRESHOLDS,
    FillLimits,
    get_allowed_fills,
    filter_and_fill_bars,
    get_rejected_rows,
    build_missing_report_from_counts,
    build_missing_report,
    compute_bar_stats,
)
from candlework.plans.parallel import run_concurrently
from candlework.scratch import checkpoint, materialized
from candlework.sources.csv import resolve_raw_bars, write_csv
from candlework.sources.tables import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """A cleaning run's outputs, which fills were applied (true) or skipped (false), and its row counts."""

    cleaned: DataFrame
    report: DataFrame
    fills: dict[str, bool]
    rows_read: int
    rows_written: int


def run_cleaning(
    spark: SparkSession,
    source: DataFrame | str,
    cleaned_path: str,
    report_path: str,
    thresholds: FillLimits = DEFAULT_FILL_THRESHOLDS,
) -> CleaningResult:
    """Clean raw bars from a DataFrame or CSV path, writing the bars to Parquet and the report to CSV.

    The fills depend on a report over all rows, so the input is cast and materialized once, then read twice.
    """
    with materialized(
        cast_bars(resolve_raw_bars(spark, source).select(*CLEANED_COLUMNS))
    ) as typed_bars:
        return run_cleaning_on_typed(typed_bars, cleaned_path, report_path, thresholds)


def run_cleaning_on_typed(
    typed_bars: DataFrame, cleaned_path: str, report_path: str, thresholds: FillLimits
) -> CleaningResult:
    """Like :func:`run_cleaning`, for bars that are already typed and materialized."""
    stats = checkpoint(compute_bar_stats(typed_bars))
    report = build_missing_report_from_counts(stats.drop("most_rows"))
    counts, fills = run_concurrently(
        typed_bars.sparkSession,
        stats.first,
        lambda: get_allowed_fills(report, thresholds),
    )
    for name, is_allowed in fills.items():
        log.info(
            "Cleaning: fill of %s %s", name, "applied" if is_allowed else "skipped"
        )
    _, cleaned = run_concurrently(
        typed_bars.sparkSession,
        lambda: write_csv(report, report_path),
        lambda: write_parquet(
            filter_and_fill_bars(typed_bars, fills, counts.most_rows), cleaned_path
        ),
    )
    result = CleaningResult(cleaned, report, fills, counts.n_rows, cleaned.count())
    log.info(
        "Cleaning: read %d rows, wrote %d to %s",
        result.rows_read,
        result.rows_written,
        cleaned_path,
    )
    return result


def write_missing_report(typed_bars: DataFrame, path: str) -> DataFrame:
    """Write the one-row missing-value report as CSV with a header, overwriting existing output, and return it."""
    report = checkpoint(build_missing_report(typed_bars))
    write_csv(report, path)
    return report


def quarantine_rejects(raw_bars: DataFrame, path: str) -> DataFrame:
    """Write the rows that cleaning drops, with all their columns and the rejection reason, and return them."""
    return write_parquet(get_rejected_rows(raw_bars), path)
