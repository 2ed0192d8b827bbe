"""Ingestion job: convert landed K-line responses into the raw bars CSV, with a status for each requested symbol."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.operators.bars import DEFAULT_END, DEFAULT_LENGTH, get_latest_history
from candlework.operators.klines import (
    extract_feed_lines,
    summarize_fetch_status,
    deduplicate_lines,
    parse_lines,
)
from candlework.operators.relational import union_all
from candlework.operators.responses import (
    KLINE_FEED,
    LISTING_FEED,
    deduplicate_responses,
    is_ok,
    classify_responses,
)
from candlework.plans.parallel import run_concurrently
from candlework.scratch import materialize, materialized
from candlework.sources.csv import write_bars_csv
from candlework.sources.tables import write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The stored per-symbol status, with counts of successful symbols and of failed or empty ones."""

    status: DataFrame
    n_done: int
    n_failed: int


def run_ingest(
    payloads: DataFrame,
    symbols: DataFrame | Sequence[str],
    bars_path: str,
    status_path: str,
    end: date = DEFAULT_END,
    length: int = DEFAULT_LENGTH,
) -> IngestResult:
    """Write the latest ``length`` bars up to ``end`` from the responses requested for ``symbols``.

    Only those responses are parsed, and only once. If there are no bars, the CSV is left unchanged.
    """
    spark = payloads.sparkSession
    if not isinstance(symbols, DataFrame):
        symbols = spark.createDataFrame([(code,) for code in symbols], "ts_code STRING")
    with (
        materialized(symbols.select("ts_code").distinct()) as requested,
        materialized(
            extract_feed_lines(payloads.join(requested, "ts_code", "left_semi"), end)
        ) as lines,
    ):

        def write_bars() -> None:
            if not lines.isEmpty():
                write_bars_csv(
                    parse_lines(
                        get_latest_history(deduplicate_lines(lines), end, length)
                    ),
                    bars_path,
                )

        status = summarize_fetch_status(
            requested, payloads.join(requested, "ts_code", "left_semi"), lines, length
        )
        _, result = run_concurrently(
            spark, write_bars, lambda: _write_status(status, status_path)
        )
    log.info(
        "Ingest: %d symbols done, %d failed or empty; see %s",
        result.n_done,
        result.n_failed,
        status_path,
    )
    return result


def validate_responses(
    kline_payloads: DataFrame, listing_payloads: DataFrame, quarantine_path: str
) -> DataFrame:
    """Classify every response, and quarantine the invalid ones along with their bodies."""
    key_columns = ["source", "response_id"]
    # Retain the body only for invalid responses after the scan.
    value_columns = [
        F.when(~is_ok(), F.col("body")).alias("body"),
        "fetched_at",
        "http_status",
        "verdict",
        "n_items",
    ]
    classified_feeds = [
        classify_responses(payloads, feed)
        .withColumn("source", F.lit(feed.name))
        .select(*key_columns, *value_columns)
        for feed, payloads in (
            (KLINE_FEED, kline_payloads),
            (LISTING_FEED, listing_payloads),
        )
    ]
    responses = materialize(
        union_all([deduplicate_responses(df) for df in classified_feeds])
    )
    write_parquet(responses.filter(~is_ok()).drop("n_items"), quarantine_path)
    return responses.select(*key_columns, "verdict", "n_items")


def _write_status(status: DataFrame, path: str) -> IngestResult:
    stored_status = write_parquet(status, path)
    has_records = F.col("n_records") > 0
    return IngestResult(
        stored_status,
        *stored_status.agg(F.count_if(has_records), F.count_if(~has_records)).first(),
    )
