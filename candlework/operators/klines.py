"""Parse raw K-line responses into bars and identify symbols that still need fetching."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.functions.values import to_day
from candlework.operators.bars import DEFAULT_END, DEFAULT_LENGTH, cast_bars
from candlework.operators.calendar import Calendar
from candlework.operators.day_sets import count_days, pack_days
from candlework.operators.ordered import OrderedGroups, next_non_null
from candlework.operators.relational import get_latest_per_key, with_expensive_column
from candlework.operators.responses import (
    KLINE_FEED,
    is_usable,
    classify_responses,
    explode_response_items,
)
from candlework.schema import BAR_KEY, FEED_MEASURES
from candlework.scratch import materialize

LINE_FIELDS = ("date_text", *FEED_MEASURES)
LINE_VERSION_COLUMNS = ("response_id", "line_no")


def explode_response_lines(classified_responses: DataFrame) -> DataFrame:
    """Explode classified responses into one row per ``line``, dropping malformed lines with too many fields.

    ``ts_code`` is the code in the response body, and ``requested_code`` is the code in the request.
    """
    has_no_extra_fields = F.substring_index("item", ",", len(LINE_FIELDS)) == F.col(
        "item"
    )
    items = explode_response_items(classified_responses, KLINE_FEED).filter(
        has_no_extra_fields
    )
    return items.select(
        "response_id",
        F.col("item_no").alias("line_no"),
        F.col("ts_code").alias("requested_code"),
        F.col("data.code").alias("ts_code"),
        F.col("item").alias("line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``date_text`` and numeric measures. Missing trailing fields become null."""
    field_columns = {
        name: F.get("cells", index) for index, name in enumerate(LINE_FIELDS)
    }
    split_lines = with_expensive_column(
        lines, "cells", F.split("line", ",")
    ).withColumns(field_columns)
    return cast_bars(split_lines.drop("line", "cells"), FEED_MEASURES)


def extract_dated_lines(classified_responses: DataFrame) -> DataFrame:
    """Return the lines with a valid ``trade_date``. Full parsing is deferred so that discarded lines skip it."""
    lines = with_expensive_column(
        explode_response_lines(classified_responses),
        "trade_date",
        to_day(F.substring_index("line", ",", 1)),
    )
    return lines.filter(F.isnotnull("trade_date"))


def extract_feed_lines(payloads: DataFrame, end: date | None = None) -> DataFrame:
    """Extract the dated lines from raw responses, up to and including ``end`` if given."""
    lines = extract_dated_lines(classify_responses(payloads, KLINE_FEED))
    return lines if end is None else lines.filter(F.col("trade_date") <= end)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by code and date, keeping the last line of the latest response."""
    return get_latest_per_key(
        lines.drop("requested_code"), BAR_KEY, LINE_VERSION_COLUMNS
    )


def summarize_fetch_status(
    symbols: DataFrame,
    payloads: DataFrame,
    lines: DataFrame,
    length: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Per requested symbol: ``done`` or ``failed or empty``, and how many responses and records came.

    Records are the distinct dates among ``lines``, at most ``length``. A later failure therefore
    never undoes an earlier success.
    """
    response_counts = payloads.groupBy("ts_code").agg(
        F.count_distinct("response_id").alias("n_responses")
    )
    date_counts = (
        pack_days(_select_requested_dates(lines))
        .groupBy("ts_code")
        .agg(count_days().alias("n_dates"))
    )
    symbol_counts = (
        symbols.select("ts_code")
        .distinct()
        .join(response_counts, "ts_code", "left")
        .join(date_counts, "ts_code", "left")
    )
    n_records = F.least("n_dates", F.lit(length))
    return symbol_counts.fillna(0).select(
        "ts_code",
        F.when(n_records > 0, "done").otherwise("failed or empty").alias("status"),
        "n_responses",
        n_records.alias("n_records"),
    )


def find_stale_symbols(
    symbols: DataFrame,
    payloads: DataFrame,
    stored_bars: DataFrame,
    end: date = DEFAULT_END,
    length: int = DEFAULT_LENGTH,
) -> DataFrame:
    """Find the symbols missing the store's latest trading days, with the number of bars to request for each.

    A symbol's high-water mark is its latest date in either the store or a raw response.
    """
    stored_dates = stored_bars.filter(F.col("trade_date") <= end).select(*BAR_KEY)
    fetched_dates = _select_requested_dates(extract_feed_lines(payloads, end))
    last_dates = (
        stored_dates.unionByName(fetched_dates)
        .groupBy("ts_code")
        .agg(F.max("trade_date").alias("last_date"))
    )
    symbol_last_dates = (
        symbols.select("ts_code").distinct().join(last_dates, "ts_code", "left")
    )
    stale_symbols = (
        Calendar.of(stored_dates)
        .with_days_after(symbol_last_dates, "last_date", "n_behind")
        .filter(F.col("n_behind") > 0)
    )
    return stale_symbols.withColumn(
        "request_length", F.least("n_behind", F.lit(length))
    )


def find_failure_streaks(payloads: DataFrame) -> DataFrame:
    """Find each streak of consecutive unusable responses per requested symbol.

    Each streak has its first response ID, failure count and time range. ``recovered_by`` is the next usable
    response. If it is null, the symbol is still failing and a blind retry is unlikely to help.
    """
    classified_responses = classify_responses(
        payloads.filter(F.isnotnull("ts_code")), KLINE_FEED
    )
    usable_id = F.when(is_usable(), F.col("response_id")).alias("usable_id")
    attempts = materialize(
        classified_responses.select(
            "ts_code", "response_id", "fetched_at", usable_id
        ).distinct()
    )
    ordered_attempts = OrderedGroups.of(attempts, ["ts_code"], ["response_id"])
    failures = (
        ordered_attempts.with_running(recovered_by=next_non_null("usable_id"))
        .frame()
        .filter(F.isnull("usable_id"))
    )
    return failures.groupBy("ts_code", "recovered_by").agg(
        F.min("response_id").alias("first_response_id"),
        F.count("*").alias("n_failures"),
        F.min("fetched_at").alias("first_failed_at"),
        F.max("fetched_at").alias("last_failed_at"),
    )


def _select_requested_dates(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("requested_code").alias("ts_code"), "trade_date")
