"""Example-based tests for the data quality checks on feed data."""

from datetime import timedelta

from pytest import approx

from candlework.operators.csv_files import find_duplicate_files
from candlework.operators.klines import find_failure_streaks
from candlework.operators.revisions import find_outlier_closes, compare_quotes_to_store
from tests.builders import (
    LANDED_AT,
    make_bar,
    nth_day,
    frame,
    make_kline_response,
    collect_sorted_rows,
    make_bar_series,
)


def test_successful_response_ends_failure_streak_even_if_empty(spark):
    statuses = [500, None, 200, 200, 429, 200, 404, 404]
    responses = [
        make_kline_response(
            i, "A", [], http_status=status, fetched_at=LANDED_AT + timedelta(minutes=i)
        )
        for i, status in enumerate(statuses)
    ]
    streaks = find_failure_streaks(
        frame(
            spark,
            "kline_payloads",
            [*responses, *responses, make_kline_response(9, "B", [])],
        )
    )
    streaks_with_span = streaks.withColumn(
        "span", streaks.last_failed_at - streaks.first_failed_at
    )
    assert collect_sorted_rows(
        streaks_with_span, "first_response_id", "n_failures", "recovered_by", "span"
    ) == [
        (0, 2, 2, timedelta(minutes=1)),
        (4, 1, 5, timedelta(0)),
        (6, 2, None, timedelta(minutes=1)),
    ]


def test_duplicate_files_ignore_line_endings_but_not_line_order(spark):
    bodies = [
        "Code\n1\n2",
        "\ufeffCode\r\n1\r\n\r\n2\r\n",
        "Code\n2\n1",
        "Code\n1\n2\n",
        "Code",
        "Code",
        None,
        None,
    ]
    files = [
        {"file_id": file_id, "file_name": "bars.csv", "body": body}
        for file_id, body in enumerate(bodies)
    ]
    duplicates = find_duplicate_files(frame(spark, "bar_files", files))
    assert collect_sorted_rows(duplicates, "file_id", "original_id", "n_lines") == [
        (1, 0, 2),
        (3, 0, 2),
    ]


def test_price_jump_is_outlier_only_if_immediately_reversed(spark):
    rows = [
        *make_bar_series("A", [90, 9, 16, 40, 4, 16, 16]),
        *make_bar_series("lasting", [10, 10, 20, 20, 99], first_id=50),
    ]
    outliers = find_outlier_closes(frame(spark, "bar_history", rows))
    assert collect_sorted_rows(
        outliers, "ts_code", "trade_date", "close", "likely_close"
    ) == [
        ("A", nth_day(2), 9, approx(37.947332)),
        ("A", nth_day(4), 40, 8),
        ("A", nth_day(5), 4, approx(25.298221)),
    ]


def test_quote_joins_latest_bar_for_symbol_as_of_crawl_date(spark):
    stored_bars = frame(
        spark,
        "bar_history",
        [make_bar(1, "A", nth_day(3), 10.0), make_bar(2, "A", nth_day(9), 20.0)],
    )
    quote_rows = [
        ("A", nth_day(2), 5.0),
        ("A", nth_day(3), 10.0),
        ("A", nth_day(8), 15.0),
        ("A", nth_day(10), None),
        ("B", nth_day(9), 1.0),
    ]
    quotes = spark.createDataFrame(
        quote_rows, "ts_code STRING, crawl_date DATE, price DOUBLE"
    )
    assert collect_sorted_rows(
        compare_quotes_to_store(quotes, stored_bars),
        "ts_code",
        "crawl_date",
        "close",
        "age_days",
        "price_gap",
    ) == [
        ("A", nth_day(2), None, None, None),
        ("A", nth_day(3), 10, 0, 0),
        ("A", nth_day(8), 10, 5, 0.5),
        ("A", nth_day(10), 20, 1, None),
        ("B", nth_day(9), None, None, None),
    ]
