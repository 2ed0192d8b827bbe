"""Tests for ingesting listing and K-line responses. All responses, including error pages, are synthetic."""

from datetime import timedelta

import pytest

from candlework.operators.klines import (
    parse_lines,
    explode_response_lines,
    find_stale_symbols,
)
from candlework.operators.listing import (
    Screen,
    get_ranking_page,
    select_universe,
    compute_universe_changes,
)
from candlework.operators.responses import KLINE_FEED, classify_responses
from candlework.plans.ingest import run_ingest, validate_responses
from candlework.sources.csv import read_bars_csv
from tests.builders import (
    CSV_HEADER,
    LANDED_AT,
    make_bar,
    nth_day,
    frame,
    make_kline,
    make_kline_response,
    make_listing_response,
    collect_sorted_rows,
)


@pytest.fixture
def listing(spark):
    star_board_entries = [
        {"f12": 1, "f9": 30.5},
        {"f12": "688001", "f9": "-"},
        {"f12": "1234567", "f9": "8"},
        {"f9": 99},
    ]
    pages = [
        make_listing_response(1, [*star_board_entries, {"f12": "000002", "f9": 500}]),
        make_listing_response(
            2, [{"f12": "000002", "f9": 1}, {"f12": "000002", "f9": 9}], board="main"
        ),
        make_listing_response(3, [{"f12": "000003", "f9": 900}], http_status=500),
    ]
    return frame(spark, "listing_payloads", pages)


@pytest.mark.parametrize(
    ("screen", "expected"),
    [
        (Screen(), ["000001", "1234567", "688001"]),
        (Screen(descending=False), ["1234567", "000001", "688001"]),
        (Screen(board="main"), ["000002"]),
        (Screen(board=None), ["000001", "000002", "1234567", "688001"]),
    ],
)
def test_select_universe_applies_screen_to_latest_entries(listing, screen, expected):
    assert collect_sorted_rows(
        select_universe(listing, 150, screen), "rank", "ts_code"
    ) == list(enumerate(expected, start=1))


def test_ranking_includes_partial_last_page(listing):
    assert collect_sorted_rows(get_ranking_page(listing, 2, 2), "rank", "ts_code") == [
        (3, "688001")
    ]
    assert collect_sorted_rows(get_ranking_page(listing, 3, 2)) == []


def test_rejects_invalid_sort_field_and_page_number(listing):
    with pytest.raises(ValueError, match="Cannot sort by"):
        Screen(by="name")
    with pytest.raises(ValueError, match="start at 1"):
        get_ranking_page(listing, 0)


def test_universe_changes_compare_consecutive_crawls(spark):
    crawls = [
        make_listing_response(
            1, [{"f12": 1, "f9": 3}, {"f12": 2, "f9": 2}, {"f12": 3, "f9": 1}]
        ),
        make_listing_response(
            2,
            [{"f12": 2, "f9": 2}, {"f12": 3, "f9": 1}],
            fetched_at=LANDED_AT + timedelta(days=9),
        ),
    ]
    changes = compute_universe_changes(frame(spark, "listing_payloads", crawls), size=2)
    assert [row[1:] for row in collect_sorted_rows(changes)] == [
        ("000001", 1, None, "entered"),
        ("000002", 2, None, "entered"),
        ("000001", None, 1, "left"),
        ("000002", 1, 2, "stayed"),
        ("000003", 2, None, "entered"),
    ]


def test_parse_lines_reads_close_before_high_and_pads_or_drops_malformed_lines(spark):
    lines = [
        "2024-01-02,10,11,12,9,100,1100,3,1,1,0.5",
        None,
        "2024-01-03,-,11",
        make_kline(nth_day(4), 1) + ",1",
    ]
    classified_df = classify_responses(
        frame(
            spark,
            "kline_payloads",
            [make_kline_response(1, "A", lines, ts_code="asked")],
        ),
        KLINE_FEED,
    )
    assert collect_sorted_rows(
        parse_lines(explode_response_lines(classified_df)),
        "line_no",
        "ts_code",
        "open",
        "close",
        "high",
        "low",
    ) == [
        (1, "A", 10.0, 11.0, 12.0, 9.0),
        (3, "A", None, 11.0, None, None),
    ]


def test_invalid_responses_are_classified_and_quarantined_with_body(
    spark, listing, tmp_path
):
    responses = [
        make_kline_response(1, "A", ["x", None]),
        make_kline_response(2, "A", ["x"], http_status=None),
        make_kline_response(3, "A", [], body="Bad Gateway"),
        make_kline_response(4, None, ["x"]),
        make_kline_response(5, "A", []),
    ]
    validation_df = validate_responses(
        frame(spark, "kline_payloads", responses * 2), listing, str(tmp_path / "bad")
    )
    assert collect_sorted_rows(
        validation_df.filter("source = 'kline'"), "response_id", "verdict", "n_items"
    ) == [
        (1, "ok", 2),
        (2, "request_failed", 0),
        (3, "not_json", 0),
        (4, "no_data", 0),
        (5, "empty", 0),
    ]
    quarantined = spark.read.parquet(str(tmp_path / "bad")).filter("source = 'kline'")
    assert collect_sorted_rows(quarantined, "response_id", "body") == [
        (row["response_id"], row["body"]) for row in responses[1:]
    ]


def test_ingest_keeps_latest_bars_for_requested_symbols(spark, tmp_path):
    responses = [
        make_kline_response(
            1, "007", [make_kline(nth_day(day), day) for day in range(1, 6)]
        ),
        make_kline_response(
            2, "007", [make_kline(nth_day(4), 40), make_kline(nth_day(4), "-")]
        ),
        make_kline_response(3, "007", [], body="Bad Gateway"),
        make_kline_response(4, "008", []),
        make_kline_response(5, "other", [make_kline(nth_day(1), 1)]),
    ]
    bars_path = tmp_path / "bars"
    status_path = str(tmp_path / "status")
    payloads = frame(spark, "kline_payloads", responses)
    run_ingest(payloads, ["other"], str(bars_path), status_path)
    result = run_ingest(
        payloads,
        ["007", "007", "008", "009"],
        str(bars_path),
        status_path,
        end=nth_day(4),
        length=2,
    )

    assert collect_sorted_rows(
        read_bars_csv(spark, str(bars_path)), "ts_code", "trade_date", "close"
    ) == [
        ("007", "2024-01-03", "3.0"),
        ("007", "2024-01-04", None),
    ]
    csv_lines = [
        line
        for part_file in bars_path.glob("*.csv")
        for line in part_file.read_text().splitlines()
    ]
    assert csv_lines[0] == CSV_HEADER
    assert "007,2024-01-04,10.0,,12.0,9.0,100.0,1100.0,3.0,1.0,1.0,0.5" in csv_lines
    assert (result.n_done, result.n_failed) == (1, 2)
    assert collect_sorted_rows(result.status) == [
        ("007", "done", 3, 2),
        ("008", "failed or empty", 1, 0),
        ("009", "failed or empty", 0, 0),
    ]


def test_ingest_writes_no_csv_without_bars(spark, tmp_path):
    payloads = frame(spark, "kline_payloads", [make_kline_response(1, "007", [])])
    result = run_ingest(
        payloads, ["007"], str(tmp_path / "bars"), str(tmp_path / "status")
    )
    assert result.n_done == 0
    assert not (tmp_path / "bars").exists()


def test_symbol_staleness_is_measured_in_trading_days(spark):
    stored_bars = [
        make_bar(1, "full", nth_day(2), 1.0),
        make_bar(2, "full", nth_day(5), 1.0),
        make_bar(3, "full", nth_day(9), 1.0),
    ]
    last_landed_dates = {
        "early": nth_day(1),
        "on first": nth_day(2),
        "between": nth_day(7),
        "ahead": nth_day(20),
    }
    responses = [
        make_kline_response(i, code, [make_kline(last_date, 1)])
        for i, (code, last_date) in enumerate(last_landed_dates.items())
    ]
    symbols = spark.createDataFrame(
        [(code,) for code in ("full", "unknown", *last_landed_dates)], "ts_code STRING"
    )
    payloads = frame(spark, "kline_payloads", responses)
    stale_symbols = find_stale_symbols(
        symbols, payloads, frame(spark, "bar_history", stored_bars), length=2
    )
    assert collect_sorted_rows(stale_symbols) == [
        ("between", nth_day(7), 1, 1),
        ("early", nth_day(1), 3, 2),
        ("on first", nth_day(2), 2, 2),
        ("unknown", None, 3, 2),
    ]
