"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pytest import approx

from candlework.operators.strategies import compute_predictive_power
from candlework.plans.backtest import run_backtest
from candlework.queries.catalog import QUERIES
from tests.builders import (
    make_bar,
    nth_day,
    frame,
    make_kline,
    make_kline_response,
    make_listing_response,
    make_raw_bar,
    collect_sorted_rows,
    make_bar_series,
    write_tables,
)

A = "000001"
B = "000002"
C = "000003"
D = "1234567"
# A's returns are 1 and -0.5, and B's are 0.1 and -0.1.
VOLATILITY_A = approx(1.5 / math.sqrt(2))
VOLATILITY_B = approx(0.2 / math.sqrt(2))
INPUT_TABLES = {
    "listing_payloads": [
        *2
        * [
            make_listing_response(
                1,
                [
                    {"f12": 1, "f9": 99},
                    {"f12": ""},
                    {"f12": B, "f9": "7"},
                    {"f12": C, "f9": "-"},
                ],
            )
        ],
        make_listing_response(
            2, [{"f12": A, "f9": 50}, {"f12": D, "f9": 7}, {"f12": A, "f9": -3}]
        ),
        make_listing_response(
            3, [], body='cb({"data":{"diff":[{"f12":"9","f9":99}]}},"meta":{"t":1});'
        ),
    ],
    "kline_payloads": [
        make_kline_response(
            1,
            A,
            [
                make_kline(nth_day(1), 10, 1),
                make_kline(nth_day(2), 20, 1),
                make_kline(nth_day(9), 5),
            ],
        ),
        make_kline_response(2, A, [make_kline(nth_day(2), 21, 1)]),
        make_kline_response(
            4,
            A,
            [],
            body='{"data":{"code":"9","klines":["2024-01-01,1,1"]}},"meta":{"t":1}',
        ),
    ],
    "raw_bars": [
        make_raw_bar(1, "P", nth_day(1), "-"),
        make_raw_bar(2, "P", nth_day(3), 0),
        make_raw_bar(3, "P", nth_day(3), 30),
        make_raw_bar(4, "P", "no", 60),
        make_raw_bar(5, "none", nth_day(2), ""),
        *(
            make_raw_bar(10 * n + step, f"S{n}", nth_day(5), step * min(n, 4))
            for n in range(1, 6)
            for step in range(3)
        ),
        *(make_raw_bar(100 + day, None, nth_day(day), 1) for day in range(1, 62)),
    ],
    "bar_history": [
        make_bar(
            1, A, nth_day(1), 10.0, open=10.0, low=9.0, high=11.0, change_pct=77.0
        ),
        make_bar(
            2, A, nth_day(2), 20.0, open=10.0, low=9.0, high=19.0, change_pct=100.01
        ),
        make_bar(
            3,
            A,
            nth_day(4),
            10.0,
            open=None,
            low=10.0,
            high=math.nan,
            change_pct=-50.02,
        ),
        *(
            make_bar(10 + n, B, nth_day(n), close, high=None, change_pct=None)
            for n, close in enumerate([100.0, 110.0, 99.0], 1)
        ),
        make_bar(20, C, date(2025, 1, 1), 0.0),
        make_bar(21, C, date(2025, 1, 1), math.nan),
        make_bar(22, C, date(2025, 1, 2), 0.0),
    ],
    "bar_updates": [
        *(
            make_bar(30 + n, A, nth_day(day), close)
            for n, (day, close) in enumerate([(1, 10.0), (2, 10.0), (4, 20.0)])
        ),
        make_bar(5, B, nth_day(1), 1.0),
    ],
    "watchlists": [
        {"list_id": list_id, "ts_code": code}
        for list_id, code in [(1, B), (1, A), (1, A), (1, "?"), (2, B), (2, None)]
    ],
}

# Query name -> (filter condition, columns to compare, expected rows).
EXPECTED_RESULTS = {
    "listing_extract": (
        "true",
        "response_id entry_no ts_code pe_ratio",
        [
            (1, 1, A, 99),
            (1, 3, B, 7),
            (1, 4, C, None),
            (2, 1, A, 50),
            (2, 2, D, 7),
            (2, 3, A, -3),
        ],
    ),
    "response_validation": (
        "verdict != 'ok'",
        "source response_id verdict",
        [("kline", 4, "not_json"), ("listing", 3, "not_json")],
    ),
    "universe_screens": (
        "sort_field = 'pe_ratio'",
        "direction rank ts_code",
        [("asc", *ranked_code) for ranked_code in enumerate([A, B, D, C], 1)]
        + [("desc", *ranked_code) for ranked_code in enumerate([B, D, A, C], 1)],
    ),
    "universe_pages": (
        "true",
        "rank ts_code page_no",
        [(1, B, 1), (2, D, 1), (3, A, 1), (4, C, 1)],
    ),
    "trading_calendar": (
        "date_index IN (0, 1, 30, 31, 60, 61)",
        "date_index month_label is_tick",
        [(0, "2024-01", True), (1, "2024-01", False), (30, "2024-01", True)]
        + [(31, "2024-02", False), (60, "2024-03", True)],
    ),
    "symbol_profile": (
        "ts_code NOT LIKE 'S%'",
        "ts_code n_rows n_close_missing n_dates first_valid_date last_valid_date close_stddev",
        [
            ("P", 4, 1, 2, nth_day(3), nth_day(3), 30),
            ("none", 1, 1, 1, None, None, None),
        ],
    ),
    "first_valid_date": (
        "ts_code NOT LIKE 'S%'",
        "ts_code first_valid_date",
        [("P", nth_day(3)), ("none", None)],
    ),
    "close_stddev": (
        "ts_code IN ('P', 'S1', 'none')",
        "ts_code close_stddev",
        [("P", 30), ("S1", 1), ("none", None)],
    ),
    "top_price_dispersion": (
        "true",
        "ts_code close_stddev",
        [("P", 30), ("S2", 2), ("S3", 3), ("S4", 4), ("S5", 4)],
    ),
    "history_last_n": (
        f"ts_code != '{B}'",
        "row_id recency close",
        [(1, 3, 10), (2, 2, 20), (3, 1, 10), (21, 1, None)],
    ),
    "bars_union": (
        "trade_date = '2024-01-01'",
        "row_id ts_code",
        [(1, A), (5, B), (11, B), (30, A)],
    ),
    "restated_symbols": (
        "true",
        "ts_code n_resent n_changed first_changed_date median_ratio",
        [(A, 3, 2, nth_day(2), 1.25)],
    ),
    "feed_store_reconcile": (
        "true",
        "ts_code n_feed_only n_store_only n_equal n_different",
        [(A, 1, 1, 1, 1), (B, 0, 3, 0, 0), (C, 0, 2, 0, 0)],
    ),
    "bar_consistency_audit": (
        "true",
        "row_id range_bad change_bad",
        [(2, True, False), (3, False, True)],
    ),
    "calendar_filled_closes": (
        "trade_date > '2024-01-02'",
        "ts_code trade_date close source_date is_filled",
        [
            (A, nth_day(3), 20, nth_day(2), True),
            (A, nth_day(4), 10, nth_day(4), False),
            (B, nth_day(3), 99, nth_day(3), False),
        ],
    ),
    "valuation_vs_volatility": (
        "true",
        "quintile n_symbols min_pe max_pe mean_volatility",
        [(1, 1, -3, -3, VOLATILITY_A), (3, 1, 7, 7, VOLATILITY_B)],
    ),
    "watchlist_rankings": (
        "true",
        "list_id rank ts_code avg_volatility",
        [
            (1, 1, A, VOLATILITY_A),
            (1, 2, B, VOLATILITY_B),
            (1, 3, "?", None),
            (2, 1, B, VOLATILITY_B),
        ],
    ),
    "watchlist_trends": (
        "true",
        "row_id close ma5",
        [(3, 10, approx(40 / 3)), (13, 99, 103)],
    ),
    # Watchlist 1's member returns sum to 1.1, -0.1 and -0.5 by date; their sum of squared deviations is 4.16 / 3.
    "watchlist_risk_attribution": (
        "true",
        "list_id ts_code n_members n_dates risk_share",
        [
            (1, A, 2, 3, approx(3.8 / 4.16)),
            (1, B, 2, 3, approx(0.36 / 4.16)),
            (2, B, 1, 2, approx(1)),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)

    def run_query(name):
        condition, columns, _ = EXPECTED_RESULTS[name]
        return collect_sorted_rows(
            QUERIES[name](spark, data_dir).filter(condition), *columns.split()
        )

    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name][2]


def test_universe_page_size_is_100_symbols(spark, tmp_path):
    responses = [
        make_listing_response(1, [{"f12": code, "f9": -code} for code in range(1, 102)])
    ]
    ranked_df = QUERIES["universe_pages"](
        spark, write_tables(tmp_path, listing_payloads=responses)
    )
    assert collect_sorted_rows(
        ranked_df.filter("rank >= 100"), "ts_code", "page_no"
    ) == [("000100", 1), ("000101", 2)]


def test_trade_exits_after_signal_ends_or_at_last_close(spark, tmp_path):
    bars_df = frame(
        spark, "bar_history", make_bar_series("A", [10, 10, 10, 10, 10, 12, 6, 20, 30])
    )
    results_df = run_backtest(bars_df, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).filter("slow = 20")
    ) == [
        ("A", 5, 20, nth_day(6), 12, nth_day(7), 6),
        ("A", 5, 20, nth_day(8), 20, nth_day(9), 30),
    ]
    assert collect_sorted_rows(results_df.filter("slow = 60")) == [
        ("A", 5, 60, 2, 1, 75, 300),
        ("A", 20, 60, 0, 0, 100, 300),
    ]


def test_rank_correlation_uses_average_rank_for_ties(spark):
    close_pairs = [(8, 4), (16, 8), (32, 16), (64, 96), (128, 192)]
    bars_df = frame(
        spark,
        "bar_history",
        [
            bar
            for closes in close_pairs
            for bar in make_bar_series(str(closes), [4, *closes])
        ],
    )
    predictive_power_df = compute_predictive_power(bars_df).filter(
        "feature = 'daily_return'"
    )
    assert collect_sorted_rows(predictive_power_df) == [
        (nth_day(2), "daily_return", 5, approx(7.5 / math.sqrt(10 * 7.5)), None)
    ]
