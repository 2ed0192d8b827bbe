"""Example-based tests for the market, screening and signal operators on daily bars."""

from datetime import date

import pytest
from pytest import approx

from candlework.operators import market, screening, signals
from tests.builders import (
    make_bar,
    nth_day,
    frame,
    collect_sorted_rows,
    make_bar_series,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def quarter(spark):
    """Three months of bars: "wild" leads in January and stops trading after February; "calm" is flat until February."""
    rows = [
        *make_bar_series("wild", [10, 12, 10]),
        make_bar(4, "wild", nth_day(40), 9.0),
    ]
    rows += [
        *make_bar_series("calm", [10, 10, 10], 10),
        make_bar(14, "calm", nth_day(40), 20.0),
        make_bar(15, "calm", nth_day(70), 30.0),
    ]
    return frame(spark, "bar_history", rows)


def test_monthly_leaders_are_selected_without_lookahead(quarter):
    leaders = screening.select_monthly_leaders(quarter, count=1)
    assert collect_sorted_rows(leaders, "month_start", "ts_code") == [
        (JANUARY, "wild"),
        (FEBRUARY, "calm"),
        (MARCH, "calm"),
    ]


def test_backtest_uses_returns_from_month_after_selection(quarter):
    assert [
        row[1:]
        for row in collect_sorted_rows(screening.backtest_leaders(quarter, count=1))
    ] == [
        approx((1, 1, -0.1, 0.45, 90, 145)),
        approx((1, 1, 0.5, 0.5, 135, 217.5)),
        approx((1, 0, None, None, 135, 217.5)),
    ]


def test_symbol_that_stops_trading_has_no_forward_return(quarter):
    february_returns = screening.compute_decile_returns(quarter).filter(
        f"month_start = DATE '{FEBRUARY}'"
    )
    assert collect_sorted_rows(
        february_returns, "decile", "n_outcomes", "mean_outcome"
    ) == [(1, 0, None), (6, 1, 0.5)]


def test_index_level_compounds_mean_daily_return(spark):
    rows = [
        *make_bar_series("A", [10, 11, 11]),
        *make_bar_series("B", [10, 13, 6.5], 10),
        *make_bar_series("C", [10, 9], 20),
    ]
    daily_summary = market.summarize_trading_days(frame(spark, "bar_history", rows))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            daily_summary,
            "trade_date",
            "n_up",
            "n_down",
            "median_return",
            "index_level",
        )
    ] == [
        approx((0, 0, None, 100)),
        approx((2, 1, 0.1, 110)),
        approx((0, 1, -0.25, 82.5)),
    ]


def test_beta_is_two_when_only_other_symbol_is_flat(spark):
    rows = [
        *make_bar_series("moving", [10, 12, 9, 11]),
        *make_bar_series("still", [5] * 4, 10),
    ]
    betas = market.compute_betas(frame(spark, "bar_history", rows), min_returns=3)
    assert collect_sorted_rows(betas) == [
        ("moving", 3, approx(2), approx(1)),
        ("still", 3, 0, None),
    ]


def test_weekly_bars_start_on_monday_and_use_first_non_null_open(spark):
    rows = [
        make_bar(1, "A", nth_day(2), 5.0, open=None),
        make_bar(2, "A", nth_day(7), 6.0, open=4.0),
        make_bar(3, "A", nth_day(8), 7.0),
    ]
    weekly_bars = signals.resample_bars(frame(spark, "bar_history", rows), ["week"])
    assert collect_sorted_rows(
        weekly_bars, "period_start", "open", "close", "volume"
    ) == [(nth_day(1), 4, 6, 2), (nth_day(8), 1, 7, 1)]


def test_volume_spike_requires_five_prior_bars_and_over_three_times_their_mean(spark):
    volumes = [1, 100, 10, 10, 10, 10, 10, 30, 43]
    rows = [
        make_bar(i, "A", nth_day(i), 1.0, volume=float(volume))
        for i, volume in enumerate(volumes)
    ]
    assert collect_sorted_rows(
        signals.find_volume_spikes(frame(spark, "bar_history", rows)),
        "volume",
        "prior_vma5",
    ) == [(43, 14)]
