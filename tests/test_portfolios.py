"""Test risk contributions on synthetic watchlists whose join with returns yields far more rows than the input bars."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from candlework.operators.portfolios import compute_risk_contributions
from candlework.operators.segments import SEGMENT_ROWS_SETTING
from tests.builders import frame, collect_sorted_rows, make_bar_series
from tests.llm.test_hot_groups import run_with_max_shuffle_read

SYMBOLS, BARS = 300, 61
# This segment size gives a target of 1,000 rows per task.
SEGMENT_ROWS, TASK_ROWS = 25, 1000
WATCHLIST_CASES = {
    "a_symbol_on_every_list": [[0, code] for code in range(1, SYMBOLS)],
    "a_list_of_every_symbol": [list(range(SYMBOLS))],
}


def make_watchlists_df(spark, watchlists):
    entries = [
        {"list_id": list_id, "ts_code": str(code)}
        for list_id, codes in enumerate(watchlists)
        for code in codes
    ]
    return frame(spark, "watchlists", entries)


@pytest.mark.parametrize("shape", WATCHLIST_CASES)
def test_risk_contributions_match_pandas_with_bounded_shuffle_read_per_task(
    spark, configure, shape
):
    configure(
        {
            SEGMENT_ROWS_SETTING: str(SEGMENT_ROWS),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    closes = np.random.default_rng(1).uniform(9, 11, (SYMBOLS, BARS))
    bars = [
        bar
        for code in range(SYMBOLS)
        for bar in make_bar_series(str(code), closes[code], code * BARS, code % 20)
    ]
    watchlists = WATCHLIST_CASES[shape] * 3
    daily_df = frame(spark, "bar_history", bars)
    actual, max_shuffle_read = run_with_max_shuffle_read(
        spark,
        lambda: compute_risk_contributions(
            make_watchlists_df(spark, watchlists), daily_df
        ),
    )

    returns = [
        pd.Series(closes[code], np.arange(BARS) + code % 20).pct_change().dropna()
        for code in range(SYMBOLS)
    ]
    expected = []
    for list_id, codes in enumerate(watchlists):
        member_returns = pd.DataFrame(
            {str(code): returns[code] for code in codes}
        ).fillna(0)
        portfolio_returns = member_returns.mean(axis=1)
        for code in sorted(member_returns):
            contribution = member_returns[code].cov(portfolio_returns) / (
                len(codes) * portfolio_returns.var()
            )
            expected.append(
                (
                    list_id,
                    code,
                    len(codes),
                    len(member_returns),
                    approx(portfolio_returns.std()),
                    approx(contribution),
                )
            )
    assert [tuple(row) for row in actual] == expected
    assert 0 < max_shuffle_read < 4 * TASK_ROWS


def test_risk_contribution_is_null_for_zero_variance_or_single_date(spark):
    bars = [
        *make_bar_series("still", [5] * 4),
        *make_bar_series("doubling", [1, 2, 4, 8], 10),
        *make_bar_series("short", [1, 2], 20),
    ]
    watchlists_df = make_watchlists_df(
        spark,
        [["still", "doubling", "still"], ["short", "unknown"], ["short", "still"]],
    )
    assert collect_sorted_rows(
        compute_risk_contributions(watchlists_df, frame(spark, "bar_history", bars))
    ) == [
        (0, "doubling", 2, 3, 0, None),
        (0, "still", 2, 3, 0, None),
        (1, "short", 1, 1, None, None),
        (2, "short", 2, 3, approx(12**-0.5), approx(1)),
        (2, "still", 2, 3, approx(12**-0.5), 0),
    ]
