import pytest
from pytest import approx

from candlework.functions.indicators import moving_average
from candlework.operators import features, signals
from candlework.plans.features import run_features
from candlework.plans.report import run_report
from candlework.sources.tables import UnreadableTableError, write_parquet
from tests.builders import (
    make_bar,
    nth_day,
    frame,
    collect_sorted_rows,
    make_bar_series,
)


@pytest.fixture
def bars(spark):
    volatile_series = zip(
        (2, 3, 4, 8), (100.0, 150.0, 75.0, 150.0), (10.0, 20.0, 30.0, 40.0), strict=True
    )
    rows = [
        make_bar(day, "A", nth_day(day), close, volume=volume)
        for day, close, volume in volatile_series
    ]
    return frame(
        spark,
        "bar_history",
        [
            *rows,
            *make_bar_series("B", [50, 50, 50], 10),
            *make_bar_series("C", [10, 1000], 20),
        ],
    )


@pytest.fixture
def features_path(spark, bars, tmp_path) -> str:
    write_parquet(bars, str(tmp_path / "bars"))
    result = run_features(spark, str(tmp_path / "bars"), str(tmp_path / "features"))
    assert (result.symbols, result.rows_written) == (["A", "B"], 3)
    return str(tmp_path / "features")


def test_partial_windows_yield_values_after_two_warm_up_rows(bars):
    features_df = features.drop_warm_up(features.with_features(bars))
    rows = collect_sorted_rows(
        features_df, "row_id", "daily_return", "vol_20d", "ma5", "ma120", "vma5"
    )
    assert rows == [
        approx((4, -0.5, 0.707107, 108.333333, 108.333333, 20), abs=1e-6),
        approx((8, 1.0, 0.763763, 118.75, 118.75, 25), abs=1e-6),
        (12, 0.0, 0.0, 50.0, 50.0, 1.0),
    ]


def test_moving_averages_span_exact_window_size(spark):
    window_sizes = (1, 5, 20, 30, 60, 120)
    moving_averages = {
        f"ma{size}": moving_average("close", size) for size in window_sizes
    }
    features_df = features.with_features(
        frame(spark, "bar_history", make_bar_series("A", range(1, 131))),
        moving_averages,
    )
    assert collect_sorted_rows(features_df, "close", *moving_averages)[-1] == (
        130,
        130,
        128,
        120.5,
        115.5,
        100.5,
        70.5,
    )


def test_extreme_close_outside_window_causes_no_precision_loss(spark):
    features_df = features.with_features(
        frame(spark, "bar_history", make_bar_series("A", [1e18, *[0.25] * 120]))
    )
    assert collect_sorted_rows(features_df, "row_id", "ma120", "vol_20d")[-1] == (
        121,
        0.25,
        0.0,
    )


@pytest.mark.parametrize(
    ("symbol", "row_ids"), [(None, [4, 8]), ("B", [12]), ("C", []), ("unknown", [])]
)
def test_focus_trend_uses_requested_symbol_or_defaults_to_most_volatile(
    bars, symbol, row_ids
):
    assert collect_sorted_rows(
        features.compute_focus_trend(bars, symbol), "row_id"
    ) == [(row_id,) for row_id in row_ids]


def test_run_features_without_row_ids_overwrites_output_with_nineteen_columns(
    spark, bars, features_path, tmp_path
):
    write_parquet(
        bars.drop("row_id").withColumnRenamed("amplitude", "Amplitude"),
        str(tmp_path / "plain"),
    )
    run_features(spark, str(tmp_path / "plain"), features_path, count=1)
    output_df = spark.read.parquet(features_path)
    assert len(output_df.columns) == 19
    assert collect_sorted_rows(output_df, "ts_code") == [("A",), ("A",)]


@pytest.mark.parametrize(
    ("symbol", "focus"), [(None, "A"), ("B", "B"), ("unknown", None)]
)
def test_run_report_writes_ranking_trend_and_histogram(
    spark, features_path, tmp_path, symbol, focus
):
    run_report(spark, features_path, str(tmp_path / "report"), symbol)
    ranking, trend, histogram = (
        spark.read.parquet(str(tmp_path / "report" / name))
        for name in ("ranking", "trend", "return_histogram")
    )
    assert collect_sorted_rows(ranking, "rank", "ts_code", "is_focus") == [
        (1, "A", focus == "A"),
        (2, "B", focus == "B"),
    ]
    assert collect_sorted_rows(ranking, "avg_volatility") == [
        (0.0,),
        approx((0.735435,), abs=1e-6),
    ]
    assert {code for (code,) in collect_sorted_rows(trend, "ts_code")} == {focus} - {
        None
    }
    assert histogram.count() == 100
    assert collect_sorted_rows(histogram.filter("n > 0"), "bin", "n") == [
        (0, 1),
        (33, 1),
        (99, 1),
    ]


def test_run_report_raises_on_missing_table_or_columns(spark, bars, tmp_path):
    with pytest.raises(
        UnreadableTableError, match="Cannot read a Parquet table at .*absent"
    ):
        run_report(spark, str(tmp_path / "absent"), str(tmp_path / "report"))
    write_parquet(bars, str(tmp_path / "bars"))
    with pytest.raises(UnreadableTableError, match="lacks the columns ma5"):
        run_report(spark, str(tmp_path / "bars"), str(tmp_path / "report"))


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    closes = [*[10] * 20, 11, *[10] * 25, 9, *[10] * 4]
    crossovers = signals.find_crossovers(
        frame(spark, "bar_history", make_bar_series("A", closes))
    )
    assert collect_sorted_rows(crossovers, "trade_date", "direction") == [
        (nth_day(26), "down")
    ]


def test_drawdown_is_measured_from_running_peak(spark):
    summary = signals.summarize_risk(
        frame(spark, "bar_history", make_bar_series("A", [100, 200, 50, 400, 300]))
    ).first()
    assert (summary.n_returns, summary.total_return, summary.max_drawdown) == (
        4,
        2.0,
        0.75,
    )
    assert summary.return_p05 == approx(-0.75 + 0.15 * 0.5)
