import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from candlework.operators import completeness, density, distributions, prices, sketches
from candlework.operators.calendar import Calendar
from candlework.plans.explore import run_exploration
from candlework.queries import explore
from candlework.queries.sql_terms import TYPED_CTE
from candlework.sources.csv import write_bars_csv
from candlework.sources.tables import read_landed
from tests.builders import (
    make_bar,
    nth_day,
    frame,
    collect_sorted_rows,
    make_bar_series,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def bars(spark):
    daily_closes = [(2, 5.0), (2, 6.0), (3, None), (5, 0.0)]
    halted_bars = [
        make_bar(10 + i, "B", nth_day(day), close)
        for i, (day, close) in enumerate(daily_closes)
    ]
    return frame(
        spark,
        "bar_history",
        [
            *make_bar_series("C", range(1, 7)),
            *halted_bars,
            make_bar(20, "A", None, 1.0),
        ],
    )


def make_volume_counts(spark, values):
    df = spark.createDataFrame(
        [(None if value is None else float(value),) for value in values],
        "volume DOUBLE",
    )
    return distributions.aggregate_weights(
        distributions.to_weighted_sample(df, "volume")
    )


def test_missing_grid_flags_absent_rows_and_null_closes(bars):
    grid = completeness.ranked_missing_grid(bars, Calendar.of(bars))
    cells = "".join(
        ".x"[row[-1]]
        for row in collect_sorted_rows(
            grid, "listing_order", "trade_date", "is_missing"
        )
    )
    assert cells == "......" + "x.xx.x" + "xxxxxx"


def test_missing_heatmap_aggregates_grid_into_bands(bars):
    heatmap = completeness.build_missing_heatmap(bars, Calendar.of(bars), bands=2)
    assert collect_sorted_rows(heatmap) == [
        (1, 1, nth_day(1), nth_day(3), 6, 2, approx(1 / 3)),
        (1, 2, nth_day(4), nth_day(6), 6, 2, approx(1 / 3)),
        (2, 1, nth_day(1), nth_day(3), 3, 3, 1),
        (2, 2, nth_day(4), nth_day(6), 3, 3, 1),
    ]


def test_gaps_start_after_listing(bars):
    assert collect_sorted_rows(completeness.find_gaps(bars, Calendar.of(bars))) == [
        ("B", nth_day(3), nth_day(4), 2, False),
        ("B", nth_day(6), nth_day(6), 1, True),
    ]


def test_close_arrays_and_pivot_use_max_close_per_day(bars):
    assert collect_sorted_rows(
        completeness.build_close_arrays(bars, Calendar.of(bars))
    ) == [
        ("A", 3, [None] * 6),
        ("B", 2, [None, 6.0, None, None, 0.0, None]),
        ("C", 1, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]),
    ]
    pivoted_df = completeness.pivot_closes(bars, [nth_day(2), nth_day(99)])
    assert pivoted_df.columns == ["ts_code", "2024-01-02", "2024-04-08"]
    assert collect_sorted_rows(pivoted_df) == [
        ("A", None, None),
        ("B", 6.0, None),
        ("C", 2.0, None),
    ]


def test_rebase_returns_nulls_for_null_or_zero_base(spark):
    rows = [
        *make_bar_series("up", [10, 1000]),
        make_bar(0, "up", None, 5.0),
        *make_bar_series("zero", [0, 3], 10),
    ]
    rows += [
        make_bar(20, "null", nth_day(1), None),
        make_bar(21, "null", nth_day(2), 3.0),
    ]
    rebased = prices.rebase(frame(spark, "bar_history", rows))
    assert [
        value for _, value in collect_sorted_rows(rebased, "row_id", "rebased_close")
    ] == [50, 100, 10_000, *[None] * 4]


def test_volume_median_histogram_and_kde_match_known_values(spark):
    sample = make_volume_counts(spark, [None, 0, 1, 20, 200, 500, 1000])
    assert collect_sorted_rows(distributions.compute_exact_median(sample)) == [
        (6, 110.0)
    ]
    assert collect_sorted_rows(distributions.compute_log_histogram(sample, 3)) == [
        (0, 1, 10, 1),
        (1, 10, 100, 1),
        (2, 100, 1000, 3),
    ]
    densities = [
        value
        for _, value in collect_sorted_rows(
            density.compute_log_kde(sample, points=4), "point", "density"
        )
    ]
    assert densities == approx([0.124961, 0.184618, 0.271677, 0.255738], abs=1e-6)


def test_constant_values_fill_first_bin_and_yield_empty_kde(spark):
    sample = make_volume_counts(spark, [7, 7, 7])
    assert collect_sorted_rows(distributions.compute_histogram(sample, 2)) == [
        (0, 7, 7, 3),
        (1, 7, 7, 0),
    ]
    assert collect_sorted_rows(density.compute_log_kde(sample)) == []


@pytest.mark.parametrize(
    "values",
    [[3], [1, 1, 2, 9], [1, 2, 2, 9], [*range(500), *[7] * 250], [-5, *range(400)]],
)
def test_exact_median_matches_numpy(spark, tiny_segments, values):
    assert collect_sorted_rows(
        distributions.compute_exact_median(make_volume_counts(spark, values))
    ) == [(len(values), np.median(values))]


def test_run_exploration_writes_all_views_from_csv(spark, sample_dir, tmp_path):
    write_bars_csv(
        read_landed(spark, sample_dir, "raw_bars"),
        str(tmp_path / "bars"),
        with_row_id=True,
    )
    view_names = run_exploration(spark, str(tmp_path / "bars"), str(tmp_path / "views"))
    sql_by_view = {
        "completeness_grid": explore.COMPLETENESS_GRID_SQL,
        "date_axis": explore.TRADING_CALENDAR_SQL,
        "rebased_prices": explore.EXPLORE_RAW_BARS_SQL,
        "volume_histogram": explore.VOLUME_LOG_HISTOGRAM_SQL,
        "volume_density": explore.VOLUME_KDE_SQL,
        "volume_median": explore.VOLUME_MEDIAN_SQL,
    }
    assert list(view_names) == list(sql_by_view)
    for name, query in sql_by_view.items():
        view_df = spark.read.parquet(str(tmp_path / "views" / name))
        assert_same_rows(view_df.drop("listing_order"), run_sql(query, sample_dir))


def test_binned_kde_error_is_within_half_percent_of_peak(spark, data_dir):
    exact = run_sql(explore.VOLUME_KDE_SQL, data_dir).sort_by("point").to_pandas()
    binned = explore.approx_volume_kde(spark, data_dir).orderBy("point").toPandas()
    assert binned.volume.to_numpy() == approx(exact.volume.to_numpy())
    assert binned.density.min() >= 0
    assert (binned.density - exact.density).abs().max() <= 0.005 * exact.density.max()


@pytest.mark.parametrize(
    "volume",
    ["CASE id WHEN 0 THEN 1 WHEN 1 THEN 1e9 ELSE 777 END", "1e7 + id * id % 100"],
    ids=["one value dominates", "all values in one first cell"],
)
def test_binned_kde_is_accurate_with_narrow_bandwidth(spark, volume):
    df = spark.range(30_000).select(F.expr(volume).cast("double").alias("volume"))
    exact = density.compute_log_kde(
        distributions.aggregate_weights(distributions.to_weighted_sample(df, "volume"))
    )
    binned = density.compute_binned_log_kde(df, "volume")
    expected, actual = (
        np.array(collect_sorted_rows(kde, "point", "density"))[:, 1]
        for kde in (exact, binned)
    )
    assert np.abs(actual - expected).max() <= 0.005 * expected.max()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = f"WITH {TYPED_CTE} SELECT strftime(trade_date, '%Y-%m') AS month, volume FROM typed"
    volumes_pdf = run_sql(query, data_dir).to_pandas().dropna(subset="volume")
    volumes_by_period = {
        "all": volumes_pdf.volume,
        **{month: group.volume for month, group in volumes_pdf.groupby("month")},
    }
    estimates = collect_sorted_rows(explore.approx_volume_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, p)
        for name in sorted(volumes_by_period)
        for p in sketches.DEFAULT_PERCENTILES
    ]
    assert estimates == sorted(estimates, key=lambda row: (row[0], row[3]))
    for period, percentile, n, volume in estimates:
        values = volumes_by_period[period]
        tolerance = 0.001 * n + 1
        assert n == len(values) and (values == volume).any()
        assert (
            (values < volume).sum() - tolerance
            <= percentile / 100 * n
            <= (values <= volume).sum() + tolerance
        )


def test_approx_symbol_counts_are_within_five_percent(spark, data_dir):
    query = f"""
    WITH {TYPED_CTE} SELECT period, count(*), count(DISTINCT ts_code) FROM (
        SELECT ts_code, unnest(['all', trade_date::TEXT, left(trade_date::TEXT, 7), year(trade_date)::TEXT]) AS period
        FROM typed WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL AND close > 0 AND volume > 0
    ) GROUP BY period ORDER BY period"""
    exact = run_sql(query, data_dir).to_pandas().itertuples(index=False)
    for actual, expected in zip(
        collect_sorted_rows(explore.approx_active_symbols(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2] == approx(expected[2], rel=0.05)
