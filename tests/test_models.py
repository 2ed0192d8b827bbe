"""Test the models against single-machine reference implementations and holdout data."""

from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pytest import approx

from candlework.models import clusters, comovement, forecasts, groups, regimes, scores
from candlework.models.errors import NotConvergedError
from candlework.models.similarity_search import Search
from candlework.queries import models
from candlework.queries.inputs import load_daily_history
from candlework.queries.sql_terms import DAILY_FEATURES_CTE
from tests.builders import nth_day, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql

KEY_COLUMNS = ["ts_code", "trade_date"]


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_pandas_bars(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"WITH {DAILY_FEATURES_CTE} SELECT * FROM features ORDER BY ts_code, trade_date",
        data_dir,
    ).to_pandas()


def load_pandas_returns(
    data_dir: str, min_returns: int, moving_only: bool = True
) -> dict[str, pd.Series]:
    by_symbol = (
        load_pandas_bars(data_dir)
        .dropna(subset="daily_return")
        .set_index("trade_date")
        .groupby("ts_code")
        .daily_return
    )
    return {
        code: values
        for code, values in by_symbol
        if len(values) >= min_returns and (values.any() or not moving_only)
    }


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return (
        df.toArrow().sort_by([(name, "ascending") for name in sort_columns]).to_pandas()
    )


def make_bars_from_returns(
    spark, returns: np.ndarray, volumes: np.ndarray | float = 1.0
) -> DataFrame:
    """Build synthetic daily bars, with one symbol per row of ``returns``."""
    n_symbols, n_days = returns.shape
    columns = {
        "ts_code": np.repeat([f"{i:04}" for i in range(n_symbols)], n_days),
        "trade_date": [nth_day(i) for i in range(n_days)] * n_symbols,
        "close": 100 * np.cumprod(1 + returns, axis=1).ravel(),
        "volume": np.broadcast_to(volumes, returns.shape).ravel(),
    }
    return spark.createDataFrame(pd.DataFrame(columns))


def test_exponential_averages_match_pandas_ewm(spark, data_dir):
    bars = load_pandas_bars(data_dir)
    actual = to_sorted_pandas(
        models.exponential_averages(spark, data_dir), *KEY_COLUMNS
    )

    def compute_ema(values: pd.Series, span: int) -> np.ndarray:
        return (
            values.groupby(bars.ts_code)
            .transform(lambda series: series.ewm(span=span, adjust=False).mean())
            .to_numpy()
        )

    assert actual[KEY_COLUMNS].equals(bars[KEY_COLUMNS])
    for span in (5, 20, 60, 120):
        np.testing.assert_allclose(
            actual[f"ema{span}"], compute_ema(bars.close, span), rtol=1e-10
        )
    np.testing.assert_allclose(
        actual.ew_volatility, np.sqrt(compute_ema(bars.daily_return**2, 20)), rtol=1e-10
    )


def test_first_bar_volatility_is_null_not_nan(spark, odd_dir):
    averages = models.exponential_averages(spark, odd_dir)
    assert collect_sorted_rows(
        averages.where("ts_code = 'short1'"), "ew_volatility"
    ) == [(None,)]


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, data_dir):
    expected = []
    for code, returns in load_pandas_returns(data_dir, 2, moving_only=False).items():
        inliers, n_passes = returns, 0
        while (
            outliers := (inliers - inliers.mean()).abs() > 3 * inliers.std() + 1e-12
        ).any():
            inliers = inliers[~outliers]
            n_passes = n_passes + 1
        expected.append(
            (
                code,
                len(returns),
                len(inliers),
                n_passes,
                approx(inliers.std(), rel=1e-9),
            )
        )
    assert collect_sorted_rows(models.clipped_volatility(spark, data_dir)) == expected
    assert max(row[3] for row in expected) > 0


def test_garch_likelihood_matches_or_beats_grid_search(spark, data_dir):
    def evaluate_garch(returns: pd.Series, alpha, beta):
        target_variance = (returns**2).mean()
        variance = target_variance + 0 * alpha
        log_likelihood = 0 * alpha
        for value in returns:
            log_likelihood = log_likelihood - 0.5 * (
                np.log(variance) + value**2 / variance
            )
            variance = (
                target_variance * (1 - alpha - beta)
                + alpha * value**2
                + beta * variance
            )
        return log_likelihood, np.sqrt(variance)

    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    returns_by_symbol = load_pandas_returns(data_dir, 60)
    fits = models.garch_volatility_fit(spark, data_dir).collect()
    assert {fit.ts_code: fit.n_returns for fit in fits} == {
        code: len(returns) for code, returns in returns_by_symbol.items()
    }
    for fit in fits:
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.log_likelihood, fit.next_volatility) == approx(
            evaluate_garch(returns_by_symbol[fit.ts_code], fit.alpha, fit.beta)
        )
        assert (
            fit.log_likelihood
            >= evaluate_garch(returns_by_symbol[fit.ts_code], *grid)[0].max() - 1e-6
        )


def test_factor_loadings_match_dense_power_iteration(spark, data_dir):
    matrix = pd.DataFrame(load_pandas_returns(data_dir, 20)).fillna(0).T
    weights = np.ones(matrix.shape[1])
    for _ in range(20):
        weights = matrix.to_numpy().T @ (matrix.to_numpy() @ weights)
        weights /= np.linalg.norm(weights)
    actual = to_sorted_pandas(models.market_factor(spark, data_dir), "ts_code")
    assert list(actual.ts_code) == list(matrix.index)
    np.testing.assert_allclose(actual.loading, matrix @ weights, atol=1e-11)
    np.testing.assert_allclose(
        actual.explained_share,
        (matrix @ weights) ** 2 / (matrix**2).sum(axis=1),
        atol=1e-11,
    )


@pytest.mark.parametrize(
    ("folder", "threshold"), [("odd_dir", 0.1), ("large_sample_dir", 0.7)]
)
def test_similar_pairs_have_exact_similarity_and_high_recall(
    spark, request, folder, threshold
):
    data_dir = request.getfixturevalue(folder)
    vectors = pd.DataFrame(load_pandas_returns(data_dir, 60)).fillna(0)
    vectors /= np.linalg.norm(vectors, axis=0)
    cosines = (vectors.T @ vectors).stack()
    expected = {
        (a, b): value
        for (a, b), value in cosines[cosines >= threshold].items()
        if a < b
    }
    actual = collect_sorted_rows(
        comovement.find_similar_pairs(load_daily_history(spark, data_dir), threshold)
    )
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected) > 0
    assert [similarity for *_, similarity in actual] == approx(
        [expected[row[:2]] for row in actual]
    )


def test_skewed_bucket_is_tiled_without_losing_pairs(spark):
    returns = np.random.default_rng(1).normal(0, 0.02, (120, 80))
    returns[:40] = returns[0]
    actual = comovement.find_similar_pairs(
        make_bars_from_returns(spark, returns), tile_symbols=16
    )
    assert collect_sorted_rows(actual, "code_a", "code_b") == list(
        combinations([f"{i:04}" for i in range(40)], 2)
    )


def test_near_threshold_pairs_have_high_recall_with_many_cells(spark):
    base_returns, noise = np.random.default_rng(2).normal(0, 0.02, (2, 300, 200))
    returns = np.vstack([base_returns, 0.72 * base_returns + 0.69 * noise])
    unit_vectors = returns[:, 1:] / np.linalg.norm(
        returns[:, 1:], axis=1, keepdims=True
    )
    expected = {
        (f"{a:04}", f"{b:04}")
        for a, b in np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.7, 1))
    }
    actual = collect_sorted_rows(
        comovement.find_similar_pairs(
            make_bars_from_returns(spark, returns), cell_symbols=1
        ),
        "code_a",
        "code_b",
    )
    assert (
        set(actual) <= expected
        and len(set(actual)) == len(actual) >= 0.97 * len(expected) > 100
    )


def test_band_count_grows_slowly_with_symbol_count():
    assert (
        Search.plan(0.7, 70_000).n_bands <= 12
        and Search.plan(0.7, 7_000_000).n_bands <= 60
    )


def test_spanning_pairs_connect_large_component_without_enumerating_all_pairs(spark):
    noise = np.random.default_rng(3).normal(0, 0.02, (201, 80))
    edges_df = comovement.find_spanning_pairs(
        make_bars_from_returns(spark, noise[0] + 0.3 * noise[1:])
    )
    pairs = collect_sorted_rows(edges_df, "code_a", "code_b")
    assert {row[1:] for row in reference_connected_components(pairs)} == {
        ("0000", 200)
    } and len(pairs) < 400


def test_unconverged_model_raises(spark, sample_dir):
    daily_df = load_daily_history(spark, sample_dir)
    with pytest.raises(NotConvergedError, match="regimes"):
        regimes.label_regimes(daily_df, max_iterations=1)
    with pytest.raises(NotConvergedError, match="clusters"):
        clusters.cluster_symbols(
            clusters.compute_symbol_features(daily_df), max_iterations=1
        )


def reference_connected_components(
    pairs: list[tuple[str, str]],
) -> list[tuple[str, str, int]]:
    components = {}
    for pair in pairs:
        merged = set().union(*(components.get(code, {code}) for code in pair))
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (code, min(component), len(component)) for code, component in components.items()
    )


@pytest.mark.parametrize("shape", ["chain", "hub", "scattered"])
def test_connected_components_match_reference(spark, shape):
    rng = np.random.default_rng(5)
    codes = ["", "科创", *map(str, rng.permutation(100))]
    edges_by_shape = {
        "chain": pairwise(codes),
        "hub": (("科创", code) for code in codes[2:]),
        "scattered": (rng.choice(codes, 2, replace=False).tolist() for _ in range(60)),
    }
    pairs = [tuple(sorted(edge)) for edge in edges_by_shape[shape]] * 2
    actual = groups.find_connected_groups(
        spark.createDataFrame(pairs, "code_a STRING, code_b STRING")
    )
    assert collect_sorted_rows(actual) == reference_connected_components(pairs)


def test_comovement_groups_are_connected_components_of_similar_pairs(
    spark, large_sample_dir
):
    pairs = collect_sorted_rows(
        models.approx_similar_symbols(spark, large_sample_dir), "code_a", "code_b"
    )
    assert (
        collect_sorted_rows(models.comovement_groups(spark, large_sample_dir))
        == reference_connected_components(pairs)
        != []
    )


def test_correlation_is_null_for_constant_returns(spark):
    returns = np.stack([np.ones(70), np.random.default_rng(1).normal(0, 0.02, 70)])
    assert collect_sorted_rows(
        comovement.correlate_most_volatile(make_bars_from_returns(spark, returns))
    ) == [("0000", "0001", 69, None)]


@pytest.mark.parametrize("folder", ["odd_dir", "large_sample_dir"])
def test_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = to_sorted_pandas(models.symbol_clusters(spark, data_dir), "ts_code")
    by_symbol = (
        load_pandas_bars(data_dir)
        .groupby("ts_code")
        .filter(lambda bars: len(bars) > 20)
        .groupby("ts_code")
    )
    returns = by_symbol.daily_return
    features = np.column_stack(
        [returns.std(), returns.mean(), np.log10(1 + by_symbol.volume.mean())]
    )
    np.testing.assert_allclose(
        actual[list(clusters.FEATURE_COLUMNS)], features, atol=1e-12
    )

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(actual.cluster) == set(range(5))
    centroids = np.stack(
        [points[actual.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == actual.cluster
    ).mean() >= 0.98
    assert ((points - centroids[actual.cluster]) ** 2).sum() <= 0.55 * (points**2).sum()


@pytest.mark.parametrize(
    "values", [[1.0] * 3, [1.0, 2.0] * 3, [0.0] * 500 + [1e-3, 2e-3, 5.0, 900.0]]
)
def test_uses_as_many_clusters_as_distinct_points_allow(spark, values):
    features_df = spark.createDataFrame(
        [(value, 0.1, 0.7) for value in values], list(clusters.FEATURE_COLUMNS)
    )
    assert clusters.cluster_symbols(features_df).select(
        "cluster"
    ).distinct().count() == len(set(values))


def build_labeled_examples(
    data_dir: str, label_column: str, horizon: int
) -> pd.DataFrame:
    bars = load_pandas_bars(data_dir)
    by_symbol = bars.groupby("ts_code")
    bars = bars.assign(
        outcome=by_symbol[label_column].shift(-horizon),
        known_on=by_symbol.trade_date.shift(-horizon),
    )
    return bars[(by_symbol.cumcount() >= 20) & bars.known_on.notna()]


def held_out(examples: pd.DataFrame) -> pd.DataFrame:
    return examples[examples.trade_date >= forecasts.DEFAULT_CUTOFF].reset_index(
        drop=True
    )


@pytest.mark.parametrize("folder", ["odd_dir", "large_sample_dir"])
def test_volatility_forecast_beats_mean_and_persistence_baselines(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    examples = build_labeled_examples(data_dir, "vol_20d", 20)
    result = to_sorted_pandas(models.volatility_forecast(spark, data_dir), *KEY_COLUMNS)
    assert result[KEY_COLUMNS].equals(held_out(examples)[KEY_COLUMNS])
    np.testing.assert_allclose(
        result[["vol_20d", "actual"]],
        held_out(examples)[["vol_20d", "outcome"]],
        atol=1e-12,
    )
    assert np.isfinite(result.predicted).all() and result.predicted.min() >= 0

    mae = (result.actual - result.predicted).abs().mean()
    assert (
        mae
        < (
            result.actual
            - examples.outcome[examples.known_on < forecasts.DEFAULT_CUTOFF].mean()
        )
        .abs()
        .mean()
    )
    if len(result) >= 10_000:
        assert mae <= 0.95 * (result.actual - result.vol_20d).abs().mean()


@pytest.mark.parametrize("folder", ["odd_dir", "large_sample_dir"])
def test_large_move_classifier_is_calibrated_and_meets_min_auc(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = held_out(build_labeled_examples(data_dir, "daily_return", 1))
    actual = to_sorted_pandas(
        models.large_move_classifier(spark, data_dir), *KEY_COLUMNS
    )
    assert actual[KEY_COLUMNS].equals(expected[KEY_COLUMNS])
    assert actual.is_large.equals(expected.outcome.abs() > 0.050000001)
    assert actual.probability.between(0, 1).all()
    assert abs(actual.probability.mean() - actual.is_large.mean()) <= 0.06
    if len(actual) >= 2000:
        n_large = actual.is_large.sum()
        auc = (
            actual.probability.rank()[actual.is_large].mean() - (n_large + 1) / 2
        ) / (len(actual) - n_large)
        assert auc >= 0.68


@pytest.mark.parametrize(
    "forecast", [forecasts.forecast_volatility, forecasts.classify_large_moves]
)
def test_forecasts_have_no_lookahead_bias(spark, sample_dir, forecast):
    daily_df = load_daily_history(spark, sample_dir)
    is_future = F.col("trade_date") > date(2024, 10, 15)
    shock = F.when(is_future, F.dayofmonth("trade_date")).otherwise(1)
    shocked_df = daily_df.withColumns(
        {"close": F.col("close") * shock, "volume": F.col("volume") * shock}
    )
    before, after = (
        forecast(bars).where(~is_future).drop("actual", "is_large")
        for bars in (daily_df, shocked_df)
    )
    assert not before.isEmpty()
    assert_same_rows(after, before)


def compute_pairwise_auc(predictions: pd.DataFrame) -> float:
    positives, negatives = (
        predictions.probability[predictions.is_large == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_scores_match_holdout_metrics(spark, data_dir):
    predictions = to_sorted_pandas(
        models.volatility_forecast(spark, data_dir), *KEY_COLUMNS
    )
    mae, baseline_mae = (
        (predictions[name] - predictions.actual).abs().mean()
        for name in ("predicted", "vol_20d")
    )
    expected = (len(predictions), mae, baseline_mae, 1 - mae / baseline_mae)
    assert models.volatility_forecast_score(spark, data_dir).first() == approx(expected)

    predictions = to_sorted_pandas(
        models.large_move_classifier(spark, data_dir), *KEY_COLUMNS
    )
    expected = (
        len(predictions),
        predictions.is_large.mean(),
        predictions.probability.mean(),
        compute_pairwise_auc(predictions),
    )
    assert models.large_move_score(spark, data_dir).first() == approx(expected)


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark, tiny_segments):
    probability_expr = "double(if(id % 3 = 0, 0.5, id / 900)) AS probability"
    predictions = spark.range(900).selectExpr(
        probability_expr, "pmod(hash(id), 900) < id AS is_large"
    )
    assert scores.evaluate_classifier(predictions).first().roc_area == approx(
        compute_pairwise_auc(predictions.toPandas())
    )
    assert (
        scores.evaluate_classifier(predictions.where("is_large")).first().roc_area
        is None
    )


def test_recovers_simulated_regimes(spark):
    rng = np.random.default_rng(3)
    is_turbulent = np.repeat(rng.random((40, 12)) < 0.3, 30, axis=1)
    base_volatility = rng.uniform(0.005, 0.02, (40, 1))
    returns = rng.normal(0, base_volatility * np.where(is_turbulent, 3, 1))
    volumes = np.exp(rng.normal(8 + 0.6 * is_turbulent, 0.5))
    labels = to_sorted_pandas(
        regimes.label_regimes(make_bars_from_returns(spark, returns, volumes)),
        *KEY_COLUMNS,
    )
    assert ((labels.regime == "turbulent") == is_turbulent.ravel()).mean() >= 0.93


def test_every_bar_is_labeled_and_turbulent_regime_has_larger_moves(spark, data_dir):
    bars = load_pandas_bars(data_dir)
    labels = to_sorted_pandas(models.volatility_regimes(spark, data_dir), *KEY_COLUMNS)
    assert labels[KEY_COLUMNS].equals(bars[KEY_COLUMNS])
    assert labels.p_turbulent.between(0, 1).all()
    mean_abs_returns = labels.daily_return.abs().groupby(labels.regime).mean()
    assert mean_abs_returns["turbulent"] > mean_abs_returns["calm"]
    assert set(labels.regime[labels.ts_code == "flat"]) <= {"calm"}
