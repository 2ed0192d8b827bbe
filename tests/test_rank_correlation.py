"""Test the values and shuffle volume of daily rank correlations on synthetic data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from candlework.operators.features import FEATURES
from candlework.operators.rank_correlation import compute_daily_rank_correlations
from candlework.operators.segments import SEGMENT_ROWS_SETTING
from candlework.operators.strategies import compute_predictive_power
from tests.builders import nth_day, collect_sorted_rows
from tests.llm.test_hot_groups import run_with_max_shuffle_read


def reference_spearman(x: pd.Series, y: pd.Series) -> float | None:
    return x.rank().corr(y.rank()) if x.nunique() > 1 and y.nunique() > 1 else None


def test_shuffles_one_row_per_bar_for_all_features(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    n_symbols, n_days = 50, 30
    bars = spark.range(n_symbols * n_days).select(
        F.expr(f"string(id % {n_symbols}) AS ts_code"),
        F.expr(f"date_from_unix_date(int(id DIV {n_symbols})) AS trade_date"),
        (1 + F.rand(1)).alias("close"),
        (1 + F.rand(2)).alias("volume"),
    )
    actual, max_shuffle_read = run_with_max_shuffle_read(
        spark, lambda: compute_predictive_power(bars)
    )
    # The last day has no target value, the first has no return, and the first two have no volatility.
    assert [row.n_symbols for row in actual] == [n_symbols] * (
        (n_days - 1) * len(FEATURES) - 3
    )
    assert 0 < max_shuffle_read <= n_symbols * n_days


@pytest.mark.parametrize(
    "segment_rows", ["1", "25000"], ids=["one_crowded_day", "whole_days"]
)
def test_ranking_excludes_missing_values_per_feature(spark, configure, segment_rows):
    configure({SEGMENT_ROWS_SETTING: segment_rows})
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        -1.0,
        1.0,
        2.5,
        -3.0,
        4.0,
        5.0,
    ]
    rng = np.random.default_rng(1)
    rows = [
        (nth_day(day_index), *rng.choice(values, 3), 7.0, None)
        for day_index, n_rows in enumerate([1, 2, 12, 35, 300])
        for _ in range(n_rows)
    ]
    features = ["a", "b", "constant", "absent"]
    schema = ", ".join(
        ["trade_date DATE", *(f"{name} DOUBLE" for name in ["y", *features])]
    )
    df = spark.createDataFrame(rows, schema)
    actual = compute_daily_rank_correlations(
        df, features, plain=F.col("y"), size=F.abs("y")
    )

    pandas_df = (
        pd.DataFrame(rows, columns=df.columns)
        .set_index("trade_date")
        .astype(float)
        .reset_index()
    )
    assert collect_sorted_rows(actual) == [
        (
            *key,
            len(group),
            approx(reference_spearman(group.value, group.y)),
            approx(reference_spearman(group.value, group.y.abs())),
        )
        for key, group in pandas_df.melt(["trade_date", "y"])
        .dropna()
        .groupby(["trade_date", "variable"])
    ]


def test_skewed_day_is_split_across_tasks(spark, configure, tiny_segments):
    configure(
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(3000).select(
        F.lit(nth_day(1)).alias("trade_date"), F.sqrt("id").alias("x")
    )
    actual, max_shuffle_read = run_with_max_shuffle_read(
        spark, lambda: compute_daily_rank_correlations(df, ["x"], opposite=-F.col("x"))
    )
    assert [tuple(row) for row in actual] == [(nth_day(1), "x", 3000, approx(-1))]
    assert 0 < max_shuffle_read < 3000
