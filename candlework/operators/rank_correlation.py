"""Daily Spearman rank correlation between many features and a few targets.

Each date's rows are shuffled once in wide format and ranked with NumPy in a single task. Dates too large for one
task fall back to distributed ranking, which gives the same result but shuffles many times more data.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlework.operators.ordered import OrderedGroups, running_total
from candlework.operators.segments import get_max_rows_per_task
from candlework.scratch import materialize
from candlework.session import get_target_parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DATE_FEATURE_KEY = ["trade_date", "feature"]


def compute_daily_rank_correlations(
    df: DataFrame, features: Sequence[str], **targets: Column
) -> DataFrame:
    """Compute one correlation column per target and the sample size ``n_symbols``, by ``trade_date`` and ``feature``.

    Features and targets must be doubles. A row is excluded if the feature or any target is null or NaN.
    Ties get their average rank, and the correlation is null if either variable is constant.
    """
    valid_df = df.withColumns(targets).dropna(subset=["trade_date", *targets])
    materialized_df = materialize(valid_df.drop(*targets))
    # Safe to collect: there is only one row per date.
    rows_per_day = dict(
        materialized_df.groupBy(F.unix_date("trade_date")).count().collect()
    )
    max_rows = get_max_rows_per_task(df.sparkSession)
    oversized_days = [day for day, n_rows in rows_per_day.items() if n_rows > max_rows]
    is_oversized = F.unix_date("trade_date").isin(oversized_days)

    n_partitions = max(
        get_target_parallelism(df.sparkSession),
        sum(n_rows for n_rows in rows_per_day.values() if n_rows <= max_rows)
        // max_rows
        + 1,
    )
    regular_df = (
        materialized_df.where(~is_oversized)
        .repartition(n_partitions, "trade_date")
        .withColumns(targets)
    )
    correlations = _correlate_with_arrow(regular_df, list(features), list(targets))
    if not oversized_days:
        return correlations
    oversized_df = materialized_df.where(is_oversized).withColumns(targets)
    return correlations.unionByName(
        _correlate_distributed(oversized_df, list(features), list(targets))
    )


def _correlate_with_arrow(
    df: DataFrame, features: list[str], targets: list[str]
) -> DataFrame:
    fields = [
        ("trade_date", pa.date32()),
        ("feature", pa.string()),
        ("n_symbols", pa.int64()),
    ]
    schema = pa.schema([*fields, *((name, pa.float64()) for name in targets)])

    def correlate_day(table: pa.Table) -> pa.Table:
        target_dense_ranks = {
            name: _dense_ranks(table[name].to_numpy()) for name in targets
        }
        results = []
        for feature in features:
            values = table[feature].to_numpy()
            valid_mask = ~np.isnan(values)
            if valid_mask.any():
                feature_ranks = _centred_ranks(_dense_ranks(values[valid_mask]))
                row = {
                    "trade_date": table["trade_date"][0],
                    "feature": feature,
                    "n_symbols": len(feature_ranks),
                }
                for name, dense_ranks in target_dense_ranks.items():
                    row[name] = _cosine_similarity(
                        feature_ranks, _centred_ranks(dense_ranks[valid_mask])
                    )
                results.append(row)
        return pa.Table.from_pylist(results, schema)

    return df.groupBy("trade_date").applyInArrow(
        correlate_day, from_arrow_schema(schema)
    )


def _dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


def _centred_ranks(dense_ranks: np.ndarray) -> np.ndarray:
    """Return mean-centred average ranks, which are exactly zero if all values tie. The input may have gaps."""
    tie_counts = np.bincount(dense_ranks)
    return (np.cumsum(tie_counts) - (tie_counts + len(dense_ranks)) / 2)[dense_ranks]


def _cosine_similarity(x: np.ndarray, y: np.ndarray) -> float | None:
    norm_product = np.sqrt(np.sum(x * x) * np.sum(y * y))
    return float(np.sum(x * y) / norm_product) if norm_product else None


def _correlate_distributed(
    df: DataFrame, features: list[str], targets: list[str]
) -> DataFrame:
    long_df = materialize(
        df.unpivot(["trade_date", *targets], features, "feature", "signal").dropna()
    )
    value_cols = ["signal", *targets]
    ranks = _compute_average_ranks(
        long_df.unpivot(_DATE_FEATURE_KEY, value_cols, "side", "value"),
        [*_DATE_FEATURE_KEY, "side"],
    )
    for value_col in value_cols:
        rank_lookup = (
            ranks.where(F.col("side") == value_col)
            .drop("side")
            .toDF(*_DATE_FEATURE_KEY, value_col, f"{value_col}_rank")
        )
        long_df = long_df.join(rank_lookup, [*_DATE_FEATURE_KEY, value_col])
    correlations = (
        _pearson_correlation("signal_rank", f"{name}_rank").alias(name)
        for name in targets
    )
    return long_df.groupBy(*_DATE_FEATURE_KEY).agg(
        F.count("*").alias("n_symbols"), *correlations
    )


def _compute_average_ranks(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the average ``rank`` of each distinct ``value`` within groups of any size."""
    value_counts = materialize(df.groupBy(*keys, "value").count())
    cumulative_counts = (
        OrderedGroups.of(value_counts, keys, ["value"])
        .with_running(up_to=running_total("count"))
        .frame()
    )
    return materialize(
        cumulative_counts.select(
            *keys, "value", (F.col("up_to") - (F.col("count") - 1) / 2).alias("rank")
        )
    )


def _pearson_correlation(x_col: str, y_col: str) -> Column:
    both_have_variance = (F.max(x_col) > F.min(x_col)) & (F.max(y_col) > F.min(y_col))
    return F.when(
        both_have_variance,
        F.try_divide(
            F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
        ),
    )
