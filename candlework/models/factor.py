"""The dominant factor of the symbol-by-date return matrix, computed by power iteration."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.models.panels import (
    Panel,
    map_panels,
    collect_return_series,
    sum_panels,
)
from candlework.scratch import checkpoint

MIN_RETURNS = 20
ITERATIONS = 20


def compute_factor_loadings(
    daily: DataFrame, iterations: int = ITERATIONS, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each symbol's factor ``loading`` and the share of its squared returns that the factor explains.

    The factor is a vector with one weight per date. Weights start at 1, and each iteration replaces them
    with the loading-weighted sum of returns, normalised to unit length.
    """
    series = checkpoint(collect_return_series(daily, min_returns))
    (days,) = (
        series.select(F.explode("days").alias("day"))
        .distinct()
        .agg(F.collect_list("day"))
        .first()
    )
    calendar = np.sort(np.array(days, dtype=np.int32))
    weights = np.ones(len(calendar))
    for _ in range(iterations if days else 0):
        weights = _update_weights(series, calendar, weights)

    def compute_loadings(panel: Panel) -> dict:
        returns = panel.by_day("returns", calendar)
        loadings = returns @ weights
        explained_shares = loadings**2 / (returns**2).sum(axis=1)
        return {
            "ts_code": panel.batch["ts_code"],
            "loading": loadings,
            "explained_share": explained_shares,
        }

    return map_panels(
        series,
        compute_loadings,
        "ts_code STRING, loading DOUBLE, explained_share DOUBLE",
    )


def _update_weights(
    series: DataFrame, calendar: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run one power iteration. Each task emits only one partial sum per date."""

    def compute_partial_sum(panel: Panel) -> np.ndarray:
        returns = panel.by_day("returns", calendar)
        return (returns @ weights) @ returns

    total = sum_panels(series, compute_partial_sum, weights.shape)
    return total / (np.linalg.norm(total) or 1.0)
