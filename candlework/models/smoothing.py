"""Recursive counterparts of the rolling features: exponential moving averages and sigma-clipped volatility."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from candlework.models.panels import (
    Panel,
    collect_series,
    map_panels,
    collect_return_series,
)

EMA_SPANS = (5, 20, 60, 120)
VOLATILITY_SPAN = 20
# Prevents rounding error from being flagged as an outlier when the standard deviation is zero.
_CLIP_TOLERANCE = 1e-12


def compute_exponential_features(
    daily: DataFrame,
    spans: Sequence[int] = EMA_SPANS,
    volatility_span: int = VOLATILITY_SPAN,
) -> DataFrame:
    """Compute each bar's close EMA per span and ``ew_volatility``, the square root of the EMA of squared returns.

    Each EMA is initialised with the first value of the series and uses a smoothing factor of ``2 / (span + 1)``.
    """

    def compute_features(panel: Panel) -> dict:
        closes, mask = panel.by_step("closes")
        returns = np.diff(closes, axis=0) / np.where(mask[1:], closes[:-1], 1.0)
        volatility = np.full(closes.shape, np.nan)
        volatility[1:] = np.sqrt(_compute_ema(returns**2, volatility_span))
        return panel.per_bar(
            mask,
            **{f"ema{span}": _compute_ema(closes, span) for span in spans},
            ew_volatility=volatility,
        )

    ema_fields = "".join(f"ema{span} DOUBLE, " for span in spans)
    schema = f"ts_code STRING, trade_date DATE, {ema_fields}ew_volatility DOUBLE"
    return map_panels(collect_series(daily, closes="close"), compute_features, schema)


def compute_clipped_stddev(daily: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each symbol's standard deviation of returns after removing outliers by iterative sigma clipping.

    Each pass removes all returns more than ``sigmas`` standard deviations from the mean of the remaining
    returns, until no outliers are left. ``n_rounds`` counts the passes that removed at least one return.
    """

    def clip_outliers(panel: Panel) -> dict:
        returns, inliers = panel.by_step("returns")
        stddev = np.zeros(len(panel))
        n_rounds = np.zeros(len(panel), np.int32)
        unconverged = np.arange(len(panel))
        while unconverged.size:
            values = returns[:, unconverged]
            mask = inliers[:, unconverged]
            stddev[unconverged] = values.std(axis=0, ddof=1, where=mask)
            abs_deviation = np.abs(values - values.mean(axis=0, where=mask))
            outliers = mask & (
                abs_deviation > sigmas * stddev[unconverged] + _CLIP_TOLERANCE
            )
            inliers[:, unconverged] = mask & ~outliers
            unconverged = unconverged[outliers.any(axis=0)]
            n_rounds[unconverged] += 1
        return {
            "ts_code": panel.batch["ts_code"],
            "n_returns": panel.lengths("returns").astype(np.int64),
            "n_kept": inliers.sum(axis=0),
            "n_rounds": n_rounds,
            "clipped_stddev": stddev,
        }

    schema = "ts_code STRING, n_returns BIGINT, n_kept BIGINT, n_rounds INT, clipped_stddev DOUBLE"
    return map_panels(
        collect_return_series(daily, min_returns=2, moving_only=False),
        clip_outliers,
        schema,
    )


def _compute_ema(values: np.ndarray, span: int) -> np.ndarray:
    alpha = 2 / (span + 1)
    smoothed = values.copy()
    for step in range(1, len(values)):
        smoothed[step] = alpha * values[step] + (1 - alpha) * smoothed[step - 1]
    return smoothed
