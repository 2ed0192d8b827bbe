"""GARCH(1,1) with variance targeting (Bollerslev, 1986), fitted per symbol."""

import numpy as np
from pyspark.sql import DataFrame

from candlework.models.panels import Panel, map_panels, collect_return_series

MIN_RETURNS = 60
MAX_PERSISTENCE = 0.999
_GRID_DIVISIONS = 20
_REFINEMENTS = 3
_SCHEMA = "ts_code STRING, n_returns BIGINT, alpha DOUBLE, beta DOUBLE, log_likelihood DOUBLE, next_volatility DOUBLE"


def fit_garch(daily: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Fit ``alpha`` and ``beta`` per symbol and return them with the ``log_likelihood`` and next-bar volatility.

    With ``v`` the mean squared return, the variance starts at ``v`` and after a return ``r`` becomes
    ``v * (1 - alpha - beta) + alpha * r ** 2 + beta * variance``. The likelihood can have several local
    maxima, so a grid search over multiples of 0.05 runs first, followed by a local search with halving step sizes.
    """
    return map_panels(collect_return_series(daily, min_returns), _fit_panel, _SCHEMA)


def _fit_panel(panel: Panel) -> dict:
    returns, mask = panel.by_step("returns")
    grid = (
        np.array(
            [(a, b) for a in range(_GRID_DIVISIONS) for b in range(_GRID_DIVISIONS - a)]
        )
        / _GRID_DIVISIONS
    )
    offsets = (
        np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)]) / _GRID_DIVISIONS
    )
    params, log_likelihood, variance = _select_best_params(
        returns**2, mask, np.broadcast_to(grid, (len(panel), *grid.shape))
    )
    for refinement in range(1, _REFINEMENTS + 1):
        candidates = params[:, None] + offsets / 2**refinement
        feasible = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= MAX_PERSISTENCE
        )
        params, log_likelihood, variance = _select_best_params(
            returns**2, mask, np.where(feasible[..., None], candidates, params[:, None])
        )
    return {
        "ts_code": panel.batch["ts_code"],
        "n_returns": mask.sum(axis=0),
        "alpha": params[:, 0],
        "beta": params[:, 1],
        "log_likelihood": log_likelihood,
        "next_volatility": np.sqrt(variance),
    }


def _select_best_params(
    squared_returns: np.ndarray, mask: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each symbol's maximum-likelihood candidate, its log-likelihood and the variance after the last return."""
    alpha = candidates[..., 0].copy()
    beta = candidates[..., 1].copy()
    target_variance = squared_returns.mean(axis=0, where=mask)[:, None]
    omega = target_variance * (1 - alpha - beta)
    variance = target_variance * np.ones_like(alpha)
    deviance = np.zeros_like(alpha)
    # Panels are sorted by descending series length, so the series still active at a step are the leading rows.
    for step, n_active in enumerate(mask.sum(axis=1)):
        squared_return = squared_returns[step, :n_active, None]
        active_variance = variance[:n_active]
        deviance[:n_active] += (
            np.log(active_variance) + squared_return / active_variance
        )
        active_variance *= beta[:n_active]
        active_variance += omega[:n_active] + alpha[:n_active] * squared_return
    best_index = np.arange(len(candidates)), deviance.argmin(axis=1)
    return candidates[best_index], -0.5 * deviance[best_index], variance[best_index]
