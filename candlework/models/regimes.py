"""Calm and turbulent regime detection with a two-state hidden Markov model shared by all symbols.

Each bar has two observed features, absolute return and volume, both log-scaled and normalised per
symbol. Each regime has a Gaussian emission distribution per feature and tends to persist between
bars. The model is fitted with the Baum-Welch algorithm (Rabiner, 1989): each task runs the E-step
on its own symbols and emits only the summed sufficient statistics.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlework.models.errors import NotConvergedError
from candlework.models.panels import Panel, collect_series, map_panels, sum_panels
from candlework.operators.features import (
    by_day,
    get_features_by_name,
    with_daily_features,
)
from candlework.operators.relational import repartition_by_symbol
from candlework.scratch import checkpoint

MAX_ITERATIONS = 300
# Training stops when an iteration improves the log-likelihood per bar by less than this.
TOLERANCE = 1e-3

_FEATURE_COLUMNS = ("move", "activity")
# Added to the normalised absolute return before taking the log, so that a zero return is not an outlier.
_MOVE_FLOOR = 0.25
_MIN_VARIANCE = 1e-3
_PRIOR_COUNT = 1e-6


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: transition probabilities and each regime's mean and variance for the two features."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def initial(cls) -> "RegimeModel":
        """Return the initial parameters: two persistent regimes with below- and above-average volatility."""
        return cls(
            np.array([[0.97, 0.03], [0.05, 0.95]]),
            np.array([[-0.2, -0.3], [0.4, 0.5]]),
            np.full((2, 2), 0.6),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "RegimeModel":
        """Return the maximum-likelihood model for the summed :meth:`expected_counts` (M-step)."""
        transition_counts, bar_counts, sums, squared_sums, _ = counts
        transition_counts = transition_counts + _PRIOR_COUNT
        bar_counts = bar_counts + _PRIOR_COUNT
        variances = np.maximum(
            squared_sums / bar_counts - (sums / bar_counts) ** 2, _MIN_VARIANCE
        )
        return cls(
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            sums / bar_counts,
            variances,
        )

    def expected_counts(self, panel: Panel) -> np.ndarray:
        """Compute a panel's sufficient statistics (E-step) as five 2-by-2 arrays.

        In order: transition counts; per-regime bar counts, feature sums and sums of squares; log-likelihood.
        """
        observations, mask = _signs(panel)
        posteriors, transition_counts, log_likelihood = self._infer(observations, mask)
        zero_filled = np.nan_to_num(observations)
        moments = [
            np.einsum("tsk,tsf->kf", posteriors, values)
            for values in (~np.isnan(observations), zero_filled, zero_filled**2)
        ]
        return np.stack([transition_counts, *moments, np.full((2, 2), log_likelihood)])

    def label(self, panel: Panel) -> dict:
        """Return each bar's posterior probability of being in the higher-volatility regime."""
        observations, mask = _signs(panel)
        posteriors, _, _ = self._infer(observations, mask)
        returns, _ = panel.by_step("returns")
        has_nonzero_return = ~np.isnan(observations[..., 0]).all(axis=0)
        p_turbulent = posteriors[..., self.means[:, 0].argmax()].clip(0, 1)
        return panel.per_bar(
            mask, daily_return=returns, p_turbulent=p_turbulent * has_nonzero_return
        )

    def _infer(
        self, observations: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the scaled forward-backward algorithm on step-by-symbol observations, treating NaN as missing."""
        deviance = (
            observations[..., None, :] - self.means
        ) ** 2 / self.variances + np.log(self.variances)
        log_emissions = -0.5 * np.nansum(deviance, axis=-1)
        max_log_emission = log_emissions.max(axis=-1, keepdims=True)
        emissions = np.exp(log_emissions - max_log_emission)
        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        scale = np.empty_like(max_log_emission)
        entry_probs = self.transitions[[1, 0], [0, 1]]
        prior = entry_probs / entry_probs.sum()
        for step in range(len(emissions)):
            joint = prior * emissions[step]
            scale[step] = joint.sum(axis=-1, keepdims=True)
            forward[step] = joint / scale[step]
            prior = forward[step] @ self.transitions
        emissions /= scale
        for step in range(len(emissions) - 1, 0, -1):
            backward[step - 1] = (emissions[step] * backward[step]) @ self.transitions.T
        next_state_weights = (emissions * backward * mask[..., None])[1:]
        transition_counts = self.transitions * np.einsum(
            "tsj,tsk->jk", forward[:-1], next_state_weights
        )
        return (
            forward * backward,
            transition_counts,
            float((np.log(scale) + max_log_emission).sum()),
        )


def label_regimes(daily: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Label each daily bar with its return, ``p_turbulent`` and ``regime`` (``calm`` or ``turbulent``).

    Labels depend on both earlier and later bars, so they are retrospective and must not be used as forecasts.
    Symbols with constant prices are always calm and are excluded from training.
    Raises :class:`NotConvergedError` if the model does not converge within ``max_iterations``.
    """
    series = checkpoint(_collect_observations(daily))
    model = RegimeModel.initial()
    best_log_likelihood = -np.inf
    for _ in range(max_iterations):
        counts = sum_panels(series, model.expected_counts, (5, 2, 2))
        n_bars = counts[1, :, 0].sum()
        log_likelihood = counts[4, 0, 0]
        if not n_bars or log_likelihood - best_log_likelihood < TOLERANCE * n_bars:
            break
        model = RegimeModel.from_counts(counts)
        best_log_likelihood = log_likelihood
    else:
        raise NotConvergedError("regimes", max_iterations)
    schema = "ts_code STRING, trade_date DATE, daily_return DOUBLE, p_turbulent DOUBLE"
    labelled = map_panels(series, model.label, schema)
    return labelled.withColumn(
        "regime", F.when(F.col("p_turbulent") > 0.5, "turbulent").otherwise("calm")
    )


def _collect_observations(daily: DataFrame) -> DataFrame:
    symbol_window = by_day().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    abs_return = F.abs("daily_return")
    log_volume = F.log(F.when(F.col("volume") > 0, F.col("volume")))
    mean_abs_return = F.avg(abs_return).over(symbol_window)
    volume_zscore = F.try_divide(
        log_volume - F.avg(log_volume).over(symbol_window),
        F.stddev_pop(log_volume).over(symbol_window),
    )
    bars = with_daily_features(
        repartition_by_symbol(daily), get_features_by_name("daily_return")
    ).withColumns(
        {
            "move": F.log(F.try_divide(abs_return, mean_abs_return) + _MOVE_FLOOR),
            "activity": F.when(mean_abs_return > 0, volume_zscore),
        }
    )
    return collect_series(
        bars, returns="daily_return", **{name: name for name in _FEATURE_COLUMNS}
    )


def _signs(panel: Panel) -> tuple[np.ndarray, np.ndarray]:
    matrices, masks = zip(
        *(panel.by_step(name) for name in _FEATURE_COLUMNS), strict=True
    )
    return np.where(masks[0][..., None], np.stack(matrices, axis=-1), np.nan), masks[0]
