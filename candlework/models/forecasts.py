"""Forecasts that learn from the bars before a cut-off date and are scored on the bars from it on.

Predictors look only backwards, and an example is learned from only if its whole outcome lies before
the cut-off, so no later bar ever shapes a forecast.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.operators.features import (
    by_day,
    get_features_by_name,
    with_daily_features,
)
from candlework.schema import BAR_KEY
from candlework.scratch import materialize

DEFAULT_CUTOFF = date(2024, 10, 1)
HORIZON = 20
# Just over 5%, so that a move of exactly 5% is not large whichever way it is rounded.
LARGE_MOVE_THRESHOLD = 0.050000001

_WARM_UP_BARS = 20
# A predictor counts no move as larger than this, so that one bad print does not dominate it.
_MOVE_CAP = 0.2
# Added to volatilities before their logarithm, for symbols that never move.
_LOG_FLOOR = 1e-3
_RIDGE_PENALTY = 1e-4


def forecast_volatility(daily: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """For each bar from ``cutoff`` on: the ``predicted`` and the ``actual`` deviation of its next 20 returns.

    The model is linear in the logarithms of past moves over several spans (after Corsi, 2009), and
    is solved in one pass. Without varied examples to learn from, the present volatility is predicted.
    """
    examples = _build_examples(
        daily, F.lead("vol_20d", HORIZON).over(by_day()), HORIZON
    )
    training = _build_training_set(
        examples, cutoff, F.log(F.col("outcome") + _LOG_FLOOR)
    )
    least, greatest = training.agg(F.min("label"), F.max("label")).first()
    predicted = F.col("vol_20d")
    if least != greatest:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training)
        score = F.least(
            _linear_predictor(model.intercept, model.coefficients), F.lit(greatest)
        )
        predicted = F.greatest(F.exp(score) - _LOG_FLOOR, F.lit(0.0))
    held_out = examples.filter(F.col("trade_date") >= cutoff)
    return held_out.select(
        *BAR_KEY,
        "vol_20d",
        F.col("outcome").alias("actual"),
        predicted.alias("predicted"),
    )


def classify_large_moves(
    daily: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
    threshold: float = LARGE_MOVE_THRESHOLD,
) -> DataFrame:
    """For each bar from ``cutoff`` on: whether the next return ``is_large``, and the learned ``probability`` of that.

    The model is a logistic regression. Unless the past shows both outcomes, its smoothed rate is predicted.
    """
    examples = _build_examples(
        daily, F.abs(F.lead("daily_return").over(by_day())) > threshold, 1
    )
    training = _build_training_set(examples, cutoff, F.col("outcome").cast("double"))
    n_large, n_examples = training.agg(
        F.count_if(F.col("label") > 0), F.count("*")
    ).first()
    probability = F.lit((n_large + 1) / (n_examples + 2))
    if 0 < n_large < n_examples:
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(training)
        probability = 1 / (
            1 + F.exp(-_linear_predictor(model.intercept, model.coefficients))
        )
    held_out = examples.filter(F.col("trade_date") >= cutoff)
    return held_out.select(
        *BAR_KEY, F.col("outcome").alias("is_large"), probability.alias("probability")
    )


def _build_examples(daily: DataFrame, outcome: Column, horizon: int) -> DataFrame:
    """The bars with enough history and ``horizon`` later bars: their predictors, outcome and its date."""

    def mean(value: Column, bars: int | None) -> Column:
        return F.avg(value).over(
            by_day().rowsBetween(
                Window.unboundedPreceding if bars is None else 1 - bars, 0
            )
        )

    move = F.when(F.abs("daily_return") > _MOVE_CAP, _MOVE_CAP).otherwise(
        F.abs("daily_return")
    )
    predictors = F.array(
        *(F.log(mean(move, bars) + _LOG_FLOOR) for bars in (5, 20, None)),
        F.log(F.col("vol_20d") + _LOG_FLOOR),
        F.log1p(mean(F.col("volume"), 5)) - F.log1p(mean(F.col("volume"), None)),
    )
    rows = with_daily_features(
        daily, get_features_by_name("daily_return", "vol_20d")
    ).select(
        *BAR_KEY,
        "vol_20d",
        predictors.alias("predictors"),
        outcome.alias("outcome"),
        F.lead("trade_date", horizon).over(by_day()).alias("known_on"),
        (F.row_number().over(by_day()) > _WARM_UP_BARS).alias("is_warm"),
    )
    return materialize(
        rows.filter(F.col("is_warm") & F.isnotnull("known_on")).drop("is_warm")
    )


def _build_training_set(examples: DataFrame, cutoff: date, label: Column) -> DataFrame:
    known = examples.filter(F.col("known_on") < cutoff)
    return known.select(
        array_to_vector(F.col("predictors")).alias("features"), label.alias("label")
    )


def _linear_predictor(intercept: float, coefficients: Iterable[float]) -> Column:
    """A fitted linear model as a plain expression, which runs in generated code."""
    terms = (
        float(weight) * F.col("predictors")[index]
        for index, weight in enumerate(coefficients)
    )
    return sum(terms, F.lit(intercept))
