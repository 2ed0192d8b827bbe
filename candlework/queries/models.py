"""Queries that fit statistical and machine learning models to the stored daily bars."""

from pyspark.sql import DataFrame, SparkSession

from candlework.models import (
    clusters,
    comovement,
    factor,
    forecasts,
    garch,
    groups,
    regimes,
    scores,
    smoothing,
)
from candlework.queries.inputs import load_daily_history
from candlework.queries.sql_terms import DAILY_FEATURES_CTE


def leader_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the 50 most volatile symbols."""
    return comovement.correlate_most_volatile(load_daily_history(spark, data_dir))


LEADER_CORRELATIONS_SQL = f"""
WITH {DAILY_FEATURES_CTE},
leaders AS (
    SELECT ts_code, trade_date, daily_return AS r FROM returns
    WHERE r IS NOT NULL AND ts_code IN (SELECT ts_code FROM volatility WHERE n_rows >= 59 ORDER BY rank LIMIT 50)
)
SELECT a.ts_code AS code_a, b.ts_code AS code_b, count(*) AS n_dates,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM leaders a JOIN leaders b ON a.trade_date = b.trade_date AND a.ts_code < b.ts_code
GROUP BY code_a, code_b HAVING n_dates >= 20
"""


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs whose daily returns have a cosine similarity of at least 0.7. May miss a few pairs."""
    return comovement.find_similar_pairs(load_daily_history(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the similarity graph. A screen drawn from one component is undiversified."""
    return groups.find_connected_groups(
        comovement.find_spanning_pairs(load_daily_history(spark, data_dir))
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility over each symbol's full history."""
    return smoothing.compute_exponential_features(load_daily_history(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility after iteratively removing outlier returns."""
    return smoothing.compute_clipped_stddev(load_daily_history(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common factor of returns."""
    return factor.compute_factor_loadings(load_daily_history(spark, data_dir))


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by volatility, mean return and trading volume."""
    return clusters.cluster_symbols(
        clusters.compute_symbol_features(load_daily_history(spark, data_dir))
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility over the next 20 bars from October 2024 onward, training on earlier bars."""
    return forecasts.forecast_volatility(load_daily_history(spark, data_dir))


def volatility_forecast_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the volatility forecast's error on the held-out dates with a naive no-change baseline."""
    return scores.evaluate_forecast(volatility_forecast(spark, data_dir))


def large_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-bar move over 5% from October 2024 onward, training on earlier bars."""
    return forecasts.classify_large_moves(load_daily_history(spark, data_dir))


def large_move_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the large-move classifier's calibration and ROC AUC on the held-out dates."""
    return scores.evaluate_classifier(large_move_classifier(spark, data_dir))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and return its parameters and next-bar volatility forecast."""
    return garch.fit_garch(load_daily_history(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as calm or turbulent using a model trained on all returns and volumes."""
    return regimes.label_regimes(load_daily_history(spark, data_dir))
