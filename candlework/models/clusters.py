"""K-means clustering of symbols by volatility, mean return and trading volume."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.models.errors import NotConvergedError
from candlework.operators.features import get_features_by_name, with_daily_features
from candlework.scratch import checkpoint

FEATURE_COLUMNS = ("return_stddev", "mean_return", "log_volume")
DEFAULT_CLUSTERS = 5
MIN_RETURNS = 20
MAX_ITERATIONS = 1000
# K-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 1e-3
_INIT_STEPS = 5


def compute_symbol_features(
    daily: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the stddev and mean of returns and log10(1 + mean volume) for symbols with at least ``min_returns``."""
    features_df = (
        with_daily_features(daily, get_features_by_name("daily_return"))
        .groupBy("ts_code")
        .agg(
            F.count("daily_return").alias("n_returns"),
            F.stddev_samp("daily_return").alias("return_stddev"),
            F.avg("daily_return").alias("mean_return"),
            F.log10(1 + F.avg("volume")).alias("log_volume"),
        )
    )
    return features_df.filter(F.col("n_returns") >= min_returns).drop("n_returns")


def cluster_symbols(
    features_df: DataFrame,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = 1,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each symbol's zero-based ``cluster`` label. Features are standardised first so they have equal weight.

    Raises :class:`NotConvergedError` if k-means does not converge within ``max_iterations``.
    """
    features_df = checkpoint(features_df)
    moments = features_df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in moments):
        return features_df.withColumn("cluster", F.lit(0))
    z_scores = [_standardise(name, *moments[name]) for name in FEATURE_COLUMNS]
    vectors_df = features_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    return (
        _fit_kmeans(vectors_df, n_clusters, seed, max_iterations)
        .transform(vectors_df)
        .drop("features")
    )


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)


def _fit_kmeans(
    vectors_df: DataFrame, n_clusters: int, seed: int, max_iterations: int
) -> KMeansModel:
    # Spark does not report why it stopped, so allow one extra iteration to detect non-convergence.
    params = {
        "initSteps": _INIT_STEPS,
        "maxIter": max_iterations + 1,
        "tol": _TOLERANCE,
    }
    model = KMeans(k=n_clusters, seed=seed, predictionCol="cluster", **params).fit(
        vectors_df
    )
    if model.summary.numIter > max_iterations:
        raise NotConvergedError("clusters", max_iterations)
    return model
