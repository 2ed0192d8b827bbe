"""Evaluation metrics for holdout predictions. Each function returns one row, or no rows for empty input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.operators.ordered import OrderedGroups, running_total
from candlework.scratch import checkpoint


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of ``predicted`` and of a naive baseline that predicts the current ``vol_20d``.

    ``skill`` is the relative error reduction over the baseline.
    """
    errors = forecast.agg(
        F.count("*").alias("n_examples"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_error"),
        F.avg(F.abs(F.col("vol_20d") - F.col("actual"))).alias("naive_error"),
    )
    return errors.filter(F.col("n_examples") > 0).withColumn(
        "skill", 1 - F.try_divide("mean_error", "naive_error")
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Compute the observed ``is_large`` rate, the mean predicted ``probability`` and the ROC AUC.

    ``roc_area`` is the probability that a positive example ranks above a negative one, with ties counting as
    half. It is computed from running totals over all distinct probabilities, so it is exact at any scale.
    """
    class_counts = predictions.groupBy("probability").agg(
        F.count_if("is_large").alias("n_large"),
        F.count_if(~F.col("is_large")).alias("n_other"),
    )
    ordered_counts = OrderedGroups.of(checkpoint(class_counts), [], ["probability"])
    n_large = F.col("n_large")
    n_other = F.col("n_other")
    n_examples = F.sum(n_large + n_other)
    concordant_pairs = F.sum(n_large * (F.col("others_so_far") - n_other / 2))
    return (
        ordered_counts.with_running(others_so_far=running_total("n_other"))
        .frame()
        .agg(
            n_examples.alias("n_examples"),
            F.try_divide(F.sum(n_large), n_examples).alias("large_share"),
            F.try_divide(
                F.sum(F.col("probability") * (n_large + n_other)), n_examples
            ).alias("mean_probability"),
            F.try_divide(
                concordant_pairs, F.sum(n_large).cast("double") * F.sum(n_other)
            ).alias("roc_area"),
        )
        .filter(F.col("n_examples") > 0)
    )
