"""Exact medians and histograms for datasets of any size.

These functions operate on a weighted *sample*: a DataFrame with a non-null ``value`` and its frequency,
``weight``. :func:`to_weighted_sample` builds one without a shuffle, and :func:`aggregate_weights`
pre-aggregates it for functions that scan it more than once or do expensive per-row work.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.operators.ordered import OrderedGroups, group_total, running_total
from candlework.operators.relational import create_empty_df, with_expensive_column
from candlework.scratch import checkpoint

VOLUME_BINS = 60
RETURN_BINS = 100

_HISTOGRAM_SCHEMA = "bin INT, lower DOUBLE, upper DOUBLE, n BIGINT"


def to_weighted_sample(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return a column's non-null values, each with weight 1, along with any ``keys``."""
    non_null_df = with_expensive_column(df, "value", F.col(column)).filter(
        F.isnotnull("value")
    )
    return non_null_df.select(*keys, "value", F.lit(1).cast("long").alias("weight"))


def aggregate_weights(sample: DataFrame) -> DataFrame:
    """Sum the weights per distinct value and checkpoint the result."""
    return checkpoint(sample.groupBy("value").agg(F.sum("weight").alias("weight")))


def compute_exact_median(sample: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each group's count ``n`` and ``median``, averaging the two middle values if ``n`` is even.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This
    implementation uses cumulative weights instead, which can be distributed across tasks.
    """
    groups = OrderedGroups.of(sample, keys, ["value"])
    cumulative_df = groups.with_running(
        up_to=running_total("weight"), n=group_total("weight")
    ).frame()
    cumulative_weight, n = F.col("up_to"), F.col("n")
    median_rows = cumulative_df.filter(
        (2 * cumulative_weight >= n) & (2 * (cumulative_weight - F.col("weight")) <= n)
    )
    return median_rows.groupBy(*keys).agg(
        F.coalesce(F.max(n), F.lit(0)).alias("n"), F.avg("value").alias("median")
    )


def compute_histogram(sample: DataFrame, bins: int) -> DataFrame:
    """Compute the count ``n`` in each of ``bins`` equal-width bins over the sample's range.

    Empty bins are included, but an empty sample returns no rows. The maximum falls in the last bin, or
    in the first if all values are equal.
    """
    low, high = sample.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_empty_df(sample.sparkSession, _HISTOGRAM_SCHEMA)
    unclamped_index = F.floor((F.col("value") - low) / ((high - low) or 1.0) * bins)
    counts = sum_by_bin(
        sample, F.least(unclamped_index, F.lit(bins - 1)), F.col("weight"), bins
    )
    bin_index = F.col("slot")
    return counts.select(
        bin_index.alias("bin"),
        (low + bin_index * (high - low) / bins).alias("lower"),
        (low + (bin_index + 1) * (high - low) / bins).alias("upper"),
        F.col("total").alias("n"),
    )


def compute_log_histogram(sample: DataFrame, bins: int = VOLUME_BINS) -> DataFrame:
    """Apply :func:`compute_histogram` to the positive values on a log scale, with bin edges in the original units."""
    return compute_histogram(log_transform(sample), bins).withColumns(
        {edge: F.pow(10.0, edge) for edge in ("lower", "upper")}
    )


def log_transform(sample: DataFrame) -> DataFrame:
    """Keep the positive values and replace them with their base-10 logarithms."""
    return sample.filter(F.col("value") > 0).withColumn("value", F.log10("value"))


def sum_by_bin(
    df: DataFrame, bin_index: Column, amount: Column, bins: int
) -> DataFrame:
    """Sum ``amount`` into a ``total`` for each bin index (``slot``) from 0 to ``bins - 1``, including empty bins."""
    zeros = df.sparkSession.range(0, bins, numPartitions=1).select("id", F.lit(0))
    amounts = df.select(bin_index.alias("slot"), amount.alias("amount")).union(zeros)
    return amounts.groupBy(F.col("slot").cast("int").alias("slot")).agg(
        F.sum("amount").alias("total")
    )
