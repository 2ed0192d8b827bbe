"""Gaussian kernel density estimation (KDE) of a sample's positive values on a log scale.

Each curve contains the ``density`` of the base-10 logarithms at evenly spaced points over their range,
and ``scaled_count``, the density scaled to overlay a log histogram. The result is empty if there are
fewer than two distinct values. See :mod:`candlework.operators.distributions` for the sample format.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.operators.distributions import (
    VOLUME_BINS,
    log_transform,
    to_weighted_sample,
    sum_by_bin,
)
from candlework.operators.relational import create_empty_df, force_repartition
from candlework.scratch import checkpoint

CURVE_POINTS = 200

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 39
# At this resolution, replacing a cell's values with their mean gives a relative error of at most
# (z * z - 1) / (8 * 64 * 64) in the kernel's value z bandwidths from its center.
_CELLS_PER_BANDWIDTH = 64
# This width, in log10 units, meets that resolution for up to a few hundred billion typical volume values.
_INITIAL_CELL_WIDTH = 2**-14

_DENSITY_SCHEMA = "point INT, value DOUBLE, density DOUBLE, scaled_count DOUBLE"


def compute_log_kde(
    aggregated_sample: DataFrame, points: int = CURVE_POINTS, bins: int = VOLUME_BINS
) -> DataFrame:
    """Compute the exact KDE of a pre-aggregated sample, using one kernel per distinct value."""
    log_sample = log_transform(aggregated_sample)
    stats = _Extent.of(
        log_sample.withColumns(
            {"low": log_sample.value, "high": log_sample.value, "variance": F.lit(0.0)}
        )
    )
    if not stats:
        return create_empty_df(aggregated_sample.sparkSession, _DENSITY_SCHEMA)
    return _evaluate_kde(force_repartition(log_sample, "value"), stats, points, bins)


def compute_binned_log_kde(
    df: DataFrame, column: str, points: int = CURVE_POINTS, bins: int = VOLUME_BINS
) -> DataFrame:
    """Approximate a column's KDE, using one kernel per cell of a fine grid.

    A single pass aggregates the rows into fixed-width cells. The input is rescanned only if the
    resulting bandwidth is too narrow for those cells.
    """
    log_sample = log_transform(to_weighted_sample(df, column))
    value = F.col("value")
    weight = F.col("weight")
    initial_cells = checkpoint(
        log_sample.groupBy(F.floor(value / _INITIAL_CELL_WIDTH).alias("cell")).agg(
            F.avg(value).alias("value"),
            F.count("*").alias("weight"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.var_pop(value).alias("variance"),
        )
    )
    stats = _Extent.of(initial_cells)
    if not stats:
        return create_empty_df(df.sparkSession, _DENSITY_SCHEMA)
    cell_width = stats.bandwidth / _CELLS_PER_BANDWIDTH
    source_df = initial_cells if cell_width >= _INITIAL_CELL_WIDTH else log_sample
    by_cell = source_df.groupBy(F.floor((value - stats.low) / cell_width).alias("cell"))
    cell_means = by_cell.agg(
        (F.sum(weight * value) / F.sum(weight)).alias("value"),
        F.sum(weight).alias("weight"),
    )
    # Partition by cell: a recomputed mean may differ in its last digit, so it is not a deterministic key.
    return _evaluate_kde(force_repartition(cell_means, "cell"), stats, points, bins)


@dataclass(frozen=True)
class _Extent:
    """A sample's size, value range and KDE bandwidth."""

    n: int
    low: float
    high: float
    bandwidth: float

    @classmethod
    def of(cls, cells: DataFrame) -> "_Extent | None":
        """Compute the statistics from each cell's mean ``value``, ``weight``, ``low``, ``high`` and ``variance``.

        Return ``None`` if there are fewer than two distinct values.
        """
        value, weight = F.col("value"), F.col("weight")
        n, low, high, weighted_sum = cells.agg(
            F.sum(weight), F.min("low"), F.max("high"), F.sum(weight * value)
        ).first()
        if low == high:
            return None
        (sum_of_squares,) = cells.agg(
            F.sum(weight * ((value - weighted_sum / n) ** 2 + F.col("variance")))
        ).first()
        # Scott's rule (Multivariate Density Estimation, 1992).
        return cls(n, low, high, math.sqrt(sum_of_squares / (n - 1)) * n ** (-1 / 5))


def _evaluate_kde(
    log_sample: DataFrame, stats: _Extent, points: int, bins: int
) -> DataFrame:
    value_range = stats.high - stats.low

    def log_value_at(index_column: str) -> Column:
        return stats.low + F.col(index_column) * value_range / (points - 1)

    step = value_range / (points - 1)
    nearest_point = F.rint((F.col("value") - stats.low) / step).cast("int")
    radius = min(math.ceil(_KERNEL_CUTOFF * stats.bandwidth / step), points)
    support_points = F.sequence(
        F.greatest(nearest_point - radius, F.lit(0)),
        F.least(nearest_point + radius, F.lit(points - 1)),
    )
    kernel_points = log_sample.withColumn("point", F.explode(support_points))
    z = (log_value_at("point") - F.col("value")) / stats.bandwidth
    kernel_sums = sum_by_bin(
        kernel_points, F.col("point"), F.col("weight") * F.exp(-0.5 * z * z), points
    )
    density = F.col("total") / (stats.n * stats.bandwidth * math.sqrt(2 * math.pi))
    return kernel_sums.select(
        F.col("slot").alias("point"),
        F.pow(10.0, log_value_at("slot")).alias("value"),
        density.alias("density"),
        (density * stats.n * value_range / bins).alias("scaled_count"),
    )
