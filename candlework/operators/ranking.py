"""Ranking, top-N selection and quantile bucketing. Sort orders come from :mod:`candlework.functions.ordering`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlework.operators.ordered import OrderedGroups, group_total, row_number
from candlework.scratch import checkpoint

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def with_rank(
    df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group of ``keys``, or globally if there are no keys."""
    return (
        OrderedGroups.of(checkpoint(df), keys, order)
        .with_running(rank=row_number())
        .frame()
    )


def top_n(
    df: DataFrame, order: Sequence[Column | str], n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``, per group of ``keys`` or globally if there are no keys.

    For small ``n``, each task applies the limit before the shuffle. For large ``n``, the full ranking is filtered.
    """
    if n < 0:
        raise ValueError(f"A top list cannot have {n} rows.")
    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        return with_rank(df, order, keys).filter(F.col("rank") <= n)
    candidates = df if keys else df.orderBy(*order).limit(n)
    return (
        candidates.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("long"))
    )


def with_quantile_bucket(
    df: DataFrame,
    output_col: str,
    n_buckets: int,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each row's :func:`quantile_bucket` within its group of ``keys``, or globally if there are no keys."""
    groups = OrderedGroups.of(checkpoint(df).withColumn("_one", F.lit(1)), keys, order)
    ranked_df = groups.with_running(
        _rank=row_number(), _size=group_total("_one")
    ).frame()
    return ranked_df.select(
        *df.columns,
        quantile_bucket(F.col("_rank") - 1, F.col("_size"), n_buckets).alias(
            output_col
        ),
    )


def quantile_bucket(index: Column, group_size: Column, n_buckets: int) -> Column:
    """Map a 0-based ``index`` among ``group_size`` items to one of ``n_buckets`` equal-sized, 1-based buckets."""
    return (
        1 + F.call_function("div", n_buckets * index.cast("long"), group_size)
    ).cast("int")
