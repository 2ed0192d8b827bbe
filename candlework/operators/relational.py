"""Small relational helpers that tolerate key skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlework.scratch import materialize
from candlework.session import get_target_parallelism


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the highest ``version_cols``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits only
    one row per key regardless of the number of versions.
    """
    latest_first_window = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(latest_first_window))
        .filter("_age = 1")
        .drop("_age")
    )


def keep_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose ``ts_code`` is in ``symbols``, which may be of any size and contain duplicates."""
    return df.join(
        materialize(symbols.select("ts_code").distinct()), "ts_code", "left_semi"
    ).select(*df.columns)


def repartition_by_symbol(df: DataFrame) -> DataFrame:
    """Repartition by symbol for compute-heavy work on small data, which AQE would otherwise coalesce by size.

    The number of rows per symbol must be bounded.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), "ts_code")


def force_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a hash of the identifying ``keys`` to spread rows that each trigger heavy downstream work.

    After a group-by on the same keys, Spark would skip a plain repartition and coalesce the small output into one task.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), F.xxhash64(*keys))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_rows(**stages: DataFrame) -> DataFrame:
    """Return one row with ``stage`` and ``n_rows`` for each named DataFrame."""
    counts = [
        df.select(F.lit(name).alias("stage"), F.count("*").alias("n_rows"))
        for name, df in stages.items()
    ]
    return union_all(counts)


def with_expensive_column(
    df: DataFrame, col_name: str, expression: Column
) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every pushed filter, which would
    parse the same text several times. Spark does not inline a generator's output.
    """
    return df.withColumn(col_name, F.explode(F.array(expression)))


def block_filter_pushdown(df: DataFrame, *col_names: str) -> DataFrame:
    """Block pushdown of later filters on existing columns, using :func:`with_expensive_column`. Rows are unchanged."""
    packed_df = with_expensive_column(df, "_once", F.struct(*col_names))
    return packed_df.withColumns(
        {name: packed_df[f"_once.{name}"] for name in col_names}
    ).drop("_once")
