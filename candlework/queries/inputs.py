"""Loaders for the landed bar tables that most queries use as input. See :mod:`candlework.operators.bars`."""

from pyspark.sql import DataFrame, SparkSession

from candlework.operators.bars import get_daily_bars, filter_series_bars, cast_bars
from candlework.sources.tables import read_landed


def load_typed_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw bars and cast their columns, without any other cleaning."""
    return cast_bars(read_landed(spark, data_dir, "raw_bars"))


def load_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid stored bars, keeping all versions per symbol and date."""
    return filter_series_bars(read_landed(spark, data_dir, "bar_history"))


def load_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid stored bar per symbol and date."""
    return get_daily_bars(read_landed(spark, data_dir, "bar_history"))
