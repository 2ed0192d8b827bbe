"""Feature job: write the history of the most volatile symbols, with returns, volatility and moving averages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from candlework.operators.bars import filter_series_bars
from candlework.operators.features import (
    DEFAULT_TOP_N,
    build_feature_table,
    select_most_volatile,
)
from candlework.schema import BAR_KEY, STORED_MEASURES
from candlework.sources.tables import read_parquet, write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureResult:
    """The stored feature table, its symbols in descending order of volatility, and its row count."""

    features: DataFrame
    symbols: list[str]
    rows_written: int


def run_features(
    spark: SparkSession,
    bars_path: str,
    features_path: str,
    count: int = DEFAULT_TOP_N,
    keep_row_id: bool = True,
) -> FeatureResult:
    """Write features for the ``count`` most volatile symbols in the typed bars at ``bars_path``.

    Selecting the symbols takes one column-pruned scan of all bars. Only the selected symbols' rows are then
    read in full to compute the remaining features. The output has the 12 bar columns and 7 features,
    preceded by ``row_id`` if the input has it and ``keep_row_id`` is true.
    """
    columns = [*BAR_KEY, *STORED_MEASURES]
    bars = read_parquet(spark, bars_path, required=columns)
    series = filter_series_bars(
        bars.select("row_id", *columns)
        if "row_id" in bars.columns
        else bars.select(*columns)
    )
    symbols = select_most_volatile(series, count)
    log.info(
        "Features: chose %d symbols: %s", len(symbols.codes), ", ".join(symbols.codes)
    )
    features = build_feature_table(series, symbols)
    stored_features = write_parquet(
        features if keep_row_id else features.drop("row_id"), features_path
    )
    result = FeatureResult(stored_features, symbols.codes, stored_features.count())
    log.info("Features: wrote %d rows to %s", result.rows_written, features_path)
    return result
