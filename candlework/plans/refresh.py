"""Feature store holding every symbol's daily features, refreshed incrementally as bars arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from candlework.operators.bars import get_daily_bars
from candlework.operators.features import (
    MAX_FEATURE_LOOKBACK,
    FEATURES,
    by_day,
    drop_warm_up,
    with_daily_features,
)
from candlework.operators.relational import get_latest_per_key
from candlework.schema import BAR_KEY, build_schema
from candlework.scratch import materialized
from candlework.sources.keyed_table import KeyedTable

_BAR_COLUMNS = (*BAR_KEY, "row_id", "close", "volume")
_FEATURE_STORE_SCHEMA = build_schema(
    ts_code=StringType(),
    trade_date=DateType(),
    row_id=LongType(),
    **dict.fromkeys(("close", "volume", *FEATURES), DoubleType()),
)


class FeatureStore:
    """A keyed table of daily bars with their features.

    It also stores the warm-up bars, so a refresh needs no other input and is a single atomic merge.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, _FEATURE_STORE_SCHEMA, BAR_KEY)

    def rebuild(self, bars: DataFrame) -> None:
        """Recompute the features for all bars and overwrite the table."""
        self.table.replace(
            with_daily_features(get_daily_bars(bars).select(*_BAR_COLUMNS))
        )

    def read(self) -> DataFrame:
        """Return the stored features, excluding warm-up rows."""
        return _to_feature_table(self.table.read())

    def refresh(self, updates: DataFrame) -> DataFrame:
        """Upsert new and corrected bars so that the table matches a full rebuild, and return the refreshed rows.

        Each symbol is refreshed from the earliest date on which an update is newer than the stored bar.
        Earlier bars are reprocessed only if they fall within the longest feature lookback.
        """
        with materialized(get_daily_bars(updates).select(*_BAR_COLUMNS)) as incoming:
            existing = self.table.read(matching=incoming.select("ts_code")).select(
                *_BAR_COLUMNS
            )
            return _to_feature_table(
                self.table.merge(_recompute_affected_features(existing, incoming))
            )


def _recompute_affected_features(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    versions = existing.withColumn("is_held", F.lit(True)).unionByName(
        incoming.withColumn("is_held", F.lit(False))
    )
    symbol_window = by_day().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bars = (
        # Each bar has at most two versions, so a single shuffle by symbol serves all the windows.
        get_latest_per_key(
            versions.repartition("ts_code"), BAR_KEY, ["row_id", "is_held"]
        )
        .withColumn("bar_no", F.row_number().over(by_day()))
        .withColumn(
            "first_touched",
            F.min(F.when(~F.col("is_held"), F.col("bar_no"))).over(symbol_window),
        )
    )
    bars_since_update = F.col("bar_no") - F.col("first_touched")
    return with_daily_features(
        bars.filter(bars_since_update >= -MAX_FEATURE_LOOKBACK)
    ).filter(bars_since_update >= 0)


def _to_feature_table(df: DataFrame) -> DataFrame:
    return drop_warm_up(df).drop("row_id")
