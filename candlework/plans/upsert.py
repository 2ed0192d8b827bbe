"""The bar store: one valid bar per symbol and date, maintained by upserts."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from candlework.functions.values import finite
from candlework.operators.bars import get_daily_bars, has_key, is_valid
from candlework.operators.cleaning import rejection_reason
from candlework.plans.parallel import run_concurrently
from candlework.schema import BAR_KEY, STORED_BARS_SCHEMA, STORED_MEASURES, build_schema
from candlework.scratch import materialized
from candlework.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_BAR_STORE_SCHEMA = build_schema(
    ts_code=StringType(),
    trade_date=DateType(),
    row_id=LongType(),
    outcome=StringType(),
    **dict.fromkeys(STORED_MEASURES, DoubleType()),
)
_QUARANTINE_SCHEMA = StructType(
    [*STORED_BARS_SCHEMA, StructField("reason", StringType())]
)


class BarStore:
    """A keyed ``bars`` table and a ``quarantine`` table of rejected updates.

    A bar's ``outcome`` is its status relative to the initial load: ``inserted``, ``updated`` or ``unchanged``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.bars = KeyedTable(spark, f"{folder}/bars", _BAR_STORE_SCHEMA, BAR_KEY)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, ["row_id"]
        )

    def load(self, history_df: DataFrame) -> None:
        """Initialize the table with the daily bars from ``history_df``, replacing any existing rows."""
        self.bars.replace(
            get_daily_bars(history_df).withColumn("outcome", F.lit("unchanged"))
        )

    def merge(self, updates_df: DataFrame) -> int:
        """Upsert new, late-arriving and corrected bars, and return the number of changed rows.

        An update replaces the entire existing row, and only if its ``row_id`` is greater. Only changed rows are
        written. The merge is idempotent, safe to retry after a partial failure, and independent of batching.
        """
        invalid_df = updates_df.filter(~(has_key() & is_valid()))
        valid_df = get_daily_bars(updates_df)
        _, n_changed = run_concurrently(
            updates_df.sparkSession,
            partial(self._set_aside, invalid_df),
            partial(self._apply, valid_df),
        )
        log.info("Merged %d new or corrected bars into %s", n_changed, self.bars.path)
        return n_changed

    def _apply(self, daily_df: DataFrame) -> int:
        is_new = F.isnull("held_id")
        outcome = F.when(
            is_new | (F.col("held_outcome") == "inserted"), "inserted"
        ).otherwise("updated")
        with materialized(daily_df) as incoming_df:
            existing_df = self.bars.read(matching=incoming_df.select(*BAR_KEY)).select(
                *BAR_KEY,
                F.col("row_id").alias("held_id"),
                F.col("outcome").alias("held_outcome"),
            )
            upserts_df = incoming_df.join(existing_df, list(BAR_KEY), "left").filter(
                is_new | (F.col("row_id") > F.col("held_id"))
            )
            return self.bars.merge(upserts_df.withColumn("outcome", outcome)).count()

    def _set_aside(self, invalid_df: DataFrame) -> None:
        reason = rejection_reason(finite(F.col("close")), finite(F.col("volume")))
        rejected_df = invalid_df.withColumn(
            "reason", F.when(has_key(), reason).otherwise("key_missing")
        )
        self.quarantine.merge(rejected_df.dropDuplicates(["row_id"]))
