"""Daily metrics over a stream of raw bars. Late-arriving rows are never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType

from candlework.functions.values import utc_day
from candlework.operators.bars import get_daily_bars, cast_bars
from candlework.operators.cleaning import DEFAULT_FILL_THRESHOLDS, FillLimits
from candlework.operators.relational import block_filter_pushdown
from candlework.schema import PRICE_COLUMNS, VOLUME_COLUMNS, build_schema
from candlework.sources.keyed_table import KeyedTable
from candlework.streaming.job import StreamingJob

_MISSING_COLUMN_NAMES = {
    name: f"{name}_missing" for name in (*PRICE_COLUMNS, *VOLUME_COLUMNS)
}
_SEEN_ROWS_SCHEMA = build_schema(
    load_date=DateType(),
    row_id=LongType(),
    **dict.fromkeys(_MISSING_COLUMN_NAMES.values(), BooleanType()),
)
_MISSING_COUNTS_SCHEMA = build_schema(
    load_date=DateType(),
    n_rows=LongType(),
    **dict.fromkeys(_MISSING_COLUMN_NAMES.values(), LongType()),
    prices_ok=BooleanType(),
    volumes_ok=BooleanType(),
)
_COUNTED_BARS_SCHEMA = build_schema(
    trade_date=DateType(),
    ts_code=StringType(),
    row_id=LongType(),
    volume=DoubleType(),
    turnover=DoubleType(),
    is_late=BooleanType(),
)
_TOTALS_SCHEMA = build_schema(
    trade_date=DateType(),
    n_symbols=LongType(),
    total_volume=DoubleType(),
    total_turnover=DoubleType(),
    n_late=LongType(),
)


class MissingValueMonitor(StreamingJob):
    """Counts missing values per UTC load date and checks them against the fill thresholds used in cleaning.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict a row from Spark's state
    store. Seen rows are tracked in a table instead, where dates that a batch does not touch add no cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: FillLimits = DEFAULT_FILL_THRESHOLDS,
    ) -> None:
        super().__init__(spark, folder)
        self.limits = limits
        self.seen = KeyedTable(
            spark, f"{folder}/seen", _SEEN_ROWS_SCHEMA, ["load_date", "row_id"]
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", _MISSING_COUNTS_SCHEMA, ["load_date"], buckets=1
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert each row's null flags, then recompute the counts for the affected load dates."""
        null_flags = [
            F.isnull(name).alias(flag) for name, flag in _MISSING_COLUMN_NAMES.items()
        ]
        flags_df = (
            cast_bars(batch_df)
            .select(
                utc_day(F.col("loaded_at")).alias("load_date"), "row_id", *null_flags
            )
            .distinct()
        )
        self.counts.merge(
            _upsert_and_read_days(self.seen, flags_df, "load_date")
            .groupBy("load_date")
            .agg(
                F.count("*").alias("n_rows"),
                *(
                    F.count_if(flag).alias(flag)
                    for flag in _MISSING_COLUMN_NAMES.values()
                ),
            )
            .withColumn(
                "prices_ok",
                _is_within_missing_limit(PRICE_COLUMNS, self.limits.price_percent),
            )
            .withColumn(
                "volumes_ok",
                _is_within_missing_limit(VOLUME_COLUMNS, self.limits.volume_percent),
            )
        )

    def result(self) -> DataFrame:
        """Return one row of counts and threshold check results per load date."""
        return self.counts.read()


class DailyTotals(StreamingJob):
    """Maintains market totals per trading day, using the latest version of each bar."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = KeyedTable(
            spark,
            f"{folder}/bars",
            _COUNTED_BARS_SCHEMA,
            ["trade_date", "ts_code"],
            ["row_id"],
        )
        self.totals = KeyedTable(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, ["trade_date"], buckets=1
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch's valid bars, then recompute the totals for the affected trading days.

        Re-aggregating each day from its bars, rather than applying deltas, avoids accumulating rounding errors.
        """
        typed_df = block_filter_pushdown(
            cast_bars(batch_df), "trade_date", "close", "volume"
        )
        bars_df = get_daily_bars(typed_df).withColumn(
            "is_late", utc_day(F.col("loaded_at")) > F.col("trade_date")
        )
        self.totals.merge(
            _upsert_and_read_days(self.bars, bars_df, "trade_date")
            .groupBy("trade_date")
            .agg(
                F.count("*").alias("n_symbols"),
                F.sum("volume").alias("total_volume"),
                F.sum(F.coalesce("turnover", F.lit(0.0))).alias("total_turnover"),
                F.count_if("is_late").alias("n_late"),
            )
        )

    def result(self) -> DataFrame:
        """Return one row of totals per trading day."""
        return self.totals.read()


def _upsert_and_read_days(
    table: KeyedTable, updates_df: DataFrame, date_column: str
) -> DataFrame:
    """Upsert ``updates_df`` and return all of the table's rows for the affected dates."""
    # The IN list is bounded by the number of calendar days, and the filter is pushed down to the Parquet scan.
    date_literal = F.format_string("DATE '%s'", F.col(date_column).cast("string"))
    merged_df = table.merge(updates_df)
    (dates_sql,) = (
        merged_df.select(date_column)
        .distinct()
        .agg(F.listagg(date_literal, ", "))
        .first()
    )
    return table.read_buckets_of(merged_df).filter(
        f"{date_column} IN ({dates_sql or 'NULL'})"
    )


def _is_within_missing_limit(columns: tuple[str, ...], max_percent: float) -> Column:
    return 100 * F.greatest(
        *(_MISSING_COLUMN_NAMES[name] for name in columns)
    ) <= max_percent * F.col("n_rows")
