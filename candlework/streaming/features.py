"""Features and rankings over a stream of typed bars that may be late, out of order or corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)

from candlework.operators.bars import get_daily_bars, deduplicate_bars
from candlework.operators.features import (
    DEFAULT_TOP_N,
    FEATURES,
    compute_daily_volatility,
    compute_latest_features,
    top_n_by_volatility,
)
from candlework.schema import BAR_KEY, build_schema
from candlework.scratch import materialized
from candlework.sources.keyed_table import KeyedTable
from candlework.streaming.job import StreamingJob

_RECENT_BAR_SCHEMA = build_schema(
    trade_date=DateType(), row_id=LongType(), close=DoubleType(), volume=DoubleType()
)
_LATEST_FEATURES_SCHEMA = build_schema(
    ts_code=StringType(),
    trade_date=DateType(),
    **dict.fromkeys(("close", *FEATURES), DoubleType()),
    recent=ArrayType(_RECENT_BAR_SCHEMA),
)
_CLOSES_SCHEMA = build_schema(
    ts_code=StringType(),
    trade_date=DateType(),
    row_id=LongType(),
    is_history=BooleanType(),
    close=DoubleType(),
)
_VOLATILITY_SCHEMA = build_schema(ts_code=StringType(), avg_volatility=DoubleType())
_LEADERS_SCHEMA = build_schema(
    ts_code=StringType(), avg_volatility=DoubleType(), rank=LongType()
)


class LatestFeatures(StreamingJob):
    """Maintains the features of each symbol's latest bar.

    Each symbol's row also stores only the bars within the longest lookback window. Bars are never
    deleted, so older ones cannot affect the result, and the state stays bounded as the history grows.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.latest = KeyedTable(
            spark, f"{state_dir}/latest", _LATEST_FEATURES_SCHEMA, ["ts_code"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch with its symbols' recent bars and upsert the recomputed features."""
        with materialized(
            get_daily_bars(batch).select("ts_code", *_RECENT_BAR_SCHEMA.names)
        ) as new_bars:
            stored_bars = self.latest.read(matching=new_bars.select("ts_code")).select(
                "ts_code", F.inline("recent")
            )
            bars = deduplicate_bars(
                stored_bars.unionByName(new_bars).repartition("ts_code")
            )
            self.latest.merge(
                compute_latest_features(
                    bars,
                    F.collect_list(F.struct(*_RECENT_BAR_SCHEMA.names)).alias("recent"),
                )
            )

    def result(self) -> DataFrame:
        """Return the close and features of each symbol's latest bar."""
        return self.latest.read().drop("recent")


class VolatilityLeaders(StreamingJob):
    """Maintains a top-N ranking of the most volatile symbols as updates are applied to a stored history."""

    def __init__(
        self, spark: SparkSession, state_dir: str, count: int = DEFAULT_TOP_N
    ) -> None:
        super().__init__(spark, state_dir)
        self.count = count
        self.closes = KeyedTable(
            spark,
            f"{state_dir}/closes",
            _CLOSES_SCHEMA,
            BAR_KEY,
            ["row_id", "is_history"],
        )
        self.volatility = KeyedTable(
            spark, f"{state_dir}/volatility", _VOLATILITY_SCHEMA, ["ts_code"]
        )
        self.leaders = KeyedTable(
            spark, f"{state_dir}/leaders", _LEADERS_SCHEMA, ["rank"], buckets=1
        )

    def seed(self, history: DataFrame) -> None:
        """Build the initial ranking from historical bars, unless a previous run already did."""
        if not self.leaders.exists():
            self.closes.merge(
                get_daily_bars(history).withColumn("is_history", F.lit(True))
            )
            self._rank(self.closes.read())

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch, recompute volatility for only the affected symbols, and overwrite the ranking."""
        new_bars = self.closes.merge(
            get_daily_bars(batch).withColumn("is_history", F.lit(False))
        )
        self._rank(self.closes.read(matching=new_bars.select("ts_code")))

    def result(self) -> DataFrame:
        """Return the current ranking with each symbol's mean volatility and rank."""
        return self.leaders.read()

    def _rank(self, closes: DataFrame) -> None:
        self.volatility.merge(compute_daily_volatility(closes))
        self.leaders.replace(top_n_by_volatility(self.volatility.read(), self.count))
