"""Streaming ingestion of bars from K-line responses and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from candlework.operators.bars import is_valid, cast_bars
from candlework.operators.cleaning import rejection_reason
from candlework.operators.csv_files import parse_csv_bodies, nullify_empty_strings
from candlework.operators.klines import (
    LINE_VERSION_COLUMNS,
    extract_dated_lines,
    deduplicate_lines,
    parse_lines,
)
from candlework.operators.relational import create_empty_df
from candlework.operators.responses import (
    KLINE_FEED,
    deduplicate_responses,
    is_usable,
    classify_responses,
)
from candlework.schema import (
    BAR_KEY,
    FEED_MEASURES,
    KLINE_PAYLOADS_SCHEMA,
    STORED_MEASURES,
    build_schema,
)
from candlework.scratch import cached
from candlework.sources.csv import scan_bars_csv
from candlework.sources.filesystem import Location, literal_path
from candlework.sources.keyed_table import KeyedTable
from candlework.sources.tables import write_parquet
from candlework.streaming.job import StreamingJob

_FEED_BARS_SCHEMA = build_schema(
    ts_code=StringType(),
    trade_date=DateType(),
    response_id=LongType(),
    line_no=IntegerType(),
    **dict.fromkeys(FEED_MEASURES, DoubleType()),
)
_BAD_RESPONSES_SCHEMA = StructType(
    [*KLINE_PAYLOADS_SCHEMA, StructField("verdict", StringType())]
)
_FILE_BARS_SCHEMA = build_schema(
    file_id=LongType(),
    ts_code=StringType(),
    trade_date=DateType(),
    **dict.fromkeys(STORED_MEASURES, DoubleType()),
)


class ResponseLoader(StreamingJob):
    """Maintains the latest bar for each symbol and date from a stream of K-line responses.

    Responses may be duplicated or arrive out of order. Unusable responses are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = KeyedTable(
            spark, f"{folder}/bars", _FEED_BARS_SCHEMA, BAR_KEY, LINE_VERSION_COLUMNS
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _BAD_RESPONSES_SCHEMA, ["response_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse the micro-batch once, upsert its bars and quarantine unusable responses."""
        body_if_unusable = F.when(~is_usable(), F.col("body"))
        with cached(
            classify_responses(batch_df, KLINE_FEED).withColumn(
                "body", body_if_unusable
            )
        ) as classified_df:
            self.bars.merge(
                parse_lines(deduplicate_lines(extract_dated_lines(classified_df)))
            )
            self.quarantine.merge(
                deduplicate_responses(classified_df.filter(~is_usable()))
            )

    def result(self) -> DataFrame:
        """Return one bar per symbol and date, with the ID of its source response."""
        return self.bars.read().drop("line_no")


class CsvLoader(StreamingJob):
    """Appends the valid, typed rows from a stream of CSV files to the Parquet table ``bars``.

    Each input row holds either a ``file_id`` and ``body``, or a ``file_name`` to read. Invalid data lines are
    written to ``quarantine`` with a rejection reason. Both tables are partitioned by batch, and a replayed
    batch overwrites its partition, so every line is stored exactly once.
    """

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Split the micro-batch's files into lines and write each line to ``bars`` or ``quarantine``."""
        typed_df = cast_bars(
            parse_csv_bodies(batch_df)
            if "body" in batch_df.columns
            else _read_batch_files(batch_df)
        )
        reason = rejection_reason(F.col("close"), F.col("volume")).alias("reason")
        with cached(
            typed_df.withColumn("line", F.when(~is_valid(), F.col("line")))
        ) as lines_df:
            valid_df = lines_df.filter(is_valid()).select(*_FILE_BARS_SCHEMA.names)
            rejected_df = lines_df.filter(~is_valid()).select("file_id", "line", reason)
            write_parquet(valid_df, f"{self.folder}/bars/batch={batch_id}")
            write_parquet(rejected_df, f"{self.folder}/quarantine/batch={batch_id}")

    def result(self) -> DataFrame:
        """Return all valid rows ingested so far, each with its ``file_id``."""
        location = Location(self.spark, f"{self.folder}/bars")
        if not location.exists():
            return create_empty_df(self.spark, _FILE_BARS_SCHEMA)
        return (
            self.spark.read.schema(_FILE_BARS_SCHEMA)
            .parquet(location.path)
            .select(*_FILE_BARS_SCHEMA.names)
        )


def _read_batch_files(files_df: DataFrame) -> DataFrame:
    """Read raw bars from a micro-batch's files. The stream limits the file count, so the collect is bounded."""
    scan = scan_bars_csv(
        files_df.sparkSession,
        *(literal_path(row.file_name) for row in files_df.collect()),
    )
    return nullify_empty_strings(scan.bars).withColumn(
        "file_id", F.xxhash64("file_name")
    )
