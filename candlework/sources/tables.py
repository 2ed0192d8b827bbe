"""Parquet I/O: batch and streaming readers for landing tables, and writers for job output."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from candlework.schema import LANDING_TABLE_SCHEMAS
from candlework.scratch import materialize
from candlework.sources.filesystem import Location

BATCH_BYTES_SETTING = "spark.candlework.batchBytes"
DEFAULT_BATCH_BYTES = 8 * 2**30


class UnreadableTableError(RuntimeError):
    """Raised when a job's input is missing, is corrupt or lacks required columns."""


class OccupiedPathError(RuntimeError):
    """Raised when overwriting an output path would delete files other than previous job output."""


def table_path(folder: str, name: str) -> str:
    """Return the path of a landing table in a data directory. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(LANDING_TABLE_SCHEMAS[name]).parquet(
        _find_landed_table(spark, folder, name).path
    )


def read_landed_deduplicated(
    spark: SparkSession, folder: str, name: str, key: str
) -> DataFrame:
    """Read a landing table deduplicated by ``key``. Duplicates are detected from that column alone.

    The other columns are not shuffled as long as the set of duplicate keys is small enough to broadcast.
    """
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    rows = read_landed(spark, folder, name).withColumn("_place", position_hash)
    key_stats = rows.groupBy(key).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_count")
    )
    flagged = rows.join(materialize(key_stats.filter(F.col("_count") > 1)), key, "left")
    return flagged.filter(F.coalesce("_first", "_place") == F.col("_place")).select(
        *LANDING_TABLE_SCHEMAS[name].names
    )


def stream_landed(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing table as a file stream with its declared schema."""
    location = _find_landed_table(spark, folder, name)
    # A file stream source requires a directory or a glob, so a single file is passed as a glob that matches only it.
    source_path = (
        location.path if location.is_folder() else table_path(folder, f"{{{name}}}")
    )
    return (
        create_bounded_stream_reader(spark, files_per_batch)
        .schema(LANDING_TABLE_SCHEMAS[name])
        .parquet(source_path)
    )


def create_bounded_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age, rate-limited by ``files_per_batch`` or else the session's byte limit."""
    # By default, the file source skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )


def read_parquet(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table and lowercase its column names.

    Raises :class:`UnreadableTableError` if the table cannot be read or lacks a ``required`` column.
    """
    try:
        table = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableTableError(
            f"Cannot read a Parquet table at {path}. Has the job that writes it run?"
        ) from error
    column_names = [name.lower() for name in table.columns]
    if missing := [name for name in required if name not in column_names]:
        raise UnreadableTableError(
            f"The table at {path} lacks the columns {', '.join(missing)}."
        )
    return table.toDF(*column_names)


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting previous output, and return the written table."""
    create_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def create_overwrite_writer(frame: DataFrame, path: str) -> DataFrameWriter:
    """Create an overwrite-mode writer. Raises :class:`OccupiedPathError` if ``path`` has non-output files."""
    if not Location(frame.sparkSession, path).is_replaceable():
        raise OccupiedPathError(
            f"Will not replace {path}: it holds more than the output of an earlier run."
        )
    return frame.write.mode("overwrite")


def _find_landed_table(spark: SparkSession, folder: str, name: str) -> Location:
    location = Location(spark, table_path(folder, name))
    if not location.exists():
        raise UnreadableTableError(f"There is no landed table at {location.path}.")
    return location
