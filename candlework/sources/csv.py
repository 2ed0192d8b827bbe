"""Read and write bars and reports as UTF-8 CSV with a header row."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.functions.text import csv_fields, raw_csv_fields
from candlework.operators.csv_files import (
    extract_bar_columns,
    resolve_header_positions,
    nullify_empty_strings,
)
from candlework.operators.relational import create_empty_df
from candlework.schema import (
    CSV_HEADER_NAMES,
    RAW_BARS_SCHEMA,
    TYPED_BARS_SCHEMA,
    build_schema,
)
from candlework.sources.csv_records import read_records
from candlework.sources.tables import (
    UnreadableTableError,
    create_bounded_stream_reader,
    create_overwrite_writer,
)

# About 100 MB of bars per file, so that readers that cannot split files still run in parallel.
ROWS_PER_FILE = 1_000_000
DEFAULT_FILES_PER_BATCH = 1000
# Optional last column that preserves the version order of bars with the same symbol and date.
ROW_ID_NAME = "Row_Id"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A nullValue sentinel that never occurs lets the reader distinguish a quoted empty string from an empty field.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\u0000null\u0000",
    "enforceSchema": False,
}


def write_bars_csv(bars: DataFrame, path: str, with_row_id: bool = False) -> None:
    """Write raw or typed bars with the header Code, Date, Open ... Turnover_Rate, overwriting previous output.

    Nulls are written as empty fields.
    """
    header_names = (
        CSV_HEADER_NAMES | {"row_id": ROW_ID_NAME} if with_row_id else CSV_HEADER_NAMES
    )
    write_csv(
        bars.select(
            *(F.col(name).alias(header) for name, header in header_names.items())
        ),
        path,
    )


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a DataFrame as a directory of CSV files with headers, overwriting previous output."""
    create_overwrite_writer(frame, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


@dataclass(frozen=True)
class CsvScan:
    """Raw ``bars`` with their ``file_name`` and ``line``, the corrupt files, and whether any file has bar columns."""

    bars: DataFrame
    damaged_files: list[str]
    has_bar_columns: bool


def scan_bars_csv(spark: SparkSession, *paths: str) -> CsvScan:
    """Read CSV files or directories of any size, tolerating malformed lines and corrupt files.

    Columns are resolved from each file's header, ignoring order and case; for duplicate names the first is used. A
    byte-order mark is ignored, and quoted fields may contain line breaks. Values remain strings. ``row_id`` is the
    file's Row_Id if present, and otherwise increases monotonically by file path and line number.
    """
    records = read_records(spark, paths)
    id_position = (
        F.array_position(csv_fields(F.lower("header")), ROW_ID_NAME.lower()).cast("int")
        - 1
    )
    layouts = resolve_header_positions(
        records.blocks.withColumn("id_position", id_position)
    )
    data_lines = records.rows.join(layouts, "block").filter(
        F.col("row_id") > F.col("header_id")
    )
    source_row_id = F.when(
        F.col("id_position") >= 0,
        F.get(raw_csv_fields(F.col("line")), "id_position").try_cast("long"),
    )
    bars = extract_bar_columns(
        data_lines.withColumn("row_id", F.coalesce(source_row_id, "row_id")),
        "file_name",
        "line",
        "row_id",
    )
    return CsvScan(
        bars,
        records.damaged_files,
        not layouts.filter(F.array_max("positions") >= 0).isEmpty(),
    )


def read_bars_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw bars with :func:`scan_bars_csv`. Raises :class:`UnreadableTableError` if no file has a bar column."""
    scan = scan_bars_csv(spark, path)
    if not scan.has_bar_columns:
        raise UnreadableTableError(
            f"The CSV at {path} has none of the columns {', '.join(CSV_HEADER_NAMES.values())}."
        )
    return scan.bars.drop("file_name", "line")


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read typed bars written by :func:`write_bars_csv`, failing on a malformed header or line."""
    csv_schema = build_schema(
        **{
            CSV_HEADER_NAMES[column.name]: column.dataType
            for column in TYPED_BARS_SCHEMA
        }
    )
    reader = spark.read.schema(csv_schema).options(
        **_CSV_READ_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.csv(path).toDF(*TYPED_BARS_SCHEMA.names)


def resolve_raw_bars(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return raw bars from either a DataFrame or a CSV path."""
    return read_bars_csv(spark, source) if isinstance(source, str) else source


def create_empty_raw_bars(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the columns returned by :func:`read_bars_csv`."""
    return create_empty_df(spark, RAW_BARS_SCHEMA).drop("loaded_at")


def read_mixed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read bars and their ``file_name`` with :func:`scan_bars_csv`. Empty values become null, quoted or not."""
    return nullify_empty_strings(scan_bars_csv(spark, path).bars).drop("line", "row_id")


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header, inferring its schema. Inference costs an extra pass and turns 000001 into 1."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, inferSchema=True)


def stream_csv_files(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_name`` of each file that arrives in a directory, without opening the files."""
    reader = create_bounded_stream_reader(
        spark, files_per_batch or DEFAULT_FILES_PER_BATCH
    ).format("binaryFile")
    files = reader.schema(
        "path STRING, modificationTime TIMESTAMP, length LONG, content BINARY"
    ).load(input_dir)
    return files.select(F.col("_metadata.file_path").alias("file_name"))
