"""Read records from CSV files of any size, numbered by file path and position within the file.

Files are read line by line so that large ones can be split across tasks. The few multiline records, which have a
line break inside quotes, are reassembled afterwards.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.functions.text import (
    ends_multiline_record,
    has_unbalanced_quotes,
    starts_multiline_record,
)
from candlework.operators.ordered import (
    OrderedGroups,
    last_non_null,
    next_non_null,
    row_number,
    running_total,
)
from candlework.scratch import checkpoint, materialize
from candlework.sources.filesystem import literal_path
from candlework.sources.tables import UnreadableTableError

log = logging.getLogger(__name__)

# A quote still open after this many lines is treated as unmatched and does not start a multiline record.
MAX_QUOTED_LINES = 1000


@dataclass(frozen=True)
class CsvRecords:
    """CSV ``rows`` (``row_id``, ``block``, ``line``), their ``blocks`` (file splits), and the corrupt files.

    Each block has its file's ``file_name``, ``header`` and ``header_id``. The first file's header is row -1.
    """

    rows: DataFrame
    blocks: DataFrame
    damaged_files: list[str]


def read_records(spark: SparkSession, paths: Sequence[str]) -> CsvRecords:
    """Read the non-empty records at ``paths``. Corrupt files are read up to the point of failure and reported."""
    lines, corrupt_files = _materialize_lines(spark, list(paths))
    blocks = checkpoint(
        lines.groupBy("file_name", "start", "block").agg(
            F.min("place").alias("first_place"),
            F.count("*").alias("n_lines"),
            F.count_if(has_unbalanced_quotes(F.col("line"))).alias("n_odd"),
            F.min(
                F.when(_is_non_empty_line(), F.struct("start", "place", "line"))
            ).alias("opening"),
        )
    )
    n_blocks, n_unbalanced = blocks.agg(F.count("*"), F.sum("n_odd")).first()
    blocks = materialize(_compute_block_offsets(blocks, n_blocks))
    row_id = (F.col("place") + F.col("shift")).alias("row_id")
    records = lines.join(blocks.select("block", "shift"), "block").select(
        row_id, "block", "line"
    )
    if n_unbalanced:
        records = _merge_multiline_records(records, blocks, n_unbalanced)
    return CsvRecords(
        records.filter(_is_non_empty_line()).withColumn(
            "line", _strip_trailing_cr("line")
        ),
        blocks.drop("shift"),
        corrupt_files,
    )


def _materialize_lines(
    spark: SparkSession, paths: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return the lines and any corrupt files. Materializing keeps ``place``, consecutive within a block, stable."""

    def read_lines(ignore_corrupt_files: bool) -> DataFrame:
        file_path = F.col("_metadata.file_path")
        block_start = F.col("_metadata.file_block_start")
        return (
            spark.read.option("ignoreCorruptFiles", ignore_corrupt_files)
            .text(paths, lineSep="\n")
            .select(
                file_path.alias("file_name"),
                block_start.alias("start"),
                F.xxhash64(file_path, block_start).alias("block"),
                F.monotonically_increasing_id().alias("place"),
                F.col("value").alias("line"),
            )
        )

    try:
        return materialize(read_lines(ignore_corrupt_files=False)), []
    except AnalysisException as error:
        raise UnreadableTableError(
            f"Cannot read bars as CSV at {', '.join(paths)}."
        ) from error
    except (PySparkException, Py4JJavaError) as error:
        _raise_unless_read_failure(error)
    corrupt_files = _find_corrupt_files(
        spark, sorted(spark.read.text(paths).inputFiles())
    )
    for uri in corrupt_files:
        log.warning(
            "The file %s is damaged; only its lines before the damage are read", uri
        )
    return (
        materialize(read_lines(ignore_corrupt_files=bool(corrupt_files))),
        corrupt_files,
    )


def _find_corrupt_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Find the files that cannot be read in full by recursively bisecting the list."""
    try:
        spark.read.text([literal_path(uri) for uri in files]).count()
        return []
    except (PySparkException, Py4JJavaError) as error:
        _raise_unless_read_failure(error)
    mid = len(files) // 2
    return (
        _find_corrupt_files(spark, files[:mid])
        + _find_corrupt_files(spark, files[mid:])
        if mid
        else files
    )


def _raise_unless_read_failure(error: Exception) -> None:
    if "FAILED_READ_FILE" not in str(error):
        raise error


def _compute_block_offsets(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Return each block's file header and the offset (``shift``) that converts ``place`` to a global row ID."""
    ordered_blocks = OrderedGroups.of(
        blocks.withColumn("all", F.lit(0)),
        ["all"],
        ["file_name", "start"],
        most_rows=n_blocks,
    )
    offset = F.col("through") - F.col("n_lines") - F.col("first_place") - 1
    with_offsets = (
        ordered_blocks.with_running(through=running_total("n_lines"))
        .frame()
        .withColumn("shift", offset)
    )
    first_line = F.struct(
        (F.col("opening.place") + F.col("shift")).alias("id"),
        _strip_trailing_cr("opening.line").alias("line"),
    )
    headers = with_offsets.groupBy("file_name").agg(
        F.min_by(first_line, "opening").alias("first")
    )
    return with_offsets.join(headers, "file_name").select(
        "block",
        "shift",
        "file_name",
        F.col("first.line").alias("header"),
        F.col("first.id").alias("header_id"),
    )


def _merge_multiline_records(
    lines: DataFrame, blocks: DataFrame, n_unbalanced: int
) -> DataFrame:
    """Concatenate lines from an unclosed quote through the next line with unbalanced quotes, if that line closes it."""
    line, row_id = F.col("line"), F.col("row_id")
    end_marker = F.struct(row_id, ends_multiline_record(line).alias("closes")).alias(
        "end"
    )
    unbalanced = lines.filter(has_unbalanced_quotes(line)).join(blocks, "block")
    unbalanced = materialize(
        unbalanced.select(
            "file_name",
            row_id,
            starts_multiline_record(line).alias("opens"),
            end_marker,
        )
    )

    def group_by_file(df: DataFrame) -> OrderedGroups:
        return OrderedGroups.of(df, ["file_name"], ["row_id"], most_rows=n_unbalanced)

    with_next = (
        group_by_file(unbalanced)
        .with_running(number=row_number(), next=next_non_null("end"))
        .frame()
    )
    is_paired = (
        F.col("opens")
        & F.col("next.closes")
        & (F.col("next.row_id") - row_id < MAX_QUOTED_LINES)
    )
    flagged = materialize(
        with_next.withColumn(
            "unpaired", F.when(is_paired, None).otherwise(F.col("number"))
        )
    )
    # Some lines, such as a lone quote, can either open or close a record. In a run of them, every other line opens one.
    runs = group_by_file(flagged).with_running(since=last_non_null("unpaired")).frame()
    record_starts = runs.filter(
        (F.col("number") - F.coalesce("since", F.lit(0))) % 2 == 1
    )
    record_row_ids = F.explode(F.sequence(row_id, "next.row_id")).alias("row_id")
    line_to_record = materialize(
        record_starts.select(row_id.alias("record"), record_row_ids)
    )

    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("row_id", "line")))["line"], "\n"
    )
    multiline_records = (
        lines.join(line_to_record, "row_id")
        .groupBy("record")
        .agg(F.min("block"), record_text)
    )
    return lines.join(line_to_record, "row_id", "left_anti").union(multiline_records)


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _strip_trailing_cr(column_name: str) -> Column:
    line = F.col(column_name)
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
