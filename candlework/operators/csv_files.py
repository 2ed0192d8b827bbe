"""Parsing of bar CSV files whose headers vary between files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.functions.text import (
    csv_fields,
    empty_as_null,
    text_lines,
    unquoted,
    raw_csv_fields,
)
from candlework.functions.values import to_day, to_number
from candlework.operators.relational import with_expensive_column
from candlework.schema import CSV_HEADER_NAMES
from candlework.scratch import materialize

_INTEGER_PATTERN = r"^ *[+-]?[0-9]{1,18} *\z"
_LEADING_ZERO_PATTERN = r"^ *[+-]?0[0-9]"


def parse_csv_bodies(files: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Parse the file contents in ``body`` into raw bars, one row per data ``line``.

    Columns are matched against each file's header, ignoring order and case. Values remain strings.
    Empty fields, fields missing from a short line and columns missing from the header are null.
    """
    files_with_lines = with_expensive_column(files, "lines", text_lines(F.col("body")))
    files_with_positions = _with_column_positions(files_with_lines, F.get("lines", 0))
    lines = files_with_positions.select(
        file_key, "positions", F.posexplode("lines").alias("line_index", "line")
    )
    return _map_fields_to_columns(lines.filter(F.col("line_index") > 0), file_key)


def resolve_header_positions(blocks: DataFrame) -> DataFrame:
    """Replace each row's ``header`` with the ``positions`` of the bar columns in it."""
    return _with_column_positions(blocks, F.col("header")).drop("header", "names")


def extract_bar_columns(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Extract the bar columns from each ``line`` by ``positions``. Empty fields become null only if unquoted."""
    fields = F.transform(
        raw_csv_fields(F.col("line")), lambda field: unquoted(empty_as_null(field))
    )
    bar_columns = (
        F.get("fields", F.get("positions", index)).alias(name)
        for index, name in enumerate(CSV_HEADER_NAMES)
    )
    return with_expensive_column(lines, "fields", fields).select(
        *passthrough_columns, *bar_columns
    )


def nullify_empty_strings(bars: DataFrame) -> DataFrame:
    """Replace empty strings in the raw bar columns with null."""
    return bars.withColumns(
        {name: empty_as_null(F.col(name)) for name in CSV_HEADER_NAMES}
    )


def infer_column_types(files: DataFrame, file_key: str = "file_id") -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    The type is ``integer``, ``double`` or ``date``, falling back to ``string``. ``loses_zeros`` flags
    integer columns with leading zeros, such as symbol codes, which schema inference would corrupt.
    """
    files_with_lines = with_expensive_column(files, "lines", text_lines(F.col("body")))
    files_with_header = with_expensive_column(
        files_with_lines, "header", csv_fields(F.get("lines", 0))
    )
    lines = files_with_header.select(
        file_key, "header", F.posexplode("lines").alias("line_index", "line")
    )
    cells = lines.select(
        "*", F.posexplode(csv_fields(F.col("line"))).alias("column_index", "cell")
    )
    cell = F.col("cell")
    cell_type = (
        F.when((F.col("line_index") == 0) | (cell == ""), None)
        .when(
            cell.rlike(_INTEGER_PATTERN),
            F.when(cell.rlike(_LEADING_ZERO_PATTERN), "padded").otherwise("integer"),
        )
        .when(to_number(cell).isNotNull(), "double")
        .when(to_day(cell).isNotNull(), "date")
        .otherwise("string")
    )

    def all_types_in(*type_names: str) -> Column:
        return F.bool_and(F.col("kind").isin(*type_names))

    inferred_type = (
        F.when(all_types_in("padded", "integer"), "integer")
        .when(all_types_in("padded", "integer", "double"), "double")
        .when(all_types_in("date"), "date")
        .otherwise("string")
    )
    column_no = (F.col("column_index") + 1).alias("column_no")
    return (
        with_expensive_column(
            cells.filter(F.col("column_index") < F.size("header")), "kind", cell_type
        )
        .groupBy(
            file_key, column_no, F.get("header", "column_index").alias("column_name")
        )
        .agg(
            inferred_type.alias("inferred_type"),
            F.count("kind").alias("n_values"),
            ((inferred_type == "integer") & F.bool_or(F.col("kind") == "padded")).alias(
                "loses_zeros"
            ),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files with the same lines as an earlier file, which would produce duplicate bars if loaded.

    Each result has the ``original_id`` of the first matching file and ``n_lines``, its data line count.
    Byte-order marks, line endings and blank lines are ignored, and files with no data are excluded.
    """
    files_with_lines = with_expensive_column(files, "lines", text_lines(F.col("body")))
    digest = F.unhex(F.sha2(F.array_join("lines", "\n"), 256)).alias("digest")
    file_metadata = files_with_lines.select(
        "file_id",
        "file_name",
        digest,
        (F.array_size("lines") - 1).cast("long").alias("n_lines"),
    )
    digests = materialize(file_metadata.filter(F.col("n_lines") > 0))
    digest_counts = digests.groupBy("digest").agg(
        F.min("file_id").alias("original_id"), F.count("*").alias("n_files")
    )
    matching_files = digests.join(
        materialize(digest_counts.filter(F.col("n_files") > 1)), "digest"
    )
    duplicates = matching_files.filter(F.col("file_id") != F.col("original_id"))
    return duplicates.select("file_id", "file_name", "original_id", "n_lines")


def _with_column_positions(files: DataFrame, header_line: Column) -> DataFrame:
    """Add ``positions``: the 0-based index of each bar column's first occurrence in the header, or -1 if absent."""
    files_with_names = with_expensive_column(
        files, "names", csv_fields(F.lower(header_line))
    )
    positions = [
        (F.array_position("names", name.lower()) - 1).cast("int")
        for name in CSV_HEADER_NAMES.values()
    ]
    return with_expensive_column(files_with_names, "positions", F.array(*positions))


def _map_fields_to_columns(lines: DataFrame, file_key: str) -> DataFrame:
    bar_columns = [
        empty_as_null(F.get("fields", F.get("positions", index))).alias(name)
        for index, name in enumerate(CSV_HEADER_NAMES)
    ]
    return with_expensive_column(lines, "fields", csv_fields(F.col("line"))).select(
        file_key, "line", *bar_columns
    )
