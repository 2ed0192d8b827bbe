"""Queries that read and write CSV files."""

from pyspark.sql import DataFrame, SparkSession

from candlework.operators.csv_files import (
    parse_csv_bodies,
    find_duplicate_files,
    infer_column_types,
)
from candlework.plans.export import export_bars
from candlework.queries.inputs import load_typed_raw_bars
from candlework.queries.sql_terms import (
    FEED_COLUMNS,
    FILE_BARS_CTE,
    FILE_LINES_CTE,
    TYPED_CTE,
    parse_date_sql,
    number,
)
from candlework.scratch import new_folder
from candlework.sources.tables import read_landed


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV files, whose headers may differ, into one DataFrame of string values.

    :func:`candlework.sources.csv.read_mixed_csv` does the same for a folder of files.
    """
    return parse_csv_bodies(read_landed(spark, data_dir, "bar_files")).drop("line")


CSV_SCAN_RAW_SQL = f"WITH {FILE_BARS_CTE} SELECT * FROM file_bars"


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types, and flag columns where the inferred type would drop leading zeros."""
    return infer_column_types(read_landed(spark, data_dir, "bar_files"))


CSV_INFERRED_SCHEMA_SQL = f"""
WITH {FILE_LINES_CTE},
cells AS (
    SELECT file_id, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM file_lines
),
types AS (
    SELECT file_id, column_no, count(*) AS n_values,
        CASE WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) THEN 'integer'
            WHEN bool_and({number("cell")} IS NOT NULL) THEN 'double'
            WHEN bool_and({parse_date_sql("cell")} IS NOT NULL) THEN 'date' END AS kind,
        bool_or(regexp_matches(cell, '^ *[+-]?0[0-9]')) AS padded
    FROM cells WHERE line_no > 1 AND cell <> '' GROUP BY file_id, column_no
)
SELECT file_id, column_no, cell AS column_name, coalesce(kind, 'string') AS inferred_type,
    coalesce(n_values, 0) AS n_values, coalesce(kind = 'integer' AND padded, false) AS loses_zeros
FROM cells LEFT JOIN types USING (file_id, column_no) WHERE line_no = 1
"""


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files that duplicate an earlier file, each with the ID of the original."""
    return find_duplicate_files(read_landed(spark, data_dir, "bar_files"))


DUPLICATE_FILES_SQL = f"""
WITH {FILE_LINES_CTE},
contents AS (SELECT file_id, list(line ORDER BY place) AS lines FROM file_texts WHERE line <> '' GROUP BY file_id)
SELECT file_id, file_name, min(file_id) OVER (PARTITION BY lines) AS original_id, len(lines) - 1 AS n_lines
FROM contents JOIN bar_files USING (file_id) WHERE len(lines) > 1 QUALIFY file_id <> original_id
"""


def bars_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all typed raw bars as CSV with a header row, and read them back."""
    return export_bars(
        load_typed_raw_bars(spark, data_dir), new_folder(spark, "export")
    )


BARS_CSV_EXPORT_SQL = f"WITH {TYPED_CTE} SELECT nullif(ts_code, '') AS ts_code, trade_date, {FEED_COLUMNS} FROM typed"
