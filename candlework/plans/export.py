"""Export job: write typed bars to a CSV directory for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.functions.text import empty_as_null
from candlework.schema import CSV_HEADER_NAMES
from candlework.sources.csv import read_typed_csv, write_bars_csv


def export_bars(typed_bars: DataFrame, path: str) -> DataFrame:
    """Write typed bars as CSV with a header, overwriting existing output, and return them read back from ``path``.

    Nothing is written if the input is empty. The export is lossless, except that an empty ``ts_code``
    is written as null, because few CSV readers can distinguish the two.
    """
    bars = typed_bars.select(*CSV_HEADER_NAMES).withColumn(
        "ts_code", empty_as_null(F.col("ts_code"))
    )
    if bars.isEmpty():
        return bars
    write_bars_csv(bars, path)
    return read_typed_csv(typed_bars.sparkSession, path)
