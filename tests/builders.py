"""Builders for synthetic test rows of the landing tables."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from candlework.schema import CSV_HEADER_NAMES, FEED_MEASURES, LANDING_TABLE_SCHEMAS

LANDED_AT = datetime(2024, 12, 16, 20, tzinfo=UTC)
CSV_HEADER = ",".join(CSV_HEADER_NAMES.values())


def nth_day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_number)


def make_bar(
    row_id: int,
    code: str | None,
    trade_date: date | None,
    close: float | None,
    **overrides,
) -> dict:
    """Build a typed bar. Unspecified measures default to 1."""
    base_fields = {
        "row_id": row_id,
        "ts_code": code,
        "trade_date": trade_date,
        "loaded_at": LANDED_AT,
    }
    return {
        **base_fields,
        **dict.fromkeys(FEED_MEASURES, 1.0),
        "close": close,
        **overrides,
    }


def make_bar_series(
    code: str, closes: Iterable[float], first_id: int = 1, first_day: int = 1
) -> list[dict]:
    """Build typed bars for one symbol on consecutive days."""
    return [
        make_bar(first_id + i, code, nth_day(first_day + i), float(close))
        for i, close in enumerate(closes)
    ]


def make_raw_bar(
    row_id: int, code: str | None, trade_date: object, close: object, **overrides
) -> dict:
    """Build a bar whose date and measures are strings."""
    bar = make_bar(row_id, code, trade_date, close, **overrides)
    return bar | {
        name: str(bar[name])
        for name in ("trade_date", *FEED_MEASURES)
        if bar[name] is not None
    }


def make_kline(trade_date: object, close: object, volume: object = 100) -> str:
    return f"{trade_date},10,{close},12,9,{volume},1100,3,1,1,0.5"


def make_kline_response(
    response_id: int, code: str | None, lines: Sequence[object], **overrides
) -> dict:
    body = f"cb({json.dumps({'data': {'code': code, 'klines': lines}})});"
    metadata = {"response_id": response_id, "fetched_at": LANDED_AT, "http_status": 200}
    return {**metadata, "ts_code": code, "body": body, **overrides}


def make_listing_response(
    response_id: int, entries: Sequence[object], **overrides
) -> dict:
    metadata = {"response_id": response_id, "fetched_at": LANDED_AT, "http_status": 200}
    return {
        **metadata,
        "board": "star",
        "page": 1,
        "body": json.dumps({"data": {"diff": entries}}),
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(LANDING_TABLE_SCHEMAS[table_name])
    )


def frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), LANDING_TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all landing tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in LANDING_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return [
        tuple(row)
        for row in df.select(*columns or "*").orderBy(*columns or df.columns).collect()
    ]
