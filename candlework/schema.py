"""Column names and explicit schemas for the landing tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BAR_KEY = ("ts_code", "trade_date")
PRICE_COLUMNS = ("open", "close", "high", "low")
VOLUME_COLUMNS = ("volume", "turnover")

# The ten numeric columns of a bar, in source feed order and in stored table order.
FEED_MEASURES = (
    *PRICE_COLUMNS,
    *VOLUME_COLUMNS,
    "amplitude",
    "change_pct",
    "change_amt",
    "turnover_rate",
)
STORED_MEASURES = (
    *PRICE_COLUMNS,
    *VOLUME_COLUMNS,
    "change_pct",
    "turnover_rate",
    "amplitude",
    "change_amt",
)

# Maps each bar column to its CSV header name: Code, Date, Open ... Turnover_Rate.
CSV_HEADER_NAMES = {"ts_code": "Code", "trade_date": "Date"} | {
    name: name.title() for name in FEED_MEASURES
}

# Listing feed field IDs for the symbol code and for the quote values that a screen can sort by.
LISTING_CODE_FIELD = "f12"
QUOTE_FIELDS = {
    "price": "f2",
    "change_pct": "f3",
    "volume": "f5",
    "turnover": "f6",
    "turnover_rate": "f8",
    "pe_ratio": "f9",
    "pb_ratio": "f10",
}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_BARS_SCHEMA = build_schema(
    row_id=LongType(),
    **dict.fromkeys((*BAR_KEY, *FEED_MEASURES), StringType()),
    loaded_at=TimestampType(),
)
TYPED_BARS_SCHEMA = build_schema(
    ts_code=StringType(),
    trade_date=DateType(),
    **dict.fromkeys(FEED_MEASURES, DoubleType()),
)
STORED_BARS_SCHEMA = build_schema(
    row_id=LongType(),
    ts_code=StringType(),
    trade_date=DateType(),
    **dict.fromkeys(STORED_MEASURES, DoubleType()),
    loaded_at=TimestampType(),
)
KLINE_PAYLOADS_SCHEMA = build_schema(
    response_id=LongType(),
    ts_code=StringType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
LISTING_PAYLOADS_SCHEMA = build_schema(
    response_id=LongType(),
    board=StringType(),
    page=IntegerType(),
    fetched_at=TimestampType(),
    http_status=IntegerType(),
    body=StringType(),
)
BAR_FILES_SCHEMA = build_schema(
    file_id=LongType(),
    file_name=StringType(),
    arrived_at=TimestampType(),
    body=StringType(),
)
WATCHLISTS_SCHEMA = build_schema(list_id=LongType(), ts_code=StringType())

LANDING_TABLE_SCHEMAS = {
    "raw_bars": RAW_BARS_SCHEMA,
    "bar_history": STORED_BARS_SCHEMA,
    "bar_updates": STORED_BARS_SCHEMA,
    "kline_payloads": KLINE_PAYLOADS_SCHEMA,
    "listing_payloads": LISTING_PAYLOADS_SCHEMA,
    "bar_files": BAR_FILES_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
}
