"""DuckDB expressions and common table expressions (CTEs) shared by the queries' SQL definitions."""

from collections.abc import Iterable

from candlework.schema import (
    CSV_HEADER_NAMES,
    FEED_MEASURES,
    QUOTE_FIELDS,
    STORED_MEASURES,
)


def expand_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each value for ``#`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("#", str(value)) for value in values)


def number(expr: str) -> str:
    """Build SQL that parses a string expression as a finite decimal number, or null if invalid."""
    cast_expr = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a ``yyyy-MM-dd`` date, or null if invalid."""
    has_date_format = f"regexp_full_match({expr}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND NOT contains({expr}, '0000-')"
    return f"CASE WHEN {has_date_format} THEN try_cast(trim({expr}, ' ') AS DATE) END"


def features(bars_table: str) -> str:
    """Build the ``returns``, ``features`` and ``volatility`` CTEs over the given bars table."""
    return f"""
returns AS (
    SELECT *, lag(close) OVER w AS prev_close, (close - lag(close) OVER w) / lag(close) OVER w AS daily_return
    FROM {bars_table} WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date NULLS FIRST, row_id)
),
features AS (
    SELECT *,
        stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING) AS vol_20d,
        {expand_template("avg(close) OVER (w ROWS # - 1 PRECEDING) AS ma#", (5, 20, 60, 120))},
        avg(volume) OVER (w ROWS 4 PRECEDING) AS vma5
    FROM returns
    -- Of several copies of a row, the one that carries the return comes first.
    WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date NULLS FIRST, row_id, prev_close = close NULLS FIRST)
),
volatility AS (
    SELECT ts_code, count(*) AS n_rows, avg(vol_20d) AS avg_volatility,
        row_number() OVER (ORDER BY avg(vol_20d) DESC, ts_code) AS rank
    FROM features WHERE vol_20d IS NOT NULL GROUP BY ts_code
)"""


def finite_measures_subquery(table: str) -> str:
    """Build a subquery that replaces a typed table's non-finite measures with null."""
    measures = expand_template("CASE WHEN isfinite(#) THEN # END AS #", STORED_MEASURES)
    return f"(SELECT row_id, ts_code, trade_date, {measures} FROM {table})"


def latest_bars_subquery(bars_table: str, order_by: str = "row_id DESC") -> str:
    """Build a subquery that selects the latest valid bar per symbol and date."""
    return f"""(
    SELECT * FROM {bars_table} WHERE ts_code IS NOT NULL AND trade_date IS NOT NULL AND {VALID_BAR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY {order_by}) = 1
)"""


def responses_subquery(table: str) -> str:
    """Build a subquery that deduplicates responses and adds their JSON as ``doc`` (null if invalid)."""
    json_expr = r"regexp_extract(body, '(?s)\{.*\}')"
    return f"(SELECT *, CASE WHEN json_valid({json_expr}) THEN {json_expr} END AS doc FROM (SELECT DISTINCT * FROM {table}))"


VALID_BAR_PREDICATE = "close > 0 AND volume >= 0"
END_DATE_SQL = "DATE '2025-01-01'"
FEED_COLUMNS = expand_template("#", FEED_MEASURES)
STORED_COLUMNS = expand_template("#", STORED_MEASURES)
FEATURE_COLUMNS = "daily_return, vol_20d, ma5, ma20, ma60, ma120, vma5"

TYPED_CTE = f"""
typed AS (
    SELECT row_id, ts_code, {parse_date_sql("trade_date")} AS trade_date, {expand_template(number("#") + " AS #", FEED_MEASURES)}, loaded_at
    FROM raw_bars
)"""

CALENDAR_CTE = """
calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS date_index
    FROM (SELECT DISTINCT trade_date FROM typed WHERE trade_date IS NOT NULL)
)"""

SERIES_FEATURES_CTE = f"""
series AS (SELECT * FROM {finite_measures_subquery("bar_history")} WHERE ts_code IS NOT NULL AND {VALID_BAR_PREDICATE}),
{features("series")}"""

DAILY_CTE = f"daily AS {latest_bars_subquery(finite_measures_subquery('bar_history'))}"
DAILY_FEATURES_CTE = f"{DAILY_CTE}, {features('daily')}"

UPDATED_FEATURES_CTE = f"""
versions AS (
    SELECT *, false AS is_update FROM {finite_measures_subquery("bar_history")}
    UNION ALL SELECT *, true FROM {finite_measures_subquery("bar_updates")}
),
daily AS {latest_bars_subquery("versions", "row_id DESC, is_update")},
{features("daily")}"""

_QUOTE_COLUMNS = ", ".join(
    number(f"(item ->> '$.{field}')") + f" AS {name}"
    for name, field in QUOTE_FIELDS.items()
)
LISTING_ENTRIES_CTE = f"""
listing_items AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS entry_no
    FROM (
        SELECT response_id, board, page, fetched_at, json_extract(doc, '$.data.diff[*]') AS items
        FROM {responses_subquery("listing_payloads")} WHERE http_status < 400 AND json_type(doc, '$.data.diff') = 'ARRAY'
    )
),
entries AS (
    SELECT response_id, entry_no, board, page, fetched_at,
        lpad(item ->> '$.f12', greatest(length(item ->> '$.f12'), 6)::INTEGER, '0') AS ts_code, {_QUOTE_COLUMNS}
    FROM listing_items WHERE (item ->> '$.f12') <> ''
),
quotes AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY response_id DESC, entry_no DESC) = 1
),
universe AS (
    SELECT ts_code, pe_ratio, row_number() OVER (ORDER BY pe_ratio DESC NULLS LAST, ts_code) AS rank
    FROM quotes WHERE board = 'star' QUALIFY rank <= 200
)"""

_KLINE_MEASURE_COLUMNS = ", ".join(
    number(f"cells[{index}]") + f" AS {name}"
    for index, name in enumerate(FEED_MEASURES, start=2)
)
KLINE_LINES_CTE = f"""
kline_items AS (
    SELECT response_id, requested_code, ts_code,
        string_split(unnest(items), ',') AS cells, generate_subscripts(items, 1)::INTEGER AS line_no
    FROM (
        SELECT response_id, ts_code AS requested_code, doc ->> '$.data.code' AS ts_code,
            json_extract_string(doc, '$.data.klines[*]') AS items
        FROM {responses_subquery("kline_payloads")} WHERE http_status < 400 AND json_type(doc, '$.data.klines') = 'ARRAY'
    )
    WHERE ts_code IS NOT NULL
),
lines AS (
    SELECT response_id, line_no, requested_code, ts_code, cells[1] AS date_text,
        {parse_date_sql("cells[1]")} AS trade_date, {_KLINE_MEASURE_COLUMNS}
    FROM kline_items WHERE len(cells) <= 11
)"""

LATEST_LINE_PREDICATE = "row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY response_id DESC, line_no DESC) = 1"

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
FILE_LINES_CTE = rf"""
file_texts AS (
    SELECT file_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS place
    FROM (
        SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{{feff}}', ''), '\r?\n|\r$') AS texts
        FROM bar_files
    )
),
file_lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) AS line_no,
        [
            CASE WHEN regexp_full_match(field, '{_QUOTED_FIELD_PATTERN}') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '({_QUOTED_FIELD_PATTERN}|[^,]*),', 1)
        ] AS fields
    FROM file_texts WHERE line <> ''
)"""

_CSV_BAR_COLUMNS = ", ".join(
    f"nullif(fields[list_position(names, '{header.lower()}')], '') AS {name}"
    for name, header in CSV_HEADER_NAMES.items()
)
FILE_BARS_CTE = f"""
{FILE_LINES_CTE},
headers AS (SELECT file_id, [lower(field) FOR field IN fields] AS names FROM file_lines WHERE line_no = 1),
file_bars AS (SELECT file_id, {_CSV_BAR_COLUMNS} FROM file_lines JOIN headers USING (file_id) WHERE line_no > 1)"""
