import csv
import io
import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlework.functions.text import csv_fields, pad_code, text_lines, parse_jsonp
from candlework.functions.values import (
    finite,
    rounded_percent,
    to_day,
    to_number,
    utc_day,
)
from tests.odd_tables import INVALID_NUMBERS


def apply_column_function(spark, function, values, data_type="STRING") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place INT, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("value"))).collect())
    ]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_to_number_parses_only_finite_decimals(spark, either_mode):
    valid = {
        " 12.5 ": 12.5,
        "+3": 3.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1.5E+2": -150.0,
        "007": 7.0,
        "1.7e308": 1.7e308,
    }
    assert apply_column_function(spark, to_number, [*valid, *INVALID_NUMBERS]) == [
        *valid.values(),
        *[None] * len(INVALID_NUMBERS),
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.text("0123456789.+-eE \tdfxp", max_size=6), min_size=200, max_size=300)
)
def test_to_number_follows_decimal_grammar(spark, texts):
    def parse_expected(text: str) -> float | None:
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert apply_column_function(spark, to_number, texts) == [
        parse_expected(text) for text in texts
    ]


def test_to_day_parses_only_valid_yyyy_mm_dd_dates(spark, either_mode):
    invalid = [
        None,
        "",
        "2023-02-29",
        "2024-1-2",
        "2024/01/02",
        "20240102",
        "2024",
        "2024-01-02 10:00",
        "2024-01-02\n",
    ]
    assert apply_column_function(spark, to_day, [" 2024-02-29 ", *invalid]) == [
        date(2024, 2, 29),
        *[None] * len(invalid),
    ]


def test_finite_nulls_only_nan_and_infinity(spark, either_mode):
    finite_values = [0.0, -2.5, 5e-324, 1.7976931348623157e308]
    assert apply_column_function(
        spark, finite, [*finite_values, math.nan, math.inf, -math.inf, None], "DOUBLE"
    ) == [*finite_values, *[None] * 4]


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Shanghai"})
    timestamps = [
        datetime(2024, 12, 16, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    assert apply_column_function(spark, utc_day, timestamps, "TIMESTAMP") == [
        date(2024, 12, 16),
        date(1969, 12, 31),
    ]


def test_percentages_round_half_to_even(spark):
    assert apply_column_function(
        spark, lambda numerator: rounded_percent(numerator, F.lit(800)), [1, 3], "INT"
    ) == [0.12, 0.38]
    assert apply_column_function(
        spark, lambda denominator: rounded_percent(F.lit(0), denominator), [0], "INT"
    ) == [None]


def test_pad_code_zero_pads_without_truncating(spark):
    assert apply_column_function(spark, pad_code, ["1", "688001", "1234567", None]) == [
        "000001",
        "688001",
        "1234567",
        None,
    ]


def test_parse_jsonp_unwraps_callback_and_requires_strict_json(spark):
    # All response bodies, valid and malformed, are synthetic.
    valid = ['cb({"a":"}"});', '/**/ cb(\n{ "a" :\n"}" }\n);']
    invalid = [
        '{"a":"}"',
        '{"a":1} {"a":2}',
        '{"a":1}}',
        "{'a':1}",
        '{"a":NaN}',
        "no braces",
    ]
    invalid += [
        '{"a":1},"k":{"a":2}',
        '{"a":1}],"k":[{"a":2}',
        '{"a":1},"is_valid":true}',
    ]
    parsed = apply_column_function(
        spark, lambda body: parse_jsonp(body, "a STRING"), valid + invalid
    )
    assert [result.json.a for result in parsed[:2]] == ["}", "}"]
    assert [result.is_valid for result in parsed] == [True] * len(valid) + [None] * len(
        invalid
    )


def test_text_lines_strips_bom_and_drops_empty_lines(spark):
    assert apply_column_function(
        spark, text_lines, ["\ufeffa\r\n\r\n b \nc\r", ""]
    ) == [["a", " b ", "c"], []]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a, "\\科', max_size=5), min_size=1, max_size=5),
        min_size=50,
        max_size=80,
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    assert (
        apply_column_function(spark, csv_fields, buffer.getvalue().splitlines())
        == records
    )
