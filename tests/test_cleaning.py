import csv

import pytest
from pyspark.sql import functions as F

from candlework.operators.bars import cast_bars
from candlework.operators.cleaning import (
    CHECKED_COLUMNS,
    FillLimits,
    get_allowed_fills,
    audit_fills,
    build_missing_report,
)
from candlework.operators.revisions import deduplicate, build_version_history
from candlework.plans.clean import quarantine_rejects, run_cleaning
from candlework.sources.csv import read_bars_csv
from tests.builders import (
    CSV_HEADER,
    LANDED_AT,
    nth_day,
    frame,
    make_raw_bar,
    collect_sorted_rows,
)

BARS_CSV = f"""{CSV_HEADER}
688001,2024-01-02,,10,11,9,100,1000,1,1,1,1
688001,2024-01-03,10,11,12,10,200,2200,1,1,1,1
688001,2024-01-04,99,0,99,99,50,0,1,1,1,1
688001,2024-01-05,-,12,,11,0,,1,1,1,1
688001,2024-01-08,12,,13,11,300,3600,1,1,1,1
688001,2024-01-09,12,13,14,12,,3900,1,1,1,1
000002,2024-01-03,,20,21,19,10,200,1,,1,1
000002,2024-01-04,20,21,22,20,-5,100,1,1,1,1
"""
ALWAYS_FILL_LIMITS = FillLimits(100, 100)


@pytest.fixture
def source(tmp_path) -> str:
    path = tmp_path / "bars.csv"
    path.write_text(BARS_CSV, encoding="utf-8-sig")
    return str(path)


def test_skips_fills_when_missing_rate_exceeds_threshold(spark, source, tmp_path):
    result = run_cleaning(
        spark, source, str(tmp_path / "cleaned"), str(tmp_path / "report")
    )
    assert (result.rows_read, result.rows_written) == (8, 4)
    assert [name for name, applied in result.fills.items() if applied] == ["low"]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "cleaned")),
        "ts_code",
        "close",
        "open",
        "high",
        "turnover",
    ) == [
        ("000002", 20.0, None, 21.0, 200.0),
        ("688001", 10.0, None, 11.0, 1000.0),
        ("688001", 11.0, 10.0, 12.0, 2200.0),
        ("688001", 12.0, None, None, None),
    ]
    (part_file,) = (tmp_path / "report").glob("*.csv")
    header, values = csv.reader(part_file.read_text().splitlines())
    assert header == [
        f"{name}_missing_{metric}"
        for metric in ("count", "percent")
        for name in CHECKED_COLUMNS
    ]
    assert list(map(float, values)) == [
        3,
        1,
        1,
        0,
        1,
        1,
        1,
        0,
        37.5,
        12.5,
        12.5,
        0,
        12.5,
        12.5,
        12.5,
        0,
    ]


def test_forward_fill_uses_valid_rows_and_preserves_leading_nulls(
    spark, source, tmp_path
):
    result = run_cleaning(
        spark,
        source,
        str(tmp_path / "cleaned"),
        str(tmp_path / "report"),
        ALWAYS_FILL_LIMITS,
    )
    assert collect_sorted_rows(
        result.cleaned, "ts_code", "close", "open", "high", "turnover"
    ) == [
        ("000002", 20.0, None, 21.0, 200.0),
        ("688001", 10.0, None, 11.0, 1000.0),
        ("688001", 11.0, 10.0, 12.0, 2200.0),
        ("688001", 12.0, 10.0, 12.0, 0.0),
    ]


def test_audit_counts_null_and_filled_values(spark, source):
    audit_df = audit_fills(
        cast_bars(read_bars_csv(spark, source)), ALWAYS_FILL_LIMITS
    ).filter("n_null > 0")
    assert collect_sorted_rows(audit_df, "column_name", "n_null", "n_filled") == [
        ("high", 1, 1),
        ("open", 3, 1),
        ("turnover", 1, 1),
    ]


@pytest.mark.parametrize(
    ("n_rows", "nulls", "shut"),
    [
        (100, {"open": 5}, []),
        (100, {"open": 6, "high": 1}, ["open"]),
        (100, {"volume": 2, "turnover": 1}, ["volume", "turnover"]),
        (20_000, {"turnover": 201}, []),
        (20_000, {"turnover": 202}, ["volume", "turnover"]),
    ],
)
def test_fill_thresholds_are_inclusive_after_rounding(spark, n_rows, nulls, shut):
    columns = [
        F.when(F.col("id") >= nulls.get(name, 0), 1.0).alias(name)
        for name in CHECKED_COLUMNS
    ]
    allowed_fills = get_allowed_fills(
        build_missing_report(spark.range(n_rows).select(*columns))
    )
    assert [
        name for name, is_allowed in allowed_fills.items() if not is_allowed
    ] == shut


def test_quarantines_rejected_rows_with_all_columns_and_reason(spark, source, tmp_path):
    raw_df = read_bars_csv(spark, source)
    quarantine_rejects(raw_df, str(tmp_path / "rejects"))
    quarantined_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert quarantined_df.columns == [*raw_df.columns, "reason"]
    assert collect_sorted_rows(quarantined_df, "row_id", "reason") == [
        (2, "close_not_positive"),
        (4, "close_missing"),
        (5, "volume_missing"),
        (7, "volume_negative"),
    ]


def test_reverting_to_previous_value_starts_new_version(spark):
    closes = ["10", "10.0", "11", "10", "-", None]
    raw_rows = [
        make_raw_bar(i, "A", nth_day(1), close, loaded_at=LANDED_AT.replace(minute=i))
        for i, close in enumerate(closes)
    ]
    typed_df = cast_bars(frame(spark, "raw_bars", raw_rows * 2))
    versions_df = build_version_history(typed_df).select(
        "version_no", "close", F.minute("valid_from"), F.minute("valid_to")
    )
    assert sorted(versions_df.collect()) == [
        (1, 10.0, 0, 2),
        (2, 11.0, 2, 3),
        (3, 10.0, 3, 4),
        (4, None, 4, None),
    ]
    assert collect_sorted_rows(
        deduplicate(typed_df), "row_id", "n_versions", "close"
    ) == [(5, 6, None)]
