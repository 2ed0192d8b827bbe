from datetime import date
from types import SimpleNamespace

import pytest

from candlework.operators.csv_files import parse_csv_bodies, infer_column_types
from candlework.plans.export import export_bars
from candlework.schema import CSV_HEADER_NAMES
from candlework.scratch import materialize, materialized, get_checkpoint_dir
from candlework.sources.csv import (
    read_bars_csv,
    read_csv_with_inferred_schema,
    read_mixed_csv,
    read_typed_csv,
    write_bars_csv,
    write_csv,
)
from candlework.sources.filesystem import Location
from candlework.sources.tables import (
    OccupiedPathError,
    UnreadableTableError,
    read_landed,
    stream_landed,
    write_parquet,
)
from tests.builders import (
    CSV_HEADER,
    make_bar,
    nth_day,
    frame,
    make_raw_bar,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import CSV_BODIES


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_csv_columns_are_read_by_name_as_strings(spark, tmp_path, encoding, newline):
    (tmp_path / "bars.csv").write_text(
        'code,Name,Close\n000001,"a, ""b""", 7 \n', encoding, newline=newline
    )
    assert collect_sorted_rows(
        read_bars_csv(spark, str(tmp_path)), "ts_code", "close", "open"
    ) == [("000001", " 7 ", None)]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("Code,Open,Close\nA,1,2\n")
    (tmp_path / "two.csv").write_text("Code,Close,Open\nB,2,1\n")
    for read in (read_bars_csv, read_mixed_csv):
        assert collect_sorted_rows(read(spark, str(tmp_path)), "ts_code", "close") == [
            ("A", "2"),
            ("B", "2"),
        ]


def test_missing_csv_or_unrecognized_header_raises(spark, tmp_path):
    with pytest.raises(UnreadableTableError, match="Cannot read"):
        read_bars_csv(spark, str(tmp_path / "absent"))
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(UnreadableTableError, match="none of the columns"):
        read_bars_csv(spark, str(tmp_path))


def test_read_mixed_csv_matches_parsed_bodies_when_files_are_split(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    bodies = [
        *filter(None, CSV_BODIES),
        "",
        "Close,Code\n" + "".join(f"{i},c{i}\n" for i in range(2000)),
    ]
    for file_id, body in enumerate(bodies):
        (tmp_path / f"{file_id}.csv").write_bytes(body.encode())
    files_df = spark.createDataFrame(
        list(enumerate(bodies)), "file_id BIGINT, body STRING"
    )
    assert_same_rows(
        read_mixed_csv(spark, str(tmp_path)).drop("file_name"),
        parse_csv_bodies(files_df).select(*CSV_HEADER_NAMES),
    )


def test_profile_flags_leading_zeros_dropped_by_schema_inference(spark, tmp_path):
    body = "Code,Date,Close,Note,Unused\n000001,2024-01-02,1.5,x,\n688001,2024-01-03,2,3,\n"
    (tmp_path / "bars.csv").write_text(body)
    assert collect_sorted_rows(
        read_csv_with_inferred_schema(spark, str(tmp_path)), "Code", "Date"
    )[0] == (1, nth_day(2))
    profile_df = infer_column_types(
        spark.createDataFrame([(1, body)], "file_id BIGINT, body STRING")
    )
    assert [row[2:] for row in collect_sorted_rows(profile_df)] == [
        ("Code", "integer", 2, True),
        ("Date", "date", 2, False),
        ("Close", "double", 2, False),
        ("Note", "string", 2, False),
        ("Unused", "string", 0, False),
    ]


def test_csv_round_trip_preserves_raw_bars(spark, odd_dir, tmp_path):
    codes = [
        "a\r\nb",
        "\n",
        '\n\n",\n',
        "a\rb",
        "\\",
        'a\\"',
        '"',
        '""',
        " ",
        ' "a" ',
        "\ufeffa",
    ]
    extra_rows = [
        make_raw_bar(-i, code, nth_day(1), code, turnover_rate=code)
        for i, code in enumerate(codes)
    ]
    raw_df = (
        read_landed(spark, odd_dir, "raw_bars")
        .union(frame(spark, "raw_bars", extra_rows))
        .drop("loaded_at")
    )
    write_bars_csv(raw_df, str(tmp_path / "bars"), with_row_id=True)
    assert_same_rows(read_bars_csv(spark, str(tmp_path / "bars")), raw_df)


def test_export_overwrites_previous_output_and_skips_empty_input(spark, tmp_path):
    export_dir = tmp_path / "export"
    assert export_bars(frame(spark, "bar_history", []), str(export_dir)).isEmpty()
    assert not export_dir.exists()
    export_bars(
        frame(spark, "bar_history", [make_bar(1, "old", nth_day(1), 1.0)]),
        str(export_dir),
    )
    exported_df = export_bars(
        frame(spark, "bar_history", [make_bar(1, " 01", None, 0.1 + 0.2, open=None)]),
        str(export_dir),
    )
    assert collect_sorted_rows(
        exported_df, "ts_code", "trade_date", "open", "close"
    ) == [(" 01", None, None, 0.1 + 0.2)]
    lines = {
        line
        for part_file in export_dir.glob("*.csv")
        for line in part_file.read_text().splitlines()
    }
    assert lines == {CSV_HEADER, " 01,,,0.30000000000000004" + ",1.0" * 8}


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_writers_only_overwrite_previous_output(spark, tmp_path, write):
    (tmp_path / "table" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        write(spark.range(3), str(tmp_path / "table"))
    unrelated_file = tmp_path / "table" / "prices.txt"
    unrelated_file.write_text("kept")
    for conflicting_path in (tmp_path, tmp_path / "table", unrelated_file):
        with pytest.raises(OccupiedPathError, match="Will not replace"):
            write(spark.range(3), str(conflicting_path))
    assert unrelated_file.read_text() == "kept"


@pytest.mark.parametrize("read", [read_landed, stream_landed])
def test_missing_table_raises_instead_of_reading_as_empty(spark, tmp_path, read):
    with pytest.raises(UnreadableTableError, match="no landed table"):
        read(spark, str(tmp_path), "raw_bars")


def test_export_preserves_extreme_values(spark, tmp_path):
    values = [
        (date.min, 5e-324),
        (date(1582, 10, 10), -1.7976931348623157e308),
        (date.max, 2e23),
    ]
    rows = [
        make_bar(row_id, code, *values[row_id % 3])
        for row_id, code in enumerate(["a\r\nb", "#", '"', "\\", " "])
    ]
    typed_df = frame(spark, "bar_history", [*rows, {"row_id": 9}])
    assert_same_rows(
        export_bars(typed_df, str(tmp_path / "export")),
        typed_df.select(*CSV_HEADER_NAMES),
    )


def test_malformed_export_raises_instead_of_reading_nulls(spark, tmp_path):
    # The malformed record is synthetic test data.
    (tmp_path / "part.csv").write_text(f"{CSV_HEADER}\nA,2024-01-02,1,one{',1' * 8}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_typed_csv(spark, str(tmp_path)).collect()


def test_materialized_context_deletes_files_on_error(spark):
    with pytest.raises(InterruptedError), materialized(spark.range(9)) as df:
        files = [Location(spark, path) for path in df.inputFiles()]
        assert df.count() == 9 and all(file.exists() for file in files)
        raise InterruptedError
    assert files and not any(file.exists() for file in files)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(9)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
