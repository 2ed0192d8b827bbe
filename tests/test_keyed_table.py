from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StringType

from candlework.schema import build_schema
from candlework.sources.filesystem import Location
from candlework.sources.keyed_table import KeyedTable
from tests.builders import collect_sorted_rows

NOTES_SCHEMA = build_schema(key=StringType(), version=LongType(), note=StringType())


def make_notes_df(spark, *rows):
    return spark.createDataFrame(list(rows), NOTES_SCHEMA).coalesce(1)


def generate_notes_df(spark, count):
    return spark.range(count).selectExpr(
        "string(id) AS key", "id AS version", "sha(string(id)) AS note"
    )


def get_input_partitions(df):
    return {"/".join(Path(path).parts[-3:-1]) for path in df.inputFiles()}


@pytest.mark.parametrize(
    ("version", "winner"), [(["version"], "newer"), ([], "merged last")]
)
def test_deduplicates_by_version_or_falls_back_to_merge_order(
    spark, tmp_path, version, winner
):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"], version, buckets=1)
    assert not table.exists() and table.read().isEmpty()
    table.merge(make_notes_df(spark, ("a", 2, "newer"), ("b", 1, "kept")))
    table.merge(make_notes_df(spark, ("a", 1, "merged last"), ("c", 1, None)))
    expected = [("a", winner), ("b", "kept"), ("c", None)]
    assert collect_sorted_rows(table.read(), "key", "note") == expected
    assert collect_sorted_rows(
        table.read(matching=spark.createDataFrame([("a",)], "key STRING")), "note"
    ) == [(winner,)]

    table.compact()
    assert collect_sorted_rows(table.read(), "key", "note") == expected
    assert [Path(path).name for path in table.superseded()] == ["commit=0", "commit=1"]


def test_incomplete_merge_is_ignored_and_its_directory_is_not_reused(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    table.merge(make_notes_df(spark, ("a", 1, "whole")))
    table.merge(make_notes_df(spark, ("a", 2, "torn")))
    manifest = Location(spark, f"{tmp_path}/_live-0")
    manifest.write_text(manifest.read_text()[:9])
    reopened_table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"], buckets=3)
    reopened_table.merge(make_notes_df(spark, ("b", 3, "later")))
    keys_df = make_notes_df(spark, ("a", 0, None), ("b", 0, None)).select("key")
    assert collect_sorted_rows(
        reopened_table.read(matching=keys_df), "key", "note"
    ) == [
        ("a", "whole"),
        ("b", "later"),
    ]
    assert reopened_table.superseded() == [f"{tmp_path}/commit=1"]


def test_single_key_merge_reads_and_compacts_only_its_bucket(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    table.replace(generate_notes_df(spark, 160))
    update_df = make_notes_df(spark, ("7", 0, "new"))
    (updated_partition,) = get_input_partitions(table.merge(update_df))
    assert get_input_partitions(table.read(matching=update_df.select("key"))) == {
        updated_partition,
        updated_partition.replace("commit=1", "commit=0"),
    }
    table.read().explain()
    assert "Exchange hash" not in capsys.readouterr().out

    table.merge(update_df)
    assert [
        name for name in get_input_partitions(table.read()) if "commit=0" not in name
    ] == [updated_partition.replace("=1/", "=3/")]
    assert table.read().count() == 160 and collect_sorted_rows(
        table.read().filter("note = 'new'"), "key"
    ) == [("7",)]


def test_empty_merge_leaves_files_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["key"])
    table.merge(make_notes_df(spark, ("a", 1, None)))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert table.merge(make_notes_df(spark)).isEmpty()
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_small_merges_keep_commit_count_bounded_without_rewriting_large_base(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["key"], max_change_sets=3, buckets=1
    )
    table.replace(generate_notes_df(spark, 20_000))
    for i in range(9):
        previous_snapshot = table.read()
        table.merge(make_notes_df(spark, ("0", 0, f"merge {i}"), (f"new {i}", 0, None)))
        assert len(list(tmp_path.glob("commit=*"))) <= 5
    assert (previous_snapshot.count(), table.read().count()) == (20_008, 20_009)
    assert collect_sorted_rows(table.read().filter("key = '0'"), "note") == [
        ("merge 8",)
    ]
    assert "commit=0/bucket=0" in get_input_partitions(table.read())
