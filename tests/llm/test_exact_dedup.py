import hashlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlework.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_rows_with_edge_cases,
    split_words,
)

LONG_TEXT = generate_text("long", 200_000)
TEXTS = {
    9: "a b",
    3: "ab",
    4: "a\tb",
    5: "A b",
    6: "a b",
    7: None,
    8: "",
    2: " \x0b\x0c\r\n",
    -1: "é é",
    10: LONG_TEXT,
    11: LONG_TEXT + "\n",
    12: LONG_TEXT + "x",
}


def write_documents(directory, file_name, rows):
    directory.mkdir(exist_ok=True)
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "digest": pa.string()}
    )
    pq.write_table(
        pa.Table.from_pylist(
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
        ),
        directory / file_name,
    )


def reference_exact_dedup(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_groups_duplicates_and_keeps_longest_text_then_lowest_id(spark, tmp_path):
    write_documents(
        tmp_path / "landed files", "part [1].parquet", make_rows_with_edge_cases(TEXTS)
    )
    rows = (
        ExactDeduplicator(spark, str(tmp_path / "job"))
        .catch_up(str(tmp_path / "landed files"))
        .collect()
    )
    assert sorted(row[:4] for row in rows) == reference_exact_dedup(TEXTS)
    assert all(
        row.digest
        == hashlib.sha256("".join(split_words(TEXTS[row.doc_id])).encode()).digest()
        for row in rows
    )


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path
):
    def make_job():
        return ExactDeduplicator(
            spark, str(tmp_path / "job"), digest=lambda content: F.lit(b"same")
        )

    first = {5: "ab", 6: "cd"}
    second = {1: "a b", 2: "", 3: "c d"}
    third = {0: "cd", 7: " ", 8: "ef"}
    source_dir = tmp_path / "source"
    write_documents(source_dir, "1.parquet", first.items())
    make_job().catch_up(str(source_dir))
    write_documents(source_dir, "2.parquet", second.items())
    write_documents(source_dir, "3.parquet", third.items())
    assert sorted(
        row[:4] for row in make_job().catch_up(str(source_dir), 1).collect()
    ) == reference_exact_dedup(first | second | third)

    offset_log = (tmp_path / "job/state/offsets/1").read_text()
    assert (
        "RocksDBStateStoreProvider" in offset_log
        and '"batchWatermarkMs":0' in offset_log
    )


def test_drop_exact_duplicates_keeps_all_columns_and_one_row_per_group(spark):
    docs_df = make_documents_df(
        spark, make_rows_with_edge_cases({1: "x  y", 2: "xy", 3: None, 4: "z"})
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        (row.doc_id, row.text, row.digest) for row in deduplicated_df.collect()
    ) == [
        (1, "x  y", "extra"),
        (3, None, "extra"),
        (4, "z", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0
