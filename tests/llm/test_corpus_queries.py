import re

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candlework.llm import queries
from candlework.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_rows_with_edge_cases,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["exact duplicates", "repeated passages"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )


def test_toxicity_model_is_accurate_on_holdout_set(spark, large_sample_dir):
    scored_df = queries.toxicity_scores(spark, large_sample_dir).where("held_out")
    labels_df = queries.read_table(spark, large_sample_dir, "labels")
    pairs = scored_df.join(labels_df, "doc_id").select("toxic", "predicted").collect()
    assert pairs.count((1, 1)) >= 9 * max(pairs.count((1, 0)), pairs.count((0, 1)), 1)


def test_language_mix_matches_target_shares_by_true_language(spark, sample_dir, capsys):
    rates_df = queries.language_mix(spark, sample_dir)
    rates_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    by_language = rates_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    ).groupBy("lang")
    token_counts = dict(
        by_language.agg(F.sum(F.col("rate") * F.col("n_tokens"))).collect()
    )
    shares = {
        language: count / sum(token_counts.values())
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id, 60, "xyzw" if doc_id % 2 else "aeghk")
        for doc_id in range(100)
    }
    # The insult is made up for the test.
    texts |= {
        doc_id: f"{generate_text(doc_id, 40, 'aeghk')} blockdolt"
        for doc_id in range(100, 140, 2)
    }
    texts |= {
        200: texts[0] + "\n",
        202: texts[2].upper(),
        204: None,
        206: "",
        208: generate_text("long", 3000, "aeghk"),
    }
    docs_df = make_documents_df(spark, make_rows_with_edge_cases(texts)).withColumn(
        "lang", F.expr("if(doc_id % 2 = 1, 'de', 'en')")
    )
    label_rows = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    spark.createDataFrame(label_rows, "doc_id BIGINT, toxic INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    input_columns = docs_df.columns
    remaining_ids = set(texts)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs_df.collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage[:3] == [set(range(100, 140, 2)), {0, 206}, {202}]
    assert dropped_by_stage[3] and all(
        doc_id % 2 for doc_id in dropped_by_stage[3] - {204}
    )
    assert not dropped_by_stage[4] and "sequence_id" in docs_df.columns


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
