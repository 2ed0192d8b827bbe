"""Data skew tests: a third of the rows share one hot key, and no task may receive them all, even without AQE."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from candlework.llm.corpus import skew_join_groups, deduplicate_by_id
from candlework.llm.exact_dedup import find_exact_duplicates
from candlework.llm.simhash import find_simhash_components

ROWS, PARTS = 3000, 4
HOT_GROUP_SIZE = ROWS // 3


@pytest.fixture(autouse=True)
def plain_shuffles(few_partitions, configure) -> None:
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def make_skewed_ids_df(spark: SparkSession) -> DataFrame:
    """Build ``id`` and ``original`` rows. Every third row duplicates row 0, and a tenth of the rest form duplicate pairs."""
    row_id = F.col("id")
    original_id = (
        F.when(row_id % 3 == 0, 0).when(row_id % 30 == 2, row_id - 1).otherwise(row_id)
    )
    return spark.range(ROWS, numPartitions=PARTS).withColumn("original", original_id)


def make_skewed_corpus(spark: SparkSession) -> DataFrame:
    return make_skewed_ids_df(spark).select(
        F.col("id").alias("doc_id"),
        F.md5(F.col("original").cast("string")).alias("text"),
    )


def run_with_max_shuffle_read(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[Row], int]:
    """Run a job and return its sorted rows and the maximum number of shuffle records read by any one task."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    rows = sorted(job().collect())
    jvm_context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    summaries = [
        jvm_context.statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stage_ids
    ]
    return rows, max(
        summary.get().shuffleReadMetrics().readRecords().head()
        for summary in summaries
        if summary.isDefined()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(spark, how):
    skewed_df = make_skewed_ids_df(spark)
    groups_df = (
        skewed_df.groupBy("original").agg(F.count("*").alias("size")).filter("size > 1")
    )
    actual, max_shuffle_read = run_with_max_shuffle_read(
        spark, lambda: skew_join_groups(skewed_df, groups_df, "original", how=how)
    )
    assert actual == sorted(skewed_df.join(groups_df, "original", how).collect())
    assert 0 < max_shuffle_read < HOT_GROUP_SIZE


def test_deduplicating_hot_id_does_not_shuffle_other_documents(spark):
    docs_df = make_skewed_corpus(spark).withColumn(
        "doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(F.col("doc_id"))
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    actual, max_shuffle_read = run_with_max_shuffle_read(spark, lambda: deduplicated_df)
    assert actual == sorted(docs_df.distinct().collect())
    assert 0 < max_shuffle_read <= PARTS


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_exact_dedup_distributes_hot_group_across_tasks(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("candlework.llm.exact_dedup._BROADCAST_BYTES", broadcast_bytes)
    make_skewed_corpus(spark).write.parquet(source_path := str(tmp_path / "documents"))
    actual, max_shuffle_read = run_with_max_shuffle_read(
        spark,
        lambda: find_exact_duplicates(spark, source_path).select("doc_id", "keep_id"),
    )
    assert actual == make_skewed_ids_df(spark).collect()
    assert 0 < max_shuffle_read < HOT_GROUP_SIZE


def test_simhash_distributes_hot_fingerprint_across_tasks(spark):
    actual, max_shuffle_read = run_with_max_shuffle_read(
        spark,
        lambda: find_simhash_components(make_skewed_corpus(spark)).drop("fingerprint"),
    )
    assert actual == make_skewed_ids_df(spark).collect()
    assert 0 < max_shuffle_read < HOT_GROUP_SIZE
