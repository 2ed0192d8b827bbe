"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a session, the previous stage's output, and the data directory, from which it may read
``labels``. All but the last preserve their input columns. Edge cases follow each stage's operator: null text is
treated as empty, and from exact deduplication onward IDs are unique and non-null.
"""

from pyspark.sql import DataFrame, SparkSession

from candlework.llm import exact_dedup, mixing, queries, simhash, toxicity
from candlework.scratch import ScratchTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    return toxicity.drop_toxic(
        docs,
        queries.train_toxicity_model(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample with the target language mix. Rates are capped at 1 to avoid reintroducing duplicates."""
    labels_df = queries.read_table(spark, sf_dir, "labels")
    return mixing.resample(
        docs, queries.fit_language_rates(docs, labels_df, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its position in a 4,096-token sequence."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, keeping each output as Parquet until the next is written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = current_table.rows
        previous_table = current_table
    return docs
