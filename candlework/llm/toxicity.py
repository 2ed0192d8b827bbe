"""Document toxicity scoring with the string-kernel classifier in :mod:`candlework.llm.insult_model`.

The model is fitted on a bounded sample of labelled texts and is only a few kilobytes. Scoring processes the full
text of every document and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlework.llm.batches import iter_text_slices
from candlework.llm.corpus import broadcast_if_small, sanitize_text
from candlework.llm.insult_model import NUM_LANDMARKS, InsultModel
from candlework.operators.relational import union_all
from candlework.scratch import materialized

TOXICITY_THRESHOLD = 0.5
MAX_SAMPLE_ROWS = 4000
MAX_SAMPLE_CHARS = 16_000_000
# Most of the sample budget goes to non-toxic texts, since many are needed to cover benign words that resemble insults.
_TOXIC_FRACTION = 0.25
_DOUBLE_LIST_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "landmarks": pa.list_(pa.string()),
        "coefficients": _DOUBLE_LIST_TYPE,
        "calibration": _DOUBLE_LIST_TYPE,
    }
)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = MAX_SAMPLE_ROWS,
    sample_chars: int = MAX_SAMPLE_CHARS,
    n_landmarks: int = NUM_LANDMARKS,
) -> InsultModel:
    """Fit a model on documents or single sentences, joined on ``doc_id`` to their ``toxic`` labels (1 or 0).

    Sampling is hash-based and takes at most ``sample_rows`` untruncated texts per class and ``sample_chars``
    characters in total. Null labels are ignored, and a document with conflicting labels is treated as toxic. If there
    are no toxic examples, the model classifies every text as non-toxic.
    """
    labels_df = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    labels_df, hash_order = labels_df.toDF("doc_id", "toxic"), [
        F.xxhash64("doc_id"),
        "doc_id",
    ]
    class_samples = [
        labels_df.where(F.col("toxic") == label).orderBy(*hash_order).limit(sample_rows)
        for label in (True, False)
    ]
    char_budget = sample_chars * F.when(F.col("toxic"), _TOXIC_FRACTION).otherwise(
        1 - _TOXIC_FRACTION
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            sample = pa.concat_batches(batch_list).sort_by(
                [("text", "ascending"), ("toxic", "ascending")]
            )
            model = InsultModel.fit(
                sample["text"],
                sample["toxic"].to_numpy(zero_copy_only=False),
                n_landmarks,
            )
            yield pa.RecordBatch.from_pylist([asdict(model)], _MODEL_SCHEMA)

    with materialized(union_all(class_samples)) as sampled_labels:
        texts = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        with materialized(
            texts.withColumn("text", sanitize_text()).distinct()
        ) as candidates:
            sizes = candidates.groupBy("doc_id", "toxic").agg(
                F.sum(F.length("text") + 1).alias("size")
            )
            running_size = F.sum("size").over(
                Window.partitionBy("toxic").orderBy(*hash_order)
            )
            within_budget = (
                sizes.where(F.col("size") <= char_budget)
                .withColumn("used", running_size)
                .where(F.col("used") <= char_budget)
            )
            with materialized(
                candidates.join(within_budget, "doc_id", "left_semi")
            ) as sample:
                model_rows = (
                    sample.coalesce(1)
                    .mapInArrow(fit_partition, from_arrow_schema(_MODEL_SCHEMA))
                    .collect()
                )
    return InsultModel(*model_rows[0]) if model_rows else InsultModel()


def predict_toxicity(model: InsultModel, text_col: str = "text") -> Column:
    """Return a column with the probability that the full text in ``text_col`` is toxic.

    The score depends only on that text, so duplicate rows get the same score and nulls elsewhere have no effect.
    Null or empty text gets the same low score as text without insults.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *(model.score(texts[rows]) for rows in iter_text_slices(texts))]
            )
        )

    return F.arrow_udf(score, "double")(sanitize_text(text_col))


def drop_toxic(
    documents: DataFrame, model: InsultModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose :func:`predict_toxicity` score is below the threshold, with all columns. Input may be empty."""
    return documents.where(predict_toxicity(model) < threshold)
