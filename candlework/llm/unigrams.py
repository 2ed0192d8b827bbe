"""Word unigram model with add-one smoothing, used as a baseline for language model scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.batches import split_words
from candlework.llm.corpus import shuffle_cleanup
from candlework.llm.count_tables import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    count_keys,
    sum_by_document,
    get_training_texts,
)
from candlework.scratch import materialized

# Words are never empty, so this cannot collide with a real token.
_END_TOKEN = ""


def compute_unigram_scores(
    documents: DataFrame, is_train: Column, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return each document's ``n_tokens``, in-vocabulary ``n_known``, total ``train_tokens`` and log10 ``base_score``.

    Tokens are the ASCII-lowercased words of a text, followed by an end token. The model is trained on all documents
    where ``is_train`` is true. Edge cases are handled as in :func:`candlework.llm.ppm.compute_ppm_scores`.
    """
    texts = get_training_texts(documents, is_train)
    extractor = KeyExtractor(_extract_tokens, "STRING")
    with shuffle_cleanup(texts.sparkSession), materialized(
        count_keys(texts, extractor)
    ) as counts:
        total_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)
        ).first()
        log_prob = F.log10((F.col("n") + 1) / (total_tokens + vocab_size + 1))
        model = counts.select(
            "key", "n_all", log_prob.alias("base_score"), F.signum("n").alias("n_known")
        )
        doc_totals = sum_by_document(texts, extractor, model, broadcast_keys)
    return doc_totals.select(
        "doc_id",
        F.col("n_keys").alias("n_tokens"),
        F.col("n_known").cast("long"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _extract_tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    row_indices, words = split_words(pc.ascii_lower(texts))
    end_tokens = pa.repeat(_END_TOKEN, len(texts)).cast(words.type)
    sort_order = np.argsort(
        row_indices := np.append(row_indices, np.arange(len(texts))), kind="stable"
    )
    yield row_indices[sort_order], pa.concat_arrays([words, end_tokens]).take(
        sort_order
    )
