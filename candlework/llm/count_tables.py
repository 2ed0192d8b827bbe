"""Count the words or byte n-grams of a corpus, and sum per-occurrence values by document.

A count table grows with the corpus, so it is never broadcast in full. A bounded number of its most frequent
keys are broadcast, which resolves most occurrences map-side. The remaining occurrences use a shuffle join
with the table. Their keys are rare by construction, so that join has no hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.batches import build_list_array, iter_text_slices
from candlework.llm.corpus import deduplicate_by_id, sanitize_text
from candlework.scratch import materialize, materialized

MAX_BROADCAST_KEYS = 400_000
_MAX_BROADCAST_KEY_BYTES = 64
# A task merges partial counts across slices and flushes them once they exceed this many keys.
_MERGE_THRESHOLD_KEYS = 1_000_000


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys from texts. ``find`` yields each occurrence's row index and key, in order and in bounded chunks."""

    find: Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]
    sql_type: str


def get_training_texts(documents_df: DataFrame, is_train: Column) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and a ``train`` flag. Null flags become false."""
    flagged_df = deduplicate_by_id(
        documents_df.select(
            F.col("doc_id").cast("long"), "text", is_train.alias("train")
        )
    )
    return flagged_df.withColumns(
        {"text": sanitize_text(), "train": F.coalesce("train", F.lit(False))}
    )


def count_keys(texts_df: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Count the occurrences of each ``key`` in all texts (``n_all``) and in the training texts (``n``)."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = grouped.aggregate([("n", "sum"), ("n_all", "sum")])
        return pa.table(
            {"key": sums["key"], "n": sums["n_sum"], "n_all": sums["n_all_sum"]}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in iter_text_slices(batch["text"])
            ):
                train_flags = chunk["train"].cast(pa.int64()).to_numpy()
                for row_indices, keys in extractor.find(chunk["text"]):
                    occurrences = pa.table(
                        {
                            "key": keys,
                            "n": train_flags[row_indices],
                            "n_all": np.ones(len(row_indices), np.int64),
                        }
                    )
                    buffer = [merge_counts([*buffer, occurrences])]
                    if len(buffer[0]) > _MERGE_THRESHOLD_KEYS:
                        yield from buffer.pop().to_batches(2**16)
        for counts in buffer:
            yield from counts.to_batches(2**16)

    partial_counts_df = texts_df.select("text", "train").mapInArrow(
        count_partition, f"key {extractor.sql_type}, n BIGINT, n_all BIGINT"
    )
    return partial_counts_df.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("n_all").alias("n_all")
    )


def sum_by_document(
    texts_df: DataFrame,
    extractor: KeyExtractor,
    lookup_df: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """For each ``doc_id``, count key occurrences as ``n_keys`` and sum each lookup value column over them.

    ``lookup_df`` must be materialized and have ``key``, ``n_all`` and value columns of type double. The result
    is also materialized.
    """
    value_cols = [name for name in lookup_df.columns if name not in ("key", "n_all")]
    broadcast_lookup = texts_df.sparkSession.sparkContext.broadcast(
        _select_most_frequent(lookup_df, max_broadcast_keys).drop("n_all").toArrow()
    )

    def sum_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_keys = broadcast_lookup.value["key"].combine_chunks()
        values = {
            name: np.append(broadcast_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in iter_text_slices(batch["text"])
            ):
                for row_indices, keys in extractor.find(chunk["text"]):
                    lookup_indices = (
                        pc.index_in(keys, value_set=frequent_keys)
                        .fill_null(len(frequent_keys))
                        .to_numpy()
                    )
                    rare_indices = np.flatnonzero(lookup_indices == len(frequent_keys))
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "n_keys": np.bincount(row_indices, minlength=len(chunk)),
                            "rare": build_list_array(
                                keys.take(rare_indices),
                                np.bincount(
                                    row_indices[rare_indices], minlength=len(chunk)
                                ),
                            ),
                            **{
                                name: np.bincount(
                                    row_indices,
                                    values[name][lookup_indices],
                                    len(chunk),
                                )
                                for name in value_cols
                            },
                        }
                    )

    schema = (
        f"doc_id BIGINT, n_keys BIGINT, rare ARRAY<{extractor.sql_type}>"
        + "".join(f", {name} DOUBLE" for name in value_cols)
    )
    with materialized(
        texts_df.select("doc_id", "text").mapInArrow(sum_frequent_keys, schema)
    ) as partial_sums_df:
        rare_values_df = (
            partial_sums_df.select("doc_id", F.explode("rare").alias("key"))
            .join(lookup_df, "key")
            .select("doc_id", *value_cols)
        )
        combined_df = partial_sums_df.drop("rare").unionByName(
            rare_values_df, allowMissingColumns=True
        )
        sums_df = materialize(
            combined_df.groupBy("doc_id").agg(
                *(F.sum(name).alias(name) for name in ("n_keys", *value_cols))
            )
        )
    broadcast_lookup.unpersist()
    return sums_df


def _select_most_frequent(counts_df: DataFrame, max_keys: int) -> DataFrame:
    """Select at most ``max_keys`` of the most frequent short keys, taking only whole log-frequency buckets.

    There are fewer than 512 buckets, so their sizes are safe to collect.
    """
    short_keys_df = counts_df.filter(
        F.octet_length(F.col("key").cast("string")) <= _MAX_BROADCAST_KEY_BYTES
    )
    bucket = F.floor(8 * F.log2("n_all"))
    for bucket_id, bucket_size in sorted(
        short_keys_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (max_keys := max_keys - bucket_size) < 0:
            return short_keys_df.filter(bucket > bucket_id)
    return short_keys_df
