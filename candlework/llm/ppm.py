"""Score documents with prediction by partial matching (PPM; Cleary and Witten, 1984; method C of Moffat, 1990).

The model is a trie of byte contexts, each storing counts of the bytes that followed it in training. A byte is
predicted from its longest context. If the byte was never seen in that context, the coder applies an escape
probability and backs off to the next shorter context, excluding the bytes already ruled out. After the empty
context, it falls back to a uniform distribution over the remaining bytes.

The model is pretrained, so a byte's code length depends only on its n-gram (the context plus the byte). The trie
is partitioned into subtrees at depth two. Each subtree is built in a task, under the small broadcast top levels of
the trie, and scores every corpus n-gram that belongs to it. No task holds the whole trie.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.corpus import shuffle_cleanup
from candlework.llm.count_tables import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    count_keys,
    sum_by_document,
    get_training_texts,
)
from candlework.scratch import materialized
from candlework.session import get_shuffle_partitions

ORDER = 4
# This byte never occurs in valid UTF-8. It pads the context at the start of a text and marks the end of the text.
BOUNDARY = b"\xff"
_GRAMS_AT_ONCE = 2**21


def compute_ppm_scores(
    documents: DataFrame,
    train: Column,
    order: int = ORDER,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return each document's ``n_bytes``, ``score`` (log10 probability) and ``bits_per_byte``.

    The model uses contexts of up to ``order`` bytes and is trained on the documents where ``train`` is true. Text
    is normalized by lowercasing ASCII letters, joining words with single spaces and appending an end-of-text byte.
    ``max_broadcast_keys`` limits how much of the model is broadcast; it does not affect the scores.

    Null or empty text is scored as just the end-of-text byte, and long texts are never truncated. With no training
    documents, all bytes are equally likely. Rows with a null id are dropped, rows sharing an id are treated as one
    document, and other columns are ignored. Empty input returns an empty result.
    """
    if not 2 <= order <= 6:
        raise ValueError("The order must lie between 2 and 6.")
    texts = get_training_texts(documents, train)
    extractor = KeyExtractor(lambda batch: _extract_ngrams(batch, order), "BIGINT")
    with shuffle_cleanup(texts.sparkSession), materialized(
        count_keys(texts, extractor)
    ) as counts:
        with materialized(_score_ngrams(counts, order)) as model:
            totals = sum_by_document(texts, extractor, model, max_broadcast_keys)
    bits_per_byte = -F.col("score") / np.log10(2) / F.col("n_keys")
    return totals.select(
        "doc_id",
        F.col("n_keys").alias("n_bytes"),
        "score",
        bits_per_byte.alias("bits_per_byte"),
    )


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield batches of row indices and n-grams, each packed into a big-endian integer with the predicted byte last."""
    padding = BOUNDARY * 7
    encoded = [
        b" ".join(text.lower().split()) + BOUNDARY + padding
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    byte_windows = np.ndarray(
        sum(map(len, encoded)), ">i8", b"".join([padding, *encoded]), strides=(1,)
    )
    # Each text's n-grams are followed by n-grams that end in padding, which are filtered out.
    ends = np.cumsum(
        [size for text in encoded for size in (len(text) - len(padding), len(padding))]
    )
    for start in range(0, len(byte_windows), _GRAMS_AT_ONCE):
        ngrams = byte_windows[start : start + _GRAMS_AT_ONCE].astype(np.int64)
        ngrams &= _mask(order)
        sizes = np.diff(ends.clip(start, start + len(ngrams)), prepend=start)
        is_text = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        yield np.repeat(np.arange(len(texts)), sizes[::2]), pa.array(ngrams[is_text])


def _score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``score``: the log10 probability of its last byte given the preceding bytes."""
    spark = counts.sparkSession
    bigram_counts = counts.groupBy(F.col("key").bitwiseAND(_mask(1)).alias("key")).agg(
        F.sum("n").alias("n")
    )
    # Safe to broadcast: there are at most 65,536 byte bigrams.
    broadcast_bigrams = spark.sparkContext.broadcast(bigram_counts.toArrow())

    def score_subtrees(ngrams: pa.Table) -> pa.Table:
        levels = []
        for depth in range(order + 1):
            source = broadcast_bigrams.value if depth < 2 else ngrams
            parents = levels[-1] if depth else None
            levels.append(
                _Level(source["key"].to_numpy(), source["n"].to_numpy(), depth, parents)
            )
        scores = _compute_log_probabilities(levels, ngrams["key"].to_numpy())
        return ngrams.select(["key", "n_all"]).append_column("score", [scores])

    subtree_key = F.shiftright("key", 8).bitwiseAND(_mask(1))
    shards = counts.groupBy(
        F.pmod(F.xxhash64(subtree_key), 8 * get_shuffle_partitions(spark))
    )
    return shards.applyInArrow(score_subtrees, "key BIGINT, n_all BIGINT, score DOUBLE")


class _Level:
    """Trie nodes at one depth, stored as sorted arrays. A node's parent is its context without the oldest byte."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parents: "_Level | None",
    ) -> None:
        self._mask = _mask(depth)
        self._grams, ngram_idx = np.unique(
            ngrams[counts > 0] & self._mask, return_inverse=True
        )
        self._counts = np.bincount(ngram_idx, counts[counts > 0])
        self._contexts, node_idx = np.unique(self._grams >> 8, return_inverse=True)
        parent_counts = (
            parents.count(self._grams) if parents else np.zeros(len(self._grams))
        )
        self._nodes = [
            np.bincount(node_idx, weights)
            for weights in (self._counts, None, parent_counts)
        ]

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last byte followed its context at this depth."""
        return _lookup_sorted(self._grams, ngrams & self._mask, self._counts)[0]

    def node(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return each context's total count, number of distinct bytes, and count of those bytes in its parent."""
        return _lookup_sorted(self._contexts, (ngrams & self._mask) >> 8, *self._nodes)


def _compute_log_probabilities(levels: list[_Level], ngrams: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log10 probability by backing off from its longest context to the root.

    Relies on every byte seen by a node also having been seen by its parent.
    """
    probability = np.ones(len(ngrams))
    is_unmatched = np.ones(len(ngrams), bool)
    excluded_count = excluded_bytes = np.zeros(len(ngrams))
    for level in reversed(levels):
        count, (total, n_distinct, parent_count) = level.count(ngrams), level.node(
            ngrams
        )
        # The escape count equals the number of non-excluded bytes. If there are none, the escape probability is 1.
        n_candidates = n_distinct - excluded_bytes
        active = is_unmatched & (n_candidates > 0)
        probability[active] *= (
            np.where(count > 0, count, n_candidates)[active]
            / (total - excluded_count + n_candidates)[active]
        )
        is_unmatched &= count == 0
        excluded_count = parent_count
        excluded_bytes = n_distinct
    probability[is_unmatched] /= 256 - excluded_bytes[is_unmatched]
    return np.log10(probability)


def _lookup_sorted(
    keys: np.ndarray, query_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up ``query_keys`` in the sorted ``keys`` and return each column's values, with zero for missing keys."""
    indices = np.searchsorted(keys, query_keys)
    indices[np.append(keys, -1)[indices] != query_keys] = len(keys)
    return [np.append(column, 0)[indices] for column in columns]


def _mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1
