"""Executor-side helpers for processing Arrow batches in bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 4 * 2**20
_MEMORY_RELEASE_BYTES = 2**20


class WorkerCache[T]:
    """A value built once per Python worker from broadcast ``data`` and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *data: object
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> T:
        """Return this worker's cached value, building it on first access."""
        cache = self._slot.value
        if "value" not in cache:
            cache["value"] = self._build(*cache["data"])
            del cache["data"]
        return cache["value"]


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. A single text is never split, regardless of its length."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    for start, stop in pairwise(
        find_run_boundaries(end_offsets // target_bytes).tolist()
    ):
        yield slice(start, stop)
        if target_bytes >= _MEMORY_RELEASE_BYTES:
            # Arrow's pool retains freed memory, which a reused worker would hold through all later tasks.
            pa.default_memory_pool().release_unused()


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by numeric keys so that no group spans two batches.

    Yields each batch with the row slices of its groups.
    """
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        *starts, _ = find_run_boundaries(
            *(combined[key].to_numpy() for key in keys)
        ).tolist()
        pending_group = combined[starts[-1] :]
        if starts[-1]:
            yield combined[: starts[-1]], [
                slice(start, stop) for start, stop in pairwise(starts)
            ]
    if pending_group is not None:
        yield pending_group, [slice(0, len(pending_group))]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace. Return each word's source row index and the flattened words, in order."""
    word_lists = pc.ascii_split_whitespace(texts)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), word_lists.value_lengths()
    )
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (row_indices, words)
        if is_word.all()
        else (row_indices[is_word], words.filter(is_word))
    )


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
