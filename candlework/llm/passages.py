"""Extract candidate duplicate passages from a corpus and route potential matches to the same shard.

A window is a fixed-length word n-gram. Its anchor is the shorter n-gram inside it with the minimum hash
(winnowing; Schleimer et al., 2003), so identical windows have identical anchors. A window whose anchor occurs only
once in the corpus cannot be a duplicate. Every other window gets a ``home``, a partition key that depends only on
its anchor, and adjacent windows with the same home are merged into a passage. Hashes are used only for routing:
each shard's automaton determines the actual duplicates.

A home identifies one block of one document and receives at most ``MAX_ANCHOR_OCCURRENCES`` occurrences of each of
that block's anchors. Windows with a more frequent (hot) anchor are rerouted using the whole window as the anchor,
and only the first occurrence of each is a source to match against. This bounds the source text per home no matter
how often a passage occurs.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.batches import find_run_boundaries, iter_text_slices
from candlework.scratch import ScratchTable, materialized

ANCHOR_WORDS = 8
MAX_ANCHOR_OCCURRENCES = 48
_BLOCK_WORDS = 512
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_SCHEMA = (
    "doc_id BIGINT, offset INT, start INT, n_windows SMALLINT, anchor BIGINT"
)
_PASSAGE_SCHEMA = "doc_id BIGINT, offset INT, text BINARY, n_words BIGINT, home BIGINT, is_source BOOLEAN"


def find_candidate_passages(
    texts: DataFrame, window_words: int, max_occurrences: int = MAX_ANCHOR_OCCURRENCES
) -> ScratchTable:
    """Return candidate passages with ``doc_id``, word ``offset``, ``text``, ``n_words``, ``home`` and ``is_source``.

    Every duplicate window is contained in a passage, and its first occurrence is contained in a source passage
    with the same home.
    """
    full_texts = texts.select(
        "doc_id", F.lit(0).alias("offset"), F.col("text").cast("binary")
    )
    with _route_by_anchor(full_texts, window_words, max_occurrences) as passages:
        hot_passages = passages.rows.filter(F.col("home").isNull()).select(
            *full_texts.columns
        )
        with _route_by_window(hot_passages, window_words) as rerouted:
            return ScratchTable(
                passages.rows.filter(F.col("home").isNotNull()).union(rerouted.rows)
            )


def _route_by_anchor(
    texts: DataFrame, window_words: int, max_occurrences: int
) -> ScratchTable:
    with materialized(
        _build_segments(texts, window_words, min(ANCHOR_WORDS, window_words))
    ) as segments:
        min_block_id = F.min(_block_id("doc_id", "start"))
        anchors = segments.groupBy("anchor").agg(
            F.count("*").alias("n"), min_block_id.alias("home")
        )
        routes = anchors.filter(F.col("n") > 1).select(
            "anchor", F.when(F.col("n") <= max_occurrences, F.col("home")).alias("home")
        )
        with materialized(routes) as repeated_anchors:
            routed = segments.join(repeated_anchors, "anchor").withColumn(
                "is_source", F.lit(True)
            )
            return _extract_passages(texts, routed, window_words)


def _route_by_window(texts: DataFrame, window_words: int) -> ScratchTable:
    position = F.struct("doc_id", (F.col("offset") + F.col("start")).alias("start"))
    routing_cols = {
        "home": _block_id("first.doc_id", "first.start"),
        "is_source": position == F.col("first"),
    }
    with materialized(_build_segments(texts, window_words, window_words)) as windows:
        first_occurrences = windows.groupBy("anchor").agg(
            F.count("*").alias("n"), F.min(position).alias("first")
        )
        with materialized(first_occurrences.filter(F.col("n") > 1)) as repeated:
            return _extract_passages(
                texts,
                windows.join(repeated, "anchor").withColumns(routing_cols),
                window_words,
            )


def _block_id(doc_id_col: str, start_col: str) -> Column:
    return F.xxhash64(doc_id_col, F.floor(F.col(start_col) / _BLOCK_WORDS))


def _build_segments(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return segments: ``n_windows`` consecutive windows from word ``start`` that share one anchor occurrence."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[rows] for rows in iter_text_slices(batch["text"], 2**20)
            ):
                rows, starts, counts, anchors = _find_anchors(
                    chunk["text"].to_pylist(), window_words, anchor_words
                )
                columns = {
                    "start": starts.astype(np.int32),
                    "n_windows": counts.astype(np.int16),
                    "anchor": anchors,
                }
                yield pa.record_batch(
                    {name: chunk[name].take(rows) for name in ("doc_id", "offset")}
                    | columns
                )

    return texts.mapInArrow(find_segments, _SEGMENT_SCHEMA)


def _find_anchors(
    texts: list[bytes], window_words: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    hashed_texts = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    lengths = np.array([len(word_hashes) for word_hashes in hashed_texts])
    word_hashes = np.concatenate([*hashed_texts, np.zeros(window_words, np.uint64)])
    ngram_hashes = np.zeros(len(word_hashes) - anchor_words + 1, np.uint64)
    for shift in range(anchor_words):
        ngram_hashes = (
            ngram_hashes
            ^ (ngram_hashes >> 29)
            ^ word_hashes[shift : shift + len(ngram_hashes)]
        ) * _HASH_BASE
    # Store the position in the low 32 bits, so a window's minimum key identifies its leftmost minimum-hash n-gram.
    sort_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    min_keys = sort_keys[: lengths.sum()].copy()
    for shift in range(1, window_words - anchor_words + 1):
        np.minimum(min_keys, sort_keys[shift : shift + len(min_keys)], out=min_keys)

    rows = np.repeat(np.arange(len(texts)), lengths)
    starts = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    windows = np.flatnonzero(starts + window_words <= lengths[rows])
    anchor_idx = min_keys[windows].astype(np.uint32)
    bounds = find_run_boundaries(anchor_idx)
    first_idx = windows[bounds[:-1]]
    return (
        rows[first_idx],
        starts[first_idx],
        np.diff(bounds),
        ngram_hashes[anchor_idx[bounds[:-1]]].view(np.int64),
    )


def _extract_passages(
    texts: DataFrame, routed: DataFrame, window_words: int
) -> ScratchTable:
    """Merge adjacent segments with the same ``home`` and ``is_source`` into passages and extract their text."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                yield _extract_passage_batch(batch[rows], window_words)

    segment = F.struct("start", "n_windows", "home", "is_source")
    with materialized(
        routed.groupBy("doc_id", "offset").agg(
            F.collect_list(segment).alias("segments")
        )
    ) as grouped:
        return ScratchTable(
            texts.join(grouped, ["doc_id", "offset"]).mapInArrow(
                extract_batches, _PASSAGE_SCHEMA
            )
        )


def _extract_passage_batch(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    rows = np.repeat(np.arange(len(batch)), batch["segments"].value_lengths())
    segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
    segments = segments.take(np.lexsort([segments["start"].to_numpy(), rows]))
    starts, counts = segments["start"].to_numpy(), segments["n_windows"].to_numpy()
    # Gaps and islands: this key is constant as long as each segment starts where the previous one ends.
    island_keys = starts + counts - np.cumsum(counts)
    routing_cols = (
        segments["home"].fill_null(0),
        segments["home"].is_null(),
        segments["is_source"],
    )
    bounds = find_run_boundaries(
        rows, island_keys, *(col.to_numpy(zero_copy_only=False) for col in routing_cols)
    )
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    rows, starts, stops = (
        rows[first_idx],
        starts[first_idx],
        starts[last_idx] + counts[last_idx] + window_words - 1,
    )

    passage_texts = []
    for begin, end in pairwise(find_run_boundaries(rows).tolist()):
        words = batch["text"][rows[begin]].as_py().split()
        passage_texts += [
            b" ".join(words[starts[i] : stops[i]]) for i in range(begin, end)
        ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "offset": batch["offset"].to_numpy()[rows] + starts,
            "text": passage_texts,
            "n_words": (stops - starts).astype(np.int64),
            "home": segments["home"].take(first_idx),
            "is_source": segments["is_source"].take(first_idx),
        }
    )
