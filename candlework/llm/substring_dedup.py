"""Substring deduplication using suffix automata and matching statistics.

Candidate source passages are partitioned into fixed-size reference shards, and a suffix automaton is built for
each shard. Text is streamed through an automaton to compute its matching statistics, and every maximal match of at
least the threshold length is removed. Matching all documents against all shards would be quadratic, so each passage
is only matched against the one shard that can contain its earlier occurrences; see :mod:`candlework.llm.passages`.

The automata of the most heavily loaded shards are broadcast, up to a fixed total size, so hot passages are matched
without a shuffle. The reference text grows with the corpus, so the remaining shards are shuffled only to the tasks
that need them, with salting to avoid skew. Both strategies produce the same matches.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.llm.batches import WorkerCache, iter_text_slices
from candlework.llm.corpus import WHITESPACE, get_document_texts, shuffle_cleanup
from candlework.llm.passages import MAX_ANCHOR_OCCURRENCES, find_candidate_passages
from candlework.llm.suffix_automaton import SuffixAutomaton
from candlework.scratch import materialize
from candlework.session import get_target_parallelism

MIN_WORDS = 20
SHARD_WORDS = 25_000
MAX_BROADCAST_WORDS = 250_000
# Approximate upper bound on the text matched per salt bucket, as a multiple of the shard size.
_SHARDS_PER_SALT = 8
_MAX_BROADCAST_SHARDS = 4096
_MATCH_SCHEMA = "doc_id BIGINT, matches ARRAY<ARRAY<BIGINT>>"
_RESULT_SCHEMA = "doc_id LONG, text STRING, spans ARRAY<STRUCT<start LONG, stop LONG>>, n_words LONG, n_removed LONG"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_IS_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    crowd: int = MAX_ANCHOR_OCCURRENCES,
) -> DataFrame:
    """Return each document's deduplicated ``text``, removed word ``spans``, ``n_words`` and ``n_removed``.

    A word is removed if it is part of a sequence of ``min_words`` words that also starts earlier, either in a
    document with a lower id or in the same document. Words are compared exactly, and duplicates are detected on the
    original input, so the first occurrence is kept. Each word is removed along with its trailing whitespace. The
    other parameters only affect performance.

    Null text is treated as empty and stays empty. Texts are never truncated. Rows with a null id are dropped, rows
    sharing an id are treated as one document, and other columns are ignored. Empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("A repeated passage must have at least one word.")
    texts = get_document_texts(documents)
    with shuffle_cleanup(texts.sparkSession), find_candidate_passages(
        texts, min_words, crowd
    ) as passages:
        matches = _match_in_shards(
            passages.rows, min_words, shard_words, broadcast_words
        )
        spans = materialize(
            matches.groupBy("doc_id").agg(
                F.flatten(F.collect_list("matches")).alias("matches")
            )
        )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _match_in_shards(
    passages: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    source_words = F.sum(F.when(F.col("is_source"), F.col("n_words")).otherwise(0))
    n_shards = (passages.agg(source_words).first()[0] or 0) // shard_words + 1
    passages = passages.withColumn("shard", F.pmod("home", F.lit(n_shards))).drop(
        "home"
    )
    shard_stats = materialize(
        passages.groupBy("shard").agg(
            source_words.alias("size"), F.sum("n_words").alias("load")
        )
    )
    broadcast_shards = []
    remaining_words = broadcast_words
    for row in shard_stats.orderBy(F.desc("load"), "shard").take(_MAX_BROADCAST_SHARDS):
        if row.size <= remaining_words:
            broadcast_shards.append(row.shard)
            remaining_words -= row.size
    is_broadcast = F.col("shard").isin(*broadcast_shards)
    salt_counts = shard_stats.select(
        "shard",
        F.ceil(F.col("load") / (_SHARDS_PER_SALT * shard_words)).alias("n_lanes"),
    )
    salted_matches = _match_salted(
        passages.filter(~is_broadcast).join(salt_counts, "shard"), min_words
    )
    return _match_broadcast(passages.filter(is_broadcast), min_words).union(
        salted_matches
    )


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_shard(sources: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": sources["shard"][:1],
                "automaton": [cloudpickle.dumps(_build_automaton(sources))],
            }
        )

    def load_automata(pickled: dict[int, bytes]) -> dict[int, SuffixAutomaton]:
        return {shard: pickle.loads(automaton) for shard, automaton in pickled.items()}

    automata_df = (
        passages.filter("is_source")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard BIGINT, automaton BINARY")
    )
    automata = WorkerCache(
        passages.sparkSession, load_automata, dict(automata_df.collect())
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_maximal_matches(batch, automata.get().get, min_words)
            for batch in batches
        )

    return passages.mapInArrow(match_batches, _MATCH_SCHEMA)


def _match_salted(passages: DataFrame, min_words: int) -> DataFrame:
    """Match each passage in one salt bucket (``lane``) of its shard, replicating sources to build each automaton."""

    def match_bucket(bucket: pa.Table) -> pa.Table:
        automaton = _build_automaton(bucket.filter(bucket["is_source"]))
        return pa.table(
            _find_maximal_matches(
                bucket.filter(bucket["streams"]), lambda shard: automaton, min_words
            )
        )

    salt = F.pmod(F.xxhash64("doc_id", "offset"), F.col("n_lanes"))
    target_salts = F.when(
        F.col("is_source"), F.sequence(F.lit(0), F.col("n_lanes") - 1)
    ).otherwise(F.array(salt))
    salted_df = passages.withColumn("lane", F.explode(target_salts)).withColumn(
        "streams", F.col("lane") == salt
    )
    partitioned_df = salted_df.repartition(
        get_target_parallelism(passages.sparkSession), "shard", "lane"
    )
    return partitioned_df.groupBy("shard", "lane").applyInArrow(
        match_bucket, _MATCH_SCHEMA
    )


def _build_automaton(sources: pa.Table) -> SuffixAutomaton:
    """Build the automaton for a shard's source passages, keeping only the first occurrence of each duplicate."""
    first_positions: dict[bytes, int] = {}
    for doc_id, offset, text in sorted(_iter_rows(sources, "doc_id", "offset", "text")):
        first_positions.setdefault(text, _encode_position(doc_id, offset))
    return SuffixAutomaton(
        (position, text.split()) for text, position in first_positions.items()
    )


def _find_maximal_matches(
    passages: pa.Table | pa.RecordBatch,
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> pa.RecordBatch:
    """Return each document's spans of matches that have at least ``min_words`` words and cannot be extended right."""
    matches_by_doc = defaultdict(list)
    for shard, doc_id, offset, text in _iter_rows(
        passages, "shard", "doc_id", "offset", "text"
    ):
        lengths = get_automaton(shard).matching_statistics(
            _encode_position(doc_id, offset), text.split()
        )
        for stop, (length, next_length) in enumerate(
            zip(lengths, [*lengths[1:], 0], strict=True), offset + 1
        ):
            if next_length <= length >= min_words:
                matches_by_doc[doc_id].append((stop - length, stop))
    spans = pa.array(
        map(_merge_spans, matches_by_doc.values()), pa.list_(pa.list_(pa.int64()))
    )
    return pa.record_batch(
        {"doc_id": pa.array(list(matches_by_doc), pa.int64()), "matches": spans}
    )


def _merge_spans(matches: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping word spans."""
    spans: list[tuple[int, int]] = []
    for start, stop in sorted(matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    return spans


def _encode_position(doc_id: int, offset: int) -> int:
    return (doc_id << 32) + offset


def _iter_rows(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns), strict=True)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in iter_text_slices(batch["text"])):
            trimmed = map(
                _trim_text,
                chunk["text"].cast(pa.binary()).to_pylist(),
                chunk["matches"].to_pylist(),
            )
            texts, spans, n_words = zip(*trimmed, strict=True)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "spans": pa.array(spans, _SPAN_LIST_TYPE),
                    "n_words": pa.array(n_words),
                    "n_removed": [
                        sum(stop - start for start, stop in doc_spans)
                        for doc_spans in spans
                    ],
                }
            )


def _trim_text(
    text: bytes, matches: list[list[int]] | None
) -> tuple[bytes, list[tuple[int, int]], int]:
    """Return the text with its matches removed, the merged match spans, and the original word count."""
    spans = _merge_spans(matches or [])
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(text))
    boundaries = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return (
        b"".join(text[start:stop] for start, stop in batched(boundaries, 2)),
        spans,
        len(word_starts) - 1,
    )
