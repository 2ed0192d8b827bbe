"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from candlework.llm.batches import (
    WorkerCache,
    build_list_array,
    split_words,
    iter_text_slices,
)
from candlework.llm.corpus import get_document_texts

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
# Each worker's cache of word encodings stops growing once it exceeds this size.
_CACHE_BYTES = 20 * 2**20
_ENCODE_BATCH_BYTES = 2**13
_PLAIN_LETTERS = [letter for letter in map(chr, range(256)) if letter.isalpha()]
_PLAIN_WORD_PATTERN = re.compile(f"([{''.join(_PLAIN_LETTERS)}]+)([.,]?)")
# Sample words used to check that a tokenizer discards whitespace and normalizes plain words character by character.
_PROBE_WORDS = ["Two", "words,", "anyCASE.", "12", "été", "'s"]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``max_length`` (the last may be shorter).

    ``piece`` is the zero-based piece index, ``start`` is its token offset in the document, and ``ids`` holds its
    ``length`` token ids as little-endian uint32 values. The tokenizer's JSON file is read on the driver and sent
    to the executors.

    Null or empty text produces one piece containing only ``end_id``. Rows with a null id are dropped, rows
    sharing an id are treated as one document, and other columns are ignored. Empty input produces no pieces.
    """
    encoder = WorkerCache(
        documents.sparkSession,
        _CachingEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                ids, lengths = encoder.get().encode(batch["text"][rows])
                ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids_with_eos, lengths + 1, max_length
                )

    return get_document_texts(documents).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    row_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_indices = (
        np.arange(len(row_indices))
        - (np.cumsum(piece_counts) - piece_counts)[row_indices]
    )
    sizes = np.minimum(lengths[row_indices] - piece_indices * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": sizes,
            "ids": [
                piece.tobytes()
                for piece in np.split(
                    ids.astype("<u4", copy=False), np.cumsum(sizes)[:-1]
                )
            ],
        }
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if a probe shows that per-word encoding gives the same ids."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _PLAIN_LETTERS
        }
        self._words = pa.array(_PROBE_WORDS)
        self._ids = self._encode_new(self._words)
        full_text_ids = self._encode_each(
            pa.array([separator.join(_PROBE_WORDS) for separator in (" ", " \t\r\n")])
        )
        self._by_words = full_text_ids.to_pylist() == 2 * [
            self._ids.flatten().to_pylist()
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_words:
            row_indices, words = split_words(texts)
            ids = self._encode_words(words.cast(pa.string()))
        else:
            row_indices = np.arange(len(texts))
            ids = self._encode_each(texts)
        lengths = np.bincount(
            row_indices, ids.value_lengths().to_numpy(), len(texts)
        ).astype(np.int64)
        return ids.flatten().to_numpy(), lengths

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        dict_indices = pc.index_in(self._words, value_set=dict_encoded.dictionary)
        cache_hits = dict_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(dict_encoded.dictionary)), cache_hits)
        new_words = dict_encoded.dictionary.take(cache_misses)
        new_ids = self._encode_new(new_words)
        ids = pa.concat_arrays([self._ids.filter(dict_indices.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return ids.take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))[
                dict_encoded.indices.to_numpy()
            ]
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Plain words go directly to the model, which is 3x faster than the full pipeline."""
        tokenize = self._tokenizer.model.tokenize
        chunks = [_to_list_array([])]
        punctuation_ids = {
            mark: [token.id for token in tokenize(mark)] for mark in ".,"
        } | {"": []}
        for rows in iter_text_slices(words, _ENCODE_BATCH_BYTES):
            batch = words[rows].to_pylist()
            matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, batch))
            fallback_ids = iter(
                self._encode_all(
                    [
                        word
                        for word, match in zip(batch, matches, strict=True)
                        if not match
                    ]
                )
            )
            ids = [
                (
                    [
                        token.id
                        for token in tokenize(match[1].translate(self._spellings))
                    ]
                    + punctuation_ids[match[2]]
                    if match
                    else next(fallback_ids)
                )
                for match in matches
            ]
            chunks.append(_to_list_array(ids))
        return pa.concat_arrays(chunks)

    def _spelling(self, letter: str) -> str:
        """Return a letter after normalization and pre-tokenization, as the tokenizer's model receives it."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = (
            self._encode_all(texts[rows].to_pylist())
            for rows in iter_text_slices(texts, _ENCODE_BATCH_BYTES)
        )
        return pa.concat_arrays([_to_list_array(ids) for ids in chunks])

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return build_list_array(
        np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))
    )
