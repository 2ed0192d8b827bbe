import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlework.llm import ppm
from candlework.llm.unigrams import compute_unigram_scores
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    generate_text,
    make_rows_with_edge_cases,
)

TEXTS = {doc_id: generate_text(doc_id, 40, "abcd") for doc_id in range(10, 30)}
TEXTS |= {
    0: "Zebra ÉTÉ 漢 abcd",
    1: None,
    2: "",
    3: " \n",
    4: "Ab\tAB  ab " + "x" * 100,
    6: generate_text(6, 20_000, "abcde"),
}
TRAINING_TEXTS = [text for doc_id, text in TEXTS.items() if doc_id % 3]


class ReferencePpm:
    """Byte-by-byte reference implementation of PPM (escape method C, with exclusion)."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.counts[context[start:]][byte] += 1

    def steps(self, text):
        encoded = (
            b"\xff" * self.order
            + " ".join(split_lowercase_words(text)).encode()
            + b"\xff"
        )
        return [
            (encoded[i - self.order : i], encoded[i])
            for i in range(self.order, len(encoded))
        ]

    def probability(self, context, byte):
        excluded, escape_prob = set(), 1.0
        for start in range(self.order + 1):
            if candidates := {
                symbol: count
                for symbol, count in self.counts[context[start:]].items()
                if symbol not in excluded
            }:
                total = sum(candidates.values()) + len(candidates)
                if byte in candidates:
                    return escape_prob * candidates[byte] / total
                escape_prob *= len(candidates) / total
                excluded |= set(candidates)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


@pytest.mark.parametrize(("order", "broadcast_keys"), [(4, 10**6), (2, 0), (6, 200)])
def test_ppm_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_keys
):
    model = ReferencePpm(TRAINING_TEXTS, order)
    assert sum(
        model.probability(b"abcdab"[:order], byte) for byte in range(256)
    ) == pytest.approx(1)
    docs_df = make_documents_df(spark, make_rows_with_edge_cases(TEXTS))
    rows = ppm.compute_ppm_scores(
        docs_df, F.col("doc_id") % 3 != 0, order, broadcast_keys
    ).collect()
    expected = [
        (doc_id, len(model.steps(text)), pytest.approx(model.score(text)))
        for doc_id, text in sorted(TEXTS.items())
    ]
    assert sorted(row[:3] for row in rows) == expected


def test_chunked_ngram_extraction_matches_unchunked(monkeypatch):
    def collect_ngrams():
        chunks = ppm._extract_ngrams(pa.array(["", "one longer text", "x"]), 3)
        return [
            pair
            for rows, keys in chunks
            for pair in zip(rows.tolist(), keys.to_pylist(), strict=True)
        ]

    expected = collect_ngrams()
    monkeypatch.setattr(ppm, "_GRAMS_AT_ONCE", 4)
    assert collect_ngrams() == expected


@pytest.mark.parametrize("broadcast_keys", [10**6, 20])
def test_unigram_scores_match_reference_counts(spark, broadcast_keys):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_lowercase_words(text), None]
    )
    rows = compute_unigram_scores(
        make_documents_df(spark, make_rows_with_edge_cases(TEXTS)),
        F.col("doc_id") % 3 != 0,
        broadcast_keys,
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(TEXTS)
    for doc_id, *actual in rows:
        token_counts = [
            counts[token] for token in [*split_lowercase_words(TEXTS[doc_id]), None]
        ]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert actual == [
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(score),
        ]


def test_empty_training_set_gives_uniform_distribution(spark):
    docs_df = make_documents_df(spark, [(1, "ab")])
    null_predicate = F.lit(None).cast("boolean")
    assert ppm.compute_ppm_scores(
        docs_df, null_predicate
    ).first().bits_per_byte == pytest.approx(8)
    assert tuple(compute_unigram_scores(docs_df, null_predicate).first()) == (
        1,
        2,
        0,
        0,
        0.0,
    )


def test_empty_input_returns_no_scores(spark):
    assert (
        ppm.compute_ppm_scores(make_documents_df(spark, []), F.lit(True)).count() == 0
    )
    assert (
        compute_unigram_scores(make_documents_df(spark, []), F.lit(True)).count() == 0
    )
