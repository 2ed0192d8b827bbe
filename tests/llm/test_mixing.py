from collections import Counter

import numpy as np
import pytest

from candlework.llm.domains import DomainMemberships, predict_domains
from candlework.llm.mixing import MixingConvergenceError, fit_rates, resample
from candlework.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_rows_with_edge_cases,
    split_words,
)


def make_memberships(spark, token_counts, posteriors):
    rows = zip(
        range(len(token_counts)),
        np.asarray(token_counts).tolist(),
        np.asarray(posteriors, float).tolist(),
        strict=True,
    )
    df = spark.createDataFrame(
        list(rows), "doc_id BIGINT, n_tokens BIGINT, posterior ARRAY<DOUBLE>"
    )
    return DomainMemberships(list("abc"[: len(posteriors[0])]), materialize(df))


def make_domain_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, domain STRING")


def test_predicts_domain_posteriors_for_held_out_and_mixed_documents(spark):
    texts = {
        doc_id: generate_text(doc_id, 200, "xyz" if doc_id % 2 else "abc")
        for doc_id in range(40)
    }
    texts |= {50: None, 51: "", 52: "ab xy", 54: generate_text("long", 50_000, "abc")}
    labels = [(doc_id, "odd" if doc_id % 2 else "even") for doc_id in range(20)]
    labels += [(0, "even"), (None, "odd"), (21, None)]
    predicted = predict_domains(
        make_documents_df(spark, make_rows_with_edge_cases(texts)),
        make_domain_labels_df(spark, labels),
    )
    rows = {row.doc_id: row for row in predicted.rows.collect()}
    assert predicted.domains == ["even", "odd"]
    assert {key: row.n_tokens for key, row in rows.items()} == {
        key: len(split_words(text)) for key, text in texts.items()
    }
    assert all(
        rows[doc_id].posterior[doc_id % 2] > 0.99 for doc_id in [*range(20, 40), 54]
    )
    assert rows[50].posterior == rows[51].posterior == [0.5, 0.5]
    assert 0.2 < rows[52].posterior[0] < 0.8


def test_expected_token_counts_match_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 100, 3000)
    posteriors = rng.dirichlet([1.5, 0.6, 0.3], 3000)
    rates_df = fit_rates(
        make_memberships(spark, token_counts, posteriors),
        {"a": 1, "b": 1, "c": 1, "unknown": 5},
    )
    rates, copies = np.array(
        [
            row[1:]
            for row in sorted(rates_df.select("doc_id", "rate", "copies").collect())
        ]
    ).T
    assert rates.min() == 0 and rates.max() <= 4
    assert (rates * token_counts) @ posteriors == pytest.approx(
        np.full(3, token_counts.sum() / 3), rel=5e-3
    )
    assert (copies * token_counts) @ posteriors == pytest.approx(
        np.full(3, token_counts.sum() / 3), rel=0.05
    )


def test_max_rate_of_one_downsamples_to_smallest_target_domain(spark):
    memberships = make_memberships(spark, [300, 100, 50], np.eye(3))
    rates = [
        row.rate
        for row in fit_rates(memberships, {"a": 1, "b": 1}, max_rate=1)
        .orderBy("doc_id")
        .collect()
    ]
    assert rates == pytest.approx([1 / 3, 1, 0], abs=1e-3)


def test_infeasible_targets_are_approximated_within_rate_bounds(spark):
    memberships = make_memberships(spark, [100, 10], np.eye(2))
    rates = [
        row.rate
        for row in fit_rates(memberships, {"a": 1, "b": 1}, total_tokens=400)
        .orderBy("doc_id")
        .collect()
    ]
    assert rates == pytest.approx([2, 4], abs=1e-3)


def test_raises_when_fit_does_not_converge(spark):
    with pytest.raises(MixingConvergenceError):
        fit_rates(
            make_memberships(spark, [5, 5], [[0.7, 0.3], [0.3, 0.7]]),
            {"a": 3, "b": 2},
            max_steps=2,
        )


def test_resampling_repeats_and_drops_whole_rows(spark):
    documents_df = make_documents_df(
        spark, make_rows_with_edge_cases({1: "one", 2: None, 3: "three"})
    )
    resampled_df = resample(
        documents_df,
        spark.createDataFrame([(1, 1), (2, 3), (3, 0)], "doc_id BIGINT, copies BIGINT"),
    )
    assert resampled_df.columns == documents_df.columns
    assert Counter((row.doc_id, row.copies) for row in resampled_df.collect()) == {
        (1, "extra"): 1,
        (2, "extra"): 3,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words")]], ids=["no documents", "no labels"]
)
def test_keeps_one_copy_per_document_without_labels(spark, rows):
    rates_df = fit_rates(
        predict_domains(
            make_documents_df(spark, rows), make_domain_labels_df(spark, [])
        ),
        {"a": 1},
    )
    assert [row.copies for row in rates_df.collect()] == [1] * len(rows)
