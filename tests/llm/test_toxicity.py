import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from candlework.llm.string_kernel import SubsequenceKernel, compute_nystrom_basis
from candlework.llm.toxicity import drop_toxic, fit_toxicity, predict_toxicity
from tests.llm.corpora import make_documents_df, generate_text

# The insults and surrounding sentences are synthetic test data.
INSULTS = ["blockdolt", "mudsniffer", "sillyfox"]
STRINGS = ["dolt", "doxlt", "bolted", "aaaaaa", "é漢é", "a", ""]


def generate_sentence(seed, n_words=8):
    return generate_text(seed, n_words, "abcdefiklmnorsuy").replace(".", "")


def reference_kernel(first, second, kernel):
    def extract_features(text):
        weights, padded = Counter(), f" {text} "
        for length in kernel.lengths:
            for positions in combinations(range(len(padded)), length):
                if (
                    skipped := positions[-1] - positions[0] + 1 - length
                ) <= kernel.max_skipped:
                    weights["".join(padded[position] for position in positions)] += (
                        kernel.decay**skipped
                    )
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    return sum(
        value * extract_features(second).get(key, 0)
        for key, value in extract_features(first).items()
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_sentence(n)} {rng.choice(INSULTS) if n % 5 == 0 else ''} {generate_sentence(-n)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (400, 0),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*rows, rows[0], (400, None)]),
        make_labels_df(spark, labels),
    )


def collect_scores(spark, model, texts):
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", predict_toxicity(model)
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_subsequence_kernel_matches_brute_force_reference():
    kernel = SubsequenceKernel()
    expected = np.array(
        [
            [reference_kernel(first, second, kernel) for second in STRINGS]
            for first in STRINGS
        ]
    )
    assert kernel.matrix(STRINGS, STRINGS) == pytest.approx(expected, abs=1e-6)
    embeddings = kernel.matrix(STRINGS, STRINGS) @ compute_nystrom_basis(
        kernel, STRINGS
    )
    assert embeddings @ embeddings.T == pytest.approx(expected, abs=1e-4)
    coefficients = np.array([1, -0.5, 0.2, 0.3, -1, 2, 1])
    for floor in (-9.0, 0.25):
        expanded = kernel.expand(STRINGS, kernel.fold(STRINGS, coefficients), floor)
        assert expanded == pytest.approx(
            np.maximum(expected @ coefficients, floor), abs=1e-5
        )


def test_detects_insults_obfuscated_with_separators_and_inserted_characters(
    spark, model
):
    variants = [
        "BLOCKDOLT!",
        "block-dolt",
        "b.l.o.c.k.d.o.l.t",
        "s i l l y f o x",
        "mudsniiffer",
        "blocxkdolt",
    ]
    variants += INSULTS
    assert (
        min(
            collect_scores(
                spark,
                model,
                [
                    f"{generate_sentence(word)} {word} {generate_sentence(len(word))}"
                    for word in variants
                ],
            )
        )
        >= 0.5
    )
    assert (
        max(
            collect_scores(
                spark, model, [generate_sentence(f"unseen {n}", 30) for n in range(100)]
            )
        )
        < 0.5
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_sentence("long", 20_000)
    clean_score, toxic_score = collect_scores(
        spark, model, [long_text, f"{long_text} {' '.join(INSULTS * 3)}"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_drop_toxic_preserves_non_toxic_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "z" * 100_000),
        (None, "fine"),
        (None, "fine"),
        (5, INSULTS[0]),
    ]
    documents_df = make_documents_df(spark, rows)
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(rows[:-1])
    assert drop_toxic(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "marks",
    [[], [(1, 0)], [(2, 1)]],
    ids=["no labels", "only clean", "only an empty toxic text"],
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, marks):
    untrained_model = fit_toxicity(
        make_documents_df(spark, [(1, "some words"), (2, "")]),
        make_labels_df(spark, marks),
    )
    assert all(
        0 <= score < 0.5
        for score in collect_scores(spark, untrained_model, [INSULTS[0], None])
    )
