import math
from itertools import product

import numpy as np
import pytest

from candlework.llm.embedding_dedup import find_embedding_components
from candlework.llm.product_codes import CapFilters, ProductCode, normalize_rows
from tests.test_components import reference_component_roots


def make_embeddings_df(spark, rows):
    rows = [(vec_id, vector, "extra", "extra") for vec_id, vector in rows]
    return spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, filter STRING, n_links STRING"
    )


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_codewords_above_threshold():
    code = ProductCode((3, 7, 4), [1])
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((50, 12)))
    assert np.allclose(
        code.turn(unit_vectors) @ code.turn(unit_vectors).T,
        unit_vectors @ unit_vectors.T,
    )
    dot_products = (
        code.turn(unit_vectors)
        @ np.array([np.concatenate(parts) for parts in product(*code.subcodes)]).T
    )
    expected = np.nonzero(
        dot_products >= np.minimum(0.6, dot_products.max(axis=1, keepdims=True))
    )
    row_indices, filter_ids = code.decode(unit_vectors, 0.6)
    assert np.array_equal([row_indices, filter_ids - code.first_filter], expected)


@pytest.mark.parametrize("n_vectors", [10**3, 10**8])
def test_planned_filters_maintain_recall_at_similarity_threshold(n_vectors):
    cap_filters = CapFilters.plan(64, n_vectors, 0.9, 0.99)
    rng = np.random.default_rng(5)
    unit_vectors = normalize_rows(
        rng.standard_normal((500, 64)) * np.geomspace(1, 0.01, 64)
    )
    left, right = (
        set(zip(*cap_filters.decode(side), strict=True))
        for side in (unit_vectors, make_vectors_at_cosine(rng, unit_vectors, 0.9))
    )
    assert len({row for row, _ in left & right}) >= 0.97 * len(unit_vectors)


@pytest.mark.parametrize(
    "tile_vectors", [128, 12], ids=["whole filters", "cliques and tiles"]
)
def test_components_match_brute_force_comparison(spark, tile_vectors):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((150, 32)))
    duplicates = np.repeat(unit_vectors[:1], 30, axis=0)
    near_threshold = [
        make_vectors_at_cosine(rng, unit_vectors[:40], cosine)
        for cosine in (0.899, 0.901)
    ]
    vectors = np.vstack(
        [
            unit_vectors,
            *near_threshold,
            duplicates,
            make_vectors_at_cosine(rng, duplicates, 0.995),
            make_vectors_at_cosine(rng, duplicates, 0.94),
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    roots = reference_component_roots(np.argwhere(np.triu(adjacency)).tolist())
    embeddings_df = make_embeddings_df(
        spark, enumerate((vectors * rng.uniform(0.1, 9, (len(vectors), 1))).tolist())
    )
    assert sorted(
        map(
            tuple,
            find_embedding_components(
                embeddings_df, recall=0.99999, tile_vectors=tile_vectors
            ).collect(),
        )
    ) == [
        (node, degree, roots.get(node, node), node not in roots)
        for node, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0]), (None, [1.0, 1.0])]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, 23]]
    actual = find_embedding_components(make_embeddings_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_components(make_embeddings_df(spark, [])).count() == 0
