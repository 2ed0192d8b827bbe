import random
from itertools import combinations

import pytest
import xxhash

from candlework.llm.simhash import (
    close_pairs,
    drop_near_duplicates,
    find_simhash_components,
)
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    generate_text,
    make_rows_with_edge_cases,
)
from tests.test_components import reference_component_roots


def reference_fingerprint(text):
    tokens = split_lowercase_words(text)
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_components_match_brute_force_reference(spark):
    base_text = generate_text("base", 400)
    texts = {
        doc_id: f"{base_text} {generate_text(doc_id, doc_id % 9)}"
        for doc_id in range(10, 60)
    }
    texts |= {
        1: None,
        2: "",
        3: " \n",
        4: "One",
        5: "oNE",
        6: "É two",
        7: "é two",
        8: "a b c d",
        9: generate_text(9, 40_000),
    }
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_component_roots(
        (a, b)
        for a, b in combinations(texts, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    actual = find_simhash_components(
        make_documents_df(spark, make_rows_with_edge_cases(texts))
    ).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sorted(
        (doc_id, fingerprints[doc_id], roots.get(doc_id, doc_id)) for doc_id in texts
    )
    assert any(fingerprints[node] != fingerprints[root] for node, root in roots.items())


@pytest.mark.parametrize("distance", [2, 3])
def test_splitting_oversized_buckets_returns_each_close_pair_once(spark, distance):
    rng = random.Random(distance)
    bit_masks = [1 << bit for bit in (0, 3, 6, 7, 9, 20, 33, 41, 50, 62)] + [-(2**63)]
    fingerprints = list(
        {12345 ^ sum(rng.sample(bit_masks, rng.randint(0, 4))) for _ in range(400)}
    )
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "node BIGINT, fingerprint BIGINT"
    )
    assert sorted(
        map(tuple, close_pairs(fingerprints_df, distance, bucket_limit=30).collect())
    ) == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]


def test_deduplication_keeps_min_id_per_component_and_all_columns(spark):
    documents_df = make_documents_df(
        spark,
        make_rows_with_edge_cases(
            {2: "the same words here", 5: "The same  words here", 7: "something else"}
        ),
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 7]


def test_empty_input_returns_no_components(spark):
    assert find_simhash_components(make_documents_df(spark, [])).count() == 0
