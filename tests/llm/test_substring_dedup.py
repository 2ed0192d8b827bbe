import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlework.llm.passages import find_candidate_passages
from candlework.llm.substring_dedup import remove_repeated_passages
from candlework.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_rows_with_edge_cases,
    split_words,
)


def reference_substring_dedup(texts, window_size):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        ]
    return deduplicated


def make_corpus():
    rng = random.Random(0)
    shared_passage = generate_text("shared", 60)
    texts = {
        doc_id: f"{generate_text(doc_id, doc_id)}\n{shared_passage} {generate_text(-doc_id, 9)}"
        for doc_id in range(20, 50)
    }
    texts |= {
        doc_id: " ".join(rng.choices("ab", [8, 1], k=150)) for doc_id in range(50, 56)
    }
    boundary_words = split_words(generate_text("edge", 39))
    texts |= {
        -3: " ".join(boundary_words),
        1: " ".join(boundary_words[:19]),
        2: "\t".join(boundary_words[19:]),
        3: " ".join(boundary_words).upper(),
    }
    return texts | {
        4: None,
        5: "",
        6: "same " * 100,
        7: shared_passage,
        8: f"{generate_text(8, 30_000)} {generate_text(8, 25)} é",
    }


@given(st.lists(st.text("ab", max_size=12), max_size=4))
def test_matching_statistics_return_longest_previously_seen_suffix_lengths(passages):
    automaton = SuffixAutomaton(
        (100 * index, passage) for index, passage in enumerate(passages)
    )
    for index, passage in enumerate(passages):
        assert automaton.matching_statistics(100 * index, passage) == [
            max(
                length
                for length in range(end + 2)
                if passage[end + 1 - length : end + 1] in preceding_text
            )
            for end in range(len(passage))
            for preceding_text in ["|".join([*passages[:index], passage[:end]])]
        ]


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"shard_words": 100, "broadcast_words": 400, "crowd": 3},
        {"min_words": 5, "shard_words": 50, "broadcast_words": 0},
    ],
    ids=["broadcast", "crowded anchors and both ways", "short runs in lanes"],
)
def test_deduplication_matches_sliding_window_reference(spark, settings):
    texts = make_corpus()
    rows = remove_repeated_passages(
        make_documents_df(spark, make_rows_with_edge_cases(texts)), **settings
    ).collect()
    assert len(rows) == len(texts)
    assert {
        row.doc_id: split_words(row.text) for row in rows
    } == reference_substring_dedup(texts, settings.get("min_words", 20))
    for row in rows:
        assert (
            row.n_words
            == len(split_words(texts[row.doc_id]))
            == len(split_words(row.text)) + row.n_removed
        )


def test_preserves_whitespace_in_remaining_text(spark):
    documents_df = make_documents_df(spark, [(1, "a b c"), (2, " x\n\ny a  b\tc z\n")])
    row = (
        remove_repeated_passages(documents_df, min_words=3).filter("doc_id = 2").first()
    )
    assert (row.text, row.spans) == (" x\n\ny z\n", [(2, 5)])


def test_frequent_passage_is_marked_as_source_only_once(spark):
    documents_df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 30)} {generate_text('hot', 60)} {doc_id}")
            for doc_id in range(300)
        ],
    )
    with find_candidate_passages(documents_df, 20) as passages:
        assert (
            sum(row.n_words for row in passages.rows.filter("is_source").collect())
            < 600
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
