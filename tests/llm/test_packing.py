import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlework.llm.packing import (
    assemble_sequences,
    pack_pieces,
    place_by_sum_of_squares,
)
from candlework.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_rows_with_edge_cases,
)

TEXTS = {
    1: "It's  12.5%\tMORE, isn't it?\r\n",
    2: None,
    3: "",
    4: " \n",
    5: "ΟΔΟΣ é ́x y\x1cz İ 漢字 🙂",
    6: "a <|endoftext|> b<|startoftext|>",
    7: "a " * 31,
    8: "a " * 32,
    9: generate_text(9, 20_000),
}


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(gaps, sequence, length):
        updated_gaps = gaps | {sequence: gaps.get(sequence, 12) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    gaps = {}
    for length, sequence, offset in zip(
        lengths, *place_by_sum_of_squares(lengths, 12), strict=True
    ):
        candidates = [
            len(gaps),
            *(other for other, gap in gaps.items() if gap >= length),
        ]
        assert sequence in candidates and offset == 12 - gaps.get(sequence, 12)
        assert placement_cost(gaps, sequence, length) == min(
            placement_cost(gaps, candidate, length) for candidate in candidates
        )
        gaps[sequence] = 12 - offset - length


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_tokens(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, make_rows_with_edge_cases(TEXTS)), path, 32, 1
        ),
        32,
        pool_pieces=500,
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 32
        for offset, length, doc_id, piece_index in sequence.pieces:
            pieces_by_doc[doc_id][piece_index] = ids[offset : offset + length]
    tokenizer = Tokenizer.from_file(path)
    expected_ids = {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for key, text in TEXTS.items()
    }
    assert pieces_by_doc == {
        key: {start // 32: ids[start : start + 32] for start in range(0, len(ids), 32)}
        for key, ids in expected_ids.items()
    }


def test_packing_is_near_optimal_and_independent_of_order_and_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, 0, min(int(rng.lognormvariate(6.4, 1)) + 1, 4096), "stale")
        for doc_id in range(4000)
    ]
    schema = "doc_id INT, piece INT, length INT, offset STRING"
    pieces_df = spark.createDataFrame(
        [*rows, rows[0], (None, None, None, None)], schema
    )
    first, second = (
        pack_pieces(df, pool_pieces=2500).collect()
        for df in (pieces_df, pieces_df.orderBy("length"))
    )
    assert Counter(first) == Counter(second) and len(first) == 4002
    assert (
        len({row.sequence_id for row in first})
        <= 1.005 * sum(row[2] for row in rows) / 4096
    )


def test_raises_when_piece_exceeds_capacity():
    with pytest.raises(ValueError, match="between 0 and 4"):
        place_by_sum_of_squares([5], 4)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents_df(spark, []),
                resolve_tokenizer_path("word_bpe_49k.json"),
                8,
                1,
            )
        ).count()
        == 0
    )
