from candlework.llm.corpus import deduplicate_by_id
from tests.llm.corpora import make_documents_df


def test_deduplicate_by_id_keeps_max_text_and_preserves_column_order(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    deduplicated_df = deduplicate_by_id(docs_df.select(*reversed(docs_df.columns)))
    assert deduplicated_df.columns == docs_df.columns[::-1]
    assert sorted(
        (row.doc_id, row.text, row.winner) for row in deduplicated_df.collect()
    ) == [
        (1, "b", "extra"),
        (2, None, "extra"),
        (3, "c", "extra"),
    ]
