"""Predefined queries that run the corpus operators with default parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlework.llm import (
    chat_trees,
    domains,
    exact_dedup,
    mixing,
    packing,
    simhash,
    toxicity,
)
from candlework.llm.corpus import WORD_PATTERN, fold
from candlework.llm.embedding_dedup import find_embedding_components
from candlework.llm.insult_model import InsultModel
from candlework.llm.ppm import compute_ppm_scores
from candlework.llm.substring_dedup import remove_repeated_passages
from candlework.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from candlework.llm.unigrams import compute_unigram_scores
from candlework.sources.tables import table_path

LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    dedup_results = exact_dedup.find_exact_duplicates(
        spark, table_path(data_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, keep_id = doc_id AS kept, text_sha256
FROM digests
"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count at cosine similarity >= 0.9 and its connected component."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in previously seen 20-grams, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    remaining_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH lists AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS size FROM lists),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS run
    FROM words
),
repeats AS (
    SELECT *, place + 19 <= size AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_repeat
    FROM runs
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in 4,096-token training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum before the shuffle."""
    pieces = tokenize_into_pieces(
        documents,
        resolve_tokenizer_path(PACKING_VOCABULARY),
        packing.SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def round_trip_conversations(conversations: DataFrame) -> DataFrame:
    """Encode conversations as prefix trees, decode the tokens, and hash each conversation's turns and loss text."""
    vocab_path = resolve_tokenizer_path(CHAT_VOCABULARY)
    decoded = chat_trees.decode_conversations(
        chat_trees.build_prefix_trees(conversations, vocab_path), vocab_path
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return decoded.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "tree_id",
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count to reach the target token share per language."""
    rates = fit_language_rates(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    posterior_cols = {
        f"p_{lang}": F.coalesce(F.col("posterior")[lang], F.lit(0.0))
        for lang in LANGUAGE_WEIGHTS
    }
    return rates.withColumns(posterior_cols).drop("posterior")


def fit_language_rates(
    documents: DataFrame, labels: DataFrame, max_rate: float = mixing.MAX_RATE
) -> DataFrame:
    """Fit sampling rates to ``LANGUAGE_WEIGHTS``. ``lang`` is trusted only for documents present in ``labels``."""
    labelled = documents.select("doc_id", F.col("lang").alias("domain")).join(
        labels, "doc_id", "left_semi"
    )
    return mixing.fit_rates(
        domains.predict_domains(documents, labelled),
        LANGUAGE_WEIGHTS,
        max_rate=max_rate,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with one of five label folds held out."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity.predict_toxicity(
        train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    )
    scored = documents.select(
        "doc_id", (fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> InsultModel:
    """Train the toxicity model on all labels outside the holdout fold (one of five)."""
    return toxicity.fit_toxicity(documents, labels.filter(fold(5) != 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PPM and unigram log10 probabilities. One of seven folds is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    is_holdout = fold(7) == 2
    scores = compute_unigram_scores(documents, ~is_holdout).join(
        compute_ppm_scores(documents, ~is_holdout), "doc_id"
    )
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking at Hamming distance <= 2."""
    components = simhash.find_simhash_components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
