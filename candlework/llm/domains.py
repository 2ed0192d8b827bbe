"""Soft domain classification of documents using naive Bayes over hashed word features. Runs in the JVM."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlework.llm.corpus import WORD_PATTERN, broadcast_if_small, get_document_texts
from candlework.scratch import materialize, materialized

MAX_TRAINING_DOCUMENTS = 20_000
WORD_BUCKETS = 2**16
# Words are far from independent, so cap a document's log-likelihood at this multiple of its per-word mean.
EVIDENCE_WORDS = 8
MAX_DOMAINS = 256
_SMOOTHING = 0.5


@dataclass(frozen=True)
class DomainMemberships:
    """Domain predictions: ``rows`` has ``doc_id``, ``n_tokens`` and a ``posterior`` array ordered like ``domains``."""

    domains: list[str]
    rows: DataFrame


def predict_domains(
    documents: DataFrame,
    labels_df: DataFrame,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
) -> DomainMemberships:
    """Return each document's word count and its posterior probability for each labelled domain.

    ``labels_df`` maps a subset of ``doc_id``s to a ``domain``, such as a source, language or topic. The classifier
    is trained on a hash-based sample of at most ``max_training_documents``, then scores every document's full text.

    Labels containing nulls are dropped and duplicate labels count once. Null or empty texts have zero tokens and a
    uniform posterior. If there are no labels, there are no domains. Rows with a null id are dropped, documents are
    deduplicated by id, and other columns are ignored.
    """
    texts = get_document_texts(documents)
    labels = (
        labels_df.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
    )
    with materialized(
        labels.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(
            max_training_documents
        )
    ) as sample:
        words = _explode_word_buckets(
            texts.join(broadcast_if_small(sample), "doc_id"), "domain"
        )
        bucket_counts = materialize(
            words.groupBy("domain", "bucket")
            .agg(F.count("bucket").alias("n"))
            .filter("n > 0")
        )
    domain_totals = dict(
        sorted(bucket_counts.groupBy("domain").agg(F.sum("n")).collect())
    )
    if len(domain_totals) > MAX_DOMAINS:
        raise ValueError(
            f"The labels name {len(domain_totals)} domains; at most {MAX_DOMAINS} can be told apart."
        )

    score_cols = [f"evidence_{i}" for i in range(len(domain_totals))]
    # Safe to broadcast: the model has at most WORD_BUCKETS rows of at most MAX_DOMAINS values.
    model = F.broadcast(
        _compute_log_likelihoods(bucket_counts, domain_totals).toDF(
            "bucket", *score_cols
        )
    )
    word_scores = _explode_word_buckets(texts, "doc_id").join(model, "bucket", "left")
    doc_scores = word_scores.groupBy("doc_id").agg(
        F.count("bucket").alias("n_tokens"),
        F.array(*(F.coalesce(F.sum(name), F.lit(0.0)) for name in score_cols))
        .cast("array<double>")
        .alias("evidence"),
    )
    return DomainMemberships(
        list(domain_totals), materialize(_compute_posteriors(doc_scores))
    )


def _explode_word_buckets(texts: DataFrame, key_col: str) -> DataFrame:
    """Return one row per word with ``key_col`` and ``bucket``. A text with no words yields one null-bucket row."""
    words = texts.select(
        key_col,
        F.explode_outer(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias(
            "word"
        ),
    )
    bucket = F.when(F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), WORD_BUCKETS))
    return words.select(key_col, bucket.alias("bucket"))


def _compute_log_likelihoods(
    bucket_counts: DataFrame, domain_totals: dict[str, int]
) -> DataFrame:
    """Return each bucket's log relative frequency per domain, with the same smoothing regardless of domain size."""
    if not domain_totals:
        return bucket_counts.select("bucket")
    smoothing = _SMOOTHING * len(domain_totals) / sum(domain_totals.values())
    freqs = [
        F.sum(F.when(F.col("domain") == name, F.col("n")).otherwise(0)) / n
        for name, n in domain_totals.items()
    ]
    return bucket_counts.groupBy("bucket").agg(
        *(F.log(freq + smoothing) for freq in freqs)
    )


def _compute_posteriors(doc_scores: DataFrame) -> DataFrame:
    damping = EVIDENCE_WORDS / F.greatest("n_tokens", F.lit(EVIDENCE_WORDS))
    odds = F.transform(
        "evidence", lambda x: F.exp((x - F.array_max("evidence")) * damping)
    )
    total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    posterior = F.transform("odds", lambda x: x / total)
    return doc_scores.withColumn("odds", odds).select(
        "doc_id", "n_tokens", posterior.alias("posterior")
    )
