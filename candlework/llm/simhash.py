"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

If two fingerprints differ in at most k bits and their bits are split into k + 1 blocks, at least one block must
match exactly. Distinct fingerprints are therefore self-joined on their blocks, and the candidate pairs are verified
by Hamming distance. A bucket that is too large to join is split recursively in the same way, using the bits that
still vary among its members. Buckets are never truncated, and every matching pair is found exactly once.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.corpus import (
    get_document_texts,
    skew_join_groups,
    deduplicate_by_id,
    exclude_documents,
)
from candlework.models.components import find_component_roots
from candlework.operators.relational import union_all
from candlework.scratch import materialize, materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def find_simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    Two documents are linked if their fingerprints differ in at most ``max_distance`` bits. Buckets larger than
    ``bucket_limit`` are split further; this affects performance only, never the result.

    Null, empty and whitespace-only texts get a zero fingerprint and are linked like any other. Long texts are
    never truncated. Rows with a null id are dropped, rows sharing an id are treated as one document, and other
    columns are ignored. Empty input returns an empty result.
    """
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        get_document_texts(documents).select("doc_id", fingerprint)
    )
    groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("size")
        )
    )
    roots = find_component_roots(
        close_pairs(groups.drop("size"), max_distance, bucket_limit)
    )
    duplicate_groups = groups.join(roots, "node", "left").filter(
        (F.col("size") > 1) | F.col("root").isNotNull()
    )
    labelled = skew_join_groups(
        fingerprints, materialize(duplicate_groups), "fingerprint", how="left"
    )
    return labelled.select(
        "doc_id",
        "fingerprint",
        F.coalesce("root", "node", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each component from :func:`find_simhash_components`, with all its columns."""
    components = find_simhash_components(documents, shingle_words, max_distance)
    return exclude_documents(
        deduplicate_by_id(documents),
        components.filter(F.col("doc_id") != F.col("component_id")),
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII letters are
    lowercased first. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(buffer, np.int64))

    return F.arrow_udf(fingerprint_batch, "long")(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def close_pairs(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the pairs of ``node`` ids whose ``fingerprint`` values differ in at most ``max_distance`` bits.

    Input fingerprints must be unique.
    """
    # Above this size, a bucket has enough varying bits to assign at least one to each block.
    is_oversized = F.col("size") > max(bucket_limit, 2**max_distance)
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    root_bucket = nodes.withColumns(
        {"bucket": F.lit(0).cast("long"), "earlier": F.array().cast("array<long>")}
    )
    # Precompute the initial block masks to avoid evaluating them for every row.
    (initial_masks,) = (
        nodes.sparkSession.range(1)
        .select(_block_masks(F.lit(-1).cast("long"), max_distance + 1))
        .first()
    )
    to_split = root_bucket.withColumn(
        "blocks", F.lit(initial_masks).cast("array<long>")
    )
    joinable = []
    while not joinable or not to_split.isEmpty():
        members = _split_buckets_by_block(to_split)
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = F.when(is_oversized, _block_masks(F.col("varying"), max_distance + 1))
        with materialized(
            buckets.filter(F.col("size") > 1).select(
                "bucket", "size", masks.alias("blocks")
            )
        ) as candidate_buckets:
            bucketed = materialize(members.join(candidate_buckets, "bucket"))
        joinable.append(bucketed.filter(~is_oversized))
        to_split = bucketed.filter(is_oversized)

    members = union_all(joinable)
    others = members.select(
        "bucket",
        F.col("node").alias("other"),
        F.col("fingerprint").alias("other_fingerprint"),
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))
    is_first_collision = F.forall(
        "earlier", lambda mask: diff_bits.bitwiseAND(mask) != 0
    )
    is_close = (F.col("node") < F.col("other")) & (
        F.bit_count(diff_bits) <= max_distance
    )
    return (
        members.join(others, "bucket")
        .filter(is_close & is_first_collision)
        .select("node", "other")
    )


def _block_masks(varying_bits: Column, n_blocks: int) -> Column:
    """Assign the set bits of ``varying_bits`` round-robin to ``n_blocks`` blocks and return their bitmasks."""
    bits = F.expr(
        "transform(sequence(0, 63), i -> named_struct('own', 1L << i, 'below', ~(-1L << i)))"
    )

    def build_mask(block_idx: int) -> Column:
        def add_bit(mask: Column, bit: Column) -> Column:
            is_in_block = (
                F.bit_count(varying_bits.bitwiseAND(bit["below"])) % n_blocks
                == block_idx
            )
            return F.when(
                is_in_block, mask.bitwiseOR(varying_bits.bitwiseAND(bit["own"]))
            ).otherwise(mask)

        return F.aggregate(bits, F.lit(0).cast("long"), add_bit)

    return F.array(*map(build_mask, range(n_blocks)))


def _split_buckets_by_block(members: DataFrame) -> DataFrame:
    """Explode each bucket member into one sub-bucket per mask in ``blocks``.

    ``earlier`` accumulates the masks of preceding blocks. A pair that matches on one of those is emitted from that
    block's bucket instead, which avoids duplicate pairs.
    """
    return members.select("*", F.posexplode("blocks").alias("number", "block")).select(
        "node",
        "fingerprint",
        F.xxhash64(
            "bucket", "number", F.col("fingerprint").bitwiseAND(F.col("block"))
        ).alias("bucket"),
        F.concat("earlier", F.slice("blocks", 1, F.col("number"))).alias("earlier"),
    )
