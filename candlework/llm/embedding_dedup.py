"""Near-duplicate embedding detection: join vectors on shared spherical cap filters, then verify by cosine similarity.

Each pair is counted only in the first filter it shares. Tasks return link counts and spanning forest edges, never
the full set of pairs. Two optimizations keep skewed filters from causing stragglers, and neither drops a link:

- Vectors within half the threshold angle of the same pivot form a clique. By the triangle inequality they all link,
  so they are counted without pairwise comparison, and the cost of a large near-duplicate group is linear in its size.
- The remaining pairs of a skewed filter are split into tiles, each verified with one matrix multiplication.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlework.llm.batches import build_list_array, rebatch_by_group
from candlework.llm.corpus import shuffle_cleanup, deduplicate_by_id
from candlework.llm.product_codes import CapFilters, normalize_rows
from candlework.models.components import find_component_roots, compute_spanning_forest
from candlework.scratch import ScratchTable, materialize, materialized
from candlework.session import get_target_parallelism

SIMILARITY_THRESHOLD = 0.9
TARGET_RECALL = 0.995
TILE_VECTORS = 128
_DECODE_BATCH_SIZE = 1024
_ANGLE_MARGIN = 1e-6
_LINK_SUMMARY_SCHEMA = "vec_id BIGINT, n_links BIGINT, linked BIGINT"


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
    tile_vectors: int = TILE_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the connected component's minimum id) and ``kept`` for each ``vec_id``.

    Two ``embedding``s link only if their double-precision cosine similarity is at least ``threshold``, so there are
    no false positives. A pair exactly at the threshold is found with probability ``recall``, more similar pairs with
    higher probability, and exact duplicates always.

    Vectors that are null, empty, all zero, or contain a null or non-finite element have no links. Vectors of
    different dimensions never link. Rows with a null id are dropped, vectors are deduplicated by id, and other
    columns are ignored. Empty input returns an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1.")
    df = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    assignments = _assign_filters(
        df.filter(_is_valid_vector(F.col("embedding"))), threshold, recall, seed
    )
    with shuffle_cleanup(df.sparkSession), _find_shared_filters(
        assignments
    ) as shared_filters:
        with materialized(_deduplicate_filters(shared_filters.rows)) as members:
            cliques = materialize(
                _find_cliques(
                    members.filter(F.col("size") > tile_vectors), df, threshold
                )
            )
            tiles = _assign_tiles(members.join(cliques, "vec_id", "left"), tile_vectors)
            vectors = df.join(
                members.groupBy("vec_id").agg(
                    F.collect_list("filter").alias("filters")
                ),
                "vec_id",
            )
            links = materialize(
                _verify_candidates(tiles, vectors, threshold).union(
                    _summarize_clique_links(cliques)
                )
            )

    roots = find_component_roots(links.select("vec_id", "linked")).toDF(
        "vec_id", "root"
    )
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    joined = (
        df.select("vec_id")
        .join(link_counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
    )
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two so squares can't overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _split_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            sub_batch = batch.filter(dimensions == dimension)
            for start in range(0, len(sub_batch), _DECODE_BATCH_SIZE):
                yield dimension, sub_batch[start : start + _DECODE_BATCH_SIZE]


def _assign_filters(
    vectors: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    dim_counts = (
        vectors.groupBy(F.size("embedding"))
        .count()
        .filter(F.col("count") > 1)
        .collect()
    )
    filters_by_dim = {
        dim: CapFilters.plan(dim, count, threshold, recall, seed)
        for dim, count in dim_counts
    }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, batch in _split_by_dimension(batches):
            if dim in filters_by_dim:
                rows, filters = filters_by_dim[dim].decode(
                    normalize_rows(_to_scaled_matrix(batch["embedding"]))
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "filters": build_list_array(filters, np.bincount(rows)),
                    }
                )

    return vectors.mapInArrow(decode_batches, "vec_id BIGINT, filters ARRAY<BIGINT>")


def _find_shared_filters(assignments: DataFrame) -> ScratchTable:
    """Return the (``vec_id``, ``filter``) rows of filters with more than one member.

    Most filters are singletons, so members are counted on the filter key alone.
    """
    with materialized(assignments) as filter_lists:
        members = filter_lists.select("vec_id", F.explode("filters").alias("filter"))
        with materialized(
            members.groupBy("filter")
            .count()
            .filter(F.col("count") > 1)
            .select("filter")
        ) as shared:
            return ScratchTable(members.join(shared, "filter", "left_semi"))


def _deduplicate_filters(members: DataFrame) -> DataFrame:
    """Deduplicate filters by member set, and add each filter's ``size`` and a pseudorandom ``pivot``.

    Duplicate vectors produce many filters with identical members. A pair can only be counted in the first of them,
    so the rest are dropped.
    """
    id_hash = F.xxhash64("vec_id")
    filter_stats = members.groupBy("filter").agg(
        F.count("*").alias("size"),
        F.min_by("vec_id", id_hash).alias("pivot"),
        F.bit_xor(id_hash).alias("roster"),
    )
    distinct_filters = filter_stats.groupBy("size", "pivot", "roster").agg(
        F.min("filter").alias("filter")
    )
    return members.join(materialize(distinct_filters.drop("roster")), "filter")


def _find_cliques(
    skewed_members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return vectors within half the threshold angle of their largest filter's pivot, with that pivot as ``clique``."""
    min_cosine = math.cos(max(math.acos(threshold) / 2 - _ANGLE_MARGIN, 0))

    def filter_near_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, batch in _split_by_dimension(batches):
            member_vecs, pivot_vecs = (
                normalize_rows(_to_scaled_matrix(batch[name]))
                for name in ("embedding", "centre")
            )
            yield batch.select(["vec_id", "clique"]).filter(
                (member_vecs * pivot_vecs).sum(axis=1) >= min_cosine
            )

    pivots = skewed_members.groupBy("vec_id").agg(
        F.max(F.struct("size", "pivot"))["pivot"].alias("clique")
    )
    embeddings = vectors.select("vec_id", "embedding")
    joined = pivots.join(embeddings, "vec_id").join(
        embeddings.toDF("clique", "centre"), "clique"
    )
    return joined.mapInArrow(filter_near_pivot, "vec_id BIGINT, clique BIGINT")


def _summarize_clique_links(cliques: DataFrame) -> DataFrame:
    sizes = materialize(cliques.groupBy("clique").count())
    return cliques.join(sizes, "clique").select("vec_id", F.col("count") - 1, "clique")


def _assign_tiles(members: DataFrame, tile_vectors: int) -> DataFrame:
    """Hash each filter's members into ``chunk``s and replicate them to one ``tile`` per chunk pair to compare.

    The filter's largest clique (its core) gets separate chunks, which don't need to be compared with each other.
    """
    sizes = (
        members.filter(F.col("size") > tile_vectors)
        .groupBy("filter", "clique")
        .agg(F.count("clique").alias("n"))
    )
    cores = materialize(
        sizes.groupBy("filter").agg(F.max(F.struct("n", "clique")).alias("core"))
    )
    core_size = F.coalesce("core.n", F.lit(0))
    n_outer = F.ceil((F.col("size") - core_size) / tile_vectors)
    n_core = F.ceil(core_size / tile_vectors)
    in_core = F.col("clique") == F.col("core.clique")
    salt = F.xxhash64("vec_id", "filter")
    chunk = F.when(in_core, n_outer + F.pmod(salt, n_core)).otherwise(
        F.pmod(salt, n_outer)
    )
    n_partners = F.when(in_core, n_outer).otherwise(n_outer + n_core)
    chunked = (
        members.join(cores, "filter", "left")
        .filter(n_outer > 0)
        .withColumn("chunk", chunk)
    )
    paired = chunked.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_id = F.shiftleft(F.least("chunk", "partner"), 31) + F.greatest(
        "chunk", "partner"
    )
    side = F.signum(F.col("chunk") - F.col("partner")).cast("byte")
    return paired.select(
        "vec_id", "filter", "clique", tile_id.alias("tile"), side.alias("side")
    )


def _verify_candidates(
    tiles: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in rebatch_by_group(batches, "filter", "tile"):
            embeddings = batch["embedding"]
            summaries = [np.empty((3, 0), np.int64)]
            for group in groups:
                if (
                    adjacency := _compute_adjacency(embeddings[group], threshold)
                ).any():
                    summaries.append(_summarize_tile_links(batch[group], adjacency))
            yield pa.record_batch(
                list(np.hstack(summaries)), ["vec_id", "n_links", "linked"]
            )

    earlier_filters = F.filter("filters", lambda filter_id: filter_id < F.col("filter"))
    candidates = (
        tiles.join(vectors, "vec_id")
        .withColumn("earlier", earlier_filters)
        .drop("filters")
    )
    partitioned = candidates.repartition(
        get_target_parallelism(tiles.sparkSession), "filter", "tile"
    )
    return partitioned.sortWithinPartitions("filter", "tile").mapInArrow(
        verify_batches, _LINK_SUMMARY_SCHEMA
    )


def _compute_adjacency(vectors: pa.ListArray, threshold: float) -> np.ndarray:
    """Return the strictly upper-triangular adjacency matrix of pairs with cosine similarity >= ``threshold``."""
    matrix = _to_scaled_matrix(vectors)
    dot_products = matrix @ matrix.T
    norms = np.sqrt(dot_products.diagonal())
    return np.triu(dot_products / np.outer(norms, norms) >= threshold, 1)


def _summarize_tile_links(tile: pa.RecordBatch, adjacency: np.ndarray) -> np.ndarray:
    """Return the linked ids, their degrees and their minimum reachable ids, for the links counted in this tile."""
    sides = tile["side"].to_numpy()
    cliques = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    adjacency &= (sides[:, None] == -sides) & (
        (cliques[:, None] != cliques) | (cliques < 0)
    )
    earlier_filters = tile["earlier"].flatten().dictionary_encode()
    incidence = np.zeros((len(tile), len(earlier_filters.dictionary)), np.float32)
    incidence[
        np.repeat(np.arange(len(tile)), tile["earlier"].value_lengths()),
        earlier_filters.indices.to_numpy(),
    ] = 1
    src, dst = tile["vec_id"].to_numpy()[
        np.array(np.nonzero(adjacency & (incidence @ incidence.T == 0)))
    ]
    ids, degrees = np.unique(np.concatenate([src, dst]), return_counts=True)
    component_ids = ids.copy()
    nodes, roots = compute_spanning_forest(src, dst)
    component_ids[np.searchsorted(ids, nodes)] = roots
    return np.array([ids, degrees, component_ids])
