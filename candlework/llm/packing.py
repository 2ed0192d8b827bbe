"""Pack document pieces into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap of g unused tokens. Each piece is placed to minimize the sum
of N(g) squared. This keeps a wide range of gap sizes available, so later pieces can fill them exactly.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlework.scratch import materialize

SEQUENCE_TOKENS = 4096
POOL_PIECES = 16_384
_NO_SEQUENCE = 2**30


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in a sequence of at most ``capacity`` tokens.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns, as returned by
    :func:`candlework.llm.tokenizing.tokenize_into_pieces`. Rows are hash-partitioned into pools of about
    ``pool_pieces``, so each pool follows the corpus's length distribution regardless of input order or skew.
    Each task packs one pool at a time, longest piece first.

    Ties are broken by lowest id and smallest gap, so the result does not depend on partitioning. Duplicate rows
    are packed separately. A null length is treated as zero, and a length above the capacity raises an error.
    Existing ``sequence_id`` and ``offset`` columns are overwritten; all other columns are passed through.
    Empty input returns an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_pools = max(1, -(-pieces.count() // pool_pieces))
    input_columns = pieces.columns

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = _pack_iteratively(
            pool["length"].fill_null(0).to_numpy(), capacity
        )
        sequence_ids = pool["sequence_id"].to_numpy() + n_pools * sequences
        return (
            pool.select(input_columns)
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    # The pool id doubles as the id of the pool's first sequence.
    pools = pieces.withColumn(
        "sequence_id", F.pmod(F.xxhash64("doc_id", "piece"), n_pools)
    ).groupBy("sequence_id")
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    return pools.applyInArrow(
        pack_pool, StructType([*pieces.schema, *placement_fields])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``length``, and ordered ``pieces`` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _pack_iteratively(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack all pieces, then repack the partially filled sequences until the packing stops improving.

    Repacking helps because the algorithm leaves gaps for future pieces, which never arrive at the end of a pool.
    """
    sequences, offsets = place_by_sum_of_squares(lengths.tolist(), capacity)
    while (needs_repack := np.bincount(sequences, lengths)[sequences] < capacity).any():
        unfilled_ids = np.unique(sequences[needs_repack])
        new_sequences, new_offsets = place_by_sum_of_squares(
            lengths[needs_repack].tolist(), capacity
        )
        new_sizes = np.bincount(new_sequences, lengths[needs_repack])
        if (len(new_sizes), np.count_nonzero(new_sizes < capacity)) >= (
            len(unfilled_ids),
            len(unfilled_ids),
        ):
            break
        sequences[needs_repack], offsets[needs_repack] = (
            unfilled_ids[new_sequences],
            new_offsets,
        )
    return sequences, offsets


def place_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces of the given lengths in input order and return the sequence index and offset of each."""
    if lengths and not 0 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"A piece must have between 0 and {capacity} tokens.")
    open_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from removing or adding a sequence at each gap size. New and full ones are ignored.
    remove_cost = np.full(capacity + 1, _NO_SEQUENCE, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0
    sequences, offsets, n_opened = [], [], 0
    for length in lengths:
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            open_by_gap[gap].append(n_opened)
            n_opened += 1
        sequences.append(open_by_gap[gap].pop())
        offsets.append(capacity - gap)
        open_by_gap[new_gap].append(sequences[-1])
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(open_by_gap[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * count if count else _NO_SEQUENCE
            ), 2 * count + 1
    return np.array(sequences, np.int64), np.array(offsets, np.int64)
