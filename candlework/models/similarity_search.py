"""Locality-sensitive hashing (LSH) to find candidate pairs of similar symbols without an all-pairs comparison.

In each band, cross-polytope LSH assigns a symbol to a cell (hash bucket) based on its returns (Andoni et al., 2015).
Cells hold thousands of symbols, which keeps the number of bands, and therefore row replication, low. Within a cell,
symbols are compared by the Hamming distance between their SimHash sketches (Charikar, 2002), 64 bits at a time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candlework.models.panels import Panel, map_panels
from candlework.scratch import materialize

SKETCH_BITS = 512
# Target symbols per cell and per tile. A task compares at most two tiles of a cell at a time.
CELL_SYMBOLS = 4096
TILE_SYMBOLS = 8192
# False negative rate: the probability that a pair exactly at the threshold shares no cell.
MISS_RATE = 0.01
_MAX_HASH_VALUES = 256
_TRIALS = 20_000
_BATCH_ROWS = 256
_SEED = 20


@dataclass(frozen=True)
class Search:
    """LSH search parameters. A cell ID combines ``n_parts`` hashes, each with ``2 * n_directions`` possible values.

    Sketches are close if their Hamming distance is at most ``max_distance``.
    """

    n_bands: int
    n_parts: int
    n_directions: int
    max_distance: int

    @classmethod
    def plan(
        cls, threshold: float, n_symbols: int, cell_symbols: int = CELL_SYMBOLS
    ) -> "Search":
        """Scale the cell count with ``n_symbols`` and choose enough bands to meet ``MISS_RATE`` at the threshold."""
        if not 0 < threshold < 1:
            raise ValueError("The similarity threshold must lie between 0 and 1.")
        n_cells = max(n_symbols / cell_symbols, 2)
        n_parts = math.ceil(math.log(n_cells, _MAX_HASH_VALUES))
        n_directions = math.ceil(n_cells ** (1 / n_parts) / 2)
        samples, noise = np.random.default_rng(_SEED).standard_normal(
            (2, _TRIALS, n_directions)
        )
        collision_prob = (
            np.mean(
                _cross_polytope_hash(samples)
                == _cross_polytope_hash(
                    threshold * samples + math.sqrt(1 - threshold**2) * noise
                )
            )
            ** n_parts
        )
        bit_mismatch_prob = math.acos(threshold) / math.pi
        std_error = math.sqrt(bit_mismatch_prob * (1 - bit_mismatch_prob) / SKETCH_BITS)
        n_bands = math.ceil(math.log(MISS_RATE) / math.log1p(-collision_prob))
        return cls(
            n_bands,
            n_parts,
            n_directions,
            math.ceil((bit_mismatch_prob + 3.5 * std_error) * SKETCH_BITS),
        )

    def sketches(self, series: DataFrame) -> DataFrame:
        """Compute each symbol's ``sketch`` and its ``cells``, one per band."""
        return map_panels(
            series, self._sketch, "ts_code STRING, sketch BINARY, cells ARRAY<INT>"
        )

    def close_pairs(
        self, sketches: DataFrame, tile_symbols: int, nearest_only: bool = False
    ) -> DataFrame:
        """Return the distinct pairs that share a cell and have close sketches.

        If ``sketches`` has a ``group`` column, pairs within the same group are excluded. With ``nearest_only``, a
        symbol is paired with at most one smaller code per tile, which is enough to connect a group of similar symbols.
        """
        members = sketches.select("*", F.posexplode("cells").alias("band", "cell"))
        members = members.withColumn("cells", F.slice("cells", 1, F.col("band")))
        return _group_by_tile(members, tile_symbols).applyInArrow(
            lambda tiles: self._compare(tiles, nearest_only),
            "code_a STRING, code_b STRING",
        )

    def _sketch(self, panel: Panel) -> dict:
        calendar = np.unique(panel.flat("days"))
        n_projections = SKETCH_BITS + self.n_bands * self.n_parts * self.n_directions
        # Seed the projection weights by day, so that every task generates the same weights independently.
        weights = [
            np.random.default_rng([_SEED, day % 2**32]).standard_normal(n_projections)
            for day in calendar.tolist()
        ]
        projections = panel.by_day("returns", calendar) @ np.stack(weights)
        hashes = _cross_polytope_hash(
            projections[:, SKETCH_BITS:].reshape(
                len(panel), self.n_bands, self.n_parts, -1
            )
        )
        cells = hashes @ (2 * self.n_directions) ** np.arange(self.n_parts)
        sketches = [
            row.tobytes()
            for row in np.packbits(projections[:, :SKETCH_BITS] > 0, axis=1)
        ]
        return {
            "ts_code": panel.batch["ts_code"],
            "sketch": sketches,
            "cells": list(cells.astype(np.int32)),
        }

    def _compare(self, members: pa.Table, nearest_only: bool) -> pa.Table:
        """Find the close pairs across a tile pair, skipping those that already share a cell in an earlier band."""
        members = members.sort_by("ts_code").combine_chunks().to_batches()[0]
        words = (
            np.frombuffer(b"".join(members["sketch"].to_pylist()), np.uint64)
            .reshape(len(members), -1)
            .T.copy()
        )
        earlier_cells = members["cells"].flatten().to_numpy().reshape(len(members), -1)
        groups = (
            members["group" if "group" in members.schema.names else "ts_code"]
            .dictionary_encode()
            .indices
        )
        groups = groups.to_numpy()
        sides = members["side"].to_numpy()
        pair_indices = []
        for start in range(0, len(members), _BATCH_ROWS):
            batch, prefix = slice(start, start + _BATCH_ROWS), slice(
                start + _BATCH_ROWS
            )
            distances = sum(
                np.bitwise_count(word[batch, None] ^ word[prefix]).astype(np.int16)
                for word in words
            )
            is_eligible = (sides[batch, None] == -sides[prefix]) & (
                groups[batch, None] != groups[prefix]
            )
            is_close = np.tril(
                is_eligible & (distances <= self.max_distance), start - 1
            )
            if nearest_only:
                nearest = np.where(is_close, distances, SKETCH_BITS + 1).argmin(axis=1)
                is_close &= nearest[:, None] == np.arange(is_close.shape[1])
            rows, columns = np.nonzero(is_close)
            pair_indices.append(
                np.array([columns, start + rows])[
                    :,
                    (earlier_cells[start + rows] != earlier_cells[columns]).all(axis=1),
                ]
            )
        indices_a, indices_b = np.hstack(pair_indices)
        return pa.table(
            {
                "code_a": members["ts_code"].take(indices_a),
                "code_b": members["ts_code"].take(indices_b),
            }
        )


def _cross_polytope_hash(projections: np.ndarray) -> np.ndarray:
    """Return the index of the signed direction with the largest projection."""
    return np.concatenate([projections, -projections], axis=-1).argmax(axis=-1)


def _group_by_tile(members: DataFrame, tile_symbols: int) -> GroupedData:
    """Group cell members so that each pair is compared once. Oversized cells are split into one group per tile pair."""
    tile_counts = members.groupBy("band", "cell").agg(
        F.ceil(F.count("*") / tile_symbols).alias("n_tiles")
    )
    oversized_cells = materialize(tile_counts.filter(F.col("n_tiles") > 1))
    tiled = members.join(oversized_cells, ["band", "cell"], "left").fillna(
        1, ["n_tiles"]
    )
    tile_id = F.pmod(F.xxhash64("ts_code"), F.col("n_tiles"))
    replicated = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    ).withColumns(
        {
            "first": F.least(tile_id, "other"),
            "second": F.greatest(tile_id, "other"),
            "side": F.signum(tile_id - F.col("other")),
        }
    )
    return replicated.drop("n_tiles", "other").groupBy(
        "band", "cell", "first", "second"
    )
