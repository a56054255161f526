"""Near-duplicate vector detection with a pivot-permutation index (Amato and Savino, 2008).

Each vector is assigned to the Voronoi cell of its nearest pivot (as a "resident") and replicated
to every other cell whose boundary is within half the threshold distance (as a "visitor"). If two
near-duplicates fall in different cells, at least one is that close to the boundary between them
and is replicated to the other's cell. Neighbouring cells share an inverted list, in which each
resident is compared by cosine similarity with all other residents and all visitors.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import batch_udf, lengths_to_offsets, concat_ranges
from shoptrail.llm.groups import (
    sample_within_budget,
    deterministic_rand,
    quoted_col,
    row_key,
    with_group_aggregates,
)
from shoptrail.llm.linking import (
    LINKS_SCHEMA,
    Tile,
    assign_clusters,
    collapse_duplicates,
    map_tiles,
)
from shoptrail.session import materialize, scratch_scope

BLOCK_ROWS = 1024

# Widen the bounds so that rounding errors can only add candidate cells, never drop them.
_TOLERANCE = 1e-6


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision without overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0).astype(float)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _normalise_and_resize(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or pad to ``dim``, which never increases distances."""
    offsets = vectors.offsets.to_numpy()
    values = vectors.flatten().to_numpy()
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), dim))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        batch = values[
            concat_ranges(offsets[rows] - offsets[0], lengths[rows])
        ].reshape(-1, length)
        matrix[rows, :length] = _normalise_rows(batch)[:, :dim]
    return matrix


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order pivots greedily so that each is followed by its nearest unvisited neighbour."""
    order, unvisited = [0], np.ones(len(pivots), bool)
    while len(order) < len(pivots):
        unvisited[order[-1]] = False
        order.append(np.where(unvisited, pivots @ pivots[order[-1]], -np.inf).argmax())
    return pivots[order]


@dataclass(frozen=True)
class PivotIndex:
    """Similarity threshold and index settings. The index settings affect cost but not results.

    Fitting only samples up to ``pivots`` vectors. The first ``max_depth`` pivots in a vector's
    permutation are used to prune its candidate cells. Cells are merged into inverted lists of
    about ``list_rows`` residents, which limits replication when few cells can be pruned.
    """

    threshold: float = 0.98
    pivots: int = 4096
    list_rows: int = 1024
    max_depth: int = 3

    def choose_pivots(self, vectors: DataFrame) -> np.ndarray:
        """Sample well-separated pivots, since noise would decide the ranking of near-duplicates."""
        sample = sample_within_budget(
            vectors, deterministic_rand("vector"), F.lit(1), self.pivots
        )
        sample = sample.toArrow()["vector"].combine_chunks()
        if not len(sample):
            return np.ones((1, 1))
        candidates = _normalise_and_resize(sample, np.diff(sample.offsets).max())
        max_similarity = math.cos(min(2 * math.acos(self.threshold), math.pi / 4))
        keep_mask = np.ones(len(candidates), bool)
        for start in range(0, len(candidates), BLOCK_ROWS):
            is_close = (
                candidates[start : start + BLOCK_ROWS] @ candidates.T >= max_similarity
            )
            keep_mask[start : start + BLOCK_ROWS] = ~np.tril(is_close, start - 1).any(
                axis=1
            )
        return _order_by_nearest_neighbour(candidates[keep_mask])

    def permutations(self, pivots: np.ndarray, vectors: pa.ListArray) -> pa.Array:
        """Return the pivot indices of each vector's candidate cells, nearest first."""
        starts = range(0, max(len(vectors), 1), BLOCK_ROWS)
        blocks = (
            _normalise_and_resize(vectors.slice(start, BLOCK_ROWS), pivots.shape[1])
            for start in starts
        )
        return pa.concat_arrays([self._cells(pivots, block) for block in blocks])

    def _cells(self, pivots: np.ndarray, vectors: np.ndarray) -> pa.Array:
        """Select candidate cells by each vector's distance to the cell boundaries.

        Vector ``v`` is ``v @ (p - q) / |p - q|`` from the boundary between pivots ``p`` and ``q``.
        """
        radius = math.sqrt(2 - 2 * self.threshold)
        cosines = vectors @ pivots.T
        all_rows = np.arange(len(vectors))
        primary_cells = cosines.argmax(axis=1)
        pivot_dists = np.sqrt(np.maximum(2 - 2 * pivots[primary_cells] @ pivots.T, 0))
        margins = cosines[all_rows, primary_cells, None] - cosines
        rows, cells = np.nonzero(margins <= radius / 2 * pivot_dists + _TOLERANCE)
        scores = cosines[rows, cells]
        nearest = primary_cells
        for _ in range(1, min(self.max_depth, len(pivots))):
            # A near-duplicate cannot lie more than the full radius beyond any cell boundary.
            cosines[all_rows, nearest] = -np.inf
            nearest = cosines.argmax(axis=1)
            pivot_dists = np.sqrt(
                np.maximum(2 - 2 * (pivots[nearest] @ pivots.T)[rows, cells], 0)
            )
            in_range = (
                cosines[all_rows, nearest][rows] - scores
                <= radius * pivot_dists + _TOLERANCE
            )
            rows = rows[in_range]
            cells = cells[in_range]
            scores = scores[in_range]
        order = np.lexsort((-scores, rows))
        counts = np.bincount(rows, minlength=len(vectors))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), cells[order].astype(np.int32)
        )

    def lists(self, nodes: DataFrame, num_cells: int) -> DataFrame:
        """Add a ``lists`` column with each node's inverted list IDs, primary list first."""
        num_lists = F.ceil(F.col("group_size") / self.list_rows)
        list_ids = F.transform(
            "permutation", lambda cell: F.floor(cell * num_lists / num_cells)
        )
        return nodes.withColumn("lists", F.array_distinct(list_ids)).drop(
            "permutation", "group_size"
        )

    def verify(self, tile: Tile) -> pa.RecordBatch | None:
        """Return the tile's links by pairwise cosine similarity, or None if no pair matches."""
        left, right = map(_normalise_rows, tile.matrices("vector"))
        matches = tile.own(left @ right.T >= self.threshold)
        return tile.links(matches) if matches.any() else None


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Return one row per node and ``tile``: a resident block paired with any block of its list.

    Resident blocks are numbered from 0 and visitor blocks are negative. Two nodes replicated to
    each other's lists are compared in the ``earlier`` of the two lists.
    """
    entries = nodes.select("*", F.posexplode("lists").alias("rank", "list"))
    is_resident = F.col("rank") == 0
    list_sizes = entries.groupBy("group", "list").agg(
        F.count_if(is_resident).alias("residents"),
        F.count_if(~is_resident).alias("visitors"),
    )
    candidate_lists = materialize(
        list_sizes.filter("residents > 0 AND residents + visitors > 1")
    )
    resident_blocks = F.greatest(
        F.round(F.col("residents") / BLOCK_ROWS).cast("long"), F.lit(1)
    )
    visitor_blocks = F.ceil(F.col("visitors") / BLOCK_ROWS)
    node_hash = F.xxhash64("digest")
    block_id = F.when(is_resident, F.pmod(node_hash, resident_blocks)).otherwise(
        -1 - F.pmod(node_hash, visitor_blocks)
    )
    other_block_ids = F.sequence(
        F.when(is_resident, -visitor_blocks).otherwise(0), resident_blocks - 1
    )
    lower_list_ids = F.filter("lists", lambda list_id: list_id < F.col("list"))
    earlier_lists = F.when(is_resident, lower_list_ids).otherwise(
        F.slice("lists", 1, 1)
    )
    assignments = entries.withColumn("earlier", earlier_lists).join(
        candidate_lists, ["group", "list"]
    )
    assignments = assignments.withColumns(
        {"block": block_id, "other": F.explode(other_block_ids)}
    )
    block_pair = F.least("block", "other"), F.greatest("block", "other")
    return assignments.select(
        "node",
        "copies",
        "vector",
        F.xxhash64("group", "list", *block_pair).alias("tile"),
        F.signum(F.col("block") - F.col("other")).cast("byte").alias("side"),
        F.when(block_pair[0] < 0, F.col("earlier"))
        .otherwise(F.array())
        .alias("earlier"),
    )


def find_cosine_components(
    embeddings: DataFrame,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Cluster vectors, returning each row's ID, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least the threshold. Each
    connected component is identified by its smallest ID, and that row is kept.

    Vectors are compared only if they have the same dimension and, if ``label_column`` is given, the
    same label. A row is never linked if its label is null, or if its vector is null, empty, all
    zeros or has a null or non-finite element. Duplicate rows link to each other and only one is
    kept. Null IDs sort last. Other columns are not read, and empty input yields an empty result.
    """
    spark = embeddings.sparkSession
    vector = quoted_col(vector_column)
    label = quoted_col(label_column) if label_column else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    digest = F.struct(*[F.xxhash64(F.lit(seed), label, vector) for seed in range(2)])
    keyed_df = embeddings.select(
        row_key(id_column, vector_column).alias("key"),
        F.monotonically_increasing_id().alias("serial"),
        F.when(is_valid, digest).alias("digest"),
        F.xxhash64(label, F.size(vector)).alias("group"),
        vector.alias("vector"),
    )
    with scratch_scope(spark) as materialize_result:
        rows = materialize(keyed_df)
        pivots = index.choose_pivots(rows.filter("digest IS NOT NULL").select("vector"))
        permutation_udf = batch_udf(
            spark, partial(index.permutations, pivots), "array<int>"
        )
        deduped_df = with_group_aggregates(
            collapse_duplicates(rows, "group", "vector"), ["group"], "digest"
        )
        indexed_df = deduped_df.withColumn("permutation", permutation_udf("vector"))
        nodes = materialize(index.lists(indexed_df, len(pivots)))
        clusters = materialize_result(
            assign_clusters(
                rows, nodes, map_tiles(_assign_tiles(nodes), index.verify, LINKS_SCHEMA)
            )
        )
    return clusters.select(
        F.col("key.id").alias(id_column),
        "n_links",
        F.col("class_id").alias("component_id"),
        "kept",
    )
