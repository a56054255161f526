"""Shared similarity join stages: deduplication, bucketing, tiled comparison and clustering.

No stage produces a row per pair. Exact duplicates are first collapsed into one *node*. Buckets of
nodes are split until they are small, and any that stay oversized are partitioned into blocks, so
that each pair of blocks is a *tile* of bounded size. A pair that occurs in several buckets is
assigned to the first, so links can be counted within tiles. A tile emits one row per linked node.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import lengths_to_offsets, concat_ranges, ship_code
from shoptrail.llm.groups import dedup_order, with_group_aggregates
from shoptrail.operators.components import find_connected_components
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize

LINKS_SCHEMA = "node long, links long, anchor long"
EDGES_IN_ONE_TASK = 1_000_000
_MATRIX_COLUMNS = 4096
_TILES_PER_BATCH = 256


def collapse_duplicates(df: DataFrame, *columns: str) -> DataFrame:
    """Return one ``node`` per non-null ``digest``, with ``copies``, ``first`` and extra columns.

    Requires a ``key`` and a unique ``serial``. Rows with the same digest must be interchangeable.
    """
    first_values = [F.first(column).alias(column) for column in columns]
    return (
        df.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min(dedup_order()).alias("first"),
            F.count("*").alias("copies"),
            *first_values,
        )
        .withColumn("node", F.col("first.serial"))
    )


def _filter_shared_buckets(members: DataFrame, key: str, **aggs) -> DataFrame:
    with_sizes = with_group_aggregates(
        members, [key], "node", blocks=(F.sum, "load"), **aggs
    )
    return materialize(with_sizes.where("group_size > 1"))


def _merge_large_buckets(large_buckets: DataFrame) -> DataFrame:
    """Merge oversized buckets with the same ``anchor``, preserving all candidate pairs.

    Splitting cannot separate a large group of near-duplicates, so it fills an oversized bucket at
    the end of every path. The anchor is a MinHash of a bucket's members, so two buckets share it
    with a probability roughly equal to their Jaccard similarity.
    """
    members = large_buckets.select(
        "node", "load", F.col("anchor").alias("bucket")
    ).distinct()
    return _filter_shared_buckets(members, "bucket")


def split_buckets(
    nodes: DataFrame,
    root_paths: Column,
    child_paths: Callable[[int], Column],
    max_bucket_rows: int,
    max_depth: int,
) -> DataFrame:
    """Return a row per ``node`` and non-singleton leaf ``bucket``, with its ``blocks`` count.

    Each node starts with the array ``root_paths``. ``child_paths(depth)`` expands a ``path`` into
    an array of longer paths, and is reapplied to paths with more than ``max_bucket_rows`` nodes.
    A node's ``load`` is the fraction of a block that it occupies.
    """
    frontier = nodes.withColumn("paths", root_paths)
    leaves = []
    for depth in range(1, max_depth + 1):
        node_hash = F.xxhash64("digest") if depth == max_depth else F.lit(0)
        members = frontier.withColumn("path", F.explode("paths")).select(
            "node",
            "load",
            node_hash.alias("ticket"),
            F.explode(child_paths(depth)).alias("path"),
        )
        shared_buckets = _filter_shared_buckets(
            members, "path", anchor=(F.min, "ticket")
        )
        large_buckets = shared_buckets.where(F.col("group_size") > max_bucket_rows)
        small_buckets = shared_buckets.where(F.col("group_size") <= max_bucket_rows)
        leaves.append(small_buckets.withColumn("bucket", F.xxhash64("path")))
        if large_buckets.isEmpty():
            break
        pending_paths = large_buckets.groupBy("node").agg(
            F.collect_set("path").alias("paths")
        )
        frontier = pending_paths.join(nodes, "node")
    else:
        leaves.append(_merge_large_buckets(large_buckets))
    columns = "node", "bucket", F.ceil("blocks").alias("blocks")
    return reduce(DataFrame.union, [df.select(*columns) for df in leaves])


def assign_tiles(nodes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return one row per node and ``tile``, with the node's ``side`` and ``earlier`` buckets."""
    node_buckets = F.sort_array(F.collect_set(F.struct("bucket", "blocks"))).alias(
        "own"
    )
    assigned = buckets.groupBy("node").agg(node_buckets).join(nodes, "node")
    assigned = assigned.select(
        "*", F.posexplode("own").alias("rank", "place")
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("digest"), F.col("place.blocks")),
            "other": F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)),
        }
    )
    block_pair = F.least("block", "other"), F.greatest("block", "other")
    return assigned.select(
        *nodes.columns,
        F.xxhash64("place.bucket", *block_pair).alias("tile"),
        F.signum(F.col("block") - F.col("other")).cast("byte").alias("side"),
        F.slice("own.bucket", 1, F.col("rank")).alias("earlier"),
    )


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (compressed := labels[labels])).any():
            labels = compressed
    return labels


def overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes between two arrays of numeric sets.

    Uses an inverted index for sparse matches and a product of incidence matrices for dense ones.
    """
    values = [side.flatten().to_numpy() for side in (left, right)]
    codes, uniques = pd.factorize(np.concatenate(values))
    codes = np.split(codes, [len(values[0])])
    row_ids = [
        np.repeat(np.arange(len(side)), np.diff(side.offsets)) for side in (left, right)
    ]
    right_counts = np.bincount(codes[1], minlength=len(uniques))
    match_counts = right_counts[codes[0]]
    num_pairs = len(left) * len(right)
    if match_counts.sum() <= 2 * (num_pairs + len(match_counts)):
        postings = row_ids[1][np.argsort(codes[1])]
        matched = postings[
            concat_ranges(lengths_to_offsets(right_counts)[codes[0]], match_counts)
        ]
        pair_ids = np.repeat(row_ids[0] * len(right), match_counts) + matched
        return np.bincount(pair_ids, minlength=num_pairs).reshape(len(left), len(right))

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, codes[0].max() + 1, _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, codes[0].max() + 1 - start)
        incidence = [np.zeros((len(side), width), np.float32) for side in (left, right)]
        for matrix, side_rows, side_codes in zip(incidence, row_ids, codes):
            in_chunk = (side_codes >= start) & (side_codes < start + width)
            matrix[side_rows[in_chunk], side_codes[in_chunk] - start] = 1
        sizes += (incidence[0] @ incidence[1].T).astype(np.int64)
    return sizes


class Tile:
    """Two blocks of a bucket, or one block paired with itself. Node pairs are matrix cells."""

    def __init__(self, rows: pa.RecordBatch):
        sides = rows["side"].to_numpy()
        self.rows, self._diagonal = rows, sides[0] == 0
        self._right_start = int(np.searchsorted(sides, 0))
        self.left = rows if self._diagonal else rows[: self._right_start]
        self.right = rows[self._right_start :]

    def matrices(self, column: str) -> list[np.ndarray]:
        """Convert a column of equal-length lists to one matrix per side."""
        sides = self.left[column], self.right[column]
        return [side.flatten().to_numpy().reshape(len(side), -1) for side in sides]

    def overlaps(self, column: str) -> np.ndarray:
        """Compute pairwise intersection sizes for a list column."""
        return overlaps(self.left[column], self.right[column])

    def own(self, pairs: np.ndarray) -> np.ndarray:
        """Mask out self-pairs, mirrored pairs and pairs that share an earlier bucket."""
        pairs = np.triu(pairs, 1) if self._diagonal else pairs
        return pairs & (self.overlaps("earlier") == 0) if pairs.any() else pairs

    def members(self, pairs: np.ndarray) -> pa.RecordBatch:
        """Return the rows that appear in at least one of the given pairs."""
        right_indices = np.flatnonzero(pairs.any(axis=0)) + self._right_start
        return self.rows.take(
            np.union1d(np.flatnonzero(pairs.any(axis=1)), right_indices)
        )

    def links(self, pairs: np.ndarray) -> pa.RecordBatch:
        """Return ``links`` and ``anchor`` for each node in the given pairs.

        ``links`` is the node's degree, weighted by its neighbours' ``copies``. ``anchor`` is the
        smallest node in its connected component within this tile.
        """
        nodes = self.rows["node"].to_numpy()
        copies = self.rows["copies"].to_numpy()
        src, dst = np.nonzero(pairs)
        dst = dst + self._right_start
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        sorted_nodes, ranks = np.unique(nodes, return_inverse=True)
        anchors = sorted_nodes[
            label_connected_components(len(sorted_nodes), ranks[src], ranks[dst])[ranks]
        ]
        return pa.record_batch(
            {"node": nodes, "links": degrees, "anchor": anchors}
        ).filter(degrees > 0)


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = [0, *np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1]
        yield from (Tile(rows[start:end]) for start, end in zip(offsets, offsets[1:]))
        pending = [rows[offsets[-1] :]]
    yield from map(Tile, pending)


def map_tiles(
    tiled: DataFrame, compare: Callable[[Tile], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply a function to each tile. Most tiles are tiny, so many share an Arrow batch."""
    ship_code(tiled.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in _iter_tiles(batches):
            if len(tile.left) and len(tile.right) and (result := compare(tile)):
                results.append(result)
            if len(results) == _TILES_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    partitioned = tiled.repartition("tile").sortWithinPartitions("tile", "side")
    return partitioned.mapInArrow(process_partition, schema)


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        endpoints = np.array(
            [column.to_numpy() for column in pa.concat_batches(edges).columns]
        )
        nodes, ranks = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            label_connected_components(len(nodes), *ranks.reshape(endpoints.shape))
        ]
        yield pa.record_batch({"node": nodes, "root": roots})


def _find_components(links: DataFrame) -> DataFrame:
    """Find connected components in one task, or by distributed contraction for large graphs."""
    edges = links.where("node <> anchor").select("node", "anchor")
    if edges.count() > EDGES_IN_ONE_TASK:
        return find_connected_components(edges)
    return edges.coalesce(1).mapInArrow(_find_local_components, "node long, root long")


def assign_clusters(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``n_links``, ``class_id`` (its cluster's lowest id) and ``kept``.

    Exact duplicates are linked to each other. Exactly one row per cluster is marked ``kept``.
    """
    links = materialize(links)
    linked_nodes = (
        nodes.select("digest", "node", "copies", "first")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(_find_components(links), "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    clustered = with_group_aggregates(
        materialize(linked_nodes), ["root"], "digest", leader=(F.min, "first")
    )
    assignments = materialize(clustered.select("digest", "n_links", "leader"))
    representative = F.coalesce("leader", dedup_order())
    return salted_join(
        df.select("key", "serial", "digest"), assignments, ["digest"], "left"
    ).select(
        "key",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        representative["key"]["id"].alias("class_id"),
        (representative["serial"] == F.col("serial")).alias("kept"),
    )
