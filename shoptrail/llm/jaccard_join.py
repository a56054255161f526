"""Chosen Path Jaccard similarity join on word n-grams (Christiani, Pagh and Sivertsen, 2018).

Each text's n-gram set is reduced to a fixed-length signature of MinHash tokens. A *run* partitions
the sets with a random tree: each node samples about 1 / threshold of the signature positions and
buckets its sets by their tokens at those positions. Small buckets are compared by brute force,
first on signatures and then exactly on n-grams. Runs are repeated to reach the target recall; they
are independent, so they share Spark stages.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    Tokens,
    batch_udf,
    lengths_to_offsets,
    mix64,
    struct_array,
)
from shoptrail.llm.groups import (
    flag_candidate_keys,
    deterministic_rand,
    row_key,
    select_rows_by_key,
    sanitise_text,
)
from shoptrail.llm.linking import (
    LINKS_SCHEMA,
    Tile,
    assign_clusters,
    assign_tiles,
    collapse_duplicates,
    map_tiles,
    split_buckets,
)
from shoptrail.session import materialize, scratch_scope

BLOCK_ROWS = 512
BLOCK_NGRAMS = 500_000
_CACHED_NGRAMS = 1 << 16


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the Chosen Path join.

    ``recall`` is the worst-case probability of finding a similar pair: one that is exactly at the
    threshold and whose buckets stay oversized down to ``max_depth``.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    tokens: int = 64
    bucket_rows: int = 256
    max_depth: int = 4

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.min_shared > 0
        ):
            raise ValueError(
                f"{self} cannot be met; use more tokens or a higher threshold"
            )

    @cached_property
    def _chances(self) -> list[float]:
        """Binomial probabilities that a pair at the threshold shares 0, 1, 2 ... tokens."""
        n, p = self.tokens, self.threshold
        return [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]

    @cached_property
    def min_shared(self) -> int:
        """Minimum matching tokens to verify a pair. Uses a tenth of the false negative budget."""
        return int(np.searchsorted(np.cumsum(self._chances), (1 - self.recall) / 10))

    @cached_property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        match_rates = np.arange(self.min_shared, self.tokens + 1) / self.tokens
        p_extra_split, num_splits = math.modf(1 / self.threshold)
        p_collision = np.ones(len(match_rates))
        for _ in range(self.max_depth):
            p_miss = 1 - match_rates * p_collision
            p_collision = 1 - p_miss**num_splits * (
                1 - p_extra_split + p_extra_split * p_miss
            )
        runs = 1
        while (1 - (1 - p_collision) ** runs) @ self._chances[
            self.min_shared :
        ] < self.recall:
            runs += 1
        return runs

    def children(self, depth: int) -> Column:
        """Return the array of child paths for a row, given its ``path`` and ``tokens``."""
        p_extra_split, num_splits = math.modf(1 / self.threshold)
        paths = []
        for split in range(math.ceil(1 / self.threshold)):
            position = F.pmod(
                F.xxhash64("path", F.lit(split)), F.lit(self.tokens)
            ).cast("int")
            paths.append(F.xxhash64("path", F.lit(split), F.col("tokens")[position]))
        num_children = int(num_splits) + (
            deterministic_rand("path", F.lit(-depth)) < p_extra_split
        ).cast("int")
        return F.slice(F.array(*paths), 1, num_children)

    def ngram_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's lower-cased word n-grams as sorted, distinct 64-bit hashes."""
        words = Tokens.words(pc.utf8_lower(texts))
        padding = self.ngram_words - 1
        padded = np.zeros(len(words.rows) + padding * (len(texts) + 1), np.uint64)
        padded[np.arange(len(words.rows)) + padding * words.rows] = words.hashes()
        ngrams = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.ngram_words):
            ngrams = mix64(ngrams + padded[offset : offset + len(ngrams)])
        counts = np.maximum(words.counts - padding, words.counts > 0)
        sets = []
        for start, count in zip(lengths_to_offsets(words.counts + padding), counts):
            hashes = np.sort(ngrams[start : start + count])
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return sets

    def ngrams_batch(self, texts: pa.Array) -> pa.Array:
        """Return the texts' n-gram sets as an Arrow list array."""
        sets = self.ngram_sets(texts)
        values = np.concatenate(sets).view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(hashes) for hashes in sets]), values
        )

    def sketch_batch(self, texts: pa.Array) -> pa.Array:
        """Compute each n-gram set's ``digest`` (null if empty), ``size`` and MinHash ``tokens``."""
        sets = self.ngram_sets(texts)
        sizes = np.array([len(hashes) for hashes in sets])
        values = np.concatenate(sets).astype(np.int32)
        row_ids = np.repeat(range(len(sets)), sizes)
        multipliers = (
            mix64(np.arange(1, self.tokens + 1, dtype=np.uint64)).astype(np.int32) | 1
        )
        signatures = np.full((len(sets), self.tokens), np.iinfo(np.int32).max, np.int32)
        for start in range(0, len(values), _CACHED_NGRAMS):
            chunk = slice(start, start + _CACHED_NGRAMS)
            row_starts = np.flatnonzero(np.diff(row_ids[chunk], prepend=-1))
            minima = [
                np.minimum.reduceat(values[chunk] * m, row_starts) for m in multipliers
            ]
            rows = row_ids[chunk][row_starts]
            signatures[rows] = np.minimum(signatures[rows], np.transpose(minima))
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]
        tokens = pa.ListArray.from_arrays(
            lengths_to_offsets([self.tokens] * len(sets)), signatures.ravel()
        )
        return struct_array(
            digest=pa.array(digests, pa.binary()), size=sizes, tokens=tokens
        )

    def screen(self, tile: Tile) -> pa.RecordBatch | None:
        """Return rows in pairs with at least ``min_shared`` token matches, dropping ``tokens``."""
        left, right = tile.matrices("tokens")
        pairs = tile.own(
            (left[:, None] == right).sum(axis=2, dtype=np.int16) >= self.min_shared
        )
        return tile.members(pairs).drop_columns("tokens") if pairs.any() else None

    def verify(self, tile: Tile) -> pa.RecordBatch:
        """Return links for the pairs whose exact Jaccard similarity meets the threshold."""
        overlap = tile.overlaps("ngrams")
        sizes = [np.diff(side["ngrams"].offsets) for side in (tile.left, tile.right)]
        return tile.links(
            tile.own(overlap / (np.add.outer(*sizes) - overlap) >= self.threshold)
        )


def _cluster_documents(
    documents: DataFrame, search: ChosenPathConfig, id_column: str, text_column: str
) -> DataFrame:
    spark = documents.sparkSession
    key = row_key(id_column, text_column)
    texts = documents.select(key.alias("key"), sanitise_text(text_column).alias("text"))
    sketch_udf = batch_udf(
        spark, search.sketch_batch, "digest binary, size long, tokens array<int>"
    )
    ngrams_udf = batch_udf(spark, search.ngrams_batch, "array<long>")
    sketches = texts.select("key", sketch_udf("text").alias("sketch")).select(
        "key", "sketch.*"
    )
    load = F.greatest(
        F.lit(1 / BLOCK_ROWS), F.least(F.col("size") / BLOCK_NGRAMS, F.lit(1))
    )

    with scratch_scope(spark) as persist_result:
        rows = materialize(
            sketches.withColumn("serial", F.monotonically_increasing_id())
        )
        nodes = materialize(
            collapse_duplicates(rows.withColumn("load", load), "load", "tokens")
        )
        run_ids = F.sequence(F.lit(1), F.lit(search.runs))
        buckets = split_buckets(
            nodes, run_ids, search.children, search.bucket_rows, search.max_depth
        )
        tiled = assign_tiles(
            nodes.select("node", "digest", "first.key", "copies", "tokens"), buckets
        )
        tiled = tiled.drop("digest")
        candidates = materialize(
            map_tiles(tiled, search.screen, tiled.drop("tokens").schema.toDDL())
        )

        # Recompute and shuffle n-grams only for the candidate texts.
        candidate_texts = flag_candidate_keys(texts, candidates).filter("wanted")
        ngram_sets = candidate_texts.select(
            "key", ngrams_udf("text").alias("ngrams")
        ).dropDuplicates(["key"])
        links = map_tiles(
            candidates.join(ngram_sets, "key").drop("key"), search.verify, LINKS_SCHEMA
        )
        return persist_result(assign_clusters(rows, nodes, links))


def find_jaccard_clusters(
    documents: DataFrame,
    search: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``class_id`` and ``kept``.

    Two rows are linked when the Jaccard similarity of their n-gram sets meets the threshold; there
    are no false positives. Each connected component is a cluster. Its smallest id becomes the
    ``class_id``, and that row is marked ``kept``.

    Texts are lower-cased and split on whitespace, without truncation. A text with fewer words than
    an n-gram counts as one n-gram. Null and blank texts are never linked. Duplicate rows link to
    each other, and null ids sort last. Other columns are not read, and empty input returns no
    rows.
    """
    clusters = _cluster_documents(documents, search, id_column, text_column)
    return clusters.select(
        F.col("key.id").alias(id_column), "n_links", "class_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    search: ChosenPathConfig = ChosenPathConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row that ``find_jaccard_clusters`` keeps for each cluster, unchanged."""
    representatives = _cluster_documents(
        documents, search, id_column, text_column
    ).filter("kept")
    return select_rows_by_key(
        documents, row_key(id_column, text_column), representatives
    )
