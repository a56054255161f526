"""Exact item co-occurrence counts for groups of any size.

Only groups of at most ``MAX_LISTED`` items are collected into an array and exploded, which bounds
the work per row. Larger groups stay as rows and are joined against candidate combinations.

Candidate pairs that co-occur only in large groups come from prefix filtering (Chaudhuri, Ganti and
Kaushik, 2006). With groups sorted by size, the overlap of two items is bounded by the number of
groups either has remaining (``left``), counting from their first common group. The largest groups
therefore generate no candidates.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.ordered import (
    RunningAggregate,
    top_per_key,
    with_running_aggregates,
)
from shoptrail.operators.skew import salted_join
from shoptrail.session import IterationCheckpoints, materialize

MAX_LISTED = 32

_BANDS_PER_SIZE = 64

# The minimum number of groups two items must share, given the supports of the less frequent and
# the more frequent item. It must be non-decreasing in both arguments.
OverlapThreshold = Callable[[Column, Column], Column]


class CooccurrenceIndex:
    """An index over distinct (``group``, ``item``) rows for counting item combinations.

    An item's *support* is its number of groups; items below ``min_support`` are dropped. Pairs are
    returned as ``item``, ``support``, ``other_item``, ``other_support`` and ``shared``. Internally,
    an item is a ``member`` struct, and a pair is ordered by support as ``rarer`` and ``commoner``.
    """

    def __init__(self, df: DataFrame, min_support: int, max_listed: int = MAX_LISTED):
        large_groups = materialize(
            df.groupBy("group")
            .agg(F.count("*").alias("large_size"))
            .filter(F.col("large_size") > max_listed)
        )
        self._has_large_groups = not large_groups.isEmpty()
        with_group_size = df.withColumn("large_size", F.lit(None).cast("bigint"))
        if self._has_large_groups:
            with_group_size = materialize(
                salted_join(df, large_groups, ["group"], "left")
            )
        frequent_items = (
            with_group_size.groupBy("item")
            .agg(
                F.count("*").alias("support"),
                F.count("large_size").alias("large_groups"),
            )
            .filter(F.col("support") >= min_support)
            .select("item", F.struct("support", "item", "large_groups").alias("member"))
        )
        members = materialize(salted_join(with_group_size, frequent_items, ["item"]))
        self._large = members.filter("large_size IS NOT NULL")
        self._lists = (
            members.filter("large_size IS NULL")
            .groupBy("group")
            .agg(F.sort_array(F.collect_list("member")).alias("rest"))
        )

    def pairs(self, threshold_fn: OverlapThreshold) -> DataFrame:
        """Return the item pairs that meet the overlap threshold, less frequent item first."""
        min_overlap = threshold_fn(F.col("rarer.support"), F.col("commoner.support"))
        candidates = self._listed_pairs()
        if self._has_large_groups:
            support = F.col("member.support")
            prefixes = self._large_prefixes(threshold_fn(F.lit(0), support))
            rarer_prefixes = prefixes.filter(
                F.col("left") >= threshold_fn(support, support)
            )
            # These predicates are pushed into the join, so it never emits pairs that cannot qualify.
            can_qualify = F.col("at_most") >= threshold_fn(
                F.col("partner.support"), support
            )
            viable_pairs = (
                _join_group_partners(prefixes, rarer_prefixes)
                .filter("partner < member")
                .filter(can_qualify)
            )
            candidates = candidates.union(_to_candidate_pairs(viable_pairs))
        return _flatten_pairs(self._verified(candidates, min_overlap))

    def best_partners(self, count: int, min_shared: int) -> DataFrame:
        """Return each item's top partners with ``position``, by highest overlap, then lowest item.

        Small groups and the most frequent members of large groups give each item a pruning
        threshold. Other members of its large groups are counted only if they could exceed it.
        """
        min_overlap = F.lit(min_shared)
        candidates = self._listed_pairs()
        prefixes = self._large_prefixes(min_overlap) if self._has_large_groups else None
        if prefixes is None or prefixes.isEmpty():
            return _top_pairs_per_item(self._verified(candidates, min_overlap), count)

        frequent_members = top_per_key(
            prefixes, ["group"], [F.desc("left"), "item"], MAX_LISTED
        )
        candidates = candidates.union(
            _to_candidate_pairs(_join_group_partners(prefixes, frequent_members))
        )
        seed_pairs = materialize(self._verified(candidates, min_overlap))
        kth_pairs = _top_pairs_per_item(seed_pairs, count).filter(
            F.col("position") == count
        )
        thresholds = kth_pairs.selectExpr("item", "array(-shared, other_item) AS bar")
        eligible_partners = salted_join(
            prefixes, self._first_of_twins(count + 1), ["item"], "left_semi"
        )
        extra_candidates = _join_group_partners(
            materialize(salted_join(prefixes, thresholds, ["item"], "left")),
            eligible_partners,
        )
        viable_pairs = extra_candidates.filter(
            "bar IS NULL OR array(-at_most, partner.item) < bar"
        )
        all_pairs = seed_pairs.union(
            self._verified(_to_candidate_pairs(viable_pairs), min_overlap)
        )
        return _top_pairs_per_item(
            all_pairs.groupBy("rarer", "commoner").agg(F.max("shared").alias("shared")),
            count,
        )

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return all frequent itemsets of two or more ``items``, with their support as ``shared``.

        Each iteration extends only the frequent itemsets by one item, in ascending support order.
        """
        pairs = materialize(self.pairs(lambda *_: F.lit(min_support)))
        itemsets_by_level = [
            pairs.select(F.array("item", "other_item").alias("items"), "shared")
        ]
        small_group_items = _explode_next_item(
            self._lists.withColumn("rest", F.col("rest.item")), "item"
        )
        singletons = small_group_items.unionByName(
            self._large.select("group", "item"), allowMissingColumns=True
        )
        occurrences = self._grow(
            singletons.select("group", F.array("item").alias("items"), "rest"), pairs
        )
        checkpoints = IterationCheckpoints(pairs.sparkSession)
        while not itemsets_by_level[-1].isEmpty():
            frequent_occurrences = salted_join(
                occurrences, itemsets_by_level[-1], ["items"], "left_semi"
            )
            occurrences = checkpoints.advance(self._grow(frequent_occurrences, pairs))
            counts = occurrences.groupBy("items").agg(F.count("*").alias("shared"))
            itemsets_by_level.append(
                materialize(counts.filter(F.col("shared") >= min_support))
            )
        return reduce(DataFrame.union, itemsets_by_level)

    def _listed_pairs(self) -> DataFrame:
        pairs = _explode_next_item(_explode_next_item(self._lists, "rarer"), "commoner")
        return pairs.select("rarer", "commoner", F.lit(1).alias("shared"))

    def _large_prefixes(self, min_overlap: Column) -> DataFrame:
        """Return the large-group rows whose item has at least ``min_overlap`` groups remaining."""
        members = self._large.filter(
            F.col("member.large_groups") >= min_overlap
        ).withColumn("one", F.lit(1))
        band = F.col("large_size") * _BANDS_PER_SIZE + F.pmod(
            F.hash("group"), _BANDS_PER_SIZE
        )
        remaining_groups = RunningAggregate(F.sum, "one", ahead=True)
        with_remaining = with_running_aggregates(
            members, ["item"], ["group"], band, left=remaining_groups
        )
        return materialize(
            with_remaining.filter(F.col("left") >= min_overlap).drop(
                "one", "large_size"
            )
        )

    def _first_of_twins(self, count: int) -> DataFrame:
        """Keep the lowest ``count`` items per identical set of large groups, as they win all ties."""
        digests = [F.bit_xor(F.xxhash64(F.lit(seed), "group")) for seed in (1, 2)]
        fingerprints = self._large.groupBy("item").agg(
            F.array(*digests).alias("groups")
        )
        return top_per_key(fingerprints, ["groups"], ["item"], count).select("item")

    def _verified(self, candidates: DataFrame, min_overlap: Column) -> DataFrame:
        """Return the candidate pairs that reach ``min_overlap`` once large groups are counted.

        A pair's large groups are looked up from the item that is in fewer of them.
        """
        counts = _sum_pair_counts(
            candidates.filter(F.col("rarer.support") >= min_overlap)
        )
        if self._has_large_groups:
            sides = [
                F.struct(f"{side}.large_groups", f"{side}.item")
                for side in ("rarer", "commoner")
            ]
            smaller_side = F.least(*sides)
            larger_side = F.greatest(*sides)
            viable_pairs = materialize(
                counts.filter(
                    F.col("shared") + smaller_side["large_groups"] >= min_overlap
                )
            )
            lookups = viable_pairs.filter(smaller_side["large_groups"] > 0).withColumns(
                {"start": smaller_side["item"], "item": larger_side["item"]}
            )
            item_groups = self._large.selectExpr("item AS start", "group")
            matches = self._held_by_large_groups(
                salted_join(lookups, item_groups, ["start"])
            )
            counts = _sum_pair_counts(
                viable_pairs.union(matches.select("rarer", "commoner", F.lit(1)))
            )
        return counts.filter(F.col("shared") >= min_overlap)

    def _grow(self, occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
        """Extend each itemset occurrence with every subsequent item in the same group.

        Large groups have no ``rest`` array, so they are probed for the last item's frequent partners.
        """
        extended = _explode_next_item(occurrences, "item")
        if self._has_large_groups:
            partners = pairs.selectExpr("item AS last", "other_item AS item")
            large_occurrences = occurrences.filter("rest IS NULL").withColumn(
                "last", F.element_at("items", -1)
            )
            candidates = salted_join(
                large_occurrences, partners, ["last"], fan_out=MAX_LISTED
            ).drop("last")
            extended = extended.unionByName(self._held_by_large_groups(candidates))
        return extended.select(
            "group", F.array_append("items", F.col("item")).alias("items"), "rest"
        )

    def _held_by_large_groups(self, df: DataFrame) -> DataFrame:
        return df.join(self._large, ["group", "item"], "left_semi")


def _explode_next_item(df: DataFrame, output_col: str) -> DataFrame:
    """Explode ``rest`` into ``output_col``, keeping only the subsequent elements in ``rest``."""
    exploded = df.select("*", F.posexplode("rest").alias("place", output_col))
    return exploded.withColumn(
        "rest", F.expr("slice(rest, place + 2, size(rest))")
    ).drop("place")


def _join_group_partners(df: DataFrame, partners: DataFrame) -> DataFrame:
    """Join each row to every ``partner`` in its group and add the overlap upper bound ``at_most``."""
    partners = partners.selectExpr("group", "member AS partner", "left AS partner_left")
    joined = salted_join(df, partners, ["group"], fan_out=MAX_LISTED).filter(
        "item <> partner.item"
    )
    return joined.withColumn("at_most", F.least("left", "partner_left"))


def _to_candidate_pairs(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.selectExpr(
        "least(member, partner) AS rarer",
        "greatest(member, partner) AS commoner",
        "0 AS shared",
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("rarer", "commoner").agg(F.sum("shared").alias("shared"))


def _flatten_pairs(
    pairs: DataFrame, item_col: str = "rarer", other_col: str = "commoner"
) -> DataFrame:
    columns = [
        f"{side}.{field}"
        for side in (item_col, other_col)
        for field in ("item", "support")
    ]
    output_names = ["item", "support", "other_item", "other_support", "shared"]
    return pairs.select(*columns, "shared").toDF(*output_names)


def _top_pairs_per_item(pairs: DataFrame, count: int) -> DataFrame:
    symmetric_pairs = pairs.selectExpr(
        "stack(2, rarer, commoner, commoner, rarer) AS (a, b)", "shared"
    )
    sort_keys = [F.desc("shared"), "other_item"]
    return top_per_key(
        _flatten_pairs(symmetric_pairs, "a", "b"), ["item"], sort_keys, count
    )
