"""Curriculum-based source mixing with time-varying weights, using only built-in Spark functions.

A *schedule* linearly interpolates a source's weights between evenly spaced points in training. Its
integral determines how many words the source supplies, and its cumulative integral determines when.
Each source's documents are queued in a fixed random order that repeats every epoch. Inverting the
cumulative integral at a document's queue offset gives its training progress, and a
range-partitioned sort on that progress interleaves the sources.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.groups import quoted_col, row_key, attach_row_by_key
from shoptrail.operators.ordered import (
    RunningAggregate,
    with_positions,
    with_running_aggregates,
)
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize, scratch_scope

# Running totals use 2 ** QUEUE_BITS buckets per source, so a large source spans many tasks.
QUEUE_BITS = 10
_TRAINING_ORDER = ("progress", "key", "epoch", "serial")


@dataclass(frozen=True)
class Curriculum:
    """Mixing settings. ``schedules`` has one row per ``source``, with a numeric ``weights`` array.

    The mix contains ``volume`` times the input word count. Each source is capped at ``max_epochs``
    passes, and any shortfall is redistributed to the other sources by weight. A single weight is a
    constant schedule. Null, NaN and negative weights count as 0, as do those of unlisted sources.
    """

    schedules: DataFrame
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0


class MixPlan(NamedTuple):
    """The document usage and training order produced by a curriculum."""

    documents: DataFrame
    """Per input row: id, ``size``, ``source_size``, ``target``, ``taken``, ``first_position``."""
    order: DataFrame
    """Per document occurrence: 1-based ``position``, id, 0-based ``epoch``, ``progress`` <= 1."""


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add each schedule's cumulative trapezoidal integral, ``demand``, and its mean ``weight``."""
    raw = F.col("weights").cast("array<double>")
    points = F.when(F.size(raw) == 1, F.concat(raw, raw)).when(F.size(raw) > 1, raw)
    weights = F.col("weights")

    def accumulate_area(acc: Column, i: Column) -> Column:
        area = (weights[i - 1] + weights[i]) / 2
        return F.array_append(acc, F.element_at(acc, -1) + area)

    integral = F.aggregate(
        F.sequence(F.lit(1), F.size(weights) - 1), F.array(F.lit(0.0)), accumulate_area
    )
    cleaned = F.transform(
        points, lambda w: F.greatest(F.nanvl(w, F.lit(0.0)), F.lit(0.0))
    )
    return (
        schedules.select(F.struct("source").alias("origin"), cleaned.alias("weights"))
        .filter("weights IS NOT NULL")
        .withColumn("demand", integral)
        .withColumn("weight", F.element_at("demand", -1) / (F.size(weights) - 1))
    )


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``target`` by water-filling: weight times a common scale, up to its cap.

    Sources saturate in order of cap / weight. Assuming that a prefix of them is saturated gives a
    lower bound on the scale. The bound is exact for one prefix, so the maximum is the solution.
    """
    capped = materialize(sources).withColumn(
        "cap", F.col("source_size") * curriculum.max_epochs
    )
    total_target = curriculum.volume * (
        capped.agg(F.sum("source_size")).first()[0] or 0
    )
    ordered = with_positions(
        capped.filter("weight > 0").selectExpr(
            "cap / weight AS full_at", "origin", "cap", "weight"
        ),
        [],
        ["full_at", "origin"],
        supplied=RunningAggregate(F.sum, "cap"),
        open_weight=RunningAggregate(F.sum, "weight", ahead=True),
    )
    candidate_scales = (total_target - F.col("supplied") + F.col("cap")) / F.col(
        "open_weight"
    )
    scale = ordered.agg(F.max(candidate_scales)).first()[0] or 0.0
    return capped.withColumn(
        "target", F.least(F.coalesce("weight", F.lit(0)) * scale, "cap")
    )


def _progress_at_share(share: Column) -> Column:
    """Return the training progress at which a source reaches ``share`` (> 0) of total demand."""
    target_area = share * F.element_at("demand", -1)
    segment = F.size(F.filter("demand", lambda area: area < target_area)) - 1
    w0 = F.col("weights")[segment]
    w1 = F.col("weights")[segment + 1]
    remaining = target_area - F.col("demand")[segment]
    sqrt_discriminant = F.sqrt(
        F.greatest(w0 * w0 + 2 * (w1 - w0) * remaining, F.lit(0))
    )
    return (segment + 2 * remaining / (w0 + sqrt_discriminant)) / (
        F.size("weights") - 1
    )


def _build_source_queues(
    documents: DataFrame,
    curriculum: Curriculum,
    key: Column,
    text_column: str,
    source_column: str,
) -> DataFrame:
    """Return each row's source statistics, queue midpoint (``middle``) and number of ``uses``."""
    doc_sizes = documents.select(
        key.alias("key"),
        F.monotonically_increasing_id().alias("serial"),
        F.struct(quoted_col(source_column).alias("source")).alias("origin"),
        word_count(quoted_col(text_column)).alias("size"),
    )
    doc_sizes = materialize(doc_sizes).withColumn(
        "ticket", F.xxhash64(F.lit(curriculum.seed), "key")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(_integrate_schedules(curriculum.schedules), "origin", "left")
    bucket = F.shiftright("ticket", 64 - QUEUE_BITS)
    queued = with_running_aggregates(
        doc_sizes,
        ["origin"],
        ["ticket", "serial"],
        bucket,
        end=RunningAggregate(F.sum, "size"),
    )
    midpoint = F.col("end") - F.col("size") / 2
    num_epochs = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / F.col("source_size"))
    )
    joined = salted_join(
        queued, _with_targets(sources, curriculum), ["origin"], count_in=doc_sizes
    )
    return joined.withColumns(
        {"middle": midpoint, "uses": F.coalesce(num_epochs, F.lit(0))}
    )


def _explode_epochs(queues: DataFrame) -> DataFrame:
    epochs = F.explode(F.sequence(F.lit(0), F.col("uses").cast("int") - 1))
    share = (F.col("epoch") * F.col("source_size") + F.col("middle")) / F.col("target")
    exploded = queues.filter("uses > 0").withColumn("epoch", epochs)
    return exploded.select(
        "key", "serial", "size", "epoch", _progress_at_share(share).alias("progress")
    )


def plan_mix(
    documents: DataFrame,
    curriculum: Curriculum,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan how often and where each document appears in training, without shuffling any text.

    A document is included in full if its midpoint is within the target, so each source is within
    half a document of its target. The plan is deterministic. A null source is treated as a regular
    source. Null and blank texts have size 0 and are never selected. Duplicate rows count as
    separate documents, ids may be null, and ties in progress go to the smaller id. Other columns
    are not read, and empty input returns an empty plan.
    """
    key = row_key(id_column, text_column, source_column)
    doc_id = F.col("key.id").alias(id_column)
    with scratch_scope(documents.sparkSession) as persist_result:
        queues = persist_result(
            _build_source_queues(documents, curriculum, key, text_column, source_column)
        )
        order = persist_result(
            with_positions(_explode_epochs(queues), [], _TRAINING_ORDER)
        )
    usage = order.groupBy("serial").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    doc_stats = queues.join(usage, "serial", "left").fillna(0, ["taken"])
    return MixPlan(
        doc_stats.select(
            doc_id, "size", "source_size", "target", "taken", "first_position"
        ),
        order.select("position", doc_id, "epoch", "progress"),
    )


def mix_documents(
    documents: DataFrame,
    curriculum: Curriculum,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the unchanged input rows, ordered and repeated according to ``plan_mix``.

    Once written, reading the files in name order gives the training order.
    """
    key = row_key(id_column, text_column, source_column)
    with scratch_scope(documents.sparkSession) as persist_result:
        occurrences = persist_result(
            _explode_epochs(
                _build_source_queues(
                    documents, curriculum, key, text_column, source_column
                )
            )
        )
    return (
        attach_row_by_key(occurrences, documents, key)
        .orderBy(*_TRAINING_ORDER)
        .select("row.*")
    )


def with_stored_positions(df: DataFrame, output_column: str = "position") -> DataFrame:
    """Add 1-based row numbers to a file scan, ordered by file name and position in the file.

    Spark reads files in size order, so downstream jobs need this to recover the write order. Only
    one row count per file split is ranked. Rows from non-file sources are numbered in input order.
    """
    row_id = F.monotonically_increasing_id()
    split = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.spark_partition_id()
    )
    tagged = df.select(
        split.alias("split"), row_id.alias("serial"), F.struct("*").alias("row")
    )
    splits = tagged.groupBy("split").agg(
        F.count("*").alias("rows"), F.max("serial").alias("last")
    )
    with scratch_scope(df.sparkSession) as persist_result:
        ranked = with_positions(
            materialize(splits), [], ["split"], end=RunningAggregate(F.sum, "rows")
        )
        offsets = persist_result(ranked.selectExpr("split", "end - last AS shift"))
    row = F.col("row").withField(output_column, F.col("serial") + F.col("shift"))
    return tagged.join(offsets, "split").select(row.alias("row")).select("row.*")
