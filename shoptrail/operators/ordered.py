"""Skew-tolerant window operations that stay parallel when one key holds much of the data.

A plain window sends all rows of a key to one task. These operators split each key's rows into
range buckets (*bands*) along the sort order, apply a window within each band, and pass only one or
two rows per band through a second, cross-band window. A band is any expression that is
non-decreasing in the sort order, such as ``time_band`` or ``value_band``. A key whose band is
always null is not split and skips the second window; ``skew.when_hot_key`` sets the band to null
for all non-hot keys.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import time_slot
from shoptrail.operators.skew import when_hot_key
from shoptrail.session import materialize

TIME_BAND_WIDTH = timedelta(minutes=10)
BANDS_PER_LOG_UNIT = 64


def time_band(column: str = "event_time") -> Column:
    """Bucket timestamps into bands. The band count grows with the time range, not data volume."""
    return time_slot(F.col(column), TIME_BAND_WIDTH)


def value_band(column: str) -> Column:
    """Bucket finite numbers into logarithmic bands. Fewer than 100,000 bands cover all doubles."""
    return F.floor(F.signum(column) * F.log1p(F.abs(column)) * BANDS_PER_LOG_UNIT)


def with_overlapping_bands(
    rows: DataFrame, column: str, lookback: timedelta
) -> DataFrame:
    """Assign each row a time ``band``, copying it to the next band if within ``lookback`` of it.

    A window partitioned by key and band then covers the full ``lookback`` of each row whose
    ``own_band`` is true, so no cross-band pass is needed.
    """
    width = max(TIME_BAND_WIDTH, lookback)
    row_band = time_slot(F.col(column), width)
    bands = F.sequence(row_band, time_slot(F.col(column) + F.lit(lookback), width))
    return rows.withColumn("band", F.explode(bands)).withColumn(
        "own_band", F.col("band") == row_band
    )


class RunningAggregate(NamedTuple):
    """A cumulative aggregate up to the current row, or from the current row onward if ``ahead``.

    The aggregate function must be able to merge its own partial results: sum, min or max.
    """

    aggregate: Callable[[str], Column]
    column: str
    ahead: bool = False

    def sort(self, *columns: str) -> list[Column]:
        """Return sort expressions in the direction of accumulation, nulls first."""
        direction = F.desc_nulls_first if self.ahead else F.asc_nulls_first
        return [direction(column) for column in columns]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    band: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, named by keyword. Rows tied in ``order`` get the same value.

    The aggregate of all preceding bands is added to each band as an extra row that sorts first.
    """
    input_columns = {name: F.col(spec.column) for name, spec in aggregates.items()}
    banded_df = rows.withColumns(
        {"_band": band, "_original": F.lit(True), **input_columns}
    )

    def aggregate_preceding_bands(name: str, spec: RunningAggregate) -> Column:
        window = Window.partitionBy(*keys).orderBy(*spec.sort("_band"))
        return spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def aggregate_within_band(name: str, spec: RunningAggregate) -> Column:
        window = Window.partitionBy(*keys, "_band").orderBy(*spec.sort(*order))
        return spec.aggregate(name).over(window)

    band_offsets_df = (
        banded_df.filter("_band IS NOT NULL")
        .groupBy(*keys, "_band")
        .agg(*[spec.aggregate(name).alias(name) for name, spec in aggregates.items()])
        .withColumns(
            {
                name: aggregate_preceding_bands(name, spec)
                for name, spec in aggregates.items()
            }
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
    )
    return (
        banded_df.unionByName(band_offsets_df, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate_within_band(name, spec)
                for name, spec in aggregates.items()
            }
        )
        .filter("_original")
        .drop("_band", "_original")
    )


def with_positions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a 1-based row number per key as ``position``, plus any running aggregates.

    Use this when the sort order has no natural band, or with no keys for a global ordering. The
    bands are balanced range partitions, materialized so every later pass sees the same boundaries.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    banded_df = materialize(partitioned_df).withColumn("position", F.lit(1))
    aggregates = {"position": RunningAggregate(F.sum, "position"), **aggregates}
    return with_running_aggregates(
        banded_df, keys, order, F.col("_range"), **aggregates
    ).drop("_range")


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    sort_columns: list[Column],
    band: Column,
    sources: dict[str, str],
) -> DataFrame:
    band_window = Window.partitionBy(*keys, "_band").orderBy(*sort_columns)
    cross_band_window = Window.partitionBy(*keys).orderBy(
        *sort_columns, F.desc("_opens")
    )
    lagged_df = rows.withColumn("_band", band).withColumns(
        {
            "_opens": F.lag("_band").over(band_window).isNull(),
            "_closes": F.lead("_band").over(band_window).isNull(),
            **{
                name: F.lag(source).over(band_window)
                for name, source in sources.items()
            },
        }
    )
    band_starts_df = (
        lagged_df.filter("_band IS NOT NULL AND (_opens OR _closes)")
        .withColumns(
            {
                name: F.lag(source).over(cross_band_window)
                for name, source in sources.items()
            }
        )
        .filter("_opens")
    )
    remaining_df = lagged_df.filter("_band IS NULL OR NOT _opens")
    return remaining_df.unionByName(band_starts_df).drop("_band", "_opens", "_closes")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    band: Column,
    **sources: str,
) -> DataFrame:
    """Add lag columns per key, given as ``new_name="column"``. Only duplicate rows may tie."""
    return _with_neighbour(
        rows, keys, [F.asc(column) for column in order], band, sources
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    band: Column,
    **sources: str,
) -> DataFrame:
    """Add lead columns per key, given as ``new_name="column"``. Only duplicate rows may tie."""
    return _with_neighbour(
        rows, keys, [F.desc(column) for column in order], band, sources
    )


def with_next_match(
    rows: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    row_time: str,
    match_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Forward as-of join: add the key's earliest ``match_time`` at or after ``row_time``.

    The result is null if no match falls within ``tolerance`` (inclusive). Both sides are unioned
    and sorted, so the work is linear, whereas a range join would compare every pair of rows per
    key. Hot key detection requires an extra scan of both sides.
    """
    timeline_df = rows.withColumn("_time", F.col(row_time)).unionByName(
        matches.select(*keys, match_time, F.col(match_time).alias("_time")),
        allowMissingColumns=True,
    )
    aggregates = {match_time: RunningAggregate(F.min, match_time, ahead=True)}
    band = when_hot_key(time_band("_time"), timeline_df, keys)
    within_tolerance = F.col(match_time) <= F.col(row_time) + F.lit(tolerance)
    return (
        with_running_aggregates(timeline_df, keys, ["_time"], band, **aggregates)
        .filter(F.col(row_time).isNotNull())
        .select(
            *rows.columns, F.when(within_tolerance, F.col(match_time)).alias(match_time)
        )
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``position``.

    Spark applies the row number limit in each task before the shuffle, so a hot key contributes
    at most ``limit`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    weight_column: str | None = None,
    **percentiles: int,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per key for a column of finite values.

    Rows are weighted by ``weight_column``, or count once by default, and are pre-aggregated to a
    count per value. Hot key detection requires an extra scan of the input.
    """
    cumulative_df = with_running_aggregates(
        rows.groupBy(*keys, column).agg(
            F.sum(weight_column or F.lit(1)).alias("count")
        ),
        keys,
        [column],
        when_hot_key(value_band(column), rows, keys),
        at_most=RunningAggregate(F.sum, "count"),
        at_least=RunningAggregate(F.sum, "count", ahead=True),
    )
    total = F.col("at_most") + F.col("at_least") - F.col("count")
    quantiles = [
        F.min(
            F.when(F.col("at_most") * 100 >= total * percentile, F.col(column))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(*quantiles)
