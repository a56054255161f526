"""Clusters users by their number of views, carts, purchases and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from shoptrail.datasets.extract import deduplicate_events
from shoptrail.functions.actions import CART, PURCHASE, VIEW, has, is_event_type
from shoptrail.functions.times import day_of
from shoptrail.operators.rows import literal_rows
from shoptrail.schemas import schema_of
from shoptrail.session import materialize

MEASURES = ("views", "carts", "purchases", "active_days")
_CENTRE_SCHEMA = schema_of(segment=IntegerType(), centre=ArrayType(DoubleType()))

Point = list[float]


def _build_feature_vector() -> Column:
    """Log-scale a user's measures so that crawlers do not dominate the clustering."""
    return F.array(*map(F.log1p, MEASURES))


def _find_nearest_centre(centres: list[Point]) -> Column:
    """Return the squared ``distance`` and the ``segment`` of the centre nearest to ``point``."""

    def build_distance_struct(segment: int, centre: Point) -> Column:
        distance = " + ".join(
            f"pow(point[{i}] - {value!r}D, 2)" for i, value in enumerate(centre)
        )
        return F.expr(f"named_struct('distance', {distance}, 'segment', {segment})")

    return F.array_min(
        F.array(
            *[
                build_distance_struct(*indexed_centre)
                for indexed_centre in enumerate(centres)
            ]
        )
    )


def _fit_centres(points: DataFrame, num_segments: int) -> list[Point]:
    """Fit ``num_segments`` centres with no empty clusters, or fewer if distinct points are too few."""
    sample_rows = points.take(num_segments + 1)
    if len(sample_rows) <= num_segments:
        return [row["point"] for row in sample_rows]
    k_means = KMeans(k=num_segments, seed=1, weightCol="count", tol=0.01)
    model = k_means.fit(points.withColumn("features", array_to_vector("point")))
    centres = [centre.tolist() for centre in model.clusterCenters()]
    while True:
        farthest_by_segment = dict(
            points.withColumn("nearest", _find_nearest_centre(centres))
            .groupBy("nearest.segment")
            .agg(F.max(F.struct("nearest.distance", "point")))
            .collect()
        )
        centres = [centres[segment] for segment in sorted(farthest_by_segment)]
        if len(centres) == num_segments:
            return centres
        centres.append(max(farthest_by_segment.values())["point"])


def segment_users(
    source: DataFrame, centres_path: str, num_segments: int = 6
) -> DataFrame:
    """Return each user's measures and ``segment`` (0 is least active), and save the centres."""
    users = materialize(
        deduplicate_events(source.filter(has("user_id")))
        .groupBy("user_id")
        .agg(
            F.count_if(is_event_type(VIEW)).alias("views"),
            F.count_if(is_event_type(CART)).alias("carts"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
            F.count_distinct(day_of()).alias("active_days"),
        )
    ).withColumn("point", _build_feature_vector())
    centres = sorted(
        _fit_centres(materialize(users.groupBy("point").count()), num_segments), key=sum
    )
    centres_df = literal_rows(
        source.sparkSession, _CENTRE_SCHEMA, list(enumerate(centres))
    )
    centres_df.write.parquet(centres_path, "overwrite")
    segment = _find_nearest_centre(centres)["segment"] if centres else F.lit(0)
    return users.select("user_id", *MEASURES, segment.alias("segment"))
