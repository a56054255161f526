"""Imputes each product's main category from products sharing its sessions, brands or price range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.datasets.extract import clean_source_rows
from shoptrail.functions.actions import SESSION_KEY, has
from shoptrail.functions.categories import first_level
from shoptrail.functions.prices import is_positive
from shoptrail.operators.skew import salted_join
from shoptrail.session import materialize

# Vote weight per feature type. A product has many sessions, but few brands and prices.
FEATURE_WEIGHTS = {"session": 1.0, "brand": 5.0, "price": 0.2}


def get_known_categories(events: DataFrame) -> DataFrame:
    """Return each product's most frequent ``known_category``, or null. Ties break alphabetically."""
    sort_key = F.when(has("category"), F.struct(-F.col("count"), "category"))
    return (
        events.filter(has("product_id"))
        .groupBy("product_id", first_level().alias("category"))
        .count()
        .groupBy("product_id")
        .agg(F.min(sort_key)["category"].alias("known_category"))
    )


def _extract_product_features(events: DataFrame) -> DataFrame:
    """Extract each product's sessions, brands and price buckets as hashed, weighted features."""
    feature_values = {
        "session": F.when(has(*SESSION_KEY), F.struct(*SESSION_KEY)),
        "brand": F.lower(F.trim("brand")),
        "price": F.when(is_positive(), F.floor(F.log2("price"))),
    }
    features = [
        F.struct(
            F.when(value.isNotNull(), F.xxhash64(F.lit(feature_type), value)).alias(
                "clue"
            ),
            F.lit(FEATURE_WEIGHTS[feature_type]).alias("weight"),
        )
        for feature_type, value in feature_values.items()
    ]
    return (
        events.select("product_id", F.inline(F.array(*features)))
        .filter(has("clue"))
        .distinct()
    )


def _leave_one_out_mode(products: DataFrame) -> Column:
    """Return the most frequent category of the other products, the fallback when there are no votes."""
    counts = products.filter(has("known_category")).groupBy("known_category").count()
    top_categories = counts.orderBy(F.desc("count"), "known_category").take(2)
    if len(top_categories) < 2:
        return F.lit(top_categories[0][0] if top_categories else None).cast("string")
    sort_keys = [
        F.struct(
            (F.col("known_category").eqNullSafe(category).cast("bigint") - count).alias(
                "rank"
            ),
            F.lit(category).alias("category"),
        )
        for category, count in top_categories
    ]
    return F.least(*sort_keys)["category"]


def impute_categories(source: DataFrame) -> DataFrame:
    """Return each product with its ``known_category``, if any, and a ``predicted_category``.

    Each feature casts weighted votes for the categories of the other products that share it. Counts
    exclude the product's own category (leave-one-out), so labelled products can measure accuracy.
    """
    events = clean_source_rows(source.filter(has("product_id")))
    products = materialize(get_known_categories(events.distinct()))
    features = materialize(
        salted_join(
            _extract_product_features(events), products, ["product_id"], count_in=events
        )
    )
    feature_votes = (
        features.filter(has("known_category"))
        .groupBy("clue", F.col("known_category").alias("category"))
        .agg(F.count("*").alias("votes"))
        .groupBy("clue")
        .agg(
            F.sum("votes").alias("voters"),
            F.collect_list(F.struct("category", "votes")).alias("per_category"),
        )
    )
    category_votes = F.expr("votes - int(category <=> known_category)")
    total_votes = F.expr("voters - int(known_category IS NOT NULL)")
    best_categories = (
        salted_join(features, feature_votes, ["clue"])
        .select("*", F.inline("per_category"))
        .filter(category_votes > 0)
        .groupBy("product_id", "category")
        .agg(
            F.round(
                F.sum(F.col("weight") * category_votes / (total_votes + 1)), 6
            ).alias("score")
        )
        .groupBy("product_id")
        .agg(F.min(F.struct(-F.col("score"), "category"))["category"].alias("winner"))
    )
    predicted = F.coalesce("winner", _leave_one_out_mode(products)).alias(
        "predicted_category"
    )
    return products.join(best_categories, "product_id", "left").select(
        *products.columns, predicted
    )
