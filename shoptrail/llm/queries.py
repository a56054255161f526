"""Predefined queries that run the corpus operators on a data directory with standard settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as
``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import pieces, quality, toxicity, warc
from shoptrail.llm.embedding_dedup import find_cosine_components
from shoptrail.llm.exact_dedup import find_exact_duplicates
from shoptrail.llm.groups import flag_candidate_keys, deterministic_rand
from shoptrail.llm.jaccard_join import find_jaccard_clusters
from shoptrail.llm.language import identify_languages, train_language_model
from shoptrail.llm.mixing import Curriculum, plan_mix
from shoptrail.llm.urls import Rule, apply_url_rules, build_site_rules
from shoptrail.operators.ordered import with_positions
from shoptrail.session import materialize, scratch_path, scratch_scope

SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# URL patterns for non-prose content, applied when none of the site rules above match.
NON_PROSE_GLOBS = (
    "**/wp-admin/**",
    "**/wp-login.php",
    "**/cgi-bin/**",
    "**/*.exe",
    "**/*.mp[34]",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are never used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def build_toxicity_model(
    spark: SparkSession, data_dir: str, labels_per_class: int = 4_000
) -> toxicity.ToxicityModel:
    """Train on about ``labels_per_class`` documents per class, excluding the holdout split.

    Labels are sampled before the join to reduce the amount of text shuffled.
    """
    join_key = F.col("doc_id").cast("long").alias("key")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    labels = labels.select(join_key, F.col("toxic").cast("boolean")).dropna()
    counts = dict(labels.groupBy("toxic").count().collect())
    class_size = F.when(F.col("toxic"), counts.get(True, 0)).otherwise(
        counts.get(False, 0)
    )
    labels = labels.filter(
        deterministic_rand(F.lit("label"), "key") * class_size < labels_per_class
    ).distinct()
    texts = read_table(spark, data_dir, "documents").select(join_key, "text")
    with scratch_scope(spark):
        labelled = (
            flag_candidate_keys(texts, labels).filter("wanted").join(labels, "key")
        )
        return toxicity.train_toxicity_model(materialize(labelled))


def build_ramp_curriculum(documents: DataFrame) -> Curriculum:
    """Build a curriculum whose source weights start equal and ramp to average 1, 2, 3, 1, 2, ...

    Weights are assigned to sources in name order, with nulls last.
    """
    sources = documents.select(
        "source", F.col("source").isNull().alias("unnamed")
    ).distinct()
    ranked = with_positions(sources, [], ["unnamed", "source"])
    mean = (F.col("position") - 1) % 3 + 1
    start = F.lit(2)
    return Curriculum(
        ranked.select("source", F.array(start, 2 * mean - start).alias("weights"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised quality ``score`` and ``kept`` flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        documents, quality.train_quality_model(documents), output="score"
    )
    return scored.select(
        "doc_id", "score", (F.col("score") >= quality.THRESHOLD).alias("kept")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and cluster (Jaccard 0.8 on word 5-grams)."""
    return find_jaccard_clusters(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read back each record's metadata."""
    captures = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("capture_id"),
        "url",
        F.lit(warc.UNKNOWN_DATE).alias("date"),
        F.lit(b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8").alias(
            "http_head"
        ),
        F.col("html").cast("binary").alias("payload"),
    )
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(captures, archive_dir)
    return warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False)
    ).select(
        F.col("capture_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids, piece count and round-trip check result."""
    encoded = pieces.encode_and_verify(
        read_table(spark, data_dir, "documents"), pieces.PieceModel()
    )
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0)).alias("n_pieces")
    return encoded.select("doc_id", "piece_ids", n_pieces, "round_trip")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and ``predicted`` label."""
    documents = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        documents, build_toxicity_model(spark, data_dir), output="score"
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    documents = read_table(spark, data_dir, "documents")
    return identify_languages(
        documents, train_language_model(documents.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to URL globs."""
    rules = build_site_rules(SITE_RULES) + [
        Rule(glob, "block") for glob in NON_PROSE_GLOBS
    ]
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep per group."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), hash_all=True
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the ramp curriculum."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, build_ramp_curriculum(documents)).documents


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label (cosine 0.98)."""
    return find_cosine_components(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )
