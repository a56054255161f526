"""Pipeline that converts raw documents to token ids in training order.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. Each result is checkpointed to shared storage, so losing an
executor only affects the current stage. All stages but the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.mixing import mix_documents, with_stored_positions
from shoptrail.llm.pieces import PieceModel, encode
from shoptrail.llm.queries import (
    read_table,
    build_ramp_curriculum,
    build_toxicity_model,
)
from shoptrail.llm.toxicity import drop_toxic
from shoptrail.session import IterationCheckpoints, scratch_scope


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on word 5-grams)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, and sort them for training."""
    return mix_documents(docs, build_ramp_curriculum(docs))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document occurrence as SentencePiece ids, with its training ``position``."""
    encoded = encode(
        with_stored_positions(docs.select("doc_id", "source", "text")), PieceModel()
    )
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0)).alias("n_pieces")
    return encoded.select("doc_id", "source", "position", "piece_ids", n_pieces)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, keeping only the latest checkpoint on disk."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = IterationCheckpoints(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs
