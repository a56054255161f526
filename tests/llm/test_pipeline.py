"""End-to-end corpus pipeline tests, from a sample with injected duplicates and edge cases to token IDs."""

from unittest.mock import patch

import pyarrow as pa
import pytest

import corpus_pipeline
from shoptrail.llm.mixing import plan_mix
from shoptrail.llm.pieces import PieceModel
from shoptrail.llm.queries import build_ramp_curriculum
from tests.llm.corpus import with_conflicting_columns, generate_text, sample, table
from tests.support import assert_rows, data_dir

INJECTED_DOCS = {
    9_000: generate_text(1, 300),
    9_001: generate_text(1, 300).replace(" ", "  "),
    9_002: generate_text(2, 300),
    9_003: generate_text(2, 300) + " and one more thing",
    9_004: None,
    9_005: "",
    9_006: generate_text(3, 60_000),
    # A synthetic insult at the very end of a long text.
    9_007: generate_text(4, 20_000) + ". You stupid idiot.",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return each stage's input along with the final output."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    injected_df = table(
        spark,
        "doc_id long, text string",
        [*INJECTED_DOCS.items(), (9_002, INJECTED_DOCS[9_002])],
    )
    df = sample(spark, "documents").unionByName(injected_df, allowMissingColumns=True)
    with_conflicting_columns(df, "piece_ids", "toxicity").write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    sample(spark, "labels").write.parquet(str(corpus_dir / "labels.parquet"))
    stage_inputs = {}

    def with_input_capture(name, stage):
        def run_stage(session, docs, sf_dir):
            stage_inputs[name] = docs.toArrow()
            return stage(session, docs, sf_dir)

        return name, run_stage

    with patch(
        "corpus_pipeline.STAGES",
        [with_input_capture(*stage) for stage in corpus_pipeline.STAGES],
    ):
        return stage_inputs, corpus_pipeline.run(spark, str(corpus_dir))


def test_document_schema_is_preserved_between_stages(results):
    stage_inputs, _ = results
    assert list(stage_inputs) == [
        "toxicity",
        "exact_dedup",
        "jaccard_join",
        "mixing",
        "sentencepiece",
    ]
    assert all(
        docs.schema == stage_inputs["toxicity"].schema for docs in stage_inputs.values()
    )


def test_each_filter_drops_targeted_documents_and_retains_most_others(results):
    ids_by_stage = [docs["doc_id"].to_pylist() for docs in results[0].values()]
    injected_ids = [
        sorted(doc_id - 9_000 for doc_id in ids if doc_id >= 9_000)
        for ids in ids_by_stage
    ]
    assert injected_ids[1:4] == [
        [0, 1, 2, 2, 3, 4, 5, 6],
        [1, 2, 3, 4, 6],
        [1, 2, 4, 6],
    ]
    assert len(ids_by_stage[1]) > 0.85 * len(ids_by_stage[0]) and len(
        ids_by_stage[3]
    ) > 0.9 * len(ids_by_stage[1])


def test_output_matches_mix_plan_and_decodes_to_original_texts(spark, results):
    stage_inputs, encoded_df = results
    filtered_df = spark.createDataFrame(stage_inputs["mixing"])
    planned_df = plan_mix(filtered_df, build_ramp_curriculum(filtered_df)).order
    assert_rows(
        encoded_df.select("position", "doc_id"), planned_df.select("position", "doc_id")
    )
    joined = encoded_df.join(filtered_df.select("doc_id", "text"), "doc_id").toArrow()
    decoded = PieceModel().decode_batch(joined["piece_ids"].combine_chunks())
    assert decoded.equals(joined["text"].combine_chunks().cast(pa.string()))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    empty_df = sample(spark, "documents").limit(0)
    assert stage(spark, empty_df, data_dir("sf0.001")).isEmpty()
