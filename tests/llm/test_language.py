"""Tests for language identification."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.language import (
    LANE_BYTES,
    PASSAGE_CHARACTERS,
    LanguageModel,
    identify_languages,
    train_language_model,
    normalise,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_text,
    sample,
    table,
)
from tests.support import assert_rows

SYLLABLES = {
    "xx": "ba de ki lo mu",
    "yy": "жа ро ви ну ты",
    "zz": "sch wer ung ich ach",
}


def parse_phrases(reference, text):
    """Count the phrases in a greedy parse of `text`, using substring search in `reference`."""
    count, phrase = 0, None
    for offset, byte in enumerate(text):
        if offset % LANE_BYTES and phrase + bytes([byte]) in reference:
            phrase += bytes([byte])
        else:
            count, phrase = count + 1, bytes([byte])
    return count


@settings(deadline=None, max_examples=40)
@given(
    st.text("abé ", max_size=60), st.lists(st.text("abcé .", max_size=40), min_size=1)
)
def test_phrase_counts_match_greedy_parsing(reference, texts):
    texts = [*texts, texts[0] * 50]
    counts = LanguageModel({"xx": normalise(reference)}).phrase_counts(texts)
    assert counts.tolist() == [
        [parse_phrases(normalise(reference), normalise(text)) for text in texts]
    ]


def test_identifies_held_out_documents_without_label_leakage(spark, tmp_path):
    docs_df = sample(spark, "documents")
    masked_df = docs_df.withColumn(
        "lang", F.when(queries.held_out(), "x").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.document_languages(spark, str(tmp_path))
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert "Exchange" not in get_physical_plan(predictions_df)
    held_out = predictions_df.join(docs_df, "doc_id").where("held_out").toPandas()
    assert (
        held_out.lang == held_out.lang_pred
    ).mean() >= 0.97 and held_out.score.between(0.25, 1).all()


def test_handles_edge_case_rows(spark):
    train_rows = [
        (generate_text(n, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    train_rows = train_rows[8:] + [
        (None, "never"),
        ("123", "never"),
        (generate_text(1, 50), None),
    ]
    train_df = with_conflicting_columns(
        table(spark, "text string, lang string", train_rows), "language"
    )
    model = train_language_model(train_df, passages=20)
    assert list(model.known_texts) == list(SYLLABLES)
    assert len(model.known_texts["zz"]) <= 20 * (PASSAGE_CHARACTERS + 1)

    mostly_xx = generate_text(50, 2_000, SYLLABLES["zz"]) + generate_text(
        51, 150_000, SYLLABLES["xx"]
    )
    texts = [None, "", "12 + 3 ½ 😀", "ЖАРОВИ", "ЖАРОВИ", "Ichwerung!", mostly_xx, "漢"]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts), "lang_pred"), model
    )
    expected = ["und", "und", "und", "yy", "yy", "zz", "xx", "xx"]
    assert_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(expected))
    assert predictions_df.where("(lang_pred = 'und') <> (lang_score = 0)").isEmpty()
    assert identify_languages(documents(spark), model).isEmpty()


def test_ties_resolve_to_first_language(spark):
    model = LanguageModel({"xx": b"same", "yy": b"same"})
    assert_rows(
        identify_languages(documents(spark, ["sam"]), model), [(0, "sam", "xx", 0.5)]
    )


def test_training_accepts_empty_input_and_rejects_too_many_languages(spark):
    empty_model = train_language_model(table(spark, "text string, lang string"))
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 "):
        train_language_model(
            table(spark, "text string, lang string", zip("ab", "xy")), max_languages=1
        )
