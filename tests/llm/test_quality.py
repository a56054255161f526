"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.quality import (
    LABELLING_FUNCTIONS,
    THRESHOLD,
    LabelModel,
    train_quality_model,
    measure,
    score_quality,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_text,
    sample,
)
from tests.support import data_dir

TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: "### ".join(words),
    lambda words: " ".join(word for word in words for _ in range(8)),
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.random(100_000) < 0.7
    is_correct = rng.random((len(true_labels), 5)) < accuracies
    votes = np.where(
        rng.random(is_correct.shape) < 0.3, 1, 2 * (is_correct == true_labels[:, None])
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.01)
    assert model.prior == pytest.approx([0.3, 0.7], abs=0.01)
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 5) == true_labels)
    assert (
        np.mean((model.posterior(votes) >= 0.5) == true_labels) > majority_vote_accuracy
    )


def test_quality_signals_are_independent_of_other_texts_in_batch():
    text = "The cat cat sat. | LOUD!! The cat cat 42"
    expected = {
        "words": 10,
        "plain": 0.7,
        "marked": 0.1,
        "bare_signs": 0.1,
        "lower": 0.5,
    }
    expected |= {
        "upper": 0.1,
        "short": 0.7,
        "ending": 0.2,
        "echoes": 0.2,
        "repeats": 0.1,
    }
    assert (
        measure(pa.array([text, "", text])).to_pylist()[::2]
        == [pytest.approx(expected)] * 2
    )


def test_query_agrees_with_unseen_ground_truth_labels(spark):
    scores_df = queries.quality_scores(spark, data_dir("sf0.01"))
    assert "Exchange" not in get_physical_plan(scores_df)
    labelled_scores = scores_df.join(sample(spark, "labels"), "doc_id").toPandas()
    keep_rates = labelled_scores.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_handles_edge_case_rows(spark):
    train_texts = [generate_text(seed, 20 + seed) for seed in range(160)] + [
        None,
        "",
        " ",
    ]
    train_texts += [
        TEXT_CORRUPTIONS[seed % 4](generate_text(seed, 60).split())
        for seed in range(200, 240)
    ]
    model = train_quality_model(
        with_conflicting_columns(documents(spark, train_texts), "votes"),
        sample_bytes=100_000,
    )
    assert (model.labels.accuracies() > 0.5).all()

    clean_texts = [
        generate_text(300, 40),
        generate_text(300, 40),
        generate_text(301, 150_000),
    ]
    corrupted_texts = [
        corrupt(generate_text(302, 80).split()) for corrupt in TEXT_CORRUPTIONS
    ]
    corrupted_texts.append(
        generate_text(303, 300)
        + TEXT_CORRUPTIONS[2](generate_text(304, 20_000).split())
    )
    df = with_conflicting_columns(
        documents(spark, [None, "", "\n ", *clean_texts, *corrupted_texts]), "quality"
    )
    scores = [
        s for _, s in sorted(score_quality(df, model)["doc_id", "quality"].collect())
    ]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4]
    assert min(scores[3:6]) >= THRESHOLD > max(scores[6:])


def test_empty_training_set_yields_neutral_model(spark):
    model = train_quality_model(documents(spark))
    assert score_quality(documents(spark, ["words"]), model).first().quality == 0.5
    assert score_quality(documents(spark), model).isEmpty()
    with pytest.raises(ValueError, match="labellers"):
        train_quality_model(documents(spark), LABELLING_FUNCTIONS * 2)
