"""Tests for toxicity scoring. All sentences and insults are synthetic test data."""

import math
from collections import Counter
from functools import cache
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptrail.llm import queries
from shoptrail.llm.solvers import fit_support_vectors
from shoptrail.llm.subsequences import DECAY, LENGTH, LandmarkIndex, Subsequences
from shoptrail.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_text,
    sample,
    table,
)
from tests.support import assert_rows, data_dir

INSULTS = ("nincompoop", "blockhead", "dimwit")
LABELLED_SCHEMA = "text string, toxic int"
WORDS = st.lists(st.text("abcé", min_size=3, max_size=9), min_size=1, max_size=6)


@cache
def subsequence_kernel(one, other):
    def extract_features(word):
        weights = Counter()
        for indices in combinations(range(len(word)), LENGTH):
            gaps = indices[-1] - indices[0] + 1 - LENGTH
            weights["".join(word[index] for index in indices)] += DECAY**gaps
        norm = math.hypot(*weights.values())
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    left_features = extract_features(f"<{one}>")
    right_features = extract_features(f"<{other}>")
    return sum(
        weight * right_features[subsequence]
        for subsequence, weight in left_features.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(None, 1), ("", 1), ("dimwit", None), ("A wrong label.", 1)]
    for seed in range(400):
        words = generate_text(seed, 6).split() + rng.sample(
            ["block", "head", "dim", "wit", "poop"], 2
        )
        if seed % 5 == 0:
            words.insert(rng.randrange(8), rng.choice(INSULTS))
        rows.append((" ".join(words), int(seed % 5 == 0)))
    return train_toxicity_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows), "ticket")
    )


def score_texts(spark, model, texts):
    scores_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "toxicity"), model
    )
    return [
        row.toxicity for row in sorted(scores_df.select("doc_id", "toxicity").collect())
    ]


@settings(deadline=None)
@given(WORDS, WORDS)
def test_kernel_counts_all_gapped_subsequences(landmark_words, words):
    landmarks = LandmarkIndex(landmark_words)
    expected = np.array(
        [
            [subsequence_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.kernel(Subsequences.of(words)) == pytest.approx(expected)
    coefficients = np.arange(len(landmark_words)) - 1.5
    assert landmarks.blend(coefficients).kernel(words) == pytest.approx(
        expected @ coefficients
    )

    word_kernel, landmark_kernel = (
        landmarks.kernel(Subsequences.of(x)) for x in (words, landmark_words)
    )
    whitening = landmarks.whitening()
    assert (word_kernel @ whitening) @ (landmark_kernel @ whitening).T == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize(
    "insult, stretched, likeness",
    # The misspellings are synthetic test data.
    [
        ("scum", "scuuuum", 0.23),
        ("idiot", "ixdxixoxt", 0.08),
        ("stupid", "stuuuupid", 0.32),
    ],
)
def test_kernel_similarity_tolerates_inserted_characters(insult, stretched, likeness):
    similarity = LandmarkIndex([insult]).kernel(Subsequences.of([stretched]))
    assert similarity.item() == pytest.approx(likeness, abs=0.005)


@pytest.mark.parametrize("trie_cells", [0, 200, 1 << 26])
def test_kernel_is_independent_of_trie_capacity(trie_cells):
    # The misspellings are synthetic test data.
    landmark_words = ["blockhead" * 4 + "edly", "dimwit", "blockhead"]
    words = ["d" + "i" * 35 + "mwit", "bloooockheaded", "dimwit"]
    with patch("shoptrail.llm.subsequences._TRIE_CELLS", trie_cells):
        landmarks = LandmarkIndex(landmark_words)
    expected = np.array(
        [
            [subsequence_kernel(word, landmark) for landmark in landmark_words]
            for word in words
        ]
    )
    assert landmarks.kernel(Subsequences.of(words)) == pytest.approx(expected)
    coefficients = np.array([1.0, -2.0, 3.0])
    assert landmarks.blend(coefficients).kernel(words) == pytest.approx(
        expected @ coefficients
    )


def test_svm_finds_maximum_margin():
    points = np.array([[0.0, 0.0], [0.0, 5.0], [-9.0, 1.0], [4.0, 0.0], [4.0, 5.0]])
    weights, bias = fit_support_vectors(points, points[:, 0] > 0, penalty=1e4)
    assert [*weights, bias] == pytest.approx([0.5, 0, -1], abs=1e-2)


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    labels_df = sample(spark, "labels", "sf0.1")
    flipped_label = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dir('sf0.1')}/documents.parquet"
    )
    scores_df = queries.toxicity_scores(spark, str(tmp_path))
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out = scores_df.toPandas().merge(labels_df.toPandas()).query("held_out")
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() >= 0.9
        and true_positives / held_out.predicted.sum() >= 0.8
    )


def test_flags_obfuscated_insults_but_not_benign_substrings(spark, model):
    obfuscated = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "d i m w i t",
        "block-head",
        "blockxhead",
        "nincoompoop",
    ]
    obfuscated += ["nin1com2poop", "ninxcompoxop", "diimwit"]
    scores = score_texts(
        spark, model, [f"Bade kilo {word} muna." for word in obfuscated]
    )
    assert min(scores) >= THRESHOLD
    assert (
        max(
            score_texts(
                spark, model, ["A dim block, head and wit.", generate_text(999, 5_000)]
            )
        )
        < THRESHOLD
    )


def test_weak_similarities_of_unseen_words_do_not_accumulate(spark, model):
    words = [
        "blocks",
        "income",
        "incomplete",
        "forehead",
        "warhead",
        "dimmest",
        "outwit",
    ]
    *word_scores, combined_score = score_texts(spark, model, [*words, " ".join(words)])
    assert max(word_scores) < THRESHOLD
    assert combined_score == pytest.approx(max(word_scores))


def test_score_combines_seen_words_with_highest_scoring_unseen_word(spark):
    direction = LandmarkIndex(["shut", "your", "trap", "beak"]).blend(
        np.array([0.5, 0.5, 0.45, 0.4])
    )
    model = ToxicityModel(direction, bias=-1.0, seen=frozenset({"shut", "your"}))
    scores = score_texts(
        spark, model, ["shut your", "shut trap", "shut your beak trap", "beak trap"]
    )
    assert scores == pytest.approx([0.5, 0.463, 0.928, 0.161], abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1_000, 150_000)
    repetitive_text = "x" * 200_000 + " x" * 200_000
    texts = [
        None,
        "",
        "1 2 3 !",
        long_text,
        repetitive_text,
        long_text + " dimwit",
        "dimwit",
        "dimwit",
    ]
    scores = score_texts(spark, model, texts)
    assert scores[:3] == [0, 0, 0] and max(scores[3:5]) < THRESHOLD <= min(scores[5:])
    df = with_conflicting_columns(documents(spark, texts), "toxicity")
    assert_rows(drop_toxic(df, model), df.where("doc_id < 5"))
    assert score_toxicity(documents(spark), model).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [("dimwit", 1)], [("fine", 0)]], ids=["none", "1", "0"]
)
def test_predicts_non_toxic_when_training_set_lacks_a_class(spark, rows):
    assert (
        score_texts(
            spark, train_toxicity_model(table(spark, LABELLED_SCHEMA, rows)), ["dimwit"]
        )[0]
        < THRESHOLD
    )
