"""A weakly supervised quality classifier that needs no manual labels (Ratner et al., 2016).

Overlapping heuristic labelling functions vote on every document. Their accuracy is estimated from
their agreement, by expectation-maximisation over vote pattern counts (Dawid and Skene, 1979). The
posterior labels then train a linear classifier on hashed words and word shapes, which generalises
beyond the heuristics.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import Tokens, batch_udf, mix64, struct_array
from shoptrail.llm.groups import sample_within_budget, deterministic_rand, sanitise_text
from shoptrail.llm.solvers import SparseMatrix, fit_logistic, sigmoid

THRESHOLD = 0.5
FEATURE_BITS = 18
# With n labelling functions, the driver collects at most 3 ** n vote patterns for any corpus size.
MAX_LABELLING_FUNCTIONS = 12
EM_STEPS = 200

# Signals available to labelling functions. All but the first are fractions of a text's words.
SIGNALS = {
    "words": "the number of words",
    "plain": "letters, with one sign around them at most",
    "marked": "with several signs around them",
    "bare_signs": "nothing but signs",
    "lower": "in lower case",
    "upper": "in upper case, and longer than one letter",
    "short": "plain and of up to three letters, as the function words of most languages are",
    "ending": "ending a sentence",
    "echoes": "equal to the word before",
    "repeats": "completing three words that the text has had before",
}

_PUNCTUATION = string.punctuation + "«»‘’“”„¡¿…–—•"


class LabellingFunction(NamedTuple):
    """Two SQL predicates on the signals. Abstains if neither holds; ``bad`` takes precedence."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return the vote as a column: 0 for bad, 1 for abstain and 2 for good."""
        return F.when(F.expr(self.bad), 0).when(F.expr(self.good), 2).otherwise(1)


LABELLING_FUNCTIONS = (
    LabellingFunction("length", good="words >= 50", bad="words < 3"),
    LabellingFunction("plain words", good="plain >= 0.9", bad="plain < 0.7"),
    LabellingFunction(
        "signs", good="marked + bare_signs < 0.05", bad="marked + bare_signs > 0.25"
    ),
    LabellingFunction(
        "lower case", good="lower >= 0.7", bad="lower < 0.5 AND words >= 15"
    ),
    LabellingFunction("shouting", good="false", bad="upper > 0.3"),
    LabellingFunction(
        "short words",
        good="short BETWEEN 0.15 AND 0.6",
        bad="short < 0.1 AND words >= 20",
    ),
    LabellingFunction(
        "sentence length", good="ending BETWEEN 0.02 AND 0.2", bad="ending > 0.6"
    ),
    LabellingFunction("stutter", good="echoes < 0.05", bad="echoes > 0.25"),
    LabellingFunction("repeated phrases", good="repeats < 0.1", bad="repeats > 0.3"),
    LabellingFunction(
        "information", good="plain - repeats >= 0.8", bad="plain - repeats < 0.6"
    ),
)


class _WordFeatures:
    """Tokenized texts with the per-word flags used to compute signals and hashed features."""

    def __init__(self, texts: pa.Array):
        self.tokens = tokens = Tokens.words(texts)
        self.hashes = tokens.hashes()
        trimmed = pc.utf8_trim(tokens.spellings, _PUNCTUATION)
        length = pc.utf8_length(trimmed).to_numpy()
        punctuation_count = pc.utf8_length(tokens.spellings).to_numpy() - length
        cleaned = pc.replace_substring(pc.replace_substring(trimmed, "-", ""), "'", "")
        is_plain = np.asarray(pc.utf8_is_alpha(cleaned)) & (punctuation_count <= 1)
        vocab_flags = {
            "plain": is_plain,
            "marked": (length > 0) & (punctuation_count > 1),
            "bare_signs": length == 0,
            "lower": np.asarray(pc.utf8_is_lower(trimmed)),
            "upper": np.asarray(pc.utf8_is_upper(trimmed)) & (length > 1),
            "short": is_plain & (length <= 3),
            "ending": np.asarray(pc.match_substring_regex(tokens.spellings, "[.!?]$")),
        }
        self.traits = {name: mask[tokens.codes] for name, mask in vocab_flags.items()}

        word_keys = self.hashes ^ mix64(tokens.rows.astype(np.uint64))
        previous_keys = self.before(word_keys)
        trigrams = mix64(mix64(self.before(previous_keys)) + previous_keys) + word_keys
        self.traits |= {
            "echoes": word_keys == previous_keys,
            "repeats": pd.Index(trigrams).duplicated(),
        }

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word within each text, using 0 for the first word."""
        return np.where(
            np.diff(self.tokens.rows, prepend=-1) == 0, np.roll(values, 1), 0
        )


def measure(texts: pa.Array) -> pa.Array:
    """Compute the ``SIGNALS`` for each text."""
    words = _WordFeatures(texts)
    fractions = {name: words.tokens.mean(words.traits[name]) for name in words.traits}
    return struct_array(words=words.tokens.counts.astype(float), **fractions)


def hashed_features(texts: pa.Array) -> SparseMatrix:
    """Hash each text's words, word-shape bigrams and log-length bucket into sparse features.

    Values are square roots of relative frequencies.
    """
    words = _WordFeatures(texts)
    rows = words.tokens.rows
    word_counts = words.tokens.counts
    shapes = sum(
        mask.astype(np.uint16) << bit for bit, mask in enumerate(words.traits.values())
    )
    shape_bigrams = words.before(shapes).astype(np.uint64) << 16 | shapes
    length_buckets = np.log2(word_counts + 1).astype(np.uint64) << 32
    row_ids = np.concatenate([rows, rows, np.arange(len(texts))]).astype(np.uint64)
    hashes = mix64(np.concatenate([words.hashes, shape_bigrams, ~length_buckets]))
    flat_indices = row_ids << FEATURE_BITS | hashes >> (64 - FEATURE_BITS)
    flat_indices, occurrences = np.unique(
        flat_indices.view(np.int64), return_counts=True
    )
    rows, columns = np.divmod(flat_indices, 1 << FEATURE_BITS)
    return SparseMatrix(
        rows, columns, np.sqrt(occurrences / np.maximum(word_counts, 1)[rows])
    )


@dataclass(frozen=True)
class LabelModel:
    """Class priors (bad, good) and each labelling function's vote probabilities per class."""

    prior: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by EM from vote patterns and their document counts.

        Initially, each bad vote halves the probability that a document is good. Estimates are
        smoothed with one pseudo-document per class, on which the votes are mostly correct.
        """
        one_hot_votes = np.eye(3)[patterns]
        pseudocounts = np.array([[[0.6, 0.3, 0.1]], [[0.1, 0.3, 0.6]]])
        p_good = 0.5 ** (patterns == 0).sum(axis=1)
        for _ in range(EM_STEPS):
            expected_counts = np.stack([1 - p_good, p_good]) * counts
            class_counts = expected_counts.sum(axis=1) + 1
            vote_counts = (
                np.einsum("cp,plv->clv", expected_counts, one_hot_votes) + pseudocounts
            )
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / class_counts[:, None, None],
            )
            p_good, previous_p_good = model.posterior(patterns), p_good
            if np.allclose(p_good, previous_p_good, rtol=0, atol=1e-7):
                break
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given each vote pattern."""
        log_p_bad, log_p_good = np.log(self.vote_chances)
        log_likelihood_ratio = (log_p_good - log_p_bad)[
            np.arange(patterns.shape[1]), patterns
        ].sum(axis=1)
        return sigmoid(log_likelihood_ratio + np.log(self.prior[1] / self.prior[0]))

    def accuracies(self) -> np.ndarray:
        """Estimate each labelling function's accuracy, excluding abstentions."""
        bad, good = self.prior[:, None, None] * self.vote_chances
        correct = bad[:, 0] + good[:, 2]
        incorrect = bad[:, 2] + good[:, 0]
        return correct / (correct + incorrect)


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the weights of the classifier trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good, or 0 for blank text."""
        probabilities = sigmoid(hashed_features(texts).times(self.weights, len(texts)))
        is_blank = pc.or_(pc.utf8_is_space(texts), pc.equal(texts, ""))
        return pc.if_else(is_blank, 0.0, probabilities)


def _with_votes(
    texts: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in SIGNALS)
    signals_udf = batch_udf(texts.sparkSession, measure, schema)
    signals = texts.select("text", signals_udf("text").alias("signals")).select(
        "text", "signals.*"
    )
    return signals.select(
        "text",
        F.array(*map(LabellingFunction.vote, labelling_functions)).alias("votes"),
    )


def train_quality_model(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    text_column: str = "text",
    sample_bytes: int = 6_000_000,
) -> QualityModel:
    """Train a quality classifier on unlabelled documents.

    The label model is fitted on the votes for all non-null, non-empty texts, including duplicates.
    The classifier is fitted on a hash-based sample of distinct, untruncated texts totalling at most
    ``sample_bytes``. With no training text, the model scores every non-blank text 0.5.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labelling_functions))
        )

    texts = documents.select(sanitise_text(text_column).alias("text")).where(
        "text <> ''"
    )
    counts = (
        _with_votes(texts, labelling_functions)
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .toArrow()
    )
    label_model = LabelModel.fit(to_vote_matrix(counts), counts["count"].to_numpy())

    sample = sample_within_budget(
        texts, deterministic_rand("text"), F.octet_length("text"), sample_bytes
    )
    sample = _with_votes(sample, labelling_functions).toArrow()
    features = hashed_features(sample["text"].combine_chunks())
    soft_labels = label_model.posterior(to_vote_matrix(sample))
    return QualityModel(
        label_model, fit_logistic(features, soft_labels, 1 << FEATURE_BITS)
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output: str = "quality",
) -> DataFrame:
    """Add or replace the ``output`` column with each full text's quality score, from 0 to 1.

    Null and blank texts score 0. Rows are scored independently, including duplicates, without a
    shuffle. Empty input returns an empty DataFrame.
    """
    score_udf = batch_udf(documents.sparkSession, model.score_batch, "double")
    return documents.withColumn(output, score_udf(sanitise_text(text_column)))
