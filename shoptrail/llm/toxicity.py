"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The SVM scores sentences, and a text gets its maximum sentence score regardless of its length. The
kernel between two sentences sums the subsequence kernel over all word pairs, so a toxic word with
inserted letters stays similar to the original. Sentences are represented by their kernel values
against a fixed number of landmark words (the Nyström method; Williams and Seeger, 2001).

Labels may apply to one sentence or a longer text. Every sentence of a clean text is clean, while a
toxic text is represented by its highest-scoring sentence (Andrews et al., 2002).
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import compress
from random import Random
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import Tokens, batch_udf
from shoptrail.llm.groups import (
    sample_within_budget,
    deterministic_rand,
    quoted_col,
    sanitise_text,
)
from shoptrail.llm.solvers import fit_support_vectors, sigmoid
from shoptrail.llm.subsequences import (
    WeightedWordSum,
    LandmarkIndex,
    Subsequences,
    iter_word_blocks,
    hash_character_ngrams,
)

THRESHOLD = 0.3
SENTENCE_WORDS = 24
MAX_WORD_CHARACTERS = 128
WORD_CACHE_SIZE = 500_000

# The SVM is refitted over several rounds. These limits cap the examples added per class per round.
TRAINING_ROUNDS = 3
SENTENCES_PER_FIT = 2_000
WORDS_PER_FIT = 512
# Number of augmented copies of each toxic word, each with one random letter inserted.
NUM_OBFUSCATIONS = 4
# A word is suspect if one of its character n-grams is this many times more common in toxic texts.
SUSPECT_RATIO = 4

# A sentence on the clean margin scores 0.05, and one on the toxic margin 0.95.
_SLOPE = 3.0
_EVIDENCE_SLOTS = 1 << 21


class Sentences(NamedTuple):
    """Texts split into sentences, each a set of lower-case, letter-only words."""

    vocabulary: np.ndarray
    words: np.ndarray
    """Vocabulary index of each word, ordered by sentence."""
    sentences: np.ndarray
    """Sentence index of each word."""
    rows: np.ndarray
    """Text index of each sentence."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split at newlines, after words ending in ``.!?``, and every ``SENTENCE_WORDS`` words.

        Non-letters are removed, and three or more consecutive single letters merge into one word.
        Tokens longer than ``MAX_WORD_CHARACTERS`` are split into several words.
        """
        texts = pc.replace_substring(texts, "\n", " . ")
        tokens = Tokens.words(texts)
        if (
            pc.utf8_length(tokens.spellings).to_numpy().max(initial=0)
            > MAX_WORD_CHARACTERS
        ):
            pattern = rf"[^\s\pZ]{{{MAX_WORD_CHARACTERS}}}"
            tokens = Tokens.words(pc.replace_substring_regex(texts, pattern, r"\0 "))
        lowered = pc.utf8_lower(tokens.spellings)
        letters = pc.replace_substring_regex(lowered, r"\PL+", "").dictionary_encode()
        is_end = pc.not_equal(pc.utf8_rtrim(lowered, ".!?"), lowered).to_numpy(False)[
            tokens.codes
        ]
        spans = np.cumsum(is_end) - is_end + tokens.rows
        words = letters.indices.to_numpy()[tokens.codes]
        lengths = pc.utf8_length(letters.dictionary).to_numpy()[words]
        words, spans, rows, lengths = (
            x[lengths > 0] for x in (words, spans, tokens.rows, lengths)
        )

        vocabulary = letters.dictionary.to_numpy(False).tolist()
        continues_run = (
            (lengths[1:] == 1) & (lengths[:-1] == 1) & (rows[1:] == rows[:-1])
        )
        runs = np.flatnonzero(
            np.diff(continues_run, prepend=False, append=False)
        ).reshape(-1, 2)
        for first, last in runs[runs[:, 1] - runs[:, 0] >= 2]:
            for start in range(first, last + 1, MAX_WORD_CHARACTERS):
                letter_ids = words[start : min(start + MAX_WORD_CHARACTERS, last + 1)]
                vocabulary.append(
                    "".join(vocabulary[letter_id] for letter_id in letter_ids)
                )
                letter_ids[:] = len(vocabulary) - 1

        is_start = (
            np.arange(len(spans)) - np.searchsorted(spans, spans)
        ) % SENTENCE_WORDS == 0
        pairs = np.sort((np.cumsum(is_start) - 1) << 32 | words)
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return cls(
            np.array(vocabulary, object),
            pairs & 0xFFFFFFFF,
            pairs >> 32,
            rows[is_start],
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per vocabulary word, over each sentence."""
        return np.bincount(self.sentences, word_values[self.words], len(self.rows))

    def highest(self, word_values: np.ndarray, eligible: np.ndarray) -> np.ndarray:
        """Return the maximum value among each sentence's eligible words, or 0 if it has none."""
        maxima = np.full(len(self.rows), -np.inf)
        mask = eligible[self.words]
        np.maximum.at(maxima, self.sentences[mask], word_values[self.words[mask]])
        return np.nan_to_num(maxima, neginf=0)

    def words_of(self, sentence_ids: np.ndarray) -> list[np.ndarray]:
        """Return the vocabulary indices of the words in each given sentence."""
        spans = zip(*np.searchsorted(self.sentences, [sentence_ids, sentence_ids + 1]))
        return [self.words[start:end] for start, end in spans]

    def worst(self, word_values: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring sentence in each text that has a sentence."""
        order = np.lexsort((-self.totals(word_values), self.rows))
        return order[np.diff(self.rows, prepend=-1) != 0]


@dataclass
class ToxicityModel:
    """An SVM whose margin is the bias plus a sentence's kernel with a weighted sum of landmarks.

    Words not ``seen`` in training can resemble toxic words by chance, which adds up to false
    positives in long texts. A sentence that needs several unseen words to reach ``THRESHOLD`` is
    therefore scored with only the highest-weighted of them.
    """

    direction: WeightedWordSum
    bias: float
    seen: frozenset[str] = field(default=frozenset(), repr=False)
    _remembered: dict[str, float] = field(default_factory=dict, repr=False)

    def score_batch(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum sentence score, or 0 if it has no sentences."""
        batch = Sentences.of(texts)
        if len(self._remembered) > WORD_CACHE_SIZE:
            self._remembered.clear()
        weights = np.array(list(map(self._remembered.get, batch.vocabulary)), float)
        uncached = batch.vocabulary[np.isnan(weights)]
        weights[np.isnan(weights)] = computed = self.direction.kernel(uncached)
        self._remembered.update(zip(uncached, computed.tolist()))
        seen = np.fromiter((word in self.seen for word in batch.vocabulary), bool)
        totals = batch.totals(weights), batch.totals(weights * seen) + batch.highest(
            weights, ~seen
        )
        raw, conservative = (sigmoid(_SLOPE * (total + self.bias)) for total in totals)
        is_spurious = (raw >= THRESHOLD) & (conservative < THRESHOLD)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, batch.rows, np.where(is_spurious, conservative, raw))
        return pa.array(scores)


def _top_k_indices(values: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest eligible values."""
    return np.flatnonzero(eligible)[np.argsort(-values[eligible], kind="stable")[:k]]


def _nystrom_features(
    sentences: list[Sequence[str]], landmarks: LandmarkIndex, whitening: np.ndarray
) -> np.ndarray:
    """Compute each sentence's Nyström features: its whitened kernels with the landmarks."""
    sentence_ids = np.repeat(
        np.arange(len(sentences)), [len(sentence) for sentence in sentences]
    )
    features = np.zeros((len(sentences), whitening.shape[1]), np.float32)
    words = [word for sentence in sentences for word in sentence]
    for block in iter_word_blocks(words):
        rows, offsets = np.unique(sentence_ids[block], return_index=True)
        kernels = np.add.reduceat(
            landmarks.kernel(Subsequences.of(words[block])), offsets
        )
        features[rows] += kernels.astype(np.float32) @ whitening
    return features


class _TrainingSentenceSelector:
    """Selects training sentences from a sample based on the current word weights."""

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        self._sample = sample = Sentences.of(texts)
        pa.default_memory_pool().release_unused()
        self._toxic = labels[sample.rows]
        self._random = Random(0)
        self._hard_sentences = self._hard_words = np.zeros(0, int)
        self.vocabulary = sample.vocabulary
        size = len(sample.vocabulary)
        pairs = np.unique(sample.rows[sample.sentences] * size + sample.words)
        rows, words = np.divmod(pairs, size)
        n_toxic, n_clean = (
            np.bincount(words, mask[rows], size) for mask in (labels, ~labels)
        )
        self.harmless = n_clean >= np.maximum(n_toxic, 1)
        self.suspicion = (
            self._run_odds(n_toxic, n_clean) * np.log1p(n_toxic) * ~self.harmless
        )

    def _run_odds(self, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        """Return each word's maximum n-gram log odds relative to ``SUSPECT_RATIO``, at least 0."""
        toxic_counts, clean_counts = np.zeros((2, _EVIDENCE_SLOTS))
        ngram_blocks = []
        for block in iter_word_blocks(self.vocabulary):
            words, hashes = hash_character_ngrams(self.vocabulary[block])
            word_ids = block.start + words
            buckets = hashes % _EVIDENCE_SLOTS
            np.add.at(toxic_counts, buckets, n_toxic[word_ids])
            np.add.at(clean_counts, buckets, n_clean[word_ids])
            ngram_blocks.append((word_ids, buckets))
        log_odds = np.zeros(len(self.vocabulary))
        for word_ids, buckets in ngram_blocks:
            ratios = (toxic_counts[buckets] + 1) / (clean_counts[buckets] + 1)
            np.maximum.at(log_odds, word_ids, np.log(ratios / SUSPECT_RATIO))
        return log_odds

    def toxic(self, weights: np.ndarray) -> list[Sequence[str]]:
        """Return each toxic text's top sentence, plus single toxic words and obfuscated copies.

        A text whose highest-weighted word is not suspect is probably mislabelled and is skipped.
        """
        top_ids = self._sample.worst(weights)
        sentences = self._sample.words_of(
            top_ids[self._toxic[top_ids]][:SENTENCES_PER_FIT]
        )
        top_words = np.array(
            [words[weights[words].argmax()] for words in sentences], int
        )
        median_weight = np.median(weights[top_words])
        suspect = self.suspicion > 0
        trusted = suspect[top_words]
        strong = _top_k_indices(
            weights, suspect & (weights >= median_weight / 2), WORDS_PER_FIT
        )
        toxic_words = self.vocabulary[np.union1d(top_words[trusted], strong)]
        obfuscated = [
            self._disguise(word)
            for word in toxic_words
            for _ in range(NUM_OBFUSCATIONS)
        ]
        single_words = [[word] for word in (*toxic_words, *obfuscated)]
        return [
            self.vocabulary[words] for words in compress(sentences, trusted)
        ] + single_words

    def clean(self, weights: np.ndarray) -> list[Sequence[str]]:
        """Return hard negatives: the top-scoring clean sentences and words of all rounds so far."""
        sample = self._sample
        top_ids = sample.worst(weights)
        trusted = ~self._toxic[top_ids] & (sample.totals(self.suspicion)[top_ids] == 0)
        hardest = top_ids[
            _top_k_indices(sample.totals(weights)[top_ids], trusted, SENTENCES_PER_FIT)
        ]
        self._hard_sentences = np.union1d(self._hard_sentences, hardest)
        hard_words = _top_k_indices(weights, self.harmless, WORDS_PER_FIT)
        self._hard_words = np.union1d(self._hard_words, hard_words)
        negatives = [*sample.words_of(self._hard_sentences), *self._hard_words[:, None]]
        return [self.vocabulary[words] for words in negatives]

    def _disguise(self, word: str) -> str:
        position = self._random.randint(0, len(word))
        return word[:position] + self._random.choice(ascii_lowercase) + word[position:]


def _fit(
    selector: _TrainingSentenceSelector, landmark_count: int, penalty: float
) -> ToxicityModel:
    """Fit the SVM, using the top suspect words and the most similar harmless words as landmarks."""
    words = selector.vocabulary
    weights = selector.suspicion
    suspect_ids = _top_k_indices(weights, weights > 0, landmark_count // 2)
    if not len(suspect_ids) or not selector.harmless.any():
        return ToxicityModel(LandmarkIndex([]).blend(np.zeros(0)), bias=-1.0)
    similarity = (
        LandmarkIndex(words[suspect_ids]).blend(weights[suspect_ids]).kernel(words)
    )
    negative_ids = _top_k_indices(
        similarity, selector.harmless, landmark_count - len(suspect_ids)
    )
    landmarks = LandmarkIndex(words[[*suspect_ids, *negative_ids]])
    whitening = landmarks.whitening().astype(np.float32)
    for _ in range(TRAINING_ROUNDS):
        toxic = selector.toxic(weights)
        clean = selector.clean(similarity)
        examples = toxic + clean
        labels = np.repeat([True, False], [len(toxic), len(clean)])
        normal, bias = fit_support_vectors(
            _nystrom_features(examples, landmarks, whitening), labels, penalty
        )
        direction = landmarks.blend(whitening @ normal)
        weights = similarity = direction.kernel(words)
    return ToxicityModel(direction, bias, frozenset(words))


def train_toxicity_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    sample_bytes: int = 4_000_000,
    landmark_count: int = 1024,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train a model on sentences or longer texts labelled 0 (clean) or 1 (toxic).

    The SVM is fitted on a hash-based sample of distinct, untruncated texts, limited to
    ``sample_bytes`` per class. Rows without a label or text are ignored. If either class has no
    words, the model classifies everything as clean.
    """
    texts = labelled.select(
        sanitise_text(text_column).alias("text"),
        quoted_col(label_column).cast("boolean").alias("toxic"),
    )
    texts = texts.filter("toxic IS NOT NULL AND text <> ''").withColumn(
        "ticket", deterministic_rand("text")
    )
    size = F.octet_length("text")
    sample = sample_within_budget(
        texts, F.col("ticket"), size, sample_bytes, per="toxic"
    ).toArrow()
    sample = sample.sort_by([("ticket", "ascending"), ("toxic", "ascending")])
    labels = sample["toxic"].to_numpy().astype(bool)
    return _fit(
        _TrainingSentenceSelector(sample["text"].combine_chunks(), labels),
        landmark_count,
        penalty,
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add or replace the ``output`` column with a toxicity score from 0 to 1 for the full text.

    Text that is null or has no letters scores 0. Rows, including duplicates, are scored
    independently without a shuffle. Empty input returns an empty DataFrame.
    """
    score_udf = batch_udf(documents.sparkSession, model.score_batch, "double")
    return documents.withColumn(output, score_udf(sanitise_text(text_column)))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_udf = batch_udf(documents.sparkSession, model.score_batch, "double")
    return documents.filter(score_udf(sanitise_text(text_column)) < threshold)
