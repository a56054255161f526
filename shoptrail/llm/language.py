"""Language identification by cross parsing (Ziv and Merhav, 1993).

Each language is modelled as a suffix automaton of its training text. A document is greedily parsed
into the longest phrases that occur in that text. Each phrase costs the logarithm of the training
text's length, so the total estimates the cross entropy. The lowest-cost language is predicted.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import batch_udf, struct_array
from shoptrail.llm.groups import deterministic_rand, quoted_col, sanitise_text
from shoptrail.operators.ordered import top_per_key

UNDETERMINED = "und"
# Chunk (lane) size for vectorised parsing. Phrases cannot cross a lane boundary.
LANE_BYTES = 512
PASSAGE_CHARACTERS = 250

_NOISE = (string.punctuation + string.digits).encode() + bytes(range(32))
_NOISE_TO_SPACE = bytes.maketrans(_NOISE, b" " * len(_NOISE))
_PADDING = b"\0"


def normalise(text: str) -> bytes:
    """Encode as lower-case UTF-8, collapsing each run of ASCII non-letters to one space."""
    return b" ".join(text.lower().encode().translate(_NOISE_TO_SPACE).split())


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build per-state transitions that accept exactly the text's substrings from state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, length, last = [-1], [0], 0
    for byte in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        next_state = suffix_link[last] = transitions[state][byte]
        if length[next_state] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            suffix_link.append(suffix_link[next_state])
            length.append(length[state] + 1)
            suffix_link[next_state] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(byte) == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
    return transitions


class PhraseCounter:
    """A suffix automaton transition table in which a mismatch immediately starts a new phrase.

    Each entry is twice the offset of the next state's row, plus one if the byte starts a phrase.
    Column 0 is for padding. Column 1 is for out-of-vocabulary bytes, each counted as one phrase.
    """

    def __init__(self, training_text: bytes):
        alphabet = sorted(set(training_text))
        self._columns = np.ones(256, np.uint8)
        self._columns[_PADDING[0]] = 0
        self._columns[alphabet] = np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2

        transitions = build_suffix_automaton(training_text)
        states = np.repeat(
            np.arange(len(transitions)), [len(edges) for edges in transitions]
        )
        columns = self._columns[[byte for edges in transitions for byte in edges]]
        entries = np.array(
            [2 * width * dst for edges in transitions for dst in edges.values()],
            np.int32,
        )
        restart_row = np.minimum(np.arange(width, dtype=np.int32), 1)
        restart_row[columns[states == 0]] += entries[states == 0]
        table = np.tile(restart_row, (len(transitions), 1))
        table[states, columns] = entries + (states == 0)
        self._table = table.ravel()

    def count(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        entries, counts = np.zeros((2, lanes.shape[1]), np.int32)
        for byte_row in lanes:
            entries = self._table.take((entries >> 1) + self._columns.take(byte_row))
            counts += entries & 1
        return counts


@dataclass
class LanguageModel:
    """Normalised training text per language. Each worker builds the automata from it once."""

    known_texts: dict[str, bytes]

    @cached_property
    def _counters(self) -> list[PhraseCounter]:
        return [PhraseCounter(text) for text in self.known_texts.values()]

    def phrase_counts(self, texts: list[str]) -> np.ndarray:
        """Return phrase counts with one row per language and one column per text."""
        normalised = [normalise(text) for text in texts]
        lane_counts = [-(-len(data) // LANE_BYTES) for data in normalised]
        padded = b"".join(
            data.ljust(n * LANE_BYTES, _PADDING)
            for data, n in zip(normalised, lane_counts)
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        row_ids = np.repeat(np.arange(len(texts)), lane_counts)
        return np.array(
            [np.bincount(row_ids, c.count(lanes), len(texts)) for c in self._counters]
        )

    def identify_batch(self, batch: pa.Array) -> pa.Array:
        """Return the predicted ``language`` and its ``score`` for each text."""
        texts = batch.to_pylist()
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if valid_rows and self.known_texts:
            phrase_bits = np.log2(
                [[len(text) + 2] for text in self.known_texts.values()]
            )
            counts = self.phrase_counts([texts[row] for row in valid_rows])
            costs = counts * phrase_bits / phrase_bits.mean()
            languages[valid_rows] = np.array(list(self.known_texts), object)[
                costs.argmin(axis=0)
            ]
            scores[valid_rows] = 1 / np.exp2(costs.min(axis=0) - costs).sum(axis=0)
        return struct_array(language=pa.array(languages, pa.string()), score=scores)


def train_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_rows: int = 2_000,
    passages: int = 256,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on rows with a language label and text containing at least one letter.

    The model is fitted on a sample: about ``sample_rows`` texts per language are split into
    consecutive passages, and ``passages`` distinct ones are kept. Both steps sample by hash. The
    defaults give 64 kB of text and a transition table of about 15 MB per language. To bound the
    model size, more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    texts = labelled.select(
        quoted_col(language_column).cast("string").alias("language"),
        sanitise_text(text_column).alias("text"),
    )
    texts = texts.filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_key = deterministic_rand("text")
    # Offset by the minimum sample key so that every language keeps at least one text.
    cutoff = F.min(sample_key) + sample_rows / F.approx_count_distinct(sample_key)
    cutoffs = (
        texts.groupBy("language")
        .agg(cutoff)
        .orderBy("language")
        .take(max_languages + 1)
    )
    if len(cutoffs) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")
    if not cutoffs:
        return LanguageModel({})

    cutoff_map = F.create_map(*[F.lit(value) for pair in cutoffs for value in pair])
    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), 0
    )
    candidates = (
        texts.filter(sample_key <= cutoff_map[F.col("language")])
        .select("language", F.explode(passage_array).alias("passage"))
        .distinct()
    )
    sampled = top_per_key(
        candidates, ["language"], [deterministic_rand("passage"), "passage"], passages
    )
    training_text = F.array_join(F.sort_array(F.collect_list("passage")), " ")
    corpora = sampled.groupBy("language").agg(training_text)
    return LanguageModel(
        {language: normalise(text) for language, text in sorted(corpora.collect())}
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite ``lang_pred`` and ``lang_score``, computed from each full text.

    The score is the predicted language's normalised probability, where each extra phrase halves a
    language's odds. Ties go to the language that sorts first. Null texts and texts without letters
    get ``und`` with score 0, as do all texts if the model is empty. Rows are classified
    independently, including duplicates.
    """
    identify_udf = batch_udf(
        documents.sparkSession, model.identify_batch, "language string, score double"
    )
    prediction = identify_udf(sanitise_text(text_column))
    return documents.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )
