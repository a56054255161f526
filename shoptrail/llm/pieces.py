"""SentencePiece encoding with a streaming Viterbi search, and decoding.

Unigram models use their own scores. BPE models have merge ranks instead, which are converted to
frequencies using Zipf's law. Any SentencePiece decoder can decode the resulting ids, but they are
the most likely segmentation, which may differ from the one produced by applying the BPE merges.
"""

import math
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shoptrail.llm.batches import (
    batch_udf,
    code_points,
    lengths_to_offsets,
    struct_array,
)
from shoptrail.llm.groups import quoted_col
from shoptrail.llm.viterbi import (
    LANE_CHARACTERS,
    BatchedViterbiSearch,
    Piece,
    ViterbiSearch,
    Vocabulary,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and its unknown-piece penalty relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10
_SCORE_UNITS = 1 << 30
_WORD_PATTERN = re.compile(" *[^ ]*")
_ID_LIST_TYPE = pa.list_(pa.int32())


def _to_log_probabilities(scores: list[float]) -> list[float]:
    """Convert all-integer scores (BPE ranks) to Zipf log probabilities; return others unchanged."""
    if not all(score.is_integer() for score in scores):
        return scores
    ranks = range(1, len(scores) + 1)
    harmonic = sum(1 / rank for rank in ranks)
    return [-math.log(rank * harmonic) for rank in ranks]


class PieceModel:
    """A tokenizer loaded from a SentencePiece model file, by default in ``$TOKENIZER_DIR``."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._processor = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        piece_texts = [model.id_to_piece(i).replace(_SPACE, " ") for i in ids]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = _to_log_probabilities([model.get_score(i) for i in normal_ids])

        scaled_scores = [round(score * _SCORE_UNITS) for score in scores]
        pieces = {
            piece_texts[i]: Piece(score, (i,))
            for i, score in zip(normal_ids, scaled_scores)
        }
        self._unknown_score = min(scaled_scores) - _UNKNOWN_PENALTY * _SCORE_UNITS
        self._within_words = all(map(_WORD_PATTERN.fullmatch, pieces))
        self._byte_ids = {
            int(piece_texts[i][1:-1], 16): i for i in ids if model.is_byte(i)
        }
        self.vocabulary = Vocabulary(pieces, self._unknown)
        self._lanes = BatchedViterbiSearch(self.vocabulary)

        id_to_bytes = {i: piece_texts[i].encode() for i in normal_ids}
        id_to_bytes |= {i: bytes([byte]) for byte, i in self._byte_ids.items()}
        id_to_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        self._surfaces = pa.array(
            [id_to_bytes.get(i, b"") for i in ids], pa.large_binary()
        )

        self._lead = " " if model.normalize("a").startswith(_SPACE) else ""
        probe = "  ".join(map(chr, range(1, ord(_SPACE))))
        self._verbatim = (
            model.normalize(probe).replace(_SPACE, " ") == self._lead + probe
        )

    def _unknown(self, character: str) -> Piece:
        if not self._byte_ids:
            return Piece(self._unknown_score, (self._processor.unk_id(),))
        return Piece(
            self._unknown_score, tuple(self._byte_ids[b] for b in character.encode())
        )

    def normalise(self, text: str) -> str:
        """Apply the model's text normalisation, keeping spaces instead of space markers."""
        if self._verbatim:
            return text and self._lead + text
        return self._processor.normalize(text).replace(_SPACE, " ")

    def stream_ids(self, characters: Iterable[str]) -> Iterator[int]:
        """Encode normalised text of any length, yielding each id as soon as it is final."""
        search = ViterbiSearch(self.vocabulary)
        return chain(search.feed(characters), search.finish())

    def _short_word_ids(self, words: pa.Array) -> pa.Array:
        characters = code_points("".join(words.to_numpy(zero_copy_only=False)))
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        ids_by_end, counts = np.zeros((2, len(characters)), np.int32)
        for ends, ids in self._lanes.commits(characters, word_offsets):
            ids_by_end[ends], counts[ends] = ids, 1
        unknown_positions = np.flatnonzero(ids_by_end < 0)
        distinct, inverse = np.unique(
            characters[unknown_positions], return_inverse=True
        )
        fallback_ids = pa.array(
            [self._unknown(chr(c)).ids for c in distinct], _ID_LIST_TYPE
        ).take(inverse)
        counts[unknown_positions] = fallback_ids.value_lengths()
        ids = np.repeat(ids_by_end, counts)
        ids[ids < 0] = fallback_ids.flatten()
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[word_offsets], ids)

    def _word_ids(self, words: pa.DictionaryArray) -> pa.Array:
        unique_words = words.dictionary
        is_long = pc.utf8_length(unique_words).to_numpy() > LANE_CHARACTERS
        long_ids = [
            list(self.stream_ids(word))
            for word in unique_words.filter(is_long).to_pylist()
        ]
        encoded = [
            self._short_word_ids(unique_words.filter(~is_long)),
            pa.array(long_ids, _ID_LIST_TYPE),
        ]
        positions = (
            np.where(
                is_long, np.sum(~is_long) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(positions[words.indices.to_numpy()])

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids.

        If no piece spans two words, all Viterbi paths converge at word boundaries, so each distinct
        word in the batch is encoded only once.
        """
        normalised = [self.normalise(text or "").encode() for text in texts.to_pylist()]
        content = b"".join(normalised)
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        is_space = np.frombuffer(content, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self._within_words
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(content)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()

        ids = self._word_ids(words)
        offsets = ids.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        piece_bytes = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(
            piece_bytes, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._lead) for text in joined
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    def verify_batch(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``ids`` and whether they decode to the original (``round_trip``)."""
        ids = self.encode_batch(texts)
        matches_input = pc.equal(self.decode_batch(ids), texts)
        return struct_array(
            ids=ids, round_trip=pc.coalesce(matches_input, texts.is_null())
        )


def encode(
    documents: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    output: str = "piece_ids",
) -> DataFrame:
    """Add or replace the ``output`` column with the piece ids of each full text.

    Null text returns null and empty text returns an empty array. Out-of-vocabulary characters fall
    back to bytes, or to the unknown id if the model has no byte pieces. Literal control tokens,
    such as ``</s>``, are treated as plain text. Rows are encoded independently, including
    duplicates, without a shuffle. Empty input returns an empty DataFrame.
    """
    encode_udf = batch_udf(documents.sparkSession, model.encode_batch, "array<int>")
    return documents.withColumn(
        output, encode_udf(F.make_valid_utf8(quoted_col(text_column)))
    )


def encode_and_verify(
    documents: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add ``piece_ids`` as in ``encode``, and ``round_trip``, true if they decode to the text.

    Chaining ``encode`` and ``decode`` would make Spark run the Viterbi search twice.
    """
    schema = "ids array<int>, round_trip boolean"
    verify_udf = batch_udf(documents.sparkSession, model.verify_batch, schema)
    result = verify_udf(F.make_valid_utf8(quoted_col(text_column)))
    return documents.withColumns(
        {"piece_ids": result["ids"], "round_trip": result["round_trip"]}
    )


def decode(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Add or replace the ``output`` column with the text decoded from each list of ids.

    This is the exact inverse of ``encode`` if the model has byte pieces and does not normalise
    text. A null list returns null. Control ids are skipped; null and out-of-range ids decode as
    the unknown piece.
    """
    decode_udf = batch_udf(df.sparkSession, model.decode_batch, "string")
    return df.withColumn(output, decode_udf(quoted_col(ids_column)))
