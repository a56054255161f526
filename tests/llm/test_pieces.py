"""Tests for subword tokenization against a full-text Viterbi reference and SentencePiece."""

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shoptrail.llm import queries
from shoptrail.llm.pieces import DEFAULT_MODEL, PieceModel, decode, encode
from shoptrail.llm.viterbi import ViterbiSearch
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    get_physical_plan,
    generate_text,
    sample,
    table,
)
from tests.support import assert_rows, data_dir

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "\n\t\r\0",
    "▁literal▁",
    "<s></s><0x41>",
    "😀𠀀é梦",
    "e\u0301",
]
TEXTS = st.text() | st.text("aehinrst  -", max_size=200)


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@cache
def model():
    return PieceModel(model_path())


def reference_viterbi_ids(text):
    """Return the best piece IDs using a full Viterbi table over every (start, end) span."""
    vocabulary, best = model().vocabulary, [(0, ())]
    for end in range(1, len(text) + 1):
        pieces = [vocabulary.pieces.get(text[start:end]) for start in range(end)]
        pieces[-1] = pieces[-1] or vocabulary.fallback(text[end - 1])
        paths = [
            (score + p.score, ids + p.ids) for (score, ids), p in zip(best, pieces) if p
        ]
        best.append(max(paths, key=lambda path: path[0]))
    return list(best[-1][1])


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_streaming_and_batch_encoding_match_reference_and_round_trip(texts):
    normalised_texts = [model().normalise(text) for text in texts]
    encoded = model().encode_batch(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference_viterbi_ids(normalised) for normalised in normalised_texts
    ]
    assert encoded.to_pylist() == [
        list(model().stream_ids(normalised)) for normalised in normalised_texts
    ]
    assert model().decode_batch(encoded).to_pylist() == texts


def test_viterbi_window_is_bounded_and_ids_are_committed_incrementally():
    search = ViterbiSearch(model().vocabulary)
    max_piece_len = max(map(len, model().vocabulary.pieces))
    for chars_read, character in enumerate(
        generate_text(1, 2_000).replace(" ", "") + " " * 12, 1
    ):
        list(search.feed(character))
        assert (
            len(search.window) < max_piece_len
            and chars_read - search.committed_characters < 3 * max_piece_len
        )


def test_query_round_trips_and_sentencepiece_decodes_its_ids(spark):
    encoded_df = queries.encoded_documents(spark, data_dir("sf0.001"))
    assert (
        "Exchange" not in get_physical_plan(encoded_df)
        and get_physical_plan(encoded_df).count("in_slices") == 1
    )
    processor = SentencePieceProcessor(model_file=model_path())
    rows = encoded_df.join(sample(spark, "documents", "sf0.001"), "doc_id").collect()
    assert all(
        row.round_trip and processor.decode(row.piece_ids) == row.text for row in rows
    )
    bpe_piece_count = sum(len(processor.encode(row.text)) for row in rows)
    assert sum(row.n_pieces for row in rows) == pytest.approx(bpe_piece_count, rel=0.05)


def test_unigram_model_ids_match_sentencepiece(tmp_path):
    model_proto = pytest.importorskip(
        "sentencepiece.sentencepiece_model_pb2"
    ).ModelProto()
    with open(model_path(), "rb") as file:
        model_proto.ParseFromString(file.read())
    # Reuse the vocabulary as a unigram model with synthetic scores and extra-whitespace removal.
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    model_proto.normalizer_spec.remove_extra_whitespaces = True
    for piece_id, piece in enumerate(model_proto.pieces):
        piece.score = -5 - piece_id * 7_919 % 10_007 / 1_024
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())

    texts = [generate_text(seed, 30) for seed in range(20)] + [
        "  spaced   out 😀 ",
        "a\nb",
    ]
    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    encoded = PieceModel(str(tmp_path / "unigram.model")).encode_batch(pa.array(texts))
    assert encoded.to_pylist() == processor.encode(texts)


def test_edge_case_texts_round_trip(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "again",
        "again",
        generate_text(2, 200_000),
        "a" * 50_000,
    ]
    df = with_conflicting_columns(documents(spark, texts), "piece_ids")
    decoded_df = decode(encode(df, model()), model(), output="decoded")
    assert_rows(decoded_df.select("doc_id", "decoded"), enumerate(texts))
    assert_rows(
        decoded_df.filter("doc_id < 2").select("doc_id", "piece_ids"),
        [(0, None), (1, [])],
    )


def test_decode_handles_control_and_invalid_ids(spark):
    df = table(
        spark, "piece_ids array<int>", [([1, 2],), ([None],), ([-5, 99_999],), ([258],)]
    )
    assert_rows(decode(df, model()).select("text"), zip(["", "⁇ ", "⁇  ⁇ ", "\ufffd"]))


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark), model()), model()).isEmpty()
