"""Tests for batched Viterbi segmentation against the SentencePiece library, and for lossless round trips."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forecourt.llm.piece_model import PieceModel
from forecourt.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from forecourt.llm.viterbi import segment_words
from tests.llm.texts import (
    documents,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_rows

# Protobuf fields that override the model type when appended to a serialized model.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_CHARACTERS = b"\x12\x02\x18\x04"


@pytest.fixture(scope="module")
def model(tokenizer_folder) -> PieceModel:
    return PieceModel.load(tokenizer_folder / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(model)


@settings(max_examples=200)
@given(
    texts=st.lists(
        st.text(max_size=30) | st.text("etainrs  -=.▁\n", max_size=60), max_size=5
    )
)
def test_codec_matches_sentencepiece_on_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text) for text in texts]
    assert ids.to_lists().to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        library.decode(row) if row else "" for row in expected
    ]


def test_unigram_model_selects_highest_scoring_segmentation(model, library):
    unigram_model = PieceModel.parse(model.serialized + AS_UNIGRAM)

    def compute_best_score(word: str) -> float:
        splits = [
            (library.piece_to_id(word[:n]), word[n:]) for n in range(1, len(word) + 1)
        ]
        return max(
            (model.scores[i] + compute_best_score(suffix) for i, suffix in splits if i),
            default=0,
        )

    words = ["▁" + word for word in generate_text(1, 150).split()]
    for word, ids in zip(words, segment_words(words, unigram_model).rows()):
        assert "".join(library.id_to_piece(ids.tolist())) == word
        assert model.scores[ids].sum() == compute_best_score(word)


@pytest.mark.parametrize("kind", [b"", AS_UNIGRAM], ids=["bpe", "unigram"])
def test_batched_and_sequential_segmentation_match(monkeypatch, model, kind):
    rng = random.Random(1)
    model = PieceModel.parse(model.serialized + kind)
    words = ["".join(rng.choices("etain-=", k=n % 40 + 1)) for n in range(600)] + [
        "=" * 1500
    ]
    segmentations = []
    for min_batch_size in (0, len(words) * 40):
        monkeypatch.setattr("forecourt.llm.viterbi._FEWEST_IN_STEP", min_batch_size)
        segmentations.append(segment_words(words, model).to_lists())
    assert segmentations[0] == segmentations[1]


@pytest.mark.parametrize("copies", [1, 100])
def test_segmentation_breaks_ties_by_longest_last_piece(model, library, copies):
    uniform_model = model._replace(merges=None, scores=np.full_like(model.scores, -1.0))
    for ids in segment_words(["-" * 17] * copies, uniform_model).rows():
        assert library.id_to_piece(ids.tolist()) == ["-", "-" * 16]


@pytest.mark.parametrize("alphabet", ["-", " ", "a", "etaoinshr"])
def test_encodes_200_000_character_run_within_time_limit(codec, library, alphabet):
    text = "".join(random.Random(2).choices(alphabet, k=200_000))
    start_time = time.process_time()
    assert codec.encode(pa.array([text])).values.tolist() == library.encode(text)
    assert time.process_time() - start_time < 10


def test_merges_consecutive_unknown_characters_without_byte_fallback(model, library):
    ids = segment_words(
        ["a\U0010ffff\U0010fffe", "\U0010ffff"], model._replace(byte_ids=None)
    )
    assert ids.to_lists().to_pylist() == [[library.piece_to_id("a"), 0], [0]]


def test_rejects_unsupported_model_type(model):
    with pytest.raises(ValueError, match="unigram or BPE"):
        PieceModel.parse(model.serialized + AS_CHARACTERS)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = sorted([*make_edge_case_corpus(), (0, "one")], key=lambda row: row[0]) + [
        (None, "no id")
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "ids n_pieces round_trip"
    )
    encoded_df = encode_pieces(input_df, model, check=True)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert to_sorted_rows(encoded_df) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    ]
    decoded_df = decode_pieces(with_conflicting_columns(encoded_df, "text"), model)
    assert to_sorted_rows(decoded_df) == [(doc_id, text or "") for doc_id, text in rows]
    assert (
        to_sorted_rows(decode_pieces(encode_pieces(documents(spark, []), model), model))
        == []
    )


def test_invalid_utf8_bytes_are_replaced(spark, model):
    # A deliberately corrupted text.
    input_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert to_sorted_rows(decode_pieces(encode_pieces(input_df, model), model)) == [
        (1, "a\ufffdb")
    ]


def test_invalid_ids_decode_to_placeholders(spark, model, library):
    word_id = library.piece_to_id("▁one")
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [-1],
        [np.iinfo("i4").max],
        [lead_byte_id],
    ]
    input_df = create_df(spark, "doc_id long, ids array<int>", enumerate(id_lists))
    expected_texts = ["", "", "one one", " ⁇ ", " ⁇ ", "\ufffd"]
    assert to_sorted_rows(decode_pieces(input_df, model)) == list(
        enumerate(expected_texts)
    )
