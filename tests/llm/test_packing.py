"""Test encoding against the tokenizers library and bin packing against the sum-of-squares rule."""

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm.packing import (
    OpenWindows,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from forecourt.llm.queries import load_packing_vocabulary
from forecourt.llm.token_ids import Encoder, Vocabulary
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

FRAGMENTS = [*" \n\t.,!'#<|>aZé1İΣ\u0301\xa0\x85\u2003\u3000\x1c"]
FRAGMENTS += ["  ", "'s", "th", "<|endoftext|>", ".\nThe", "ÿ", "ß", "×", "ɏ", "я"]


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encoded]


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k", "prefixed"])
def encoders(request, tokenizer_folder) -> tuple[Encoder, Tokenizer]:
    name = request.param.replace("prefixed", "byte_bpe_50k")
    definition = json.loads((tokenizer_folder / f"{name}.json").read_text())
    if request.param == "prefixed":
        definition["pre_tokenizer"]["add_prefix_space"] = True
    definition = json.dumps(definition)
    return Encoder(Vocabulary(definition, 2)), Tokenizer.from_str(definition)


@settings(max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    texts = texts + EDGE_CASE_TEXTS[1:-2]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_placement_minimizes_sum_of_squares():
    capacity, windows = 12, OpenWindows(12)
    for size in np.random.default_rng(2).choice([2, 3, 3, 5, 7, 7, 12], 500).tolist():
        counts = Counter(dict(enumerate(windows.at_level.tolist())))
        costs = {}
        for level in (n for n in range(capacity - size + 1) if n == 0 or counts[n]):
            new_counts = counts + Counter([level + size]) - Counter([level])
            costs[level] = sum(new_counts[n] ** 2 for n in range(1, capacity))
        assert windows.best_level(size) == min(
            costs, key=lambda level: (costs[level], -level)
        )
        windows.place(Piece(0, 0, size, np.zeros(size)))


@pytest.mark.parametrize(
    ("fill_gaps", "max_open"), [(True, 4096), (False, 4096), (True, 3)]
)
def test_each_token_is_packed_exactly_once(
    spark, tokenizer_folder, fill_gaps, max_open
):
    vocabulary = load_packing_vocabulary(tokenizer_folder)
    rows = [
        *make_edge_case_corpus(),
        *((n, generate_text(n, n % 150)) for n in range(100, 700)),
    ]
    df = with_conflicting_columns(documents(spark, rows), "partition ids start offset")
    pieces = pack_documents(df, vocabulary, 256, fill_gaps, max_open).collect()

    expected = dict(
        zip(dict(rows), reference_token_ids(vocabulary, [text for _, text in rows]))
    )
    ids_by_doc, sizes = defaultdict(list), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sizes[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        sizes[piece.sequence_id] += piece.length
    assert ids_by_doc == expected and max(sizes.values()) == 256
    if not fill_gaps:
        assert all(piece.start % 256 == 0 for piece in pieces)
        assert sizes.total() > 0.9 * 256 * len(sizes)
    elif max_open > 3:
        assert sum(size < 256 for size in sizes.values()) <= df.rdd.getNumPartitions()


def test_packs_duplicate_and_null_id_rows_into_padded_sequences(
    spark, tokenizer_folder
):
    vocabulary = load_packing_vocabulary(tokenizer_folder)
    df = documents(spark, [(1, "one"), (None, None), (1, "one")]).coalesce(1)
    (sequence,) = build_padded_sequences(
        pack_documents(df, vocabulary, 8), 8, pad_id=7
    ).collect()
    (token_ids,) = reference_token_ids(vocabulary, ["one"])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        2,
        *token_ids,
        *token_ids,
        7,
        7,
        7,
    ]
    assert sequence.lengths == [1, 2, 2]
    assert to_sorted_rows(pack_documents(documents(spark, []), vocabulary)) == []
