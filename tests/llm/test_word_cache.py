"""Tests that the word cache matches its underlying encoder regardless of evictions."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.batches import Ragged
from forecourt.llm.word_cache import TOKEN_ID, WordCache

# These produce words that differ only by a NUL byte, or only beyond the cache key length.
FRAGMENTS = [" ", " ", "a", "b", "\x00", "é", "x" * 30]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


class RecordingByteEncoder:
    """Fake encoder that maps each word to its bytes and records the words it receives."""

    def __init__(self):
        self.asked = []

    def __call__(self, words: pa.Array) -> Ragged:
        self.asked += words.to_pylist()
        data, offsets = Ragged.from_binary(words)
        return Ragged(data.astype(TOKEN_ID), offsets)


def encode(cache: WordCache, texts: list[str]) -> list[list[int]]:
    data = Ragged.from_binary(pa.array(texts, pa.string()))
    return cache.encode(data, data.values == ord(" ")).to_lists().to_pylist()


@settings(max_examples=300)
@given(st.lists(TEXTS, max_size=6), st.sampled_from([1, 2, 7, 1000]))
def test_cached_token_ids_match_encoder_output(batches, capacity):
    cache = WordCache(RecordingByteEncoder(), capacity)
    for texts in batches * 2:
        assert encode(cache, texts) == [list(text.encode()) for text in texts]


def test_only_long_words_are_reencoded():
    encoder = RecordingByteEncoder()
    long_word = " " + "x" * 32
    cache = WordCache(encoder, 5000)
    words = [f" {number}" for number in range(5000)]
    encode(cache, [*words, long_word])
    encoder.asked.clear()
    encode(cache, [long_word, *reversed(words)])
    assert encoder.asked == [long_word]


def test_eviction_retains_oldest_words():
    encoder = RecordingByteEncoder()
    cache = WordCache(encoder, 4)
    for text in (" a b c d", " e", " a b c e"):
        encode(cache, [text])
    assert "".join(encoder.asked) == " a b c d e c"
