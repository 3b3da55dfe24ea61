"""Tests that the fragment cache adapts to the corpus, respects its capacity and never affects results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtrace.llm.fragments import FragmentEncoder, Fragments


class CountingEncoder:
    """Test encoder that uppercases fragments and reports cache misses."""

    def __init__(self, capacity: int):
        self._encoder = FragmentEncoder(self._encode, capacity)
        self._asked = []

    def _encode(self, fragments: list[bytes]) -> list[bytes]:
        self._asked = fragments
        return [fragment.upper() for fragment in fragments]

    def misses(self, *words: bytes) -> list[bytes]:
        encoded = self._encoder(
            Fragments(pa.array(words, pa.binary()), np.array([0, len(words)]))
        )
        assert encoded.to_pylist() == [b"".join(words).upper()]
        return self._asked


def test_full_cache_evicts_old_fragments_for_new_ones():
    encoder = CountingEncoder(capacity=3)
    encoder.misses(b"one", b"two", b"three")
    assert encoder.misses(b"eins", b"zwei", b"drei") == [b"eins", b"zwei", b"drei"]
    assert encoder.misses(b"eins", b"zwei", b"drei") == []
    assert encoder.misses(b"one", b"two", b"three") == [b"one", b"two", b"three"]


def test_hot_fragment_is_not_evicted_by_rare_fragments():
    encoder = CountingEncoder(capacity=4)
    encoder.misses(b"the")
    for i in range(50):
        assert encoder.misses(b"rare%d" % i, b"the") == [b"rare%d" % i]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.binary(max_size=2), min_size=1), min_size=1), st.integers(1, 6)
)
def test_results_are_correct_and_cache_fills_exactly_to_capacity(texts, capacity):
    encoder = CountingEncoder(capacity)
    vocabulary = {word for words in texts for word in words}
    for words in texts:
        encoder.misses(*words)
    assert len(encoder.misses(*vocabulary)) == max(len(vocabulary) - capacity, 0)
