import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quarterbook.llm.words import (
    distinct,
    iter_runs,
    iter_text_segments,
    hash_windows,
    hash_words,
)
from tests.llm.texts import generate_text, split_words


@given(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0ab"), st.integers(1, 7))
def test_window_hashes_are_equal_iff_words_are_equal(text, width):
    words = split_words(text)
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    hashes = hash_windows(hash_words(text.encode()), width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_long_text_is_split_on_word_boundaries():
    text = generate_text(0, 400_000).encode()
    segments = list(iter_text_segments(text))
    assert (
        len(segments) > 2
        and [word for segment in segments for word in segment.split()] == text.split()
    )


def test_runs_and_distinct_values():
    assert list(iter_runs(np.array([2, 2, 5]))) == [(2, slice(0, 2)), (5, slice(2, 3))]
    assert list(iter_runs(np.array([]))) == []
    assert distinct(np.array([3, 1, 3])).tolist() == [1, 3]
