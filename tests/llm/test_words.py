"""Tests for the array kernels against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm import ragged
from ledgerfold.llm.words import WordSpans
from tests.llm.corpus import words_of

PIECES = st.sampled_from(
    ["a", "b", "é", "\x00", "\u00a0", "12345678", " ", " ", "\n", "\x0b"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=30).map("".join), max_size=6)
DETERMINISTIC_SETTINGS = settings(database=None, derandomize=True, deadline=None)


@DETERMINISTIC_SETTINGS
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_are_equal_iff_words_are_equal(texts, size):
    spans = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized = list(map(words_of, texts))
    assert spans.counts.tolist() == list(map(len, tokenized))
    windows = [
        tuple(words[start : start + size])
        for words in tokenized
        for start in range(len(words) - size + 1)
    ]
    starts = spans.window_starts(size)
    hashes = spans.rolling_hashes(starts, starts + size).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_repeated_words_are_counted_within_each_text(texts):
    expected = []
    for words in map(words_of, texts):
        bigrams = list(zip(words, words[1:]))
        counts = Counter(bigrams)
        expected.append(
            len(
                {
                    start + offset
                    for start, bigram in enumerate(bigrams)
                    if counts[bigram] > 1
                    for offset in (0, 1)
                }
            )
        )
    assert (
        WordSpans(pa.array(texts, pa.string())).repeated_word_counts(2).tolist()
        == expected
    )


def test_slices_cover_each_row_once_even_when_over_budget():
    assert list(ragged.slice_by_budget(np.array([4, 4, 4, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(ragged.slice_by_budget(np.array([], int), 10)) == []
