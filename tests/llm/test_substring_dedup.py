"""Tests for substring deduplication against brute-force window counting in Python."""

import random
from collections import Counter

from ledgerfold.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, build_edge_case_documents, words_of
from tests.support import assert_rows


def test_deduplication_with_small_blocks_matches_brute_force(spark):
    rng, window_size = random.Random(0), 4
    texts = [
        " ".join(rng.choices("abcdefghi", k=rng.randrange(40))) + " h o t !" * (n % 3)
        for n in range(150)
    ]
    rows = [*enumerate(texts, 1000), *build_edge_case_documents()]
    tokenized = [words_of(text) for _, text in rows]
    windows = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for (doc_id, _), words, doc_windows in zip(rows, tokenized, windows):
        removed = {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected.append(
            (
                doc_id,
                deduped_text,
                len(words),
                len(removed),
                sum(pos - 1 not in removed for pos in removed),
            )
        )

    results = remove_repeated_passages(
        documents(spark, rows), window_size, block_bytes=2000
    ).collect()
    actual = [
        (r.doc_id, " ".join(words_of(r.text)), r.n_words, r.n_removed, len(r.removed))
        for r in results
    ]
    assert Counter(actual) == Counter(expected)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " A\n\nx y\tB  x y"), (2, "x y"), (3, "X y\n"), (4, None)]
    deduped_df = remove_repeated_passages(documents(spark, rows), window=2)
    expected = [
        (1, " A\n\nB  ", "[{1, 3}, {4, 6}]"),
        (2, "", "[{0, 2}]"),
        (3, "X y\n", "[]"),
        (4, None, "[]"),
    ]
    assert_rows(deduped_df.selectExpr("doc_id", "text", "string(removed)"), expected)
