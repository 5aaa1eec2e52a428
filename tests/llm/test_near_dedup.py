"""Tests for the theoretical properties of set sketches, and for near-duplicate grouping against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerfold.llm import bucket_tiles
from ledgerfold.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from ledgerfold.llm.set_sketch import JointLikelihood, merge, sketch
from ledgerfold.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    ascii_lower,
    documents,
    generate_words,
    build_edge_case_documents,
    words_of,
)
from tests.support import assert_rows


def make_overlapping_sets(
    num_pairs: int, only_left: int, shared: int, only_right: int
) -> tuple[list, list]:
    members = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, only_left + shared + only_right), np.uint64
    )
    return list(members[:, : only_left + shared]), list(members[:, only_left:])


def compute_brute_force_groups(rows: list[tuple]) -> list[tuple]:
    tokenized = [words_of(ascii_lower(text or "")) for _, text in rows]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            doc_id
            for (doc_id, _), other in zip(rows, labels)
            if other == label and doc_id is not None
        ]
        for label in labels
    ]
    min_ids = [min(ids, default=None) for ids in member_ids]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_merged_sketches_equal_sketch_of_union():
    left, right = make_overlapping_sets(5, 30, 10, 500)
    unions = list(map(np.union1d, left, right))
    assert (merge(sketch(left, 64), sketch(right, 64)) == sketch(unions, 64)).all()
    assert not sketch([left[0][:0]], 64).any()


@pytest.mark.parametrize(
    "parts", [(0, 3, 1), (25, 150, 25), (100, 100, 300), (50, 0, 50)]
)
def test_joint_estimate_is_at_least_as_accurate_as_collision_counting(parts):
    config = SimilarityConfig()
    jaccard = parts[1] / sum(parts)
    left, right = make_overlapping_sets(2000, *parts)
    sketches = [sketch(side, config.registers) for side in (left, right)]
    likelihood = JointLikelihood(
        *sketches, np.full(2000, len(left[0])), np.full(2000, len(right[0]))
    )
    rmse = np.sqrt(np.mean((likelihood.estimate() - jaccard) ** 2))
    assert rmse < 1.05 * np.sqrt(jaccard * (1 - jaccard) / config.registers) + 0.002
    assert (likelihood.may_reach(0.75, deviations=5.5) == (jaccard >= 0.75)).all()
    shared_bands = (
        (sketches[0] == sketches[1]).reshape(2000, config.bands, -1).all(axis=2)
    )
    assert shared_bands.mean() == pytest.approx(
        jaccard**config.band_registers, abs=0.01
    )


@pytest.mark.parametrize("block_bytes", [1 << 16, 1 << 22])
def test_groups_match_brute_force_near_threshold_and_in_large_buckets(
    spark, block_bytes
):
    rng = random.Random(1)
    original, chain, passage = (generate_words(rng, count) for count in (80, 400, 60))

    def make_variant(num_edits: int) -> list[str]:
        replacements = dict(
            zip(rng.sample(range(80), num_edits), generate_words(rng, num_edits))
        )
        return [replacements.get(pos, word) for pos, word in enumerate(original)]

    texts = [make_variant(rng.choice([1, 2, 2, 3])) for _ in range(120)]
    texts += [chain[start : start + 74] for start in (*range(0, 200, 10), 201, 211)]
    texts += [passage + generate_words(rng, rng.randrange(6, 50)) for _ in range(120)]
    rows = [
        *zip(rng.sample(range(1000, 9000), len(texts)), map(" ".join, texts)),
        *build_edge_case_documents(),
    ]
    expected = compute_brute_force_groups(rows)
    group_size_counts = Counter(Counter(row[2] for row in expected).values())
    assert (
        group_size_counts[1] > 100
        and group_size_counts[20]
        and max(group_size_counts) > 30
    )
    assert_rows(
        group_near_duplicates(documents(spark, rows), block_bytes=block_bytes), expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (None, "a b"),
        (1, "other"),
        (3, None),
        (4, None),
        (None, "nameless"),
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "doc_id AS id", "7 AS tag", "8 AS kept"
    )
    expected = [(1, "A  b"), (1, "other"), (3, None), (4, None), (None, "nameless")]
    assert_rows(
        drop_near_duplicates(docs),
        [(doc_id, text, doc_id, 7, 8) for doc_id, text in expected],
    )


def test_texts_sharing_only_a_frequent_passage_are_not_compared(spark, monkeypatch):
    captured_tiles = []
    build_tiles = bucket_tiles._tiles
    monkeypatch.setattr(
        bucket_tiles,
        "_tiles",
        lambda *tables: captured_tiles.append(build_tiles(*tables))
        or captured_tiles[0],
    )
    monkeypatch.setattr(bucket_tiles, "MAX_UNSCREENED_BLOCKS", 0)
    rng = random.Random(2)
    passage = generate_words(rng, 64)
    rows = [
        (n, " ".join(passage + generate_words(rng, 40 if n > 1 else 20)))
        for n in range(600)
    ]
    groups = group_near_duplicates(documents(spark, rows))
    assert (
        groups.filter("NOT kept").isEmpty()
        and captured_tiles[0].select("node").distinct().count() <= 2
    )
