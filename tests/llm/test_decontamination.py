"""Tests for decontamination, using leaks injected into synthetic text and brute-force references."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit

from ledgerfold.llm import decontamination, latent_space
from ledgerfold.llm.decontamination import (
    RetrievalConfig,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
)
from ledgerfold.llm.latent_space import (
    Passages,
    fit_latent_space,
    compute_idf,
    compute_principal_axes,
)
from tests.llm.corpus import (
    documents,
    generate_words,
    build_edge_case_documents,
    generate_prose,
)
from tests.support import assert_rows, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
SMALL_RETRIEVAL = RetrievalConfig(rank=24)
TWO_SCAN_RETRIEVAL = RetrievalConfig(rank=64, block_bytes=25_000, blocks_per_scan=2)


def find_leak_pairs(docs, benchmark, retrieval=SMALL_RETRIEVAL):
    return find_leaks(docs, benchmark, retrieval).select(
        "doc_id", explode("leaks.item_id")
    )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        first, second = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(second) + 1)
        for word in first:
            prev_row, row = row, [0]
            for pos, other in enumerate(second):
                row.append(
                    prev_row[pos] + 1
                    if word == other
                    else max(prev_row[pos + 1], row[-1])
                )
        position_masks = {
            word: sum(1 << n for n, other in enumerate(first) if other == word)
            for word in first
        }
        assert common_subsequence_length(position_masks, len(first), second) == row[-1]


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = random.Random(1)
    topics = [generate_words(rng, 15) for _ in range(6)]
    texts = [
        " ".join(rng.choices(topics[n % 6], k=50) + generate_words(rng, 5))
        for n in range(60)
    ]
    docs = documents(spark, enumerate(texts))
    idf = compute_idf(docs)
    passages = Passages(pa.array(texts))
    passage, feature, count = passages.counts()
    used_features, column = np.unique(feature, return_inverse=True)
    assert idf[used_features[:-1]] == pytest.approx(
        np.log((len(passages) + 2) / (np.bincount(column)[:-1] + 1))
    )

    matrix = np.zeros((len(passages), len(used_features)))
    matrix[passage, column] = count * idf[feature]
    exact = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), compute_uv=False
    )[:6]
    space = fit_latent_space(
        docs.select("text", lit(1.0).alias("weight")), idf, rank=6, power_iterations=1
    )
    assert np.linalg.norm(space.embed(passages), axis=0) == pytest.approx(
        exact, rel=0.01
    )


@pytest.mark.parametrize("retrieval", [RetrievalConfig(), TWO_SCAN_RETRIEVAL])
def test_finds_all_copies_and_paraphrases_without_false_positives(spark, retrieval):
    rng = random.Random(2)
    items = [generate_words(rng, rng.randrange(15, 70)) for _ in range(200)]

    def paraphrase(words: list[str]) -> list[str]:
        edited = [
            rng.choice([[], ["else"], [word, "more"]]) if n % 5 == 2 else [word]
            for n, word in enumerate(words)
        ]
        return [word for words in edited for word in words]

    transforms = [
        list,
        paraphrase,
        lambda words: [f"“{word.upper()}”,\n" for word in words],
        lambda words: words[:24],
    ]
    positives = [transforms[n % 4](item) for n, item in enumerate(items)]
    negatives = [
        rng.sample(item, len(item)) if n % 2 else item[-5:]
        for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_prose(rng, rng.randrange(90))} {' '.join(words)} {generate_prose(rng, 40)}"
        for words in positives + negatives
    ]
    docs = documents(spark, [*enumerate(texts, 1000), *build_edge_case_documents()])
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    assert_rows(
        find_leak_pairs(docs, benchmark, retrieval),
        [(1000 + n, n) for n in range(len(items))],
    )


def test_loose_paraphrase_is_a_leak_only_if_answer_is_present(spark):
    rng = random.Random(3)
    question = generate_words(rng, 20)
    paraphrase = " ".join(
        word if n % 5 < 3 else f"other{n}" for n, word in enumerate(question)
    )
    rows = [
        (1, f"{paraphrase}? Forty-two!"),
        (2, f"{paraphrase}? Seven."),
        (3, "Forty two."),
        (4, generate_prose(rng, 3000)),
    ]
    benchmark = make_df(
        spark,
        f"{BENCHMARK_SCHEMA}, answer string",
        [(9, " ".join(question), "forty two")],
    )
    clean_df = drop_contaminated(
        documents(spark, rows).withColumn("leaks", lit(0)), benchmark, SMALL_RETRIEVAL
    )
    assert_rows(clean_df, [(*row, 0) for row in rows[1:]])


def test_items_without_words_match_nothing(spark):
    docs = documents(spark, [(1, "?!"), (2, None)])
    assert_rows(
        find_leak_pairs(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, "?!"), (2, None)])),
        [],
    )


def test_latent_space_is_fitted_on_all_documents(spark):
    rng = random.Random(4)
    docs = documents(
        spark, [(n, " ".join(generate_words(rng, 8))) for n in range(5000)]
    )
    with patch.object(
        latent_space, "_sum_over_tasks", wraps=latent_space._sum_over_tasks
    ) as sum_spy:
        find_leaks(
            docs,
            make_df(spark, BENCHMARK_SCHEMA, [(1, generate_prose(rng, 30))]),
            SMALL_RETRIEVAL,
        )
    assert [call.args[0].count() for call in sum_spy.call_args_list] == [
        5000,
        5000,
        1,
        1,
    ]


def test_incremental_fit_from_principal_axes_matches_full_fit(spark):
    rng = random.Random(5)
    words = generate_words(rng, 60)
    texts = [" ".join(rng.choices(words, k=45)) for _ in range(6)]
    docs = documents(spark, enumerate(texts)).withColumn("weight", col("doc_id") + 1.0)
    idf = compute_idf(docs)
    passages = Passages(pa.array(texts))
    axes = compute_principal_axes(docs.filter("doc_id < 4"), idf, rank=8)
    spaces = fit_latent_space(
        docs.filter("doc_id >= 4"), idf, rank=8, axes=axes
    ), fit_latent_space(docs, idf, rank=8)
    incremental, full = (np.abs(space.embed(passages)) for space in spaces)
    assert incremental == pytest.approx(full, abs=1e-3)


@pytest.mark.parametrize("lengths", [[], [0], [0, 1, 16, 17, 33, 9000]])
def test_norms_and_products_match_dense_matrix(lengths):
    rng = random.Random(6)
    np_rng = np.random.default_rng(6)
    words = generate_words(rng, 2000) + ["the"] * 500
    passages = Passages(
        pa.array(
            [" ".join(rng.choices(words, k=length)) for length in lengths], pa.string()
        )
    )
    passage, feature, count = passages.counts()
    used_features, column = np.unique(feature, return_inverse=True)
    dense = np.zeros((len(passages), len(used_features)))
    dense[passage, column] = count * (feature < latent_space.NUM_FEATURES)
    right, left = (
        np_rng.random((num_rows, 3), np.float32)
        for num_rows in (latent_space.NUM_FEATURES + 1, len(passages))
    )
    right[-1], total = 0, np.ones(right.shape)
    passages.add_transposed_times(left, into=total)
    assert passages.norms(right[:, 0]) == pytest.approx(
        np.linalg.norm(dense * right[used_features, 0], axis=1), rel=1e-5
    )
    assert passages.times(right) == pytest.approx(
        dense @ right[used_features], rel=1e-5
    )
    assert total[used_features] == pytest.approx(1 + dense.T @ left, rel=1e-5)


def test_candidate_pruning_skips_checks_without_missing_leaks():
    rng = random.Random(7)
    thresholds = decontamination.LeakThresholds()
    items = [generate_words(rng, rng.randrange(5, 33)) for _ in range(40)]
    texts = [
        " ".join(word for word in items[n % 40] if rng.random() < 0.65)
        for n in range(400)
    ]
    texts += [" ".join(item[1:end]) for item in items for end in (13, 14)]
    block = pa.table(
        {"item_id": range(40), "text": list(map(" ".join, items)), "answer": [""] * 40}
    )
    # In a one-dimensional latent space, every passage is a candidate for every item.
    ones = np.ones(latent_space.NUM_FEATURES + 1, np.float32)
    index = decontamination.BenchmarkIndex(
        block, latent_space.LatentSpace(ones, ones[:, None]), 0.0, thresholds
    )
    term_hashes = [
        latent_space.extract_terms(pa.array([text])).hashes for text in texts
    ]
    expected = [
        [item.item_id for item in index._items if item.check(hashes)]
        for hashes in term_hashes
    ]
    with patch.object(
        decontamination, "common_subsequence_length", wraps=common_subsequence_length
    ) as lcs_spy:
        assert [
            [leak[0] for leak in leaks]
            for leaks in index.search(Passages(pa.array(texts)))
        ] == expected
    assert 100 < sum(map(len, expected)) <= lcs_spy.call_count <= len(texts)


def test_encoded_and_plain_texts_give_same_fit(spark):
    rng = random.Random(8)
    rows = [
        *enumerate(generate_prose(rng, 20 + 9 * n) for n in range(20)),
        (20, None),
        (21, "?!"),
    ]
    docs = documents(spark, rows).withColumn("weight", lit(1.0))
    encoded = latent_space.encode_texts(docs)
    idf = compute_idf(docs)
    assert compute_idf(encoded).tolist() == idf.tolist()
    assert np.allclose(
        *(
            np.abs(compute_principal_axes(texts, idf, rank=4))
            for texts in (encoded, docs)
        ),
        atol=1e-4,
    )
