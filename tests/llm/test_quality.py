"""Tests for the quality classifier and quality rules, using held-out text and brute-force references."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerfold.llm.additive_model import (
    fit_additive_model,
    fit_additive_model_distributed,
)
from ledgerfold.llm.documents import sample_labelled_documents
from ledgerfold.llm.line_crf import LineModel, fit_line_model, compute_marginals
from ledgerfold.llm.quality_classifier import (
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from ledgerfold.llm.quality_rules import apply_quality_rules, fit_boilerplate_model
from tests.llm.corpus import (
    documents,
    generate_junk_text,
    generate_labelled_documents,
    build_edge_case_documents,
    generate_prose,
    words_of,
)
from tests.support import assert_rows, make_df

LABELS_SCHEMA = "doc_id bigint, label int"
LABELLED_DOCUMENTS = generate_labelled_documents(300)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [row[:2] for row in LABELLED_DOCUMENTS])


@pytest.fixture(scope="module")
def half_the_labels(spark):
    return make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, is_good) for doc_id, _, _, is_good in LABELLED_DOCUMENTS[::2]],
    )


@pytest.fixture(scope="module")
def line_model(docs, half_the_labels):
    return fit_boilerplate_model(docs, half_the_labels)


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    baseline, pairwise = (
        fit_additive_model(features[:4000], labels[:4000], pairs=pairs)
        for pairs in (0, 1)
    )
    accuracies = [
        np.mean((m.probability(features[4000:]) > 0.5) == labels[4000:])
        for m in (baseline, pairwise)
    ]
    assert (1, 3) in pairwise.tables and accuracies[0] < 0.6 and accuracies[1] > 0.97


def test_distributed_fit_is_deterministic_and_as_accurate_as_local_fit(spark):
    features = np.random.default_rng(5).normal(size=(8000, 4))
    labels = (features[:, 1] > 0) != (features[:, 3] > 0)
    examples = pa.table(
        {"id": range(8000), "features": list(features), "label": labels}
    )
    train_df = spark.createDataFrame(examples[:6000])
    held_out = features[6000:]
    expected = fit_additive_model(features[:6000], labels[:6000], pairs=1).probability(
        held_out
    )
    assert (
        fit_additive_model_distributed(train_df, 4, pairs=1)
        .probability(held_out)
        .tolist()
        == expected.tolist()
    )
    first, second = (
        fit_additive_model_distributed(
            train_df.repartition(n), 4, 1500, pairs=1
        ).probability(held_out)
        for n in (1, 3)
    )
    assert first.tolist() == second.tolist()
    assert (
        np.mean((first > 0.5) == labels[6000:])
        >= np.mean((expected > 0.5) == labels[6000:])
        > 0.95
    )


def test_classifier_keeps_unseen_good_documents(docs, half_the_labels):
    filtered_df = keep_good_documents(
        docs.selectExpr("*", "'mine' AS score"),
        fit_quality_model(docs, half_the_labels),
    )
    assert_rows(
        filtered_df,
        [
            (doc_id, text, "mine")
            for doc_id, text, _, is_good in LABELLED_DOCUMENTS
            if is_good
        ],
    )


def test_models_fitted_without_labels_reject_nothing(spark, docs):
    labels = make_df(spark, LABELS_SCHEMA, [])
    assert_rows(
        score_quality(docs, fit_quality_model(docs, labels)).select("score").distinct(),
        [(0.5,)],
    )
    result_df = apply_quality_rules(docs, fit_boilerplate_model(docs, labels))
    assert_rows(result_df.select("content_share").distinct(), [(1.0,)])


def test_training_sample_is_bounded_and_skips_invalid_or_conflicting_labels(
    spark, docs, half_the_labels
):
    assert sample_labelled_documents(docs, half_the_labels, 20).count() == 20
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            (1000, 1),
            (1000, 1),
            (1001, 0),
            (1001, 1),
            (1002, None),
            (None, 1),
            (1003, 2),
        ],
    )
    assert_rows(
        sample_labelled_documents(docs, labels, 20).drop("text"), [(1000, True)]
    )


def test_decoding_and_marginals_match_path_enumeration():
    rng = np.random.default_rng(1)
    paths = np.array(list(product((0, 1), repeat=6)))
    for _ in range(50):
        scores = rng.normal(size=6)
        transitions = rng.normal(size=(2, 2))
        weights = np.exp(
            paths @ scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        path_probs = weights / weights.sum()
        tiled_scores = np.tile(scores, 2)[:, None]
        decoded = LineModel(np.ones(1), 0.0, transitions).decode(
            tiled_scores, np.array([0, 6, 6, 12])
        )
        assert decoded.tolist() == paths[path_probs.argmax()].tolist() * 2
        marginals, transition_counts = compute_marginals(
            scores, transitions, [np.array([line]) for line in range(1, 6)]
        )
        assert marginals == pytest.approx(path_probs @ paths)
        assert transition_counts[0, 1] == pytest.approx(
            path_probs @ (np.diff(paths) == 1).sum(axis=1)
        )


def test_learned_transitions_improve_accuracy_on_noisy_lines():
    rng = np.random.default_rng(2)
    labels = np.repeat(rng.random(400) < 0.5, 10)
    offsets = np.arange(0, 2001, 20)
    features = (labels + rng.normal(scale=0.8, size=4000))[:, None]
    model = fit_line_model(features[:2000], labels[:2000], offsets)
    assert np.mean((features[:, 0] > 0.5) == labels) < 0.76
    assert np.mean(model.decode(features[2000:], offsets) == labels[2000:]) > 0.9


def test_content_share_determines_whether_document_is_kept(spark, line_model):
    rng = random.Random(3)
    rows = [
        (1, f"{generate_junk_text(rng, 45)}\n{generate_prose(rng, 200)}"),
        (2, f"{generate_prose(rng, 75)}\n{generate_junk_text(rng, 150)}"),
    ]
    results = sorted(apply_quality_rules(documents(spark, rows), line_model).collect())
    assert [row.content_lines for row in results] == [
        [False] * 3 + [True] * 8,
        [True] * 3 + [False] * 10,
    ]
    assert [(row.base_failed, row.kept) for row in results] == [
        (False, True),
        (False, False),
    ]


def test_rule_counts_match_python_reference(spark, line_model):
    rng = random.Random(4)
    fragments = ["a ", "a ", "a ", "é# ", "a\n", "\n", " \n", "<|>\t"]
    rows = build_edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    expected = []
    for doc_id, text in rows:
        words, lines = words_of(text), [
            line for line in (text or "").split("\n") if words_of(line)
        ]
        windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(windows)
        num_repeated = len(
            {
                n + offset
                for n, window in enumerate(windows)
                if counts[window] > 1
                for offset in range(8)
            }
        )
        metrics = (
            len("".join(words)),
            len(re.findall("[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                doc_id,
                len(words),
                *metrics,
                num_repeated,
                len(words) < 20 or 100 * num_repeated > 30 * len(words),
            )
        )
    result_df = apply_quality_rules(documents(spark, rows), line_model)
    assert_rows(
        result_df.drop("text", "kept", "content_share", "content_lines"), expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
