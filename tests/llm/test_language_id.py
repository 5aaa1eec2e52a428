"""Tests for language identification and per-language shares on held-out synthetic text."""

import random

import pytest

from ledgerfold.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import SYLLABLES, documents, generate_prose
from tests.support import assert_rows, make_df

TRAINING_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_prose(rng, 300, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    rows += [("ещё один язык " * 200, "ru"), ("x", None), (None, "no")]
    return fit_language_model(make_df(spark, TRAINING_SCHEMA, rows))


def collect_language_predictions(spark, model, texts: list) -> list:
    return sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )


def test_monolingual_text_returns_single_language(spark, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 50
    rows = collect_language_predictions(
        spark,
        model,
        [
            *(generate_prose(rng, rng.randrange(3, 300), lang) for lang in languages),
            "ОДИН ЯЗЫК",
        ],
    )
    assert model.languages == ("ru", "ta", "zh")
    assert [row.languages for row in rows] == [
        [(lang, 1.0)] for lang in (*languages, "ru")
    ]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_mixed_text_returns_both_languages_with_shares(spark, model):
    rng = random.Random(2)
    text_pairs = [
        (generate_prose(rng, 400, "ta"), generate_prose(rng, size, "zh"))
        for size in (1, 60, 200, 900)
    ]
    rows = collect_language_predictions(
        spark, model, [" ".join(pair) for pair in text_pairs]
    )
    assert [(row.lang_pred, len(row.languages)) for row in rows] == [
        ("ta", 1),
        ("ta", 2),
        ("ta", 2),
        ("zh", 2),
    ]
    for row, (ta_text, _) in zip(rows, text_pairs):
        assert dict(row.languages)["ta"] == pytest.approx(
            len(ta_text.encode()) / len(row.text.encode()), abs=0.02
        )
        assert row.score == pytest.approx(row.languages[0].share, abs=0.02)


def test_prediction_is_independent_of_other_rows(spark, model):
    docs = documents(
        spark, enumerate(["u", "zhö rü", "u", "ta ko", "u", None, "u"])
    ).coalesce(1)
    assert (
        identify_languages(docs, model)
        .filter("text = 'u'")
        .select("lang_pred", "score")
        .distinct()
        .count()
        == 1
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = collect_language_predictions(
        spark, model, [None, "", " \n", "12 + 3 = 15 🙂 «»"]
    )
    assert [row[2:] for row in rows] == [("und", 0.0, [])] * 4


def test_empty_model_predicts_undetermined_and_fit_enforces_max_languages(spark):
    untrained = fit_language_model(make_df(spark, TRAINING_SCHEMA, []))
    assert_rows(
        identify_languages(documents(spark, [(1, "text")]), untrained).select(
            "lang_pred"
        ),
        [("und",)],
    )
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            make_df(spark, TRAINING_SCHEMA, [("a", "a"), ("b", "b")]), max_languages=1
        )
