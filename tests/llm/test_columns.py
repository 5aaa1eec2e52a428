"""Tests that every operator preserves extra input columns unless their names collide with an output column."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerfold.llm.additive_model import fit_additive_model
from ledgerfold.llm.language_id import LanguageModel, identify_languages
from ledgerfold.llm.line_crf import LineModel
from ledgerfold.llm.line_dedup import drop_common_lines
from ledgerfold.llm.quality_classifier import score_quality
from ledgerfold.llm.quality_rules import apply_quality_rules
from ledgerfold.llm.secret_scan import find_secrets
from ledgerfold.llm.signals import SIGNALS
from ledgerfold.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, build_edge_case_documents

UNTRAINED_MODEL = fit_additive_model(
    np.zeros((0, len(SIGNALS))), np.zeros(0, bool), cycles=0
)
ALL_CONTENT_MODEL = LineModel(np.zeros(len(SIGNALS) + 2), 0.0, np.zeros((2, 2)))
# Operators keyed by one of their output columns.
OPERATORS = {
    "n_removed": remove_repeated_passages,
    "n_dropped": drop_common_lines,
    "secrets": find_secrets,
    "score": partial(score_quality, model=UNTRAINED_MODEL),
    "kept": partial(apply_quality_rules, model=ALL_CONTENT_MODEL),
    "lang_pred": partial(identify_languages, model=LanguageModel((), np.zeros(0))),
}
INTERNAL_NAMES = (
    "id",
    "tag",
    "keep",
    "results",
    "position",
    "count",
    "col",
    "a.b",
    "`quoted`",
)


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_extra_columns_and_overwrites_on_name_collision(spark, result):
    extra_columns = [
        lit("mine").alias(name) for name in (*INTERNAL_NAMES, result.upper())
    ]
    output = OPERATORS[result](
        documents(spark, build_edge_case_documents()).select("*", *extra_columns)
    ).toArrow()
    assert len(output) == len(build_edge_case_documents())
    assert all(output[name].unique().to_pylist() == ["mine"] for name in INTERNAL_NAMES)
    assert (
        result.upper() not in output.column_names
        and "mine" not in output[result].to_pylist()
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_accepts_int32_ids_and_invalid_utf8(spark, result):
    # The invalid UTF-8 text is synthetic test data.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF20C3') AS text")
    assert len(OPERATORS[result](docs).select(result).collect()) == 1
