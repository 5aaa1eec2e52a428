"""Tests for line-level deduplication against a dictionary-based reference."""

import random
import zlib
from collections import defaultdict

import pytest

from ledgerfold.llm import line_dedup
from ledgerfold.llm.line_dedup import drop_common_lines, build_keep_bitmaps
from ledgerfold.llm.tasks import map_batches
from tests.llm.corpus import FOOTER, ascii_lower, documents, build_edge_case_documents
from tests.support import (
    SIXTEEN_PARTITIONS_CONF,
    assert_rows,
    get_largest_task_share,
    settings,
)


def normalize_line(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\v\f\r"))


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_common_line_is_kept_only_for_max_doc_id(spark, batch_rows):
    rng = random.Random(0)
    lines = [
        "Hot one",
        "hot ONE\r",
        "ééé",
        "éééé",
        "ÉÉÉÉ",
        "",
        *(f"line {n}" for n in range(150)),
    ]
    weights = [10] * 6 + [1] * 150
    rows = build_edge_case_documents()
    rows += [
        (rng.randrange(200), "\n".join(rng.choices(lines, weights, k=n % 12)))
        for n in range(150)
    ]
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(
                -(2**63) if doc_id is None else doc_id
            )
    max_id_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 4 and len(ids) >= 4
    }
    expected = []
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if max_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert_rows(
            drop_common_lines(documents(spark, rows), min_chars=4, min_documents=4),
            expected,
        )


def test_only_affected_documents_get_a_bitmap(spark):
    docs = documents(spark, [(1, f"own\n{FOOTER}\nown"), (2, FOOTER), (3, "own")])
    [bitmap] = build_keep_bitmaps(docs, min_documents=2).collect()
    assert bitmap.id == 1 and zlib.decompress(bitmap.keep) == bytes([0b1011_1111])


def test_line_in_every_document_does_not_skew_range_partitions(spark, monkeypatch):
    inputs = []
    monkeypatch.setattr(
        line_dedup,
        "map_batches",
        lambda df, *args: inputs.append(df) or map_batches(df, *args),
    )
    with settings(spark, SIXTEEN_PARTITIONS_CONF):
        build_keep_bitmaps(documents(spark, [(n, FOOTER) for n in range(3000)]))
        assert get_largest_task_share(inputs[1]) < 0.15
