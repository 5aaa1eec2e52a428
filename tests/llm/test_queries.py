"""Tests for the built-in reports and pipeline, using reference SQL, held-out samples, and edge-case and empty tables."""

import hashlib
import math
import zlib
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from ledgerfold.llm import latent_space, queries
from ledgerfold.plans.ready_made import get_expected_sql
from ledgerfold.scratch import materialize
from tests.llm.corpus import (
    FOOTER,
    SCHEMAS,
    documents,
    build_edge_case_tables,
    write_tables,
)
from tests.support import assert_rows, collect_sorted_rows, get_sample_dir

QUERIES_WITH_SQL = (
    queries.url_verdicts,
    queries.repeated_passages,
    queries.common_lines,
    queries.near_duplicate_groups,
)
PER_DOCUMENT_QUERIES = (
    queries.quality_scores,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.document_languages,
    queries.content_verdicts,
)
QUERIES = (*QUERIES_WITH_SQL, *PER_DOCUMENT_QUERIES, queries.packed_pieces)


@pytest.fixture(scope="module")
def folders(odd_corpus, empty_corpus):
    return {
        "odd": odd_corpus,
        "sample": get_sample_dir("sf0.01"),
        "empty": empty_corpus,
    }


@pytest.fixture(scope="module")
def reports(spark, folders):
    """Run all reports concurrently, since single-threaded query planning dominates on tables this small."""
    cases = [
        (corpus_pipeline.run, "empty"),
        *((query, tables) for tables in folders for query in QUERIES),
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        case: pool.submit(lambda q, tables: q(spark, folders[tables]).toArrow(), *case)
        for case in cases
    }
    yield lambda *case: futures[case].result()
    pool.shutdown(cancel_futures=True)


def sql(data_dir: str, statement: str, report: pa.Table | None = None) -> pa.Table:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    if report is not None:
        connection.register("report", report)
    return connection.sql(statement).to_arrow_table()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_report_matches_reference_sql(reports, folders, query, tables):
    actual = reports(query, tables)
    expected = sql(folders[tables], get_expected_sql(query))
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows(actual, collect_sorted_rows(expected))


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_every_edge_case_row_has_non_null_results(reports, query):
    report = reports(query, "odd")
    assert_rows(
        report.select(["doc_id"]),
        [row[:1] for row in build_edge_case_tables()["documents"]],
    )
    assert not any(
        column.null_count for column in report.drop_columns("doc_id").columns
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(reports, query):
    assert len(reports(query, "empty")) == 0


@pytest.mark.parametrize(
    ("query", "is_right", "rows"),
    [
        (
            queries.quality_scores,
            "predicted = quality",
            "JOIN labels USING (doc_id) WHERE held_out",
        ),
        (
            queries.document_languages,
            "lang_pred = lang",
            "JOIN documents USING (doc_id) WHERE held_out",
        ),
        (
            queries.content_verdicts,
            "kept = (quality = 1)",
            "JOIN labels USING (doc_id) WHERE NOT base_failed",
        ),
    ],
)
def test_models_are_accurate_on_sample_data(reports, folders, query, is_right, rows):
    statement = f"SELECT avg(({is_right})::INT) FROM report {rows}"
    [(accuracy,)] = collect_sorted_rows(
        sql(folders["sample"], statement, reports(query, "sample"))
    )
    assert accuracy > 0.98


def test_sample_leaks_match_brute_force_substring_search(reports, folders):
    statement = r"""
        SELECT DISTINCT doc_id
        FROM (SELECT doc_id, regexp_replace(lower(text), '[^\pL\pN]+', '', 'g') AS letters FROM documents)
        JOIN (SELECT regexp_replace(lower(text), '[^\pL\pN]+', '', 'g') AS item FROM benchmark)
        ON contains(letters, item)
    """
    report = reports(queries.benchmark_leaks, "sample")
    expected = collect_sorted_rows(sql(folders["sample"], statement))
    assert expected
    assert_rows(report.filter(report["contaminated"]).select(["doc_id"]), expected)


@pytest.mark.parametrize(
    ("query", "table", "column", "fold"),
    [
        (queries.quality_scores, "labels", 1, (1, 3)),
        (queries.document_languages, "documents", 2, (2, 4)),
    ],
)
def test_held_out_labels_do_not_affect_results(
    spark, reports, tmp_path, query, table, column, fold
):
    def corrupt_held_out_label(row: tuple) -> tuple:
        is_held_out = (
            row[0] is not None and zlib.crc32(str(row[0]).encode()) % fold[1] == fold[0]
        )
        return (
            (*row[:column], 0 if table == "labels" else "xx", *row[column + 1 :])
            if is_held_out
            else row
        )

    tables = build_edge_case_tables()
    data_dir = write_tables(
        tmp_path, tables | {table: list(map(corrupt_held_out_label, tables[table]))}
    )
    assert_rows(query(spark, data_dir), collect_sorted_rows(reports(query, "odd")))


def test_secret_digest_covers_only_base_detectors(spark, tmp_path):
    # These secrets are fake test values.
    data_dir = write_tables(
        tmp_path,
        {"documents": [{"doc_id": 1, "text": f"4111111111111111 token={'a' * 32}"}]},
    )
    base_spans = "assign:17:55,hex:23:55"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"card:0:16,{base_spans}",
    )
    assert_rows(queries.secret_findings(spark, data_dir), [expected])


def test_each_pipeline_stage_takes_effect_and_preserves_schema(spark, odd_corpus):
    conflicting_columns = {
        name: lit("mine")
        for name in ("score", "n_lines", "id", "kept", "leaks", "start", "a.b")
    }
    docs = queries.read_table(spark, odd_corpus, "documents").withColumns(
        conflicting_columns
    )
    input_dtypes, texts_by_stage = docs.dtypes, {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, odd_corpus))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            row[name] == "mine" for row in rows for name in conflicting_columns
        )
        texts_by_stage[name] = {row.doc_id: row.text or "" for row in rows}

    labels = {
        doc_id: is_good
        for doc_id, is_good, _ in build_edge_case_tables()["labels"]
        if (doc_id or 0) >= 1000
    }
    assert all(
        (doc_id in output) == is_good
        for doc_id, is_good in labels.items()
        for output in texts_by_stage.values()
    )
    assert [
        sum(FOOTER in text for text in texts_by_stage[name].values())
        for name, _ in filters[:2]
    ] == [8, 1]
    assert [
        {11, 12} & texts_by_stage[name].keys() for name in ("line_dedup", "near_dedup")
    ] == [{11, 12}, {11}]
    assert texts_by_stage["near_dedup"].keys() - texts_by_stage[
        "decontamination"
    ].keys() == {200, 201}
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in rows if row.text != ""
    )
    assert_rows(
        pack(spark, docs, odd_corpus).filter("start = 0").select("doc_id"),
        [row[:1] for row in rows],
    )


def test_pipeline_fits_decontamination_on_all_documents(spark, odd_corpus):
    docs = documents(spark, [(n, f"text number {n}") for n in range(2500)])
    with patch.object(
        latent_space, "_sum_over_tasks", wraps=latent_space._sum_over_tasks
    ) as sum_spy:
        assert corpus_pipeline.decontaminate(spark, docs, odd_corpus).count() == 2500
    assert sum_spy.call_args_list[0].args[0].count() == 2500


def test_pipeline_fits_quality_model_on_all_labelled_documents(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id < 45000, 'Fine words.', '#') AS text"
    )
    labels = docs.selectExpr("doc_id", "int(doc_id < 45000) AS label")
    with (
        patch.object(corpus_pipeline, "quality_training_labels", return_value=labels),
        patch.object(
            corpus_pipeline,
            "keep_good_documents",
            wraps=corpus_pipeline.keep_good_documents,
        ) as filter_spy,
    ):
        assert corpus_pipeline.filter_quality(spark, docs, "").count() == 45_000
    assert filter_spy.call_args.args[1].intercept == pytest.approx(
        math.log(45_001 / 15_001), rel=1e-12
    )
