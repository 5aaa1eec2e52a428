"""Predefined reports over a directory with the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each report applies one operator to a full table and returns one row per document, page or piece. Text and token id
outputs are replaced with a digest.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from ledgerfold.folders import Folder
from ledgerfold.llm.decontamination import find_leaks
from ledgerfold.llm.language_id import fit_language_model, identify_languages
from ledgerfold.llm.line_dedup import drop_common_lines
from ledgerfold.llm.near_dedup import group_near_duplicates
from ledgerfold.llm.packing import pack_pieces
from ledgerfold.llm.quality_classifier import fit_quality_model, score_quality
from ledgerfold.llm.quality_rules import apply_quality_rules, fit_boilerplate_model
from ledgerfold.llm.secret_scan import BASE_DETECTORS, find_secrets
from ledgerfold.llm.substring_dedup import remove_repeated_passages
from ledgerfold.llm.url_filter import apply_url_rules

TOKENIZER_NAME = "word_bpe_49k.json"
# Default URL policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Folds held out from training, as (fold index, number of folds).
QUALITY_TEST_FOLD = (1, 3)
LANGUAGE_TEST_FOLD = (2, 4)

MIN_TASK_BYTES = 2 << 20
SMALL_FILE_BYTES = 128 << 20


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching rule and verdict under the default URL policy."""
    rules = [struct(*map(lit, rule)) for rule in URL_RULES]
    policy = spark.range(1).select(
        inline(array(*rules)).alias("host", "path", "verdict")
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), policy
    ).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = _read_document_texts(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, quality_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(*QUALITY_TEST_FOLD),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed word count and whitespace-normalised text digest after substring deduplication."""
    normalised_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    deduplicated = remove_repeated_passages(_read_document_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _digest(normalised_text).alias("kept_sha256")
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a digest of the remaining text."""
    deduplicated = drop_common_lines(_read_document_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _digest(col("text")).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum overlap with an item."""
    annotated_docs = find_leaks(
        _read_document_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated_docs.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.lcs_share"), lit(0.0)).alias("lcs_share"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return group_near_duplicates(_read_document_texts(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``spans`` of each document's secrets, plus counts and a digest of the base detectors' findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_secrets(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted primary language, language count and held-out flag."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(*LANGUAGE_TEST_FOLD)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", size("languages").alias("n_languages")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_pieces(_read_document_texts(spark, data_dir), tokenizer_file())
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def content_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content fraction and ``kept`` flag."""
    docs = _read_document_texts(spark, data_dir)
    model = fit_boilerplate_model(docs, quality_training_labels(spark, data_dir))
    return apply_quality_rules(docs, model).drop("text", "content_lines")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has only a few small files that would leave cores idle."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    num_files, total_bytes = Folder(spark, data_dir).usage("documents.parquet")
    num_partitions = min(total_bytes // MIN_TASK_BYTES, parallelism)
    return (
        docs.repartition(num_partitions)
        if num_files < num_partitions and total_bytes < num_files * SMALL_FILE_BYTES
        else docs
    )


def quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``doc_id`` and the quality ``label`` for labelled documents outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~_is_held_out(*QUALITY_TEST_FOLD)
    )
    return labels.select("doc_id", col("quality").alias("label"))


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the standard tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Flag documents whose id hashes to ``fold``. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _digest(content: Column) -> Column:
    return sha2(coalesce(content, lit("")), 256)
