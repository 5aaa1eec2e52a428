"""Quality rules for selecting documents that are mostly content rather than boilerplate.

A conditional random field (CRF) labels each line as content or boilerplate, using neighbouring lines as context. A
document is kept if its content fraction is high enough and it passes the length and repetition checks. Applying the
rules takes a single scan.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    first,
    floor,
    sort_array,
    struct,
    xxhash64,
)

from ledgerfold.llm import ragged
from ledgerfold.llm.documents import sample_labelled_documents, text
from ledgerfold.llm.line_crf import LineModel, fit_line_model
from ledgerfold.llm.signals import SIGNALS, compute_signals
from ledgerfold.llm.tasks import (
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)
from ledgerfold.llm.words import WordSpans, hash_spans, split_lines, text_bytes, within
from ledgerfold.operators.relational import skew_join
from ledgerfold.scratch import materialize

MAX_TRAINING_DOCUMENTS = 4_000
# Training documents are split into chunks of this many lines. At most 2 * max_documents chunks are used.
RUN_LINES = 32
# A line counts as recurring if it appears in at least this many distinct texts in the sample.
RECURRING_TEXTS = 5
REPEAT_WINDOW = 8

_NUM_FEATURES = len(SIGNALS) + 2
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, content_share double, content_lines array<boolean>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


def fit_boilerplate_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> LineModel:
    """Fit a line classifier on at most ``max_documents`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad. Lines from good documents are labelled as
    content and lines from bad documents as boilerplate. Lines that recur across the sample, such as menus, are also
    labelled as boilerplate. Recurring sentences are excluded from training, because their features cannot distinguish
    them from content. If there are no labelled documents, the model classifies every line as content.
    """
    sample = sample_labelled_documents(docs, labels, max_documents).select(
        xxhash64("text").alias("tag"), "text", "label"
    )
    unique_docs = sample.groupBy("tag").agg(
        first("text").alias("text"), F.min("label").alias("label")
    )
    schema = "tag long, position long, line long, features array<float>, label boolean"
    lines = materialize(
        map_batches(
            unique_docs,
            schema,
            lambda batches: map(_extract_training_lines, split_batches(batches)),
        )
    )

    doc_frequencies = lines.groupBy("line").agg(count_distinct("tag").alias("texts"))
    is_recurring = col("texts") >= RECURRING_TEXTS
    is_sentence = col("features")[SIGNALS.index("ends_sentence")] > 0
    is_content = col("label") & ~is_recurring
    chunks = (
        skew_join(lines, doc_frequencies, ["line"])
        .filter(~(is_recurring & is_sentence))
        .groupBy(xxhash64("tag", floor(col("position") / RUN_LINES)).alias("run"))
        .agg(
            sort_array(
                collect_list(
                    struct("position", "features", is_content.alias("content"))
                )
            ).alias("lines")
        )
        .orderBy("run")
        .limit(2 * max_documents)
    )
    examples, offsets = ragged.from_lists(chunks.toArrow()["lines"].combine_chunks())
    features = (
        examples.field("features").flatten().to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return fit_line_model(
        features, examples.field("content").to_numpy(zero_copy_only=False), offsets
    )


def apply_quality_rules(
    docs: DataFrame,
    model: LineModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``kept`` flag and quality metrics. Words are split on ASCII whitespace.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: occurrences of ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: too few words or too many repeated words. These documents are never kept.
    - ``content_lines``: each line's predicted label; ``content_share``: fraction of ``word_chars`` in content lines.

    A null or empty text is treated as one blank line, has a ``content_share`` of 0 and fails.
    """
    return with_computed_columns(
        docs, _RESULT_SCHEMA, partial(_evaluate_rules, model, thresholds), text()
    )


def _extract_line_features(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return each line's signals, plus flags for the first and last line of a multi-line document.

    The square-root transform spreads out the many ratios that are close to zero.
    """
    position = ragged.local_indices(offsets)
    n_lines = np.diff(offsets)[ragged.owners(offsets)]
    return np.column_stack(
        [
            np.sqrt(compute_signals(lines)),
            (position == 0) & (n_lines > 1),
            (position == n_lines - 1) & (n_lines > 1),
        ]
    )


def _hash_lines(lines: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(lines)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _extract_training_lines(docs: pa.RecordBatch) -> Columns:
    lines, offsets = split_lines(docs["text"])
    doc_indices = ragged.owners(offsets)
    return {
        "tag": docs["tag"].take(doc_indices),
        "position": ragged.local_indices(offsets),
        "line": _hash_lines(lines).view(np.int64),
        "features": ragged.to_lists(
            _extract_line_features(lines, offsets).ravel(),
            np.arange(len(lines) + 1) * _NUM_FEATURES,
        ),
        "label": docs["label"].take(doc_indices),
    }


def _evaluate_rules(
    model: LineModel, thresholds: QualityThresholds, texts: pa.Array
) -> Columns:
    words = WordSpans(texts)
    n_repeat_words = words.repeated_word_counts(REPEAT_WINDOW)
    too_repetitive = 100 * n_repeat_words > thresholds.max_repeat_percent * words.counts
    base_failed = (words.counts < thresholds.min_words) | too_repetitive

    lines, offsets = split_lines(texts)
    line_words = WordSpans(lines)
    n_whitespace = np.diff(line_words.byte_offsets) - ragged.segment_sums(
        line_words.ends - line_words.starts, line_words.offsets
    )
    line_chars = pc.utf8_length(lines).to_numpy() - n_whitespace
    is_duplicate = line_chars > 0
    is_duplicate[
        ragged.find_duplicates(within(ragged.owners(offsets), _hash_lines(lines)))[1]
    ] = False

    is_content = model.decode(_extract_line_features(lines, offsets), offsets)
    word_chars = ragged.segment_sums(line_chars, offsets)
    content_share = ragged.segment_sums(line_chars * is_content, offsets) / np.maximum(
        word_chars, 1
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").fill_null(0),
        "n_dup_lines": ragged.segment_sums(is_duplicate, offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= thresholds.min_content_share),
        "content_share": content_share,
        "content_lines": ragged.to_lists(is_content, offsets),
    }
