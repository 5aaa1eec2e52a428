"""Score document quality with an additive model over document-level text signals.

The model is a few lookup tables serialized with each task, so scoring takes a single scan and no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerfold.llm import ragged
from ledgerfold.llm.additive_model import (
    ROWS_PER_PARTITION,
    AdditiveModel,
    fit_additive_model_distributed,
)
from ledgerfold.llm.documents import clean_labels, doc_id, text, filter_by_text
from ledgerfold.llm.signals import SIGNALS, compute_signals
from ledgerfold.llm.tasks import Columns, with_computed_columns


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION
) -> AdditiveModel:
    """Fit a quality model on all labelled documents, with about ``rows_per_partition`` feature rows per task.

    ``labels`` has ``doc_id`` and ``label``, 1 for good and 0 for bad; null and conflicting labels are ignored.
    Features are extracted before the join with the labels to avoid shuffling text. Model terms are indexed in
    ``SIGNALS`` order. If there are no labelled documents, the model scores every document 0.5.
    """
    features_df = with_computed_columns(
        docs.select(doc_id(), "text"),
        "features array<float>",
        _extract_features,
        text(),
    )
    training_df = (
        features_df.drop("text")
        .join(clean_labels(labels), "doc_id")
        .withColumnRenamed("doc_id", "id")
    )
    return fit_additive_model_distributed(training_df, len(SIGNALS), rows_per_partition)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its text. Null is treated as empty."""
    return with_computed_columns(
        docs,
        "score double",
        lambda texts: {"score": model.probability(compute_signals(texts))},
        text(),
    )


def keep_good_documents(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to documents that score at least ``min_score``, leaving their columns unchanged."""
    return filter_by_text(docs, partial(_meets_min_score, model, min_score))


def _meets_min_score(
    model: AdditiveModel, min_score: float, texts: pa.Array
) -> np.ndarray:
    return model.probability(compute_signals(texts)) >= min_score


def _extract_features(texts: pa.Array) -> Columns:
    return {
        "features": ragged.to_lists(
            compute_signals(texts).ravel(), np.arange(len(texts) + 1) * len(SIGNALS)
        )
    }
