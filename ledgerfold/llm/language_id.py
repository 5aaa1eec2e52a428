"""Identify the languages of a document and their proportions using a mixture of n-gram models.

Each text is split into short segments that are assumed to be monolingual. Expectation-maximisation (EM) estimates the
language shares from the segments' n-gram likelihoods. Languages are then added in descending order of share, and the
set with the best penalised likelihood is selected, so that a few foreign-looking words don't add a language.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerfold.llm import ragged
from ledgerfold.llm.documents import text
from ledgerfold.llm.tasks import (
    Columns,
    map_batches,
    split_batches,
    with_computed_columns,
)
from ledgerfold.llm.words import text_bytes, translate
from ledgerfold.operators.relational import filter_not_null

UNDETERMINED = "und"
# Byte n-grams of these lengths are hashed to 2**NGRAM_BITS features, so each language adds 0.5 MB to the model.
NGRAM_LENGTHS = (2, 4)
NGRAM_BITS = 17
MAX_LANGUAGES = 256
# Total pseudo-count used to smooth each language towards the pooled n-gram distribution.
PRIOR_NGRAMS = 200
SEGMENT_BYTES = 24
ITERATIONS = 12
# Log-likelihood gain required for each additional language, as a multiple of log text length (as in BIC).
PENALTY = 2.0

_NUM_FEATURES = 1 << NGRAM_BITS
_SPACE = ord(" ")
_LETTERS_OR_SPACE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_lowercase else _SPACE
    for byte in range(256)
)
_MIN_LOG_RATIO = -60


@dataclass(frozen=True)
class LanguageModel:
    """N-gram feature log probabilities, with one row per entry in ``languages``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit a model from the n-gram counts of ``text``, grouped by ``lang``. Rows where either is null are ignored.

    To bound the model size, raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled_df = filter_not_null(docs, "lang", "text").select(
        col("lang").cast("string"), text()
    )
    languages = tuple(
        sorted(
            row.lang
            for row in labelled_df.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
    )
    if len(languages) > max_languages:
        raise ValueError(f"The documents name more than {max_languages} languages")

    partial_counts_df = map_batches(
        labelled_df, "cell long, count long", partial(_count_ngrams, languages)
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_FEATURES))
    counts.put(totals["cell"].to_numpy(), totals["count"].to_numpy())

    pooled_counts = counts.sum(axis=0) + 0.01
    smoothed = counts + PRIOR_NGRAMS * pooled_counts / pooled_counts.sum()
    return LanguageModel(
        languages,
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = PENALTY
) -> DataFrame:
    """Add the detected ``languages`` with their shares (largest first), the top one as ``lang_pred``, and ``score``.

    The score is the expected share of ``lang_pred``, so it is low for mixed-language and very short texts.
    Texts that are null or contain no letters get ``und``, a score of 0 and an empty array, as do all texts if the
    model has no languages.
    """
    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs, schema, partial(_identify_languages, broadcast_model, penalty), text()
    )


def _extract_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashed n-gram ending at each byte (one array per n-gram length) and the text offsets.

    Texts are lowercased and padded with spaces, and each run of ASCII non-letters is collapsed to one space.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = np.insert(translate(data, _LETTERS_OR_SPACE), offsets[1:], _SPACE)
    keep_mask = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    offsets = ragged.sizes_to_offsets(
        ragged.segment_sums(keep_mask, offsets + np.arange(len(offsets)))
    )

    windows = np.ndarray(
        offsets[-1],
        ">u4",
        np.append(np.zeros(3, np.uint8), data[keep_mask]),
        strides=(1,),
    )
    windows = windows.astype(np.uint32)
    for position in range(3):
        prefix_indices = offsets[:-1][np.diff(offsets) > position] + position
        bits = 8 * (position + 1)
        windows[prefix_indices] = (
            windows[prefix_indices] & ((1 << bits) - 1) | _SPACE << bits
        )
    hashes = (
        (windows & ((1 << 8 * length) - 1)) * np.uint32(0x9E3779B1)
        for length in NGRAM_LENGTHS
    )
    return [(values >> (32 - NGRAM_BITS)).astype(np.intp) for values in hashes], offsets


def _count_ngrams(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_NUM_FEATURES, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            for docs in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                for features in _extract_ngrams(docs["text"])[0]:
                    counts[language.as_py()] += np.bincount(
                        features, minlength=_NUM_FEATURES
                    )
    for language, totals in counts.items():
        seen_features = np.flatnonzero(totals)
        yield {
            "cell": languages.index(language) * _NUM_FEATURES + seen_features,
            "count": totals[seen_features],
        }


def _identify_languages(
    broadcast_model: Broadcast, penalty: float, texts: pa.Array
) -> Columns:
    model: LanguageModel = broadcast_model.value
    has_letters = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    shares = np.zeros((len(texts), len(model.languages) + 1))
    scores = np.zeros(len(texts))
    top_lang = np.full(len(texts), len(model.languages))
    if model.languages and has_letters.any():
        mixture = _LanguageMixture(model, texts.filter(has_letters))
        best_shares = mixture.best_shares(penalty)
        shares[has_letters, :-1], top_lang[has_letters] = (
            best_shares.T,
            best_shares.argmax(axis=0),
        )
        scores[has_letters] = mixture.expected_shares(best_shares)[
            top_lang[has_letters], np.arange(has_letters.sum())
        ].clip(0, 1)

    labels = pa.array([*model.languages, UNDETERMINED])
    row_idx, lang_idx = np.nonzero(shares)
    lang_idx = lang_idx[np.lexsort((-shares[row_idx, lang_idx], row_idx))]
    entries = pa.StructArray.from_arrays(
        [labels.take(lang_idx), shares[row_idx, lang_idx]], ["lang", "share"]
    )
    language_lists = ragged.to_lists(
        entries, ragged.sizes_to_offsets(np.count_nonzero(shares, axis=1))
    )
    return {
        "lang_pred": labels.take(top_lang),
        "score": scores,
        "languages": language_lists,
    }


class _LanguageMixture:
    """Mixture model over the segments of texts that contain letters. Shares have shape (languages, texts)."""

    def __init__(self, model: LanguageModel, texts: pa.Array):
        ngrams, offsets = _extract_ngrams(texts)
        self._lengths = np.diff(offsets)
        self._segments = np.maximum(self._lengths // SEGMENT_BYTES, 1)
        self._offsets = ragged.sizes_to_offsets(self._segments)
        text_idx = ragged.owners(self._offsets)
        starts = (
            offsets[text_idx]
            + ragged.local_indices(self._offsets)
            * self._lengths[text_idx]
            // self._segments[text_idx]
        )

        # N-grams overlap, so rescale to avoid counting each byte once per n-gram that contains it.
        log_probs = np.array(
            [
                np.add.reduceat(sum(map(row.take, ngrams)), starts)
                for row in model.log_probabilities
            ]
        )
        self._likelihoods = np.exp(
            np.maximum(
                (log_probs - log_probs.max(axis=0)) / sum(NGRAM_LENGTHS), _MIN_LOG_RATIO
            )
        )

    def best_shares(self, penalty: float) -> np.ndarray:
        """Return the shares for the language set with the highest penalised likelihood."""
        initial_shares = np.ones(
            (len(self._likelihoods), len(self._lengths)), np.float32
        )
        unrestricted_shares, upper_bound = self._maximise(initial_shares, ITERATIONS)
        rank = np.argsort(
            np.argsort(-unrestricted_shares, axis=0, kind="stable"), axis=0
        )
        cost = penalty * np.log1p(self._lengths)

        best, best_score = self._maximise(initial_shares * (rank == 0), 0)
        for n_extra in range(1, len(rank)):
            if (upper_bound - n_extra * cost <= best_score).all():
                break
            shares, log_likelihood = self._maximise(
                unrestricted_shares * (rank <= n_extra), ITERATIONS // 3
            )
            improved = log_likelihood - n_extra * cost > best_score
            best[:, improved], best_score[improved] = (
                shares[:, improved],
                (log_likelihood - n_extra * cost)[improved],
            )
        return best

    def expected_shares(self, shares: np.ndarray) -> np.ndarray:
        """Return the expected shares after smoothing ``shares`` with a uniform prior weighted as one segment."""
        return self._step(shares * self._segments + 1 / len(shares))

    def _maximise(
        self, shares: np.ndarray, iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM iterations and return the shares and their log-likelihood. A share of 0 stays 0."""
        for _ in range(iterations):
            shares = self._step(shares)
        return shares, ragged.segment_sums(
            np.log(self._joint(shares).sum(axis=0), dtype=np.float64), self._offsets
        )

    def _step(self, shares: np.ndarray) -> np.ndarray:
        joint = self._joint(shares)
        responsibilities = np.add.reduceat(
            joint / joint.sum(axis=0), self._offsets[:-1], axis=1
        )
        shares = responsibilities / responsibilities.sum(axis=0)
        return shares * (shares > 1e-9)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self._likelihoods * np.repeat(shares, self._segments, axis=1)
