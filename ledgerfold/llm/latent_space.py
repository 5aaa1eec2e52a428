"""Latent semantic indexing of passages using TF-IDF vectors and randomised SVD (Halko et al., 2011) on Spark.

Terms are hashed to a fixed number of features, so the size of collected and broadcast data depends only on the feature
count and the rank. The passage matrix is only used in matrix products, computed by the tasks that hold its rows.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm import ragged
from ledgerfold.llm.documents import text
from ledgerfold.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_groups,
    split_batches,
    slice_texts,
    with_computed_columns,
)
from ledgerfold.llm.words import WordSpans, text_bytes

NUM_FEATURES = 1 << 15
# A passage spans two strides, so any sequence of up to STRIDE_WORDS words is fully contained in some passage.
STRIDE_WORDS = 16
OVERSAMPLING = 8

# Extra zero-weight feature used to pad short passages.
_BLANK_FEATURE = NUM_FEATURES
_FEATURE_DTYPE = np.dtype("<u2")
_STRIDE_BYTES = STRIDE_WORDS * _FEATURE_DTYPE.itemsize
_TERM_BYTES = bytes(
    byte > 127 or chr(byte) in string.ascii_letters + string.digits
    for byte in range(256)
)
# Punctuation and spaces from Latin-1, the General Punctuation block and East Asian text.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}\x{ff01}-\x{ff0f}\x{ff1a}-\x{ff1f}]"
# Matrix rows to gather at a time, sized so that they stay in the CPU cache until they are summed.
_GATHER_BATCH_SIZE = 256
_ROWS_PER_BLOCK = 64
_NO_AXES = np.zeros((NUM_FEATURES + 1, 0), np.float32)


class TermCounts:
    """Sparse passage-by-feature count matrix, built from stride features and per-text stride offsets.

    ``terms`` has one row of features per passage, and ``owners`` maps each passage to its text index.
    """

    def __init__(self, strides: np.ndarray, offsets: np.ndarray):
        text_idx = ragged.owners(offsets)
        self._strides, self._offsets = strides, offsets
        self._first_strides = np.flatnonzero(text_idx[:-1] == text_idx[1:])
        self.owners = text_idx[self._first_strides]

    def __len__(self) -> int:
        return len(self.owners)

    @staticmethod
    def decode(encoded: pa.Array) -> "TermCounts":
        """Deserialise the output of ``encode``."""
        data, offsets = text_bytes(encoded)
        strides = data.view(_FEATURE_DTYPE).astype(np.int32).reshape(-1, STRIDE_WORDS)
        return TermCounts(strides, offsets // _STRIDE_BYTES)

    def encode(self) -> list[bytes]:
        """Serialise the strides of each text, using two bytes per word."""
        strides = self._strides.astype(_FEATURE_DTYPE)
        return [
            strides[start:end].tobytes()
            for start, end in pairwise(self._offsets.tolist())
        ]

    @cached_property
    def terms(self) -> np.ndarray:
        """The sorted features of each passage."""
        return np.sort(
            np.hstack([self._strides[:-1], self._strides[1:]]).take(
                self._first_strides, axis=0
            )
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term counts in sparse COO format: passage indices, feature indices and counts."""
        is_run_start = np.ones(self.terms.shape, bool)
        is_run_start[:, 1:] = self.terms[:, 1:] != self.terms[:, :-1]
        run_starts = np.flatnonzero(is_run_start)
        return (
            run_starts // (2 * STRIDE_WORDS),
            self.terms.take(run_starts),
            np.diff(run_starts, append=self.terms.size),
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector. A term in both strides contributes ``4 * idf**2``."""
        squared_idf = np.square(idf).take(self.terms)
        cross_terms = np.einsum(
            "ij,ij->i", squared_idf[:, 1:], self.terms[:, 1:] == self.terms[:, :-1]
        )
        return np.sqrt(np.einsum("ij->i", squared_idf) + 2 * cross_terms).astype(
            np.float32
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the term counts by a matrix with one row per feature. Overlapping passages reuse stride sums."""
        sums = np.empty((len(self._strides), matrix.shape[1]), np.float32)
        step = _GATHER_BATCH_SIZE // STRIDE_WORDS
        for start in range(0, len(sums), step):
            chunk = slice(start, start + step)
            np.add.reduce(matrix.take(self._strides[chunk].T, axis=0), out=sums[chunk])
        sums[:-1] += sums[1:]
        return sums.take(self._first_strides, axis=0)

    def add_transposed_times(self, matrix: np.ndarray, into: np.ndarray) -> None:
        """Multiply the transposed term counts by a matrix with one row per passage, and add the result to ``into``.

        Features that occur in the same number of strides are batched together.
        """
        per_stride = np.zeros((len(self._strides), matrix.shape[1]), np.float32)
        per_stride[self._first_strides + 1] = matrix
        per_stride[:-1] += per_stride[1:]
        features = self._strides.ravel().astype(np.min_scalar_type(_BLANK_FEATURE))
        stride_idx = np.argsort(features, kind="stable") // STRIDE_WORDS
        counts = np.bincount(features, minlength=NUM_FEATURES)[:_BLANK_FEATURE]
        offsets = ragged.sizes_to_offsets(counts)
        seen_features = np.flatnonzero(counts)
        seen_features = seen_features[np.argsort(counts[seen_features], kind="stable")]
        for group_start, group_end in pairwise(
            ragged.run_offsets(counts[seen_features])
        ):
            group = seen_features[group_start:group_end]
            count = int(counts[seen_features[group_start]])
            postings = stride_idx[offsets[group] + np.arange(count)[:, None]]
            step = max(_GATHER_BATCH_SIZE // count, 1)
            for start in range(0, len(group), step):
                chunk = slice(start, start + step)
                rows = into.take(group[chunk], axis=0)
                rows += np.add.reduce(per_stride.take(postings[:, chunk], axis=0))
                into[group[chunk]] = rows


class Passages(TermCounts):
    """Texts split into overlapping passages of terms (lowercased runs of letters and digits).

    ``first_words`` holds each passage's start index in ``words``. Terms are deduplicated within each stride, so that
    a heavily repeated word can't dominate the passage.
    """

    def __init__(self, texts: pa.Array):
        self.words = words = extract_terms(texts)
        offsets = ragged.sizes_to_offsets(
            np.where(
                words.counts > 0, np.maximum(-(-words.counts // STRIDE_WORDS), 2), 0
            )
        )
        strides = np.full((offsets[-1], STRIDE_WORDS), _BLANK_FEATURE, np.int32)
        flat_idx = np.repeat(
            offsets[:-1] * STRIDE_WORDS - words.offsets[:-1], words.counts
        ) + np.arange(len(words))
        strides.put(flat_idx, (words.hashes % NUM_FEATURES).astype(np.int32))
        strides.sort()
        strides[:, 1:][strides[:, 1:] == strides[:, :-1]] = _BLANK_FEATURE
        super().__init__(strides, offsets)
        self.first_words = (
            words.offsets[self.owners]
            + STRIDE_WORDS * ragged.local_indices(offsets)[self._first_strides]
        )


@dataclass(frozen=True)
class LatentSpace:
    """Per-feature ``idf`` and ``loadings`` (the right singular vectors, with each feature's row scaled by its IDF)."""

    idf: np.ndarray
    loadings: np.ndarray

    def embed(self, passages: TermCounts) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        coordinates = passages.times(self.loadings)
        coordinates /= passages.norms(self.idf)[:, None]
        return coordinates


def extract_terms(texts: pa.Array) -> WordSpans:
    """Tokenise the texts into lowercase words, dropping punctuation."""
    return WordSpans(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
        ),
        _TERM_BYTES,
    )


def encode_texts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with encoded ``strides``, which all fitting functions accept to avoid tokenising again."""
    encoded_df = with_computed_columns(
        docs,
        "strides binary",
        lambda texts: {"strides": Passages(texts).encode()},
        text(),
    )
    return encoded_df.drop("text")


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature over the passages of all documents."""
    texts_df = docs.select("strides" if _is_encoded(docs.columns) else text())
    partial_counts_df = map_batches(
        texts_df, "feature long, passages long", _count_passages
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    counts = np.zeros(NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["passages"].to_numpy()
    idf = np.log((counts[_BLANK_FEATURE] + 2) / (counts + 1))
    idf[_BLANK_FEATURE] = 0
    return idf.astype(np.float32)


def fit_latent_space(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    power_iterations: int = 0,
    axes: np.ndarray = _NO_AXES,
) -> LatentSpace:
    """Fit a ``rank``-dimensional space to the passages of ``text``, scaling their Gram matrix terms by ``weight``.

    Pass ``axes`` from ``compute_principal_axes`` to include additional texts without reading them again.
    """
    components, _ = _randomized_svd(texts, idf, rank, power_iterations, axes)
    components *= idf[:, None]
    return LatentSpace(idf, components)


def compute_principal_axes(texts: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of the weighted passages, scaled by their singular values."""
    components, eigenvalues = _randomized_svd(texts, idf, rank, 0, _NO_AXES)
    components *= np.sqrt(np.maximum(eigenvalues, 0))
    return components


def _randomized_svd(
    texts: DataFrame,
    idf: np.ndarray,
    rank: int,
    power_iterations: int,
    axes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top right singular vectors and squared singular values of the combined passages and ``axes``.

    Multiplying a random basis by the Gram matrix approximates its range. A final pass projects the Gram matrix onto
    that range, and the eigenvectors of this small matrix rotate the basis to the singular vectors.
    """
    basis = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES + 1, rank + OVERSAMPLING), np.float32
    )
    for _ in range(power_iterations + 1):
        axes_projection = axes.T @ basis
        basis *= idf[:, None]
        _sum_over_tasks(
            texts, _multiply_by_gram_matrix, LatentSpace(idf, basis), into=basis
        )
        basis += axes @ axes_projection
        _orthonormalize(basis)
    axes_projection = axes.T @ basis
    gram_matrix = np.empty((basis.shape[1],) * 2, np.float32)
    _sum_over_tasks(
        texts,
        _project_gram_matrix,
        LatentSpace(idf, basis * idf[:, None]),
        into=gram_matrix,
    )
    eigenvalues, rotation = np.linalg.eigh(
        gram_matrix + axes_projection.T @ axes_projection
    )
    return basis @ rotation[:, : -rank - 1 : -1], eigenvalues[: -rank - 1 : -1]


def _is_encoded(columns: list[str]) -> bool:
    return "strides" in columns and "text" not in columns


def _with_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TermCounts]]:
    """Yield small batches of raw or encoded texts, each paired with its passages."""
    for batch in batches:
        if _is_encoded(batch.column_names):
            sub_batches = (
                batch[chunk]
                for chunk in slice_texts(batch["strides"], SLICE_BYTES // 2)
            )
            yield from (
                (docs, TermCounts.decode(docs["strides"])) for docs in sub_batches
            )
        else:
            yield from (
                (docs, Passages(docs["text"])) for docs in split_batches([batch])
            )


def _count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the passages that contain each feature. The padding feature stores the total passage count."""
    counts = np.zeros(NUM_FEATURES + 1, np.int64)
    for _, passages in _with_passages(batches):
        counts[:_BLANK_FEATURE] += np.bincount(
            passages.counts()[1], minlength=NUM_FEATURES + 1
        )[:_BLANK_FEATURE]
        counts[_BLANK_FEATURE] += len(passages)
    yield {"feature": np.flatnonzero(counts), "passages": counts[counts > 0]}


def _orthonormalize(basis: np.ndarray) -> None:
    """Orthonormalise the columns in place, zeroing redundant ones. Two passes suffice to correct rounding error."""
    for _ in range(2):
        eigenvalues, eigenvectors = np.linalg.eigh((basis.T @ basis).astype(np.float64))
        is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
        whitening = (
            eigenvectors
            * is_significant
            / np.sqrt(np.where(is_significant, eigenvalues, 1))
        ).astype(np.float32)
        for start in range(0, len(basis), _ROWS_PER_BLOCK):
            basis[start : start + _ROWS_PER_BLOCK] @= whitening


def _sum_over_tasks(
    texts: DataFrame,
    compute: Callable[..., np.ndarray],
    space: LatentSpace,
    into: np.ndarray,
) -> None:
    """Compute a partial matrix from each task's passages, sum them in row blocks and write the result to ``into``.

    The matrix size is independent of the passage count, so the input is coalesced to produce just one matrix per core.
    """
    sc = texts.sparkSession.sparkContext
    texts = texts.coalesce(sc.defaultParallelism)
    broadcast_space = sc.broadcast(space)

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        weighted_passages = (
            (passages, docs["weight"].to_numpy())
            for docs, passages in _with_passages(batches)
        )
        matrix = compute(broadcast_space.value, weighted_passages)
        for start in range(0, len(matrix), _ROWS_PER_BLOCK):
            yield {
                "first": [start],
                "rows": [
                    matrix[start : start + _ROWS_PER_BLOCK].astype(np.float32).tobytes()
                ],
            }

    schema = "first long, rows binary"
    into.fill(0)
    for start, rows in map_groups(
        map_batches(texts, schema, compute_blocks), "first", schema, _sum_blocks
    ).collect():
        into[start : start + _ROWS_PER_BLOCK] = np.frombuffer(rows, np.float32).reshape(
            -1, into.shape[1]
        )
    broadcast_space.destroy()


def _multiply_by_gram_matrix(
    space: LatentSpace, weighted_passages: Iterator[tuple[TermCounts, np.ndarray]]
) -> np.ndarray:
    product = np.zeros(space.loadings.shape)
    for passages, weights in weighted_passages:
        coordinates = passages.times(space.loadings)
        coordinates *= (
            weights[passages.owners] / passages.norms(space.idf) ** 2
        ).astype(np.float32)[:, None]
        passages.add_transposed_times(coordinates, into=product)
    product *= space.idf[:, None]
    return product


def _project_gram_matrix(
    space: LatentSpace, weighted_passages: Iterator[tuple[TermCounts, np.ndarray]]
) -> np.ndarray:
    product = np.zeros((space.loadings.shape[1],) * 2)
    for passages, weights in weighted_passages:
        coordinates = passages.times(space.loadings)
        coordinates *= (
            np.sqrt(weights)[passages.owners] / passages.norms(space.idf)
        ).astype(np.float32)[:, None]
        product += coordinates.T @ coordinates
    return product


def _sum_blocks(blocks: pa.RecordBatch) -> Columns:
    total = (
        text_bytes(blocks["rows"])[0]
        .view(np.float32)
        .reshape(len(blocks), -1)
        .sum(axis=0, dtype=np.float64)
    )
    return {"first": blocks["first"][:1], "rows": [total.astype(np.float32).tobytes()]}
