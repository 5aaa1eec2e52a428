"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Every document passage is compared with the items' passages by cosine similarity in a latent semantic space. Where the
similarity is high, the surrounding span of words is verified against the item: by their longest common subsequence
(LCS), which tolerates substitutions, insertions and deletions, and by whether the span contains the item's answer.

The benchmark is partitioned into blocks of bounded size, each with its own index, and each document scan broadcasts a
few indexes. The documents are shuffled only if several scans are needed, and then once, to join the earlier findings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from ledgerfold.llm import ragged
from ledgerfold.llm.documents import (
    DOC_KEYS,
    select_keyed_documents,
    apply_findings,
    text,
)
from ledgerfold.llm.latent_space import (
    STRIDE_WORDS,
    LatentSpace,
    Passages,
    encode_texts,
    fit_latent_space,
    compute_idf,
    compute_principal_axes,
    extract_terms,
)
from ledgerfold.llm.tasks import Columns, temp_column_name, with_computed_columns
from ledgerfold.llm.words import WordSpans, mix64, within
from ledgerfold.operators.relational import union_all
from ledgerfold.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, cosine: double, lcs_share: double, has_answer: boolean>>"
# Even the shortest text produces one passage, so it has the same weight as about this many bytes of a long text.
_PASSAGE_BYTES = 100
_PASSAGE_BATCH_SIZE = 1024
_SPAN_WORDS_PER_BATCH = 1 << 16
_WORD_SLOTS = 1 << 18
_POSITION_BITS = 64


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    The IDF and SVD are computed from all documents, and all are searched. The latent space of ``rank`` dimensions is
    that SVD updated with one benchmark block of about ``block_bytes``, which has the same weight as the whole corpus.
    A passage is a candidate if its cosine similarity is at least ``min_cosine`` times that of the item's own passage.
    Each scan broadcasts the indexes of ``blocks_per_scan`` blocks, each of which takes 128 KB per dimension.
    """

    rank: int = 128
    block_bytes: int = 128 << 10
    blocks_per_scan: int = 8
    min_cosine: float = 0.2


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a candidate as a leak. Case and punctuation are ignored.

    The LCS must have at least ``min_words`` words and cover ``min_share`` of the item, or ``min_share_with_answer`` of
    its question if the answer also appears nearby. An exact match of ``verbatim_words`` consecutive words is enough by
    itself. If an item has no answer, its last ``closing_words`` words serve as the answer and the rest as the question.
    """

    min_words: int = 6
    min_share: float = 0.7
    min_share_with_answer: float = 0.5
    verbatim_words: int = 13
    closing_words: int = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id``, ``cosine``, ``lcs_share`` and ``has_answer`` of each leaked item.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A null or empty text, on either side, matches
    nothing. Duplicate items count once, while distinct items with the same id or a null id are all searched for.
    """
    return _with_leaks(docs, "leaks", benchmark, retrieval, thresholds).withColumn(
        "leaks", sort_array("leaks")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return the documents in which ``find_leaks`` finds no leaks, with their columns unchanged."""
    leaks_col = temp_column_name("leaks")
    return (
        _with_leaks(docs, leaks_col, benchmark, retrieval, thresholds)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def common_subsequence_length(
    position_masks: dict[int, int], length: int, other: list[int]
) -> int:
    """Return the LCS length of two sequences, using Hyyrö's bit-parallel recurrence.

    The first sequence has ``length`` words, and ``position_masks`` maps each of them to a bitmask of its positions.
    """
    unmatched = full_mask = (1 << length) - 1
    for mask in filter(None, map(position_masks.get, other)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return length - unmatched.bit_count()


class Item:
    """A benchmark item, preprocessed for matching against spans of word hashes."""

    def __init__(
        self,
        item_id: int | None,
        words: np.ndarray,
        answer: np.ndarray,
        thresholds: LeakThresholds,
    ):
        self.item_id = item_id
        self._words = words
        self._evidence = thresholds
        fallback_answer = (
            words[:0] if len(answer) else words[-thresholds.closing_words :]
        )
        self._answer = answer.tobytes() or fallback_answer.tobytes()
        self._enough_with_answer = len(
            fallback_answer
        ) + thresholds.min_share_with_answer * (len(words) - len(fallback_answer))
        self.reach = len(words) + len(answer)
        self.shortest_paraphrase = min(
            int(thresholds.min_share * len(words)), self._enough_with_answer
        )
        self._places: dict[int, int] = {}
        for position, word in enumerate(words.tolist()):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def check(self, span: np.ndarray) -> tuple[float, bool] | None:
        """Return the item's LCS coverage and whether the span contains the answer, or None if there is no leak."""
        thresholds = self._evidence
        lcs_length = common_subsequence_length(
            self._places, len(self._words), span.tolist()
        )
        if lcs_length < thresholds.min_words:
            return None
        span_bytes = span.tobytes()
        lcs_share = lcs_length / len(self._words)
        has_answer = self._answer in span_bytes
        is_paraphrase = lcs_share >= thresholds.min_share or (
            has_answer and lcs_length >= self._enough_with_answer
        )
        if is_paraphrase or (
            lcs_length >= thresholds.verbatim_words and self._has_run_in(span_bytes)
        ):
            return lcs_share, has_answer
        return None

    def _has_run_in(self, span_bytes: bytes) -> bool:
        ngrams = np.lib.stride_tricks.sliding_window_view(
            self._words, self._evidence.verbatim_words
        )
        return any(ngram.tobytes() in span_bytes for ngram in ngrams)


class BenchmarkIndex:
    """A search index over one block of benchmark items, with their passages embedded in a latent space."""

    def __init__(
        self,
        block: pa.Table,
        space: LatentSpace,
        min_cosine: float,
        thresholds: LeakThresholds,
    ):
        passages = Passages(block["text"].combine_chunks())
        word_hashes = map(
            _split_word_hashes,
            (passages.words, extract_terms(block["answer"].combine_chunks())),
        )
        self._items = [
            Item(*item, thresholds)
            for item in zip(block["item_id"].to_pylist(), *word_hashes)
        ]
        self._reaches = np.array([item.reach for item in self._items])
        self._shortest_paraphrases = np.array(
            [item.shortest_paraphrase for item in self._items]
        )
        self._lengths = passages.words.counts
        self._places = _build_position_masks(passages.words)
        self._space = space
        self._owners = passages.owners
        self._evidence = thresholds
        embeddings = space.embed(passages)
        self_similarities = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-6)
        self._directions = embeddings.T / self_similarities
        self._thresholds = min_cosine * self_similarities

    def search(self, passages: Passages) -> list[list[tuple]]:
        """Return the leaks in each document, keeping the best match per item."""
        words = passages.words
        best_matches = [{} for _ in passages.words.counts]
        for doc_index, item_index, cosine, start, end in self._stretches(passages):
            if result := self._items[item_index].check(words.hashes[start:end]):
                best_matches[doc_index][item_index] = max(
                    best_matches[doc_index].get(item_index, ()), (*result, cosine)
                )
        return [
            [
                (self._items[item_index].item_id, cosine, lcs_share, has_answer)
                for item_index, (lcs_share, has_answer, cosine) in leaks.items()
            ]
            for leaks in best_matches
        ]

    def _stretches(
        self, passages: Passages
    ) -> Iterator[tuple[int, int, float, int, int]]:
        """Yield the document index, item index, cosine and span bounds of each candidate that passes the prefilter."""
        words = passages.words
        for rows, item_indices, cosines in self._candidates(passages):
            doc_indices, passage_starts, context_sizes = (
                passages.owners[rows],
                passages.first_words[rows],
                self._reaches[item_indices],
            )
            starts = np.maximum(
                passage_starts - context_sizes, words.offsets[doc_indices]
            )
            ends = np.minimum(
                passage_starts + 2 * STRIDE_WORDS + context_sizes,
                words.offsets[doc_indices + 1],
            )
            for chunk in ragged.slice_by_budget(ends - starts, _SPAN_WORDS_PER_BATCH):
                passes_prefilter = self._may_leak(
                    words.hashes, item_indices[chunk], starts[chunk], ends[chunk]
                )
                yield from zip(
                    *(
                        column[chunk][passes_prefilter].tolist()
                        for column in (doc_indices, item_indices, cosines, starts, ends)
                    )
                )

    def _may_leak(
        self,
        hashes: np.ndarray,
        numbers: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Flag spans with enough of their item's words for a paraphrase, or enough in a row for a verbatim match.

        ``numbers`` holds each span's item index. No other span can pass ``Item.check``, and hash collisions can only
        cause false positives.
        """
        lengths = ends - starts
        offsets = ragged.sizes_to_offsets(lengths)
        positions = np.arange(offsets[-1])
        words = hashes.take(np.repeat(starts - offsets[:-1], lengths) + positions)
        masks = self._places.take(
            _hash_slots(words + np.repeat(mix64(numbers), lengths))
        )
        matched_bits = np.unpackbits(
            np.bitwise_or.reduceat(masks, offsets[:-1]).view(np.uint8)
        ).reshape(-1, _POSITION_BITS)
        lcs_upper_bound = matched_bits.sum(axis=1, dtype=np.int64) + np.maximum(
            self._lengths[numbers] - _POSITION_BITS, 0
        )
        continues_run = masks & np.roll(masks << 1 | masks >> _POSITION_BITS - 1, 1)
        run_lengths = (
            positions + 1 - np.maximum.accumulate(np.where(continues_run, 0, positions))
        )
        has_run = (
            ragged.segment_sums(run_lengths >= self._evidence.verbatim_words, offsets)
            > 0
        )
        return has_run | (lcs_upper_bound >= self._shortest_paraphrases[numbers])

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of passage indices, item indices and cosines for the pairs that meet the similarity threshold.

        The cosine is between a passage's TF-IDF vector and an item's passage projected onto the latent space.
        """
        embeddings = self._space.embed(passages)
        for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
            cosines = embeddings[start : start + _PASSAGE_BATCH_SIZE] @ self._directions
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= self._thresholds), max(cosines.shape[1], 1)
            )
            yield start + rows, self._owners[columns], cosines[rows, columns]


class _BenchmarkIndexBuilder:
    """Builds an index for any benchmark block, reusing corpus statistics that are computed once."""

    def __init__(
        self, docs: DataFrame, retrieval: RetrievalConfig, thresholds: LeakThresholds
    ):
        self._spark = docs.sparkSession
        self._retrieval = retrieval
        self._evidence = thresholds
        texts = docs.select(text()).withColumn(
            "size", greatest(octet_length("text"), lit(_PASSAGE_BYTES))
        )
        encoded = materialize(encode_texts(texts))
        self._idf = compute_idf(encoded)
        weight = lit(1 / (encoded.select(F.sum("size")).first()[0] or 1))
        self._axes = compute_principal_axes(
            encoded.select("strides", weight.alias("weight")), self._idf, retrieval.rank
        )

    def broadcast(self, block: pa.Table) -> Broadcast:
        """Build the block's index and broadcast it to the executors."""
        block_df = self._spark.createDataFrame(block.select(["text"])).withColumn(
            "weight", lit(1 / block["text"].nbytes)
        )
        space = fit_latent_space(
            block_df.coalesce(1), self._idf, self._retrieval.rank, axes=self._axes
        )
        index = BenchmarkIndex(block, space, self._retrieval.min_cosine, self._evidence)
        return self._spark.sparkContext.broadcast(index)


def _with_leaks(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    retrieval: RetrievalConfig,
    thresholds: LeakThresholds,
) -> DataFrame:
    blocks = _partition_benchmark(benchmark, retrieval.block_bytes)
    blocks_per_scan = retrieval.blocks_per_scan
    if not blocks:
        return docs.withColumn(name, array().cast(_LEAKS_SCHEMA))
    index_builder = _BenchmarkIndexBuilder(docs, retrieval, thresholds)
    schema = f"{name} {_LEAKS_SCHEMA}"
    findings = []

    def broadcast_indexes(start: int) -> list[Broadcast]:
        arrow_blocks = (
            block.toArrow() for block in blocks[start : start + blocks_per_scan]
        )
        return [index_builder.broadcast(block) for block in arrow_blocks if len(block)]

    for indexes in map(
        broadcast_indexes, range(blocks_per_scan, len(blocks), blocks_per_scan)
    ):
        scan_results = with_computed_columns(
            select_keyed_documents(docs),
            schema,
            partial(_search_indexes, name, indexes),
            col("text"),
        )
        findings.append(
            materialize(scan_results.select(*DOC_KEYS, explode(name).alias("leak")))
        )
        for index in indexes:
            index.destroy()
    last_scan = partial(_search_indexes, name, broadcast_indexes(0))
    if not findings:
        return with_computed_columns(docs, schema, last_scan, text())
    previous_leaks = (
        union_all(*findings).groupBy(*DOC_KEYS).agg(collect_set("leak").alias("leaks"))
    )
    return apply_findings(docs, previous_leaks, schema, last_scan)


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of about ``block_bytes`` bytes."""
    answer = (
        make_valid_utf8(col("answer").cast("string"))
        if "answer" in benchmark.columns
        else lit("")
    )
    items = benchmark.select(
        col("item_id").cast("long"), text(), answer.alias("answer")
    ).filter(col("text") != "")
    num_blocks = -(
        -_total_text_bytes(items.select(concat_ws("", "text", "answer").alias("text")))
        // block_bytes
    )
    return [
        items.filter(pmod(xxhash64("*"), lit(num_blocks)) == i).distinct()
        for i in range(num_blocks)
    ]


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.select(F.sum(octet_length("text"))).first()[0] or 0


def _build_position_masks(words: WordSpans) -> np.ndarray:
    """Build a hash table from (item, word) to a bitmask of the word's positions, which wrap around for long items."""
    table = np.zeros(_WORD_SLOTS, np.uint64)
    positions = (ragged.local_indices(words.offsets) % _POSITION_BITS).astype(np.uint64)
    np.bitwise_or.at(
        table,
        _hash_slots(within(words.owners, words.hashes)),
        np.uint64(1) << positions,
    )
    return table


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WORD_SLOTS - 1)


def _split_word_hashes(words: WordSpans) -> list[np.ndarray]:
    return [words.hashes[start:end] for start, end in pairwise(words.offsets)]


def _search_indexes(
    name: str,
    indexes: list[Broadcast],
    texts: pa.Array,
    previous_leaks: pa.ListArray | None = None,
) -> Columns:
    passages = Passages(texts)
    results = [index.value.search(passages) for index in indexes]
    if previous_leaks is not None:
        results.append(
            [
                [tuple(leak.values()) for leak in leaks or ()]
                for leaks in previous_leaks.to_pylist()
            ]
        )
    return {
        name: [
            [leak for leaks in results for leak in leaks[row]]
            for row in range(len(texts))
        ]
    }
