"""Pack tokenized documents into training sequences with harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the sequence capacity belongs to size class k, and a sequence holds
exactly k pieces of that class. Each task therefore needs only one open sequence per class and packs its partition in
a streaming fashion, with no shuffle or coordination.

To limit padding, a document is split at slot sizes until the remainder nearly fills a slot. Sequences still open at
the end of a partition are concatenated and re-chunked.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft, spark_partition_id

from ledgerfold.llm import ragged
from ledgerfold.llm.documents import doc_id, text
from ledgerfold.llm.tasks import Columns, map_batches, split_batches
from ledgerfold.llm.token_ids import ID_TYPE, shared_encoder

_ENCODE_BATCH_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Sequences hold ``capacity`` tokens, and ``end_id`` is appended to each document.

    ``max_padding`` is the padding allowed in the slot of a document's last piece, as a fraction of the document's
    length. If it is infinite, only documents longer than a sequence are split when assigning size classes. With
    ``short_sequences``, sequences whose length is a power of two are not padded, and each task splits its final
    remainder into such lengths.
    """

    capacity: int = 4096
    end_id: int = 2
    padding_id: int = 0
    max_padding: float = 0.01
    short_sequences: bool = True

    def __post_init__(self):
        if self.capacity < 1 or self.max_padding < 0:
            raise ValueError(
                "The capacity must be positive, and the padding must not be negative"
            )

    def padded_length(self, length: int) -> int:
        """Return the length after padding of a sequence with ``length`` tokens."""
        return (
            length
            if self.short_sequences and length.bit_count() == 1
            else self.capacity
        )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        doc_id, doc_tokens, start, ids = self
        return Piece(doc_id, doc_tokens, start, ids[:length]), Piece(
            doc_id, doc_tokens, start + length, ids[length:]
        )


def pack_pieces(
    docs: DataFrame, tokenizer_file: str | Path, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    Returns ``doc_id``, ``doc_tokens``, the piece's ``start`` in its document, its ``length``, its ``ids`` as
    little-endian 32-bit integers, its ``sequence_id`` and its ``offset`` in that sequence. Sequence ids are not
    consecutive, and the packing depends on the input partitioning. A null or empty text yields only ``end_id``. Rows
    with duplicate or null ids are all packed, and other columns are ignored.
    """
    schema = "doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"
    return _pack(docs, tokenizer_file, config, schema, _to_piece_rows)


def pack_sequences(
    docs: DataFrame, tokenizer_file: str | Path, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents as in ``pack_pieces``, returning one row per training sequence.

    Returns ``sequence_id``, the padded ``input_ids``, and ``piece_lengths`` for building attention masks.
    """
    schema = "sequence_id long, input_ids array<int>, piece_lengths array<int>"
    return _pack(
        docs, tokenizer_file, config, schema, partial(_to_sequence_rows, config)
    )


def pack_harmonic(
    documents: Iterable[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents. There are at most ``2 * sqrt(capacity)`` size classes and open sequences."""
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    for document in documents:
        for piece in _split_into_slots(document, config):
            num_slots = config.capacity // len(piece.ids)
            open_sequences[num_slots].append(piece)
            if len(open_sequences[num_slots]) == num_slots:
                yield open_sequences.pop(num_slots)
    yield from _concat_and_chunk(
        [piece for pieces in open_sequences.values() for piece in pieces], config
    )


def _split_into_slots(remainder: Piece, config: PackingConfig) -> Iterator[Piece]:
    padding_limit = config.max_padding * remainder.doc_tokens
    while (
        not (num_slots := config.capacity // len(remainder.ids))
        or config.capacity // num_slots - len(remainder.ids) > padding_limit
    ):
        piece, remainder = remainder.split(config.capacity // (num_slots + 1))
        yield piece
    yield remainder


def _concat_and_chunk(
    pieces: list[Piece], config: PackingConfig
) -> Iterator[list[Piece]]:
    remaining_tokens = sum(len(piece.ids) for piece in pieces)
    while remaining_tokens:
        free_space = min(remaining_tokens, config.capacity)
        if free_space < config.capacity and config.short_sequences:
            free_space = 1 << (free_space.bit_length() - 1)
        remaining_tokens -= free_space
        sequence = []
        while free_space:
            piece, remainder = pieces.pop().split(free_space)
            if len(remainder.ids):
                pieces.append(remainder)
            sequence.append(piece)
            free_space -= len(piece.ids)
        yield sequence


def _pack(
    docs: DataFrame,
    tokenizer_file: str | Path,
    config: PackingConfig,
    schema: str,
    to_rows: Callable,
) -> DataFrame:
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sequences = pack_harmonic(
            _tokenize(tokenizer_json, config.end_id, batches), config
        )
        next_id = 0
        while sequence_batch := list(
            islice(sequences, _TOKENS_PER_BATCH // config.capacity + 1)
        ):
            yield to_rows(next_id + np.arange(len(sequence_batch)), sequence_batch)
            next_id += len(sequence_batch)

    # Sort within partitions so that a retried task produces the same sequences.
    sorted_docs = docs.select(doc_id(), text()).sortWithinPartitions("doc_id", "text")
    id_offset = shiftleft(spark_partition_id().cast("long"), 32)
    return map_batches(sorted_docs, schema, pack_partition).withColumn(
        "sequence_id", id_offset + col("sequence_id")
    )


def _tokenize(
    tokenizer_json: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in split_batches(batches, _ENCODE_BATCH_BYTES):
        for document_id, ids in zip(
            batch["doc_id"].to_pylist(),
            shared_encoder(tokenizer_json.value).encode(batch["text"]),
        ):
            yield Piece(document_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))


def _to_piece_rows(sequence_ids: np.ndarray, sequences: list[list[Piece]]) -> Columns:
    doc_ids, doc_tokens, starts, ids = zip(
        *(piece for sequence in sequences for piece in sequence)
    )
    lengths = [len(token_ids) for token_ids in ids]
    piece_offsets = ragged.sizes_to_offsets([len(sequence) for sequence in sequences])
    sequence_indices = ragged.owners(piece_offsets)
    token_offsets = ragged.sizes_to_offsets(lengths)
    return {
        "doc_id": doc_ids,
        "doc_tokens": doc_tokens,
        "start": starts,
        "length": lengths,
        "ids": [token_ids.tobytes() for token_ids in ids],
        "sequence_id": sequence_ids[sequence_indices],
        "offset": token_offsets[:-1] - token_offsets[piece_offsets[sequence_indices]],
    }


def _to_sequence_rows(
    config: PackingConfig, sequence_ids: np.ndarray, sequences: list[list[Piece]]
) -> Columns:
    lengths = [[len(piece.ids) for piece in sequence] for sequence in sequences]
    offsets = ragged.sizes_to_offsets(
        [config.padded_length(sum(piece_lengths)) for piece_lengths in lengths]
    )
    input_ids = np.full(offsets[-1], config.padding_id, np.int32)
    for offset, piece_lengths, sequence in zip(offsets, lengths, sequences):
        input_ids[offset : offset + sum(piece_lengths)] = np.concatenate(
            [piece.ids for piece in sequence]
        )
    return {
        "sequence_id": sequence_ids,
        "input_ids": ragged.to_lists(input_ids, offsets),
        "piece_lengths": lengths,
    }
