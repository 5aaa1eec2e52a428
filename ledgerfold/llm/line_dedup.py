"""Deduplicate lines shared by many documents, such as menus, footers and licence notices.

Lines are shuffled only as 128-bit hashes. These are range-partitioned and sorted by hash, document and position, so
each task can identify a line's first occurrence in a single streaming pass. The result is one compressed bitmap per
affected document, which can be stored and applied to the texts later.

To limit skew, lines that are already frequent within an input batch are marked as duplicates map-side, and only their
first few documents go to the original hash range. Even the most common line adds only a few rows per batch to it.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, collect_set, desc, shiftright

from ledgerfold.llm import ragged
from ledgerfold.llm.documents import DOC_KEYS, select_keyed_documents, apply_findings
from ledgerfold.llm.tasks import Columns, map_batches, shuffle_partitions, split_batches
from ledgerfold.llm.words import WHITESPACE, mix64, split_lines

MIN_CHARS = 40
MIN_DOCUMENTS = 5

# ``high`` and ``low`` form the hash. ``settled`` marks known duplicates, which are salted to avoid hot partitions.
_LINES_SCHEMA = (
    "high long, low long, id long, tag long, position int, n_lines int, settled boolean"
)
_SORT_KEYS = [
    ("high", "ascending"),
    ("low", "ascending"),
    ("id", "descending"),
    ("position", "ascending"),
]


def drop_common_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    with_counts: bool = True,
) -> DataFrame:
    """Drop common lines from ``text``, keeping each only in the document with the largest id that contains it.

    Lines are split on ``\\n`` and compared after ASCII whitespace trimming and ASCII lowercasing. A normalised line is
    common if it has at least ``min_chars`` code points and occurs under at least ``min_documents`` distinct ids. Rows
    with the same id count once, and all keep the line if theirs is the largest id. A null id sorts lowest.

    ``with_counts`` adds ``n_lines`` (the original line count) and ``n_dropped``. A null or empty text counts as one
    empty line and is left unchanged.
    """
    return apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars, min_documents), with_counts
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the key and a zlib-compressed ``keep`` bitmap (one bit per line) for each document with lines to drop."""
    lines_df = map_batches(
        select_keyed_documents(docs),
        _LINES_SCHEMA,
        partial(_hash_and_dedup_locally, min_chars, min_documents),
    )
    # Hashes are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = shuffle_partitions(docs.sparkSession)
    partition_id = shiftright(
        (shiftright("high", 32) + (1 << 31)) * n_partitions, 32
    ).cast("int")
    sort_cols = [
        asc(name) if direction == "ascending" else desc(name)
        for name, direction in _SORT_KEYS
    ]
    sorted_df = lines_df.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(*sort_cols)

    duplicates_df = map_batches(
        sorted_df,
        "id long, tag long, position int, n_lines int",
        partial(_stream_duplicate_lines, min_documents),
    )
    positions_df = duplicates_df.groupBy(*DOC_KEYS, "n_lines").agg(
        collect_set("position").alias("positions")
    )
    return map_batches(
        positions_df, "id long, tag long, keep binary", partial(map, _to_bitmaps)
    )


def apply_keep_bitmaps(
    docs: DataFrame, bitmaps_df: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter each document's lines using its keep bitmap."""
    count_fields = ", n_lines long, n_dropped long" if with_counts else ""
    return apply_findings(docs, bitmaps_df, f"text string{count_fields}", _filter_lines)


def _hash_and_dedup_locally(
    min_chars: int, min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for docs in filter(len, batches):
        lines = pa.concat_batches(
            [_hash_lines(chunk, min_chars) for chunk in split_batches([docs])]
        ).sort_by(_SORT_KEYS)
        rank, _ = _rank_documents(lines)
        is_duplicate = rank >= min_documents
        salt = np.where(
            is_duplicate,
            mix64(mix64(lines["id"].to_numpy()) + mix64(lines["tag"].to_numpy())),
            0,
        ).view(np.int64)
        columns = dict(zip(lines.column_names, lines.columns))
        yield columns | {
            "high": lines["high"].to_numpy() ^ salt,
            "settled": is_duplicate,
        }


def _hash_lines(docs: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    lines, offsets = split_lines(docs["text"])
    keys = pc.ascii_lower(pc.ascii_trim(lines, WHITESPACE))
    long_enough = pc.utf8_length(keys).to_numpy() >= min_chars
    digests = map(
        xxhash.xxh3_128_digest,
        keys.filter(long_enough).cast(pa.large_binary()).to_pylist(),
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    doc_idx = ragged.owners(offsets)[long_enough]
    return pa.record_batch(
        {
            "high": high,
            "low": low,
            "id": docs["id"].take(doc_idx),
            "tag": docs["tag"].take(doc_idx),
            "position": ragged.local_indices(offsets)[long_enough],
            "n_lines": np.diff(offsets)[doc_idx],
        }
    )


def _rank_documents(lines: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted line's zero-based dense rank by id within its hash, and that hash's distinct id count."""
    high, low, ids = (lines[name].to_numpy() for name in ("high", "low", "id"))
    hash_offsets = ragged.run_offsets(high, low)
    global_rank = np.cumsum(ragged.run_starts(high, low, ids))
    rank = global_rank - np.repeat(
        global_rank[hash_offsets[:-1]], np.diff(hash_offsets)
    )
    return rank, np.repeat(rank[hash_offsets[1:] - 1] + 1, np.diff(hash_offsets))


def _stream_duplicate_lines(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the lines to drop, possibly repeated. Only the last hash's first documents carry over between batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        lines = pa.concat_batches([*carryover, batch])
        rank, doc_counts = _rank_documents(lines)
        yield lines.filter(
            pc.or_(
                lines["settled"], pa.array((rank > 0) & (doc_counts >= min_documents))
            )
        )
        last_hash_start = int(
            ragged.run_offsets(lines["high"].to_numpy(), lines["low"].to_numpy())[-2]
        )
        carryover = [
            lines[last_hash_start:].filter(rank[last_hash_start:] < min_documents)
        ]


def _to_bitmaps(docs: pa.RecordBatch) -> Columns:
    positions, offsets = ragged.from_lists(docs["positions"])
    byte_offsets = ragged.sizes_to_offsets((docs["n_lines"].to_numpy() + 7) // 8)
    keep_mask = np.ones(8 * byte_offsets[-1], bool)
    keep_mask[8 * byte_offsets[ragged.owners(offsets)] + positions.to_numpy()] = False
    bitmaps = np.split(np.packbits(keep_mask), byte_offsets[1:])[:-1]
    return {
        "id": docs["id"],
        "tag": docs["tag"],
        "keep": [zlib.compress(bitmap, 1) for bitmap in bitmaps],
    }


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> Columns:
    lines, offsets = split_lines(texts)
    n_lines = np.diff(offsets)
    keep_mask = np.ones(len(lines), bool)
    for start, count, bitmap in zip(offsets, n_lines, bitmaps.to_pylist()):
        if bitmap:
            keep_mask[start : start + count] = np.unpackbits(
                np.frombuffer(zlib.decompress(bitmap), np.uint8), count=count
            )
    n_kept = ragged.segment_sums(keep_mask, offsets)
    filtered = pc.binary_join(
        ragged.to_lists(lines.filter(keep_mask), ragged.sizes_to_offsets(n_kept)),
        pa.scalar("\n", lines.type),
    )
    return {
        "text": pc.if_else(texts.is_valid(), filtered, None),
        "n_lines": n_lines,
        "n_dropped": n_lines - n_kept,
    }
