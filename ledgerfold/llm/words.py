"""Vectorized word splitting, line splitting and 64-bit hashing for Arrow string arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerfold.llm import ragged

WHITESPACE = " \t\n\v\f\r"
NON_WHITESPACE_MASK = bytes(chr(byte) not in WHITESPACE for byte in range(256))

# Must be odd to be invertible modulo 2**64.
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans:
    """Word boundaries for an array of texts. A word is a maximal run of bytes flagged in ``word_byte_mask``.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated UTF-8 of all texts. ``offsets`` delimits
    each text's words. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, word_byte_mask: bytes = NON_WHITESPACE_MASK):
        self.data, self.byte_offsets = text_bytes(texts)
        is_word_byte = translate(self.data, word_byte_mask).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return ragged.owners(self.offsets)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(window_size, len(self) + window_size)
            <= np.repeat(self.offsets[1:], self.counts)
        )

    def rolling_hashes(
        self, starts: np.ndarray, ends: np.ndarray, base: int = ROLLING_HASH_BASE
    ) -> np.ndarray:
        """Return the Rabin-Karp hash of each word range ``[start, end)``.

        The hash is a polynomial in ``base`` over the word hashes. It is computed from the difference of two prefix
        sums, so the cost is independent of window size.
        """
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self)), out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * _powers(
            pow(base, -1, 1 << 64), len(self)
        )[starts]

    def repeated_word_counts(self, window_size: int) -> np.ndarray:
        """Count each text's words that are covered by a window of ``window_size`` words repeated within that text."""
        starts = self.window_starts(window_size)
        is_duplicate, _ = ragged.find_duplicates(
            within(
                self.owners[starts], self.rolling_hashes(starts, starts + window_size)
            )
        )
        return ragged.segment_sums(
            ragged.interval_mask(
                len(self), starts[is_duplicate], starts[is_duplicate] + window_size
            ),
            self.offsets,
        )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ``\\n`` and return the flattened lines with per-text offsets. A null text yields one empty line."""
    return ragged.from_lists(pc.split_pattern(texts.fill_null(""), "\n"))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null texts are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``text_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def translate(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(lookup_table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def within(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their group ids, so that equal hashes match only within the same group."""
    return hashes + mix64(group_ids)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64)
    )

    long_spans = np.flatnonzero(lengths > 8)
    offsets = ragged.sizes_to_offsets((lengths[long_spans] - 1) // 8)
    span_ids = long_spans[ragged.owners(offsets)]
    byte_offsets = 8 * (ragged.local_indices(offsets) + 1)
    tail_chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += ragged.segment_sums(
        mix64(mix64(tail_chunks) + mix64(byte_offsets)), offsets
    )
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base**0`` through ``base**(count - 1)``, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)
