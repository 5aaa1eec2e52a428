"""Surface-level text features that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from ledgerfold.llm import ragged
from ledgerfold.llm.words import WordSpans, translate, within

# Byte classes whose relative frequencies are used as signals. Non-ASCII bytes count as lowercase.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\v\f\r",
    "line_ends": "\n",
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "symbols": "#*$%&",
    "markup": "|<>{}[]\\",
}
_KIND_OF_BYTE = bytes(
    next(
        (
            class_idx
            for class_idx, chars in enumerate(_BYTE_KINDS.values())
            if chr(byte) in chars
        ),
        len(_BYTE_KINDS),
    )
    for byte in range(256)
)
_SENTENCE_ENDS = np.frombuffer(b".?\"'", np.uint8)
_SHORT_WORD_BYTES = 3

SIGNALS = (
    *_BYTE_KINDS,
    "other_bytes",
    "log_words",
    "log_word_length",
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_phrases",
    "ends_sentence",
)


def compute_signals(texts: pa.Array) -> np.ndarray:
    """Compute one feature vector per text, in ``SIGNALS`` order.

    All features except the log-scaled ones are in [0, 1]. An empty or null text yields all zeros.
    """
    words = WordSpans(texts)
    n_classes = len(_BYTE_KINDS) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, np.diff(words.byte_offsets)
    )
    bin_indices += translate(words.data, _KIND_OF_BYTE)
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    word_lengths = words.ends - words.starts
    hashes = within(words.owners, words.hashes)
    _, first_occurrences = ragged.find_duplicates(hashes)
    word_counts = [
        ragged.segment_sums(word_lengths <= _SHORT_WORD_BYTES, words.offsets),
        np.bincount(words.owners[first_occurrences], minlength=len(texts)),
        ragged.segment_sums(~ragged.run_starts(hashes), words.offsets),
        words.repeated_word_counts(4),
    ]
    ends_sentence = np.zeros(len(texts))
    last_word_indices = words.offsets[1:][words.counts > 0] - 1
    ends_sentence[words.counts > 0] = np.isin(
        words.data[words.ends[last_word_indices] - 1], _SENTENCE_ENDS
    )

    n_words = np.maximum(words.counts, 1)
    columns = [
        byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
        np.log1p(words.counts),
        np.log1p(ragged.segment_sums(word_lengths, words.offsets) / n_words),
        *(count / n_words for count in word_counts),
        ends_sentence,
    ]
    return np.column_stack(columns).astype(np.float32)
