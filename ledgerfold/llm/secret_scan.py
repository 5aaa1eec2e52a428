"""Detect and redact credentials and payment details in text.

An Aho-Corasick automaton finds the keywords of all detectors in one pass. Each detector's regex runs only at its
keyword hits, as an anchored match. A match is reported if it passes the detector's validation, which for most formats
verifies an embedded checksum. The scan requires no shuffle.
"""

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerfold.llm.documents import text
from ledgerfold.llm.tasks import Columns, with_computed_columns

# Keywords are matched against a normalised copy of the text. The first table lowercases A-Z and maps every digit to 0.
# The second maps every lowercase hex digit to 0, so that keys without a prefix can also be found by keyword.
NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    string.ascii_lowercase.encode() + b"0" * 10,
)
HEX_TRANSLATION_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of secret.

    Once normalised, every match of ``pattern`` must contain one of the ``keywords`` at character offset ``lead``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    simplification: bytes = NORMALISATION_TABLE
    lead: int = 0


class SecretSpan(NamedTuple):
    """The location of a secret in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def has_crc32_suffix(match: re.Match) -> bool:
    """Check that a token's second capture group is the base62-encoded CRC-32 of the first."""
    expected_crc = sum(
        _BASE62.index(digit) * 62**power
        for power, digit in enumerate(reversed(match[2]))
    )
    return expected_crc == zlib.crc32(match[1].encode())


def has_luhn_digit(match: re.Match) -> bool:
    """Check that a card number ends in a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def has_mod97_digits(match: re.Match) -> bool:
    """Check that an IBAN has valid mod-97 check digits (ISO 13616)."""
    iban = match[0].replace(" ", "")
    number = int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
    return len(iban) >= 15 and number % 97 == 1


BASE_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    Detector("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    Detector(
        "hex", ("0" * 32,), r"[0-9a-f]{32,}", simplification=HEX_TRANSLATION_TABLE
    ),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "checked_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})\b",
        has_crc32_suffix,
    ),
    Detector(
        "card",
        ("0" * 15, "0000 0000", "0000-0000"),
        r"\b[2-6]\d{3}(?:\d{11,12}|([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{5})\b",
        has_luhn_digit,
    ),
    Detector(
        "iban",
        tuple(f"{letter}00" for letter in string.ascii_lowercase),
        r"\b[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)\b",
        has_mod97_digits,
        lead=1,
    ),
    Detector(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]{0,16}PRIVATE KEY)-----[A-Za-z0-9+/=\s]+-----END \1-----",
    ),
)


class SecretScanner:
    """Scans text for secrets using the detectors' compiled patterns and keyword automata."""

    def __init__(self, detectors: Sequence[Detector] = DETECTORS):
        self._detectors = tuple(detectors)
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._automata = {
            detector.simplification: ahocorasick.Automaton() for detector in detectors
        }
        for detector_idx, detector in enumerate(detectors):
            automaton = self._automata[detector.simplification]
            for keyword in detector.keywords:
                automaton.add_word(
                    keyword,
                    [
                        *automaton.get(keyword, []),
                        (detector_idx, len(keyword) - 1 + detector.lead),
                    ],
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, content: str) -> list[SecretSpan]:
        """Find each detector's leftmost non-overlapping matches and return those that pass validation.

        Results are sorted by start offset, then by detector order.
        """
        spans, resume_at = [], [0] * len(self._detectors)
        for start, detector_idx in sorted(self._hits(content)):
            if start >= resume_at[detector_idx] and (
                match := self._patterns[detector_idx].match(content, start)
            ):
                resume_at[detector_idx] = match.end()
                if self._detectors[detector_idx].is_valid(match):
                    spans.append(
                        SecretSpan(
                            self._detectors[detector_idx].kind, start, match.end()
                        )
                    )
        return spans

    def redact(self, content: str) -> str:
        """Replace each secret with ``[kind]``. Overlapping secrets are merged into the first one's placeholder."""
        parts, cursor = [], 0
        for kind, start, end in self.scan(content):
            if start >= cursor:
                parts += [content[cursor:start], f"[{kind}]"]
            cursor = max(cursor, end)
        return "".join(parts) + content[cursor:]

    def _hits(self, content: str) -> Iterator[tuple[int, int]]:
        ascii_bytes = content.encode("ascii", "replace")
        for translation_table, automaton in self._automata.items():
            for end_idx, candidates in automaton.iter(
                ascii_bytes.translate(translation_table).decode("ascii")
            ):
                for detector_idx, distance_to_start in candidates:
                    yield end_idx - distance_to_start, detector_idx


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding, sorted by start, then by detector order.

    Offsets are in code points and ``end`` is exclusive. Findings of different kinds may overlap. A null text yields
    an empty array.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_computed_columns(docs, schema, partial(_scan_batch, detectors), text())


def redact_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Replace each secret in ``text`` with a ``[kind]`` placeholder. Nulls are preserved."""
    return with_computed_columns(
        docs, "text string", partial(_redact_batch, detectors), text()
    )


def _scan_batch(detectors: Sequence[Detector], texts: pa.Array) -> Columns:
    scanner = SecretScanner(detectors)
    return {"secrets": [scanner.scan(content or "") for content in texts.to_pylist()]}


def _redact_batch(detectors: Sequence[Detector], texts: pa.Array) -> Columns:
    scanner = SecretScanner(detectors)
    return {
        "text": [content and scanner.redact(content) for content in texts.to_pylist()]
    }
