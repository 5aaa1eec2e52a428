"""Tests for the secret scanner's keyword prefilter against a full regex scan. All secrets are fake test values."""

import random
import re
import string
import zlib

import pytest

from ledgerfold.llm.secret_scan import (
    BASE_DETECTORS,
    DETECTORS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import documents
from tests.support import assert_rows

FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "secretoken",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "é",
        "🙂",
        "-",
        "x",
        "short",
        "LONGVALUE123456",
        "0123456789abcdef",
        "DE89",
    ),
    *("4111111111111111", "4111 1111 1111 1111", " GB82WEST12345698765432 "),
]


def checked_token(body: str) -> str:
    digits = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return f"npm_{body}" + "".join(
        digits[zlib.crc32(body.encode()) // 62**n % 62] for n in reversed(range(6))
    )


def generate_texts() -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(3000)]


def test_base_detectors_return_leftmost_matches_meeting_min_length():
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    scanner = SecretScanner(BASE_DETECTORS)
    kinds = set()
    for text in generate_texts():
        expected = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        assert scanner.scan(text) == sorted(expected, key=lambda span: span[1])
        kinds.update(kind for kind, _, _ in expected)
    assert len(kinds) == 3


def test_prefilter_matches_full_scan_for_all_detectors():
    scanner = SecretScanner()
    for text in generate_texts():
        expected = [
            (d.kind, *m.span())
            for d in DETECTORS
            for m in re.finditer(d.pattern, text, re.A)
            if d.is_valid(m)
        ]
        assert sorted(scanner.scan(text)) == sorted(expected)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("card", "4111-1111-1111-1111"),
        ("card", "378282246310005"),
        ("iban", "GB82WEST12345698765432"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("checked_token", checked_token("MadeUp" * 5)),
    ],
)
def test_single_wrong_character_fails_checksum(kind, secret):
    assert SecretScanner().scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert SecretScanner().scan(f"é {secret[:-2]}7{secret[-1]}.") == []


def test_secrets_are_located_by_code_point_offset_and_redacted(spark):
    key = "-----BEGIN EC PRIVATE KEY-----\nTWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    docs = documents(
        spark,
        [(1, f"🙂 token={'ab' * 16} {key}!"), (2, None), (3, ""), (3, "f" * 200_000)],
    )
    spans = [
        "[{assign, 2, 40}, {hex, 8, 40}, {private_key, 41, 113}]",
        "[]",
        "[]",
        "[{hex, 0, 200000}]",
    ]
    assert_rows(
        find_secrets(docs).selectExpr("doc_id", "string(secrets)"),
        zip((1, 2, 3, 3), spans),
    )
    assert_rows(
        redact_secrets(docs),
        [(1, "🙂 [assign] [private_key]!"), (2, None), (3, ""), (3, "[hex]")],
    )
