"""Tests that sequence packing round-trips exactly and that token IDs match the reference tokenizer."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerfold.llm.packing import (
    PackingConfig,
    Piece,
    pack_harmonic,
    pack_pieces,
    pack_sequences,
)
from ledgerfold.llm.queries import tokenizer_file
from ledgerfold.llm.token_ids import TokenEncoder, WordCache
from tests.llm.corpus import documents, build_edge_case_documents


def whole(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@pytest.mark.parametrize(
    ("name", "drops_whitespace"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
@pytest.mark.parametrize("cache_bytes", [0, 3000, 1 << 20])
def test_token_ids_match_reference_tokenizer(name, drops_whitespace, cache_bytes):
    tokenizer_json = tokenizer_file().with_name(name).read_text(encoding="utf-8")
    rng = random.Random(0)
    encoder = TokenEncoder(tokenizer_json, cache_bytes)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.drops_whitespace == drops_whitespace
    fragments = [
        "It",
        "'s",
        "ΑΣ",
        "e",
        "\u0301",
        "12",
        "!?",
        "🙂",
        "<|endoftext|>",
        " ",
        " ",
        "\n",
        "\u00a0",
        "\x1c",
    ]
    for extra in ("", "", "\x01"):
        texts = [
            None,
            "",
            *("".join(rng.choices([*fragments, extra], k=30)) for _ in range(100)),
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    for blank_texts in ([], [None], ["", " "]):
        assert [
            len(ids) for ids in encoder.encode(pa.array(blank_texts, pa.string()))
        ] == [
            len(tokenizer.encode(text or "", add_special_tokens=False))
            for text in blank_texts
        ]


def test_word_cache_respects_size_limit_and_retains_frequent_words():
    encode_counts = Counter()

    def encode_as_bytes(words: pa.Array) -> pa.ListArray:
        encode_counts.update(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.uint32())
        )

    cache = WordCache(encode_as_bytes, max_bytes=4000)
    for batch in range(50):
        words = [*(f"rare{batch}.{n}" for n in range(10)), "frequent"]
        assert cache.ids_of(pa.array(words)).to_pylist() == [
            list(word.encode()) for word in words
        ]
        assert cache.nbytes <= 4000
    assert encode_counts["frequent"] == 1
    assert (
        cache.ids_of(pa.array(["x" * 5000])).to_pylist() == [[ord("x")] * 5000]
        and cache.nbytes <= 4000
    )


def test_harmonic_packing_groups_documents_by_size_class():
    config = PackingConfig(capacity=100, max_padding=math.inf, short_sequences=False)
    packed = pack_harmonic(whole([51, 50, 26, 34, 33, 30, 100, 7, 40]), config)
    lengths = [[len(piece.ids) for piece in sequence] for sequence in packed]
    assert lengths == [[51], [50, 34], [26, 33, 30], [100], [40, 7]]


@pytest.mark.parametrize("count", [1, 30, 3000])
def test_padding_stays_within_max_padding(count):
    rng = random.Random(count)
    config = PackingConfig()
    lengths = [int(rng.lognormvariate(6, 1.5)) + 1 for _ in range(count)]
    unpadded_lengths = [
        sum(len(piece.ids) for piece in sequence)
        for sequence in pack_harmonic(whole(lengths), config)
    ]
    assert (
        sum(unpadded_lengths) == sum(lengths)
        and max(unpadded_lengths) <= config.capacity
    )
    assert sum(map(config.padded_length, unpadded_lengths)) <= sum(lengths) * (
        1 + config.max_padding
    )


def test_pieces_reconstruct_documents_and_sequences(spark):
    rows = build_edge_case_documents()
    config = PackingConfig(capacity=96, padding_id=-1)
    docs = documents(spark, rows).selectExpr("*", "0 AS start")
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = Counter()
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            config.end_id,
        ]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))

    actual, sequences = Counter(), defaultdict(dict)
    for piece in pack_pieces(docs, tokenizer_file(), config).collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert 0 < piece.length == len(ids)
        actual.update(
            (piece.doc_id, piece.doc_tokens, pos, token)
            for pos, token in enumerate(ids, piece.start)
        )
        sequences[piece.sequence_id][piece.offset] = ids
    assert actual == expected

    for sequence in pack_sequences(docs, tokenizer_file(), config).collect():
        *offsets, unpadded_length = accumulate(sequence.piece_lengths, initial=0)
        pieces = sequences.pop(sequence.sequence_id)
        assert sorted(pieces) == offsets
        padding = [-1] * (
            0 if unpadded_length in (1, 2, 4, 8, 16, 32, 64) else 96 - unpadded_length
        )
        assert (
            sequence.input_ids
            == [token for offset in offsets for token in pieces[offset]] + padding
        )
    assert not sequences


def test_sequence_ids_are_unique_across_coalesced_partitions(spark):
    docs = spark.range(4, numPartitions=4).selectExpr("id AS doc_id", "'' AS text")
    assert (
        len(
            {
                piece.sequence_id
                for piece in pack_pieces(docs, tokenizer_file()).coalesce(1).collect()
            }
        )
        == 4
    )
