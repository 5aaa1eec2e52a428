"""Encode texts as token ids using a ``tokenizers`` tokenizer file."""

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerfold.llm import ragged
from ledgerfold.llm.words import WHITESPACE

ID_TYPE = np.dtype("<u4")
# Each cache entry (a word and its token ids) takes about 35 bytes.
MAX_CACHE_BYTES = 32 << 20

_ID_LISTS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_MARKER = "\x01"
_PROBE_WORDS = ("It's", "Déjà-vu,", "12", "34", "...", "(again)", "x")


class WordCache:
    """Arrow-backed cache of token ids by word, with least-frequently-used (LFU) eviction."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray], max_bytes: int):
        self._encode = encode_fn
        self._max_bytes = max_bytes
        self._entries = pa.schema({"word": pa.string(), "ids": _ID_LISTS}).empty_table()
        self._uses = np.zeros(0, np.int32)

    @property
    def nbytes(self) -> int:
        """Size in bytes of the cached words and token ids."""
        return self._entries.nbytes

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding and caching any misses. ``words`` must be distinct."""
        words = words.cast(pa.string())
        # This argument order builds the hash table from the input words rather than from the whole cache.
        matches = pc.index_in(self._entries["word"], words)
        is_hit = matches.is_valid()
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode(new_words)
        token_ids = pa.concat_arrays(
            [*self._entries["ids"].filter(is_hit).chunks, new_ids]
        )

        self._uses = np.append(
            self._uses + is_hit.to_numpy(), np.ones(len(miss_indices), np.int32)
        )
        if len(miss_indices):
            self._entries = pa.concat_tables(
                [self._entries, pa.table({"word": new_words, "ids": new_ids})]
            )
        while len(self._entries) and self.nbytes > self._max_bytes:
            self._keep_frequent_half()
        return token_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _keep_frequent_half(self) -> None:
        """Evict the least frequently used half. Ties keep newer words, so the cache adapts to a change of language."""
        keep_mask = np.ones(len(self._uses), bool)
        keep_mask[
            np.argsort(self._uses, kind="stable")[: (len(keep_mask) + 1) // 2]
        ] = False
        self._entries, self._uses = (
            self._entries.filter(keep_mask),
            (self._uses[keep_mask] + 2) // 2,
        )


class TokenEncoder:
    """Encodes whole texts, without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids. Each distinct word
    is then encoded once and cached, which is many times faster. Otherwise, texts go to the tokenizer unchanged.
    """

    def __init__(self, tokenizer_json: str, max_cache_bytes: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words, max_cache_bytes)
        self._marker = self._ids(_MARKER)
        per_word_ids = [token for word in _PROBE_WORDS for token in self._ids(word)]
        joined_encodings = (
            self._ids(space + space.join(_PROBE_WORDS) + 2 * space)
            for space in WHITESPACE
        )
        self.drops_whitespace = all(ids == per_word_ids for ids in joined_encodings)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null text."""
        if not self.drops_whitespace:
            return [
                np.array(self._ids(text or ""), ID_TYPE) for text in texts.to_pylist()
            ]
        words, word_offsets = ragged.from_lists(pc.ascii_split_whitespace(texts))
        dict_encoded = words.dictionary_encode()
        ids, offsets = ragged.from_lists(
            self._cache.ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return np.split(ids.to_numpy(), offsets[word_offsets[1:]])[:-1]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        return pa.chunked_array(
            map(self._encode_together, batches), _ID_LISTS
        ).combine_chunks()

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode all words in one call and split the result on a separator token.

        Falls back to one call per word if the separator isn't a single token or its id also occurs within a word.
        """
        if len(self._marker) == 1:
            ids = np.array(self._ids(f" {_MARKER} ".join([*words, ""])), ID_TYPE)
            is_marker = ids == self._marker[0]
            ends = np.flatnonzero(is_marker)
            if len(ends) == len(words):
                return ragged.to_lists(
                    ids[~is_marker], np.append(0, ends - np.arange(len(words)))
                )
        return pa.array(map(self._ids, words), _ID_LISTS)

    def _ids(self, text: str) -> list[int]:
        """Encode one text using the fast batch API, the only one that skips computing token offsets."""
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TokenEncoder:
    """Return this Python worker's encoder, so that its tasks share one word cache."""
    # Each task has one core, so the tokenizer doesn't need its own thread pool.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(tokenizer_json)
