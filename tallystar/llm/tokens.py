"""Encode text to token ids using a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallystar.llm.tasks import unflatten_bytes, flatten_bytes

TOKEN_IDS_TYPE = pa.list_(pa.uint32())

_WORD_CACHE_SIZE = 1 << 19
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256
# True for bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3], invert=True
)


class Encoder:
    """Produces the same ids as the wrapped tokenizer, without added special tokens, truncation or padding.

    A byte-level BPE never merges across a word's leading space, so texts are split there and the ids of up to about
    half a million distinct words are cached. Other tokenizer types encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8 bytes."""
        if self._token_bytes is None:
            return self._ask(texts)
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if not len(words):
            return pa.array([], TOKEN_IDS_TYPE)
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._ask_in_strings(cache_misses)])
        if len(ids) <= _WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, cache_misses]), ids
        return ids.take(cache_indices)

    def _ask_in_strings(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words to reduce per-call overhead, then split the ids back into words by byte offset."""
        data, offsets = flatten_bytes(words)
        # The first word of a text may have no leading space and would otherwise merge with the preceding word.
        is_boundary = ~_word_start_mask(data)[offsets] | (
            np.diff(offsets, append=offsets[-1]) < 2
        )
        is_boundary[::_WORDS_PER_STRING] = True
        ids = self._ask(unflatten_bytes(data, offsets[is_boundary])).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right").astype(np.int32), ids
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        id_batches = [pa.array([], TOKEN_IDS_TYPE)]
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            decoded = [
                text.decode()
                for text in texts[start : start + _STRINGS_PER_CALL].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(id_batches)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the worker's shared encoder, so that its word cache is reused across tasks."""
    # Each task has one core, and every extra tokenizer thread would hold its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a byte that cannot start whitespace."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[: max(len(data) - 1, 0)] = (
        data[:-1] == ord(" ")
    ) & _IS_WORD_START_BYTE[data[1:]]
    return is_word_start


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
