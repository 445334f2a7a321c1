"""Encode texts as token ids with a `tokenizers` vocabulary, caching the ids of frequent words."""

import json
import os
import re
from functools import lru_cache
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 256

# A space followed by a word whose last character cannot be whitespace, such as a Latin or Cyrillic letter.
_PLAIN_WORD = re.compile(rb" \S*(?:[!-~]|[\xc3-\xdf][\x80-\xbf])")


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end, where a byte-level tokenizer always splits."""
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_space = data == ord(" ")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_split[1:-1] |= is_letter[:-1] & ((data == ord(",")) | (data == ord(".")))[1:]
    is_split[:-2] |= is_space[:-1] & is_letter[1:]
    return is_split


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Encoder:
    """Caching encoder that produces exactly the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges a word with the whitespace, comma or full stop after it,
    so texts are split there and the pieces are looked up in a cache. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        config = json.loads(definition)
        vocabulary = self.tokenizer.get_vocab()
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self.is_wordwise = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(
                t["rstrip"] or re.search(r"[\s,.]", t["content"])
                for t in config["added_tokens"]
            )
        )
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode_whole(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        return np.array(
            self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode space-prefixed words in one call, using token lengths to recover the word boundaries."""
        ids = self._encode_whole(b"".join(words))
        token_offsets = np.append(0, np.cumsum(self.token_bytes[ids]))
        word_offsets = np.cumsum([0, *map(len, words)])
        if token_offsets[-1] != word_offsets[-1]:
            return [self._encode_whole(word).tobytes() for word in words]
        return (
            _split_at_offsets(
                ids, np.searchsorted(token_offsets, word_offsets) * ID_TYPE.itemsize
            )
            .to_numpy(False)
            .tolist()
        )

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        encoded = list(map(self.known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        batchable = [
            i
            for i in cache_misses
            if self.is_wordwise and _PLAIN_WORD.fullmatch(words[i])
        ]
        for indices in batched(batchable, _WORDS_PER_CALL):
            for i, ids in zip(
                indices, self._encode_together([words[i] for i in indices])
            ):
                encoded[i] = ids
        for i in cache_misses:
            encoded[i] = encoded[i] or self._encode_whole(words[i]).tobytes()
        cacheable = (
            (words[i], encoded[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        self.known.update(islice(cacheable, _MAX_CACHED_WORDS - len(self.known)))
        return pa.array(encoded, pa.large_binary())

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for the UTF-8 texts, and each text's offsets into it."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        if not len(data):
            return np.empty(0, ID_TYPE), bounds
        is_split = (
            _find_split_points(data)
            if self.is_wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        words = _split_at_offsets(data, split_points).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(False).tolist()
        _, offsets, ids = self._ids_of(distinct_words).take(words.indices).buffers()
        token_bounds = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(split_points, bounds)]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, token_bounds[-1]), token_bounds


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process and reused across tasks."""
    # Each task has one core, so disable the tokenizer's own thread pool.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
