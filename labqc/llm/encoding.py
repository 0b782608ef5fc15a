"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from labqc.errors import InputError
from labqc.llm import files
from labqc.llm.batches import from_binary_array, sizes_to_offsets, to_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 250_000
ENCODE_BATCH_WORDS = 1024


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], "Encoder"]:
    """Read a tokenizer file on the driver, broadcast it, and return an encoder factory for tasks.

    ``path`` is a local path or a URI. It defaults to the byte-level BPE in ``$TOKENIZER_DIR``.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "name a tokenizer file, or set TOKENIZER_DIR to the folder that has one"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    uri = path if ":/" in path else f"file:{os.path.abspath(path)}"
    definition = spark.sparkContext.broadcast(
        files.read_buffer(uri).to_pybytes().decode()
    )
    return lambda: _get_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "Encoder":
    return Encoder(definition)


class Encoder:
    """A tokenizer wrapper that caches token ids per word.

    Byte-level BPE never merges across the space after a word, so words can be encoded independently
    and only cache misses reach the tokenizer. Other tokenizer types encode whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_byte_lengths(self._tokenizer)
        self._by_word = _splits_on_word_boundaries(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self.dtype = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with ``eos_id`` after each text, and the text offsets."""
        ids, offsets = (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.string()).to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), self.dtype), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = from_binary_array(texts, np.uint8)
        is_boundary = _find_word_boundaries(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(content, boundaries).dictionary_encode()

        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in unique_words if word not in self._known])
        encoded = pa.array(
            list(map(self._known.__getitem__, unique_words)), pa.binary()
        )
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        while len(self._known) > WORD_CACHE_SIZE:
            self._known.popitem()

        ids, word_offsets = from_binary_array(encoded.take(words.indices), self.dtype)
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode words in batches, split the ids per word by token byte length, and cache them."""
        content, offsets = from_binary_array(pa.array(words, pa.binary()), np.uint8)
        is_batch_boundary = ~_find_word_boundaries(content)[offsets]
        is_batch_boundary[::ENCODE_BATCH_WORDS] = True
        ids, _ = self._encode_whole(
            to_binary_array(content, offsets[is_batch_boundary])
        )
        encoded = to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )
        self._known.update(
            zip(words, encoded.to_numpy(zero_copy_only=False), strict=True)
        )


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces in UTF-8 text that follow a known non-whitespace character."""
    follows_word = np.zeros(len(content) + 1, bool)
    follows_word[1:] = (content > 0x20) & (content < 0x80)
    # No character from U+00C0 to U+07FF is whitespace.
    follows_word[2:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    return follows_word & np.append(content == 0x20, False)


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token by id. A byte-level vocabulary has a symbol per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _splits_on_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )
