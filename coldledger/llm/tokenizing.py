"""Tokenize text with a ``tokenizers`` file, caching the token ids of previously seen words."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from coldledger.llm.arrays import (
    Texts,
    lengths_to_offsets,
    chunk_by_size,
    release_memory,
)
from coldledger.runtime import register_pickle_by_value

MEMO_BYTES = 48 * 2**20
_BYTES_PER_CALL = 2**16

# Tokenizer pipeline steps that never look or merge across a `find_word_boundaries` boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that gets the worker's encoder in a task.

    The encoder is stored in the worker's copy of the broadcast, so its cache persists across tasks.
    """
    register_pickle_by_value()
    broadcast = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Caching encoder that matches ``tokenizers`` on whole texts, without adding special tokens.

    Text is split only where the tokenizer is guaranteed to split, and token ids are cached per
    word. If the tokenizer has any step not known to be safe for this, texts are encoded whole.
    Special token strings in the input are treated as ordinary text.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self.cuts_words = _supports_per_word_encoding(json.loads(definition))
        self._forget()

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``end_id`` after each text, and the per-text offsets."""
        texts = Texts.of(column)
        boundaries = find_word_boundaries(texts) if self.cuts_words else texts.offsets
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        encoded = Texts.of(self._ids_of(words.dictionary).take(words.indices))
        offsets = encoded.offsets[np.searchsorted(boundaries, texts.offsets)] // 4
        ids = np.insert(encoded.data.view("<u4"), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as little-endian 32-bit integers. Words must be distinct."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        chunks = chunk_by_size(pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._ask_library(new_words[chunk]) for chunk in chunks)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        release_memory()
        return self._ids.take(cache_indices)

    def _ask_library(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return Texts(ids.view(np.uint8), lengths_to_offsets(4 * lengths)).to_arrow()

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets of text boundaries and guaranteed word boundaries.

    A word boundary falls between an ASCII letter and a following ASCII non-letter, or before a
    space or line feed that follows a character from a Unicode range containing no whitespace.
    """
    data = texts.data
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_non_space = (data > 0x20) & (data < 0x7F)
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_non_space[2:] |= (data[:-2] == 0xE0) | (data[:-2] >= 0xE4) & (data[:-2] <= 0xED)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= is_non_space[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(section: str, key: str) -> list[dict]:
        return (
            definition[section].get(key, [definition[section]])
            if definition.get(section)
            else []
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_PRE_TOKENIZERS
        and all(token["special"] for token in definition.get("added_tokens", []))
        and not definition["model"].get("dropout")
    )
