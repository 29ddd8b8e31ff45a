"""Byte-level BPE using a SentencePiece model built directly from a ranks file, without training.

SentencePiece operates on characters and always merges the highest-scoring adjacent pair. Each byte
is therefore mapped to a unique character, and each token to a piece made of those characters, with
its negated rank as the score. With normalisation disabled, this equals merging bytes by lowest rank.
"""

import base64
import struct
import sys
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from coldledger.llm.arrays import (
    Texts,
    lengths_to_offsets,
    chunk_by_size,
    release_memory,
)
from coldledger.llm.tokenizing import find_word_boundaries
from coldledger.runtime import quoted, register_pickle_by_value

# Standard GPT-2 pre-tokenization: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to code point U+0100 + b. This range has no whitespace or control characters.
_BYTE_CODE_POINT_OFFSET = 0x100
# Scores are 32-bit floats, which represent integers exactly only up to this limit.
_MAX_TOKENS = 2**24
_BATCH_BYTES = 4 * 2**20
# A code point that is unassigned in every Unicode version.
_UNASSIGNED_CODE_POINT = 0x10FFFF


class ByteBpe:
    """Encodes and decodes columns using a ranks file with one ``base64 rank`` line per token.

    Token IDs are packed into one binary value per row as little-endian uint32. Rows are processed
    independently without a shuffle, so duplicates are preserved and empty input gives empty output.
    The output column replaces the input column and any existing column with the same name.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        register_pickle_by_value()
        model = serialise_model(read_ranks(ranks_file))
        self._shared = spark.sparkContext.broadcast(
            {"model": model, "pattern": pattern}
        )

    def encode(
        self, df: DataFrame, text_column: str = "text", output_column: str = "ids"
    ) -> DataFrame:
        """Encode texts as token IDs, processing each match of the split pattern independently.

        Null or empty texts produce no IDs, and special tokens are treated as ordinary text. Long
        texts are processed in chunks of words, but a single pre-token is never split.
        """
        return self._convert(df, text_column, output_column, Codec.encode)

    def decode(
        self, rows: DataFrame, ids_column: str = "ids", output_column: str = "decoded"
    ) -> DataFrame:
        """Decode token IDs to bytes, which may be invalid UTF-8 for a slice of a longer sequence.

        Null is treated as an empty sequence. An out-of-vocabulary ID fails the job.
        """
        return self._convert(rows, ids_column, output_column, Codec.decode)

    def _convert(
        self, rows: DataFrame, source: str, target: str, codec_fn
    ) -> DataFrame:
        broadcast = self._shared

        def convert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Cache the codec in the worker's copy of the broadcast to load it once for all tasks.
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = Codec(
                    broadcast.value["model"], broadcast.value["pattern"]
                )
            for batch in batches:
                sizes = pc.binary_length(batch["value"]).fill_null(0).to_numpy()
                for chunk in chunk_by_size(sizes, _BATCH_BYTES):
                    converted = codec_fn(
                        broadcast.value["codec"], batch["value"][chunk]
                    )
                    yield batch[chunk].drop_columns("value").append_column(
                        "value", converted
                    )
                release_memory()

        replaced_names = {source.lower(), target.lower()}
        passthrough = [
            field for field in rows.schema if field.name.lower() not in replaced_names
        ]
        aliased = [
            StructField(f"carried_{i}", field.dataType)
            for i, field in enumerate(passthrough)
        ]
        schema = StructType([*aliased, StructField("value", BinaryType())])
        input_df = rows.select(
            *(quoted(field.name) for field in passthrough), quoted(source)
        )
        converted_df = input_df.toDF(*schema.names).mapInArrow(convert_batches, schema)
        return converted_df.toDF(*(field.name for field in passthrough), target)


class Codec:
    """Worker-side encoder and decoder holding the model, split pattern and ID-to-bytes lookup."""

    def __init__(self, model: bytes, pattern: str = SPLIT_PATTERN):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._too_new = dict.fromkeys(
            map(ord, _find_unsupported_characters()), _UNASSIGNED_CODE_POINT
        )
        ids = list(range(self._processor.unk_id()))
        pieces = zip(self._processor.id_to_piece(ids), self._processor.is_control(ids))
        self._tokens = pa.array(
            [
                None if is_control else _piece_to_bytes(piece)
                for piece, is_control in pieces
            ]
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs.

        With the default pattern, texts are first split at guaranteed pre-token boundaries, so each
        distinct word is pre-tokenized and merged once. Custom patterns are applied to whole texts.
        """
        texts = Texts.of(column)
        bounds = (
            find_word_boundaries(texts)
            if self._pattern.pattern == SPLIT_PATTERN
            else texts.offsets
        )
        words = Texts(texts.data, bounds).to_arrow()
        id_chunks = []
        for chunk in chunk_by_size(np.diff(bounds), _BATCH_BYTES):
            dict_array = words[chunk].dictionary_encode()
            id_chunks.append(
                self._split_and_merge(dict_array.dictionary).take(dict_array.indices)
            )
        ids = Texts.of(pa.chunked_array(id_chunks, pa.binary()))
        return Texts(
            ids.data, ids.offsets[np.searchsorted(bounds, texts.offsets)]
        ).to_arrow()

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to bytes."""
        packed_ids = Texts.of(encoded)
        token_ids = packed_ids.data.view("<u4")
        tokens = self._tokens.take(
            pa.array(token_ids, mask=token_ids >= len(self._tokens))
        )
        if tokens.null_count or (packed_ids.offsets % 4).any():
            raise ValueError("The ids are not all 32-bit ranks of this vocabulary.")
        decoded = Texts.of(tokens)
        return Texts(decoded.data, decoded.offsets[packed_ids.offsets // 4]).to_arrow()

    def _split(self, text: str) -> list[str]:
        """Split text into pre-tokens, treating characters unknown to tiktoken as unassigned."""
        masked = text if text.isascii() else text.translate(self._too_new)
        if masked == text and not self._pattern.groups:
            return self._pattern.findall(text)
        return [text[slice(*match.span())] for match in self._pattern.finditer(masked)]

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        matches = [
            self._split(word.decode(errors="replace")) for word in words.to_numpy(False)
        ]
        pre_tokens = pa.array(matches, pa.list_(pa.string()))
        dict_array = pre_tokens.values.dictionary_encode()
        ids = Texts.of(self._merge(dict_array.dictionary).take(dict_array.indices))
        return Texts(ids.data, ids.offsets[pre_tokens.offsets.to_numpy()]).to_arrow()

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode distinct pre-tokens. Vocabulary matches get one ID even if no merge yields it."""
        pieces = (
            _tokens_to_pieces(Texts.of(pre_tokens))
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        id_lists = self._processor.encode(pieces, num_threads=1) if pieces else []
        match_indices = pc.index_in(
            self._tokens, value_set=pre_tokens.cast(pa.binary())
        )
        matched_ranks = np.flatnonzero(match_indices.is_valid()).tolist()
        for rank, index in zip(
            matched_ranks, match_indices.drop_null().to_numpy().tolist()
        ):
            id_lists[index] = [rank]
        ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
        lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return Texts(ids.view(np.uint8), lengths_to_offsets(4 * lengths)).to_arrow()


def read_ranks(path: str) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece model in which each token's ID equals its rank.

    Gaps in the ranks are filled with control pieces, which encoding never emits. The mandatory
    ``<unk>`` piece comes last and is never emitted either.
    """
    tokens = {rank: token for token, rank in ranks.items()}
    if len(tokens) < len(ranks) or not all(0 <= rank < _MAX_TOKENS for rank in tokens):
        raise ValueError(
            f"Ranks must be distinct and lie between 0 and {_MAX_TOKENS - 1}."
        )
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    vocab = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())

    # Field numbers and enum values come from the SentencePiece model's protobuf schema.
    normal, unknown, control, bpe = 1, 2, 3, 2
    pieces = [
        _encode_protobuf_message(
            {
                1: piece or f"<gap {rank}>",
                2: -float(rank),
                3: normal if piece else control,
            }
        )
        for rank, piece in enumerate(_tokens_to_pieces(Texts.of(vocab)).to_pylist())
    ]
    pieces.append(_encode_protobuf_message({1: "<unk>", 3: unknown}))
    trainer_spec = _encode_protobuf_message({3: bpe})
    normalizer_spec = _encode_protobuf_message(
        {1: "identity", 3: False, 4: False, 5: False}
    )  # No whitespace rules.
    settings = _encode_protobuf_message({2: trainer_spec, 3: normalizer_spec})
    return b"".join(_encode_protobuf_message({1: piece}) for piece in pieces) + settings


def _find_unsupported_characters() -> str:
    """Return characters assigned in ``regex`` but not yet in tiktoken, the ranks file reference.

    Whether a character is a letter affects pre-token boundaries and therefore token IDs. Tiktoken
    drops text its pattern does not match, so a round trip can isolate its unassigned characters.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned_chars = regex.sub(r"[\p{Cn}\p{Co}]+", "", all_chars)
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.decode(encoding.encode_ordinary(assigned_chars))


def _tokens_to_pieces(tokens: Texts) -> pa.Array:
    """Convert byte strings to pieces by mapping each byte to a two-byte UTF-8 character."""
    alphabet = "".join(chr(_BYTE_CODE_POINT_OFFSET + byte) for byte in range(256))
    utf8_pairs = np.frombuffer(alphabet.encode(), np.uint16)[tokens.data]
    return Texts(utf8_pairs.view(np.uint8), 2 * tokens.offsets).to_arrow(pa.string())


def _piece_to_bytes(piece: str) -> bytes:
    return bytes(ord(character) - _BYTE_CODE_POINT_OFFSET for character in piece)


def _encode_protobuf_message(fields: Mapping[int, int | float | str | bytes]) -> bytes:
    """Encode a mapping of field numbers to values in protobuf wire format."""
    parts = []
    for field_num, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_num << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_num << 3 | 5), struct.pack("<f", value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_num << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
