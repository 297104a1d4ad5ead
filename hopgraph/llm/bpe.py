"""Byte-pair encoding and decoding of documents with a `TokenAutomaton`."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from tokenizers import Tokenizer

from hopgraph.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    make_struct_array,
    text_udf,
)
from hopgraph.llm.chunk_memory import ChunkCache
from hopgraph.llm.documents import clean_utf8, with_struct_fields
from hopgraph.llm.token_automaton import TokenAutomaton

# Limits for the per-worker token id cache: the number of text chunks and the size of each.
MAX_CACHED_CHUNKS = 690_000
MAX_CACHED_CHUNK_BYTES = 40
# Bytes of text encoded at a time. The working arrays use memory in addition to the worker's cache.
SLICE_BYTES = 1 << 19
# Fine-grained chunking is enabled only if the tokenizer finds the same words in these chunks as in their concatenation.
_PROBE_CHUNKS = ("it's", ".", " a", ".b", ",c", ".", "\n\nd", ",", "\n e", "\n1", "\n")
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BytePairCodec:
    """A byte-level BPE codec that loads a `tokenizers` JSON file and matches that library's output.

    The library is used only for normalisation and pre-tokenization, as configured in the file. Special tokens in the
    text map to their ids, none are added, and there is no truncation or padding. Token ids use the training shard
    format: little-endian uint32 values in a binary column. Null or empty text has no tokens and decodes to "".
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _check_supported(config)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        splits_match = [
            word for chunk in _PROBE_CHUNKS for word in self._words(chunk)
        ] == self._words("".join(_PROBE_CHUNKS))
        self._cuts_finely = splits_match and not re.search(
            "[.,\n]", "".join(self._special_ids)
        )

        vocab = config["model"]["vocab"] | self._special_ids
        suffix = config["model"].get("end_of_word_suffix") or ""
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._automaton = TokenAutomaton(
            len(vocab), [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        )
        char_to_byte = _byte_alphabet()
        self._inner = {character: vocab[character] for character in char_to_byte}
        self._final = {
            character: vocab[character + suffix] for character in char_to_byte
        }
        self._remembered = ChunkCache(MAX_CACHED_CHUNKS, MAX_CACHED_CHUNK_BYTES)

        # If no decoder is configured, tokens are emitted verbatim, separated by spaces.
        token_bytes = [
            (
                bytes(map(char_to_byte.get, token))
                if config["decoder"] and token not in self._special_ids
                else token.encode()
            )
            for token in sorted(vocab, key=vocab.get)
        ]
        self._labels = pa.array(token_bytes, pa.binary())
        self._separator = b"" if config["decoder"] else b" "

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode `text`, adding the `token_ids` and `n_tokens` columns."""
        encode_udf = self._udf(docs, BytePairCodec._encode, "binary")
        return _with_token_count(docs.withColumn("token_ids", encode_udf(clean_utf8())))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` into a `decoded` text column. Unknown ids raise an error."""
        decode_udf = self._udf(df, BytePairCodec._decode, "string")
        return df.withColumn("decoded", decode_udf(coalesce("token_ids", lit(b""))))

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
        round_trip_udf = self._udf(
            docs, BytePairCodec._encode_and_decode, "token_ids binary, decoded string"
        )
        return _with_token_count(with_struct_fields(docs, round_trip_udf(clean_utf8())))

    def _udf(
        self, df: DataFrame, method: Callable, return_type: str
    ) -> Callable[[Column], Column]:
        """Build a UDF that calls `method` on a broadcast codec, so workers reuse it and its cache across tasks."""
        broadcast_codec = df.sparkSession.sparkContext.broadcast(_PickleByValue(self))
        return text_udf(
            lambda values: method(broadcast_codec.value, values),
            return_type,
            SLICE_BYTES,
        )

    def _encode_and_decode(self, texts: pa.Array) -> pa.Array:
        token_ids = self._encode(texts)
        return make_struct_array(token_ids=token_ids, decoded=self._decode(token_ids))

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Split the texts at guaranteed word boundaries and encode each distinct chunk once."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = _find_word_boundaries(data, self._cuts_finely)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._remembered.encodings(chunks.dictionary, self._encode_chunk)
        token_ids, chunk_offsets = get_bytes_and_offsets(encoded.take(chunks.indices))
        return to_binary_array(
            token_ids, chunk_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        token_ids = []
        for i, segment in enumerate(self._special.split(chunk.decode())):
            if i % 2:
                token_ids.append(self._special_ids[segment])
                continue
            for word in self._words(segment):
                token_ids += self._automaton.encode(
                    (*map(self._inner.get, word[:-1]), self._final[word[-1]])
                )
        return array("I", token_ids).tobytes()

    def _words(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _decode(self, token_ids: pa.Array) -> pa.Array:
        """Look up the bytes for each token id and join them into one string per row."""
        data, offsets = get_bytes_and_offsets(token_ids)
        token_bytes = pa.ListArray.from_arrays(
            offsets // 4, self._labels.take(data.view("<u4"))
        )
        joined = pc.binary_join(token_bytes, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


class _PickleByValue:
    """A cloudpickle wrapper that unpickles as `value`. Plain broadcasts pickle classes by reference, without code."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _find_word_boundaries(data: np.ndarray, fine_grained: bool) -> np.ndarray:
    """Return a mask of the offsets into UTF-8 `data` that are word boundaries regardless of context.

    A boundary precedes any space that follows visible ASCII or a two-byte character from U+00C0 up. With
    `fine_grained`, newlines count as spaces, and one also precedes a full stop or comma after a lowercase ASCII letter.
    """
    second_prev_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    is_visible = (prev_byte > ord(" ")) & (prev_byte <= ord("~")) | (
        second_prev_byte >= 0xC3
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & (next_byte == ord(" "))
    if fine_grained:
        is_lowercase = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        is_punctuation = (next_byte == ord(".")) | (next_byte == ord(","))
        is_boundary[2:-1] |= (
            is_visible & (next_byte == ord("\n")) | is_lowercase & is_punctuation
        )
    return is_boundary


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", expr("length(token_ids) DIV 4"))


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Visible bytes keep their code point; the rest are numbered from 256."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the file must hold a byte-level BPE model")
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(decoder["type"])
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
