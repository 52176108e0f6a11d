"""Byte-level BPE on Arrow batches: encoding via ``tokenizers``, token offsets and decoding."""

import codecs
import json
import os
from collections.abc import Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyrail.llm.frames import annotate
from tallyrail.llm.text import (
    SPACE,
    as_lists,
    lengths_to_bounds,
    flatten_bytes,
    byte_to_char_offsets,
    split_bytes,
    list_bounds,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The columns that ``encode`` can add.
OUTPUTS = {
    "n_tokens": "long",
    "token_ids": "array<int>",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}

# The per-task cache of words and their token ids is cleared when it exceeds this size.
CACHE_BYTES = 16 << 20

_WORDS_PER_CALL = 512


def encode(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    outputs: Sequence[str] = ("n_tokens", "token_ids", "token_starts", "token_ends"),
) -> DataFrame:
    """Tokenize the ``text`` column and add the requested ``outputs``, without a shuffle.

    ``vocabulary_path`` is a byte-level BPE file in ``tokenizers`` format, and defaults to the one
    in ``TOKENIZER_DIR``. No special tokens are added, and any in the input are encoded as text.

    ``token_starts`` and ``token_ends`` are end-exclusive character offsets; a character split
    across tokens is included in each span. ``packed_ids`` holds the ids as little-endian uint32.
    ``decoded`` holds the decoded bytes, for checking a round trip in the same pass.

    Null and empty texts have no tokens, and long texts are never truncated. All rows are preserved,
    including duplicates, and empty input returns an empty DataFrame. Existing columns with the same
    names as the outputs are overwritten.
    """
    tokenizer_json = _read_tokenizer_json(vocabulary_path)
    output_schema = ", ".join(f"{name} {OUTPUTS[name]}" for name in outputs)
    return annotate(
        documents,
        output_schema,
        lambda: partial(_encode_batch, ByteBpe(tokenizer_json), outputs),
    )


def decode(df: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, adding the ``decoded``, ``decoded_text`` and ``pending`` columns.

    ``decoded`` holds the raw bytes. An incomplete trailing UTF-8 sequence is omitted from the text
    and returned as ``pending``, to be prepended to the next chunk. Other invalid sequences and null
    or unknown ids become U+FFFD. A null list is treated as empty.
    """
    tokenizer_json = _read_tokenizer_json(vocabulary_path)
    return annotate(
        df,
        "decoded binary, decoded_text string, pending binary",
        lambda: partial(_decode_batch, ByteBpe(tokenizer_json)),
        {"ids": col("token_ids").cast("array<bigint>")},
    )


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    fallback_codes = iter(range(256, 512))
    visible = (chr(byte).isprintable() and byte != SPACE for byte in range(256))
    return [
        chr(byte if is_visible else next(fallback_codes))
        for byte, is_visible in enumerate(visible)
    ]


class ByteBpe:
    """Per-task byte-level BPE tokenizer that caches token ids to avoid re-encoding words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        token_to_id = self._tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        self._unknown = max(chain(token_to_id.values(), added_tokens)) + 1
        tokens = ["�".encode()] * (self._unknown + 1)
        for token, token_id in token_to_id.items():
            tokens[token_id] = token.translate(char_to_byte).encode("latin-1")
        for token_id, token in added_tokens.items():
            tokens[token_id] = token.content.encode()
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = pc.binary_length(self._tokens).to_numpy()

        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = flatten_bytes(texts)
        split_points = _find_split_points(data, bounds)
        words = split_bytes(data, split_points).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return as_lists(
            ids.offsets.to_numpy()[np.searchsorted(split_points, bounds)], ids.values
        )

    def offsets(
        self, texts: pa.Array, ids: pa.ListArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each token's start and end character offsets within its text."""
        data, text_bounds = flatten_bytes(texts)
        char_offsets = byte_to_char_offsets(data)
        bounds = list_bounds(ids)
        byte_offsets = lengths_to_bounds(self._lengths[ids.flatten().to_numpy()])
        text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        ends = char_offsets[byte_offsets[1:]]
        return as_lists(bounds, starts - text_starts), as_lists(
            bounds, ends - text_starts
        )

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
        )
        data, byte_offsets = flatten_bytes(self._tokens.take(flat_ids))
        return split_bytes(data, byte_offsets[list_bounds(ids)])

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._known_words.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._known_words, self._known_ids = (
                self._known_words[:0],
                self._known_ids[:0],
            )
        cache_indices = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._merge_pairs(uncached_words)]
        )
        return self._known_ids.take(cache_indices)

    def _merge_pairs(self, words: pa.Array) -> pa.ListArray:
        """Encode words with ``tokenizers``, then group the ids by word using token byte lengths."""
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encode_words = partial(
            self._tokenizer.encode, is_pretokenized=True, add_special_tokens=False
        )
        batch_starts = range(0, len(strings), _WORDS_PER_CALL)
        id_iter = chain.from_iterable(
            encode_words(strings[i : i + _WORDS_PER_CALL]).ids for i in batch_starts
        )
        ids = np.fromiter(id_iter, np.int32)
        return as_lists(
            np.searchsorted(
                lengths_to_bounds(self._lengths[ids]), flatten_bytes(words)[1]
            ),
            ids,
        )


# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def _find_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries and of spaces or newlines that follow non-whitespace.

    The byte-level pre-tokenizer regex never matches or looks ahead across these offsets, so the
    words between them can be encoded independently.
    """
    is_separator = (data[2:] == SPACE) | (data[2:] == ord("\n"))
    candidates = np.flatnonzero(is_separator & (data[1:-1] > SPACE)) + 2
    suffixes = data[candidates - 2].astype(np.int32) << 8 | data[candidates - 1]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[
        candidates[~np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES, kind="table")]
    ] = True
    is_split_point[bounds] = True
    return np.flatnonzero(is_split_point)


def _encode_batch(bpe: ByteBpe, outputs: Sequence[str], texts: pa.Array) -> dict:
    ids = bpe.encode(texts)
    bounds = list_bounds(ids)
    columns = {"n_tokens": np.diff(bounds), "token_ids": ids}
    if {"token_starts", "token_ends"} & set(outputs):
        columns["token_starts"], columns["token_ends"] = bpe.offsets(texts, ids)
    if "packed_ids" in outputs:
        packed = ids.flatten().to_numpy().astype("<u4").view(np.uint8)
        columns["packed_ids"] = split_bytes(packed, 4 * bounds)
    if "decoded" in outputs:
        columns["decoded"] = bpe.decode(ids)
    return columns


def _decode_batch(bpe: ByteBpe, ids: pa.ListArray) -> dict:
    decoded, texts, pending = bpe.decode(ids), [], []
    for data in decoded.to_pylist():
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        texts.append(decoder.decode(data))
        pending.append(decoder.getstate()[0])
    return {"decoded": decoded, "decoded_text": texts, "pending": pending}


def _read_tokenizer_json(vocabulary_path: str | None) -> str:
    """Read the tokenizer JSON to send to executors. Only plain byte-level BPE is accepted."""
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer_json = path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    return tokenizer_json
