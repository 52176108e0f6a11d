"""Array kernels that tasks run on a chunk of texts: words, characters, hashes and intervals.

The texts in a chunk are concatenated into one array. ``bounds`` holds the start offset of each
text, followed by the end offset of the last.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text that a task processes at a time. A longer text gets its own chunk.
CHUNK_BYTES = 2 << 20

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SPACE = ord(" ")

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        chunk_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 16) // size
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort half-open intervals and merge overlapping ones. Adjacent intervals are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= ends[:-1]
    return starts[is_start], ends[np.roll(is_start, -1)]


def as_lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_structs(**fields: np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the bounds of each list in the flattened values, treating null lists as empty."""
    return lengths_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and bounds of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` at ``bounds`` without copying. This is the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def byte_to_char_offsets(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte offset, including the end, to the count of characters begun before it."""
    counts = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=counts[1:])
    return counts


def map_characters(
    texts: list[str], encode_fn: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Encode every character of ``texts``, calling ``encode_fn`` once per distinct character."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    counts = np.bincount(code_points)
    distinct = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct] = [encode_fn(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for _ in range(2):
        mixed *= _GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_ngrams(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Hash the n-gram defined by the relative ``offsets`` at every position where it fits."""
    offsets = tuple(offsets)
    count = max(len(hashes) - offsets[-1], 0)
    ngrams = np.full(count, xxhash.xxh3_64_intdigest(repr(offsets).encode()), np.uint64)
    for offset in offsets:
        ngrams *= _GOLDEN_RATIO_64
        ngrams += hashes[offset : offset + count]
    return ngrams


@dataclass(frozen=True)
class Words:
    """Texts tokenised into words. ``starts`` and ``ends`` are byte offsets into ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> Self:
        """Tokenise texts, appending a space to each so that no word crosses a text boundary."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_bounds = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that fits within its text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
        """Extract byte ranges from ``data``. The ranges must be sorted and must not overlap."""
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        return split_bytes(self.data, offsets).take(np.arange(0, 2 * len(starts), 2))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their ids and the vocabulary."""
        encoded = self.pieces(self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        word_ids, vocabulary = self.numbered()
        digests = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(vocabulary))[word_ids]

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one space after each, and their byte bounds."""
        data, bounds = flatten_bytes(self.pieces(self.starts, self.ends + 1))
        spaced = data.copy()
        spaced[bounds[1:] - 1] = SPACE
        return spaced.tobytes(), bounds
