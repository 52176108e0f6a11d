"""An FM-index over passages of word ids, with vectorised batch queries.

Matching statistics follow Ohlebusch, Gog and Kuegel (2010): a match is extended to the left by
backward search, and on a mismatch it falls back to the enclosing interval of the LCP array.
"""

import numpy as np

from tallyrail.llm.text import segment_ids, concat_ranges, run_starts

_BITS_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """A packed bit vector with rank queries, using 1.5 bits of storage per input bit."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.int32) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        lower_bits = self._words[word_indices] & _BITS_BELOW[positions & 63]
        return self._before[word_indices] + np.bitwise_count(lower_bits)


class WaveletTree:
    """A wavelet tree that concatenates the nodes of each level into one bit vector.

    Levels partition on the least significant bit first, so the symbols are sorted at the leaves.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            is_set = (symbols & (1 << level)) > 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the count of smaller symbols plus the symbol's occurrences before the position."""
        for level, bits in enumerate(self._levels):
            rank1 = bits.rank(positions)
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> level) & 1) * (bits.zeros + rank1 - rank0)
        return positions


class MinimumTree:
    """A min segment tree for nearest-smaller-value queries. Values are small and 0 at both ends."""

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._nodes = np.zeros(2 * width, values.dtype)
        self._nodes[width : width + len(values)] = values
        self.values = self._nodes[width:]
        while width > 1:
            children = self._nodes[width : 2 * width]
            width = width // 2
            self._nodes[width : 2 * width] = np.minimum(children[::2], children[1::2])

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Locate the first value below each limit, from its position on, by ``step`` (1 or -1)."""
        nodes = positions + self._leaves
        near_side = int(step < 0)
        ascending = np.flatnonzero(self._nodes[nodes] >= limits)
        while len(ascending):
            neighbours = nodes[ascending] + step
            nodes[ascending] = neighbours = neighbours >> (
                (neighbours & 1) == near_side
            )
            ascending = ascending[self._nodes[neighbours] >= limits[ascending]]
        descending = np.flatnonzero(nodes < self._leaves)
        while len(descending):
            child = 2 * nodes[descending] + near_side
            nodes[descending] = child + step * (
                self._nodes[child] >= limits[descending]
            )
            descending = descending[child < self._leaves]
        return nodes - self._leaves


class FMIndex:
    """The Burrows-Wheeler transform of passages in a wavelet tree, for matches up to ``depth``.

    Words are integer ids below ``vocab_size``. Neither the words nor the suffix array are stored;
    the index records only the first passage containing each distinct n-gram of ``depth`` words.
    """

    def __init__(
        self, words: np.ndarray, bounds: np.ndarray, vocab_size: int, depth: int
    ):
        text = np.insert(words.astype(np.int32) + 1, bounds[1:], 0)
        suffix_array = _build_suffix_array(text, depth)
        lcp = _build_lcp_array(text, suffix_array, depth)
        self._depth, self._size = depth, len(text)
        self._transform = WaveletTree(text[suffix_array - 1], vocab_size + 1)
        self._common = MinimumTree(lcp)

        terminated_bounds = bounds + np.arange(len(bounds))
        passage_ids = segment_ids(terminated_bounds).astype(np.int32)[suffix_array]
        is_start = lcp[:-1] < depth
        has_ngram = terminated_bounds[passage_ids + 1] - suffix_array > depth
        self._runs = BitVector(is_start & has_ngram)
        self._first_passages = np.minimum.reduceat(
            passage_ids, np.flatnonzero(is_start)
        )[has_ngram[is_start]]

    def matching_statistics(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query word, and its source.

        The source is the first indexed passage containing the match, or -1 if the match is shorter
        than ``depth``. All query passages are scanned from right to left in lockstep.
        """
        lengths = np.zeros(len(words), np.int32)
        sources = np.full(len(words), -1, np.int32)
        starts, pos = bounds[:-1], bounds[1:] - 1
        full_range = np.array([[0], [self._size]])
        ranges, match_len = full_range.repeat(len(pos), 1), np.zeros(len(pos), np.int64)

        while len(active := np.flatnonzero(pos >= starts)):
            starts, pos, match_len, ranges = (
                x.take(active, -1) for x in (starts, pos, match_len, ranges)
            )
            extended = self._transform.sorted_rank(words[pos] + 1, ranges)
            can_extend = extended[0] < extended[1]
            needs_retry = ~can_extend & (match_len > 0)
            ranges, match_len = (
                np.where(can_extend, extended, ranges),
                match_len + can_extend,
            )

            lengths[pos] = match_len
            at_depth = match_len == self._depth
            sources[pos[at_depth]] = self._first_passages[
                self._runs.rank(ranges[0][at_depth])
            ]
            pos = pos - ~needs_retry

            to_shorten = np.flatnonzero(needs_retry | at_depth)
            parent_lcp = self._common.values[ranges[:, to_shorten]].max(0)
            match_len[to_shorten] = np.where(
                at_depth[to_shorten], self._depth - 1, parent_lcp
            )
            ranges[:, to_shorten[match_len[to_shorten] == 0]] = full_range
            to_shorten = to_shorten[match_len[to_shorten] > 0]
            for bound, step in zip(ranges, (-1, 1)):
                bound[to_shorten] = self._common.nearest_below(
                    bound[to_shorten], match_len[to_shorten], step
                )
        return lengths, sources


def take_passages(
    words: np.ndarray, bounds: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words and bounds of the passages selected by ``chosen``."""
    lengths = np.diff(bounds)[chosen]
    return words[concat_ranges(bounds[chosen], lengths)], np.append(
        0, np.cumsum(lengths)
    )


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by at least their first ``depth`` symbols, packing ranks into sort keys."""
    ranks, prefix_len = text.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        keys = ranks.copy()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            next_ranks = ranks[i * prefix_len :]
            keys[: len(next_ranks)] |= next_ranks
        suffix_array = np.argsort(keys)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return suffix_array
        ranks[suffix_array] = np.cumsum(run_starts(keys[suffix_array]))


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at ``depth``, with a trailing 0."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    rows = np.arange(1, len(text))
    for length in range(depth):
        word = text[suffix_array[rows] + length]
        rows = rows.compress(
            (word == text[suffix_array[rows - 1] + length]) & (word > 0)
        )
        lcp[rows] = length + 1
    return lcp
