"""A word-level Aho-Corasick automaton stored in flat arrays, using 16 bytes per state.

Words are encoded as integer ids. Word-level transitions need several times fewer states than
byte-level ones, and the arrays can be built once and sent to executors without conversion.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tallyrail.llm.text import lengths_to_bounds

ROOT = 0

# A scan splits its input into chunks of this many words and vectorizes each step across them.
LANE_WORDS = 128


class WordAutomaton:
    """Matches the patterns ``symbols[start : start + length]``, which must be non-empty.

    States are numbered breadth-first, so the packed (parent, symbol) keys in ``_edges`` are sorted.
    ``final_states`` holds each pattern's accepting state; identical patterns share one.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        states = np.full(len(starts), ROOT)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edges = _pack_edge_keys(
                states[is_active], symbols[starts[is_active] + depth]
            )
            level, inverse = np.unique(edges, return_inverse=True)
            states[is_active] = sum(map(len, levels)) + inverse
            levels.append(level)
        self.final_states = states
        self._greatest_symbol = symbols.max(initial=-1)
        self._edges = np.concatenate(levels)
        self._levels = lengths_to_bounds(list(map(len, levels)))

        # Failure link: longest proper suffix in the trie. Output link: longest accepting suffix.
        self._failures, self._outputs = np.full((2, len(self._edges)), ROOT, np.int32)
        self._outputs[states] = states
        for start, end in pairwise(self._levels[2:]):
            parents, edge_symbols = np.divmod(self._edges[start:end], 1 << 32)
            self._failures[start:end] = suffixes = self._step(
                self._failures[parents], edge_symbols
            )
            self._outputs[start:end] = np.maximum(
                self._outputs[start:end], self._outputs[suffixes]
            )

    def matches(self, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked (start word, end word, final state) for matches not crossing ``bounds``."""
        states = self._outputs[self._scan(symbols, bounds)]
        ends = np.arange(len(symbols)) + 1
        while (is_match := states != ROOT).any():
            states, ends = states[is_match], ends[is_match]
            lengths = np.searchsorted(self._levels, states, "right") - 1
            yield np.stack([ends - lengths, ends, states])
            states = self._outputs[self._failures[states]]

    def _scan(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the state after each word. Chunks overlap by the maximum pattern length."""
        is_text_start = np.zeros(len(symbols) + 1, bool)
        is_text_start[bounds] = True
        chunk_starts = np.arange(0, len(symbols), LANE_WORDS)
        max_depth = len(self._levels) - 2
        states = np.full(len(chunk_starts), ROOT)
        state_history = []
        for offset in range(-max_depth, LANE_WORDS):
            indices = np.clip(chunk_starts + offset, 0, len(symbols) - 1)
            states = self._step(
                np.where(is_text_start[indices], ROOT, states), symbols[indices]
            )
            state_history.append(states)
        return np.column_stack(state_history[max_depth:]).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state on its symbol, following failure links when no edge matches."""
        pending = np.flatnonzero(symbols <= self._greatest_symbol)
        next_states = np.full(len(states), ROOT)
        states = states[pending]
        while len(pending):
            edge_keys = _pack_edge_keys(states, symbols[pending])
            candidates = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[candidates] == edge_keys
            next_states[pending[has_edge]] = candidates[has_edge]
            needs_fallback = ~has_edge & (states != ROOT)
            pending = pending[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states


def _pack_edge_keys(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | symbols
