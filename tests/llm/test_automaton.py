"""Test the word automaton against a brute-force search of every pattern at every position."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyrail.llm.automaton import LANE_WORDS, WordAutomaton
from tallyrail.llm.text import lengths_to_bounds

# A small vocabulary makes patterns overlap, nest and repeat. Word ID 3 appears in no pattern.
PATTERNS = st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=6), max_size=8)
TEXTS = st.lists(
    st.lists(st.integers(0, 3), max_size=40).map(lambda words: 9 * words), max_size=4
)


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(lists, []), np.int32), lengths_to_bounds(list(map(len, lists)))


@given(PATTERNS, TEXTS)
@example([[0, 1]], [[2, 0], [], [1, 2]])
@example([[0, 1, 2, 0], [1, 2], [2]], [[3] * (LANE_WORDS - 3) + [0, 1, 2, 0]])
@example([[0] * (LANE_WORDS + 5)], [[0] * 3 * LANE_WORDS])
@settings(deadline=None, database=None)
def test_finds_each_match_once_within_text_boundaries(patterns, texts):
    symbols, pattern_bounds = joined(patterns)
    automaton = WordAutomaton(symbols, pattern_bounds[:-1], np.diff(pattern_bounds))
    words, text_bounds = joined(texts)
    expected = {
        (text_offset + start, text_offset + start + len(pattern), state)
        for text_offset, text in zip(text_bounds, texts)
        for pattern, state in zip(patterns, automaton.final_states)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    actual = [
        tuple(match)
        for batch in automaton.matches(words, text_bounds)
        for match in batch.T
    ]
    assert sorted(actual) == sorted(expected)
