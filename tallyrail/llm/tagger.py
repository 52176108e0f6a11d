"""A character-level tagger in NumPy: a bidirectional LSTM with a linear-chain CRF output layer.

The architecture follows Huang, Xu and Yu (2015). Gates use hard sigmoid and cells use softsign,
which cost a fifth as much as exponential activations. Arrays are laid out as (step, feature,
window), so that every operation is vectorised across windows.

Tags use the BIO scheme. Tag 0 is outside any span. A span of type ``k`` begins with tag ``2k + 1``
and continues with ``2k + 2``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyrail.llm.text import (
    lengths_to_bounds,
    map_characters,
    segment_ids,
    run_starts,
)

# Texts are scored in windows of WINDOW_CORE characters, plus WINDOW_MARGIN of context on each side.
WINDOW_CORE = 208
WINDOW_MARGIN = 24
INFERENCE_BATCH_SIZE = 512

# Input symbols are ASCII codes. Each of these represents a whole character class.
_DIGIT, _LETTER, _BLANK, _OTHER_LETTER, _OTHER = b"0a \1\2"
ALPHABET_SIZE = 128


def encode_symbols(texts: list[str], keep_letters: bool = False) -> np.ndarray:
    """Encode texts as one flat symbol array. ASCII letters stay distinct if ``keep_letters``."""

    def encode_character(character: str) -> int:
        if character.isdecimal():
            return _DIGIT
        if character.isalpha() and not (keep_letters and character.isascii()):
            return _LETTER if character.isascii() else _OTHER_LETTER
        if character.isspace():
            return _BLANK
        return ord(character) if character.isascii() else _OTHER

    return map_characters(texts, encode_character, np.uint8)


@dataclass
class Tagger:
    """BiLSTM-CRF model parameters. ``cells`` and ``output`` have one matrix per direction."""

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        sample_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
        num_span_types: int,
        num_steps: int,
        hidden_size: int = 12,
        embedding_dim: int = 8,
        learning_rate: float = 0.03,
    ) -> Self:
        """Maximise the CRF likelihood with Adam. ``sample_batch`` returns (symbols, tags)."""
        rng = np.random.default_rng(0)
        num_tags = 2 * num_span_types + 1

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        model = cls(
            embedding=init_weights(1, ALPHABET_SIZE, embedding_dim),
            cells=init_weights(
                0.3, 2, 4 * hidden_size, embedding_dim + hidden_size + 1
            ),
            output=init_weights(0.3, 2, num_tags, hidden_size),
            bias=init_weights(0, num_tags, 1),
            transitions=init_weights(0, num_tags, num_tags),
        )
        model.cells[:, : 3 * hidden_size] *= 0.2
        model.cells[:, : 3 * hidden_size, -1] = 0.6

        moments = {
            name: np.zeros((2, *values.shape)) for name, values in vars(model).items()
        }
        for step in range(1, num_steps + 1):
            step_size = learning_rate * min(1, 2 - 2 * step / (num_steps + 1))
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, grad in vars(model.loss_and_gradient(*sample_batch())[1]).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                vars(model)[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )
        return model

    def emissions(
        self, symbols: np.ndarray, traces: tuple[list, list] | None = None
    ) -> np.ndarray:
        """Return emission scores per character and tag for ``symbols`` of shape (step, window)."""
        inputs = self.embedding.take(symbols, 0).transpose(0, 2, 1).copy()
        scores = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for direction, stride in enumerate((1, -1)):
            states = _run_cell(
                self.cells[direction], inputs[::stride], traces and traces[direction]
            )
            for score, state in zip(scores[::stride], states):
                score += self.output[direction] @ state
        return scores

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Self]:
        """Return the negative log-likelihood of the tags, and its gradients as a ``Tagger``."""
        traces = ([], [])
        loss, grad_scores, grad_transitions = _crf_loss(
            self.emissions(symbols, traces), self.transitions, tags
        )
        grad_inputs, grad_cells, grad_output = 0, [], []
        for direction, stride in enumerate((1, -1)):
            trace = _Trace(*map(np.array, zip(*traces[direction])))
            grad_output.append(
                np.tensordot(grad_scores[::stride], trace.states, ((0, 2), (0, 2)))
            )
            grad_states = self.output[direction].T @ grad_scores[::stride]
            grad_cell, grad_input = trace.unroll(self.cells[direction], grad_states)
            grad_cells.append(grad_cell)
            grad_inputs = grad_inputs + grad_input[::stride]
        grad_embedding = [
            np.bincount(symbols.ravel(), feature.ravel(), ALPHABET_SIZE)
            for feature in grad_inputs.swapaxes(0, 1)
        ]
        gradients = (
            np.transpose(grad_embedding),
            np.array(grad_cells),
            np.array(grad_output),
        )
        return loss, type(self)(
            *gradients, grad_scores.sum((0, 2))[:, None], grad_transitions
        )

    def find_spans(
        self, texts: list[str], keep_letters: bool = False
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text index, span type, start, end) for each span on each text's best tag path.

        Overlapping windows are scored independently, and each character takes its scores from the
        window whose core contains it. Viterbi decoding then runs across window boundaries, so tags
        stay consistent. Only regions where a nonzero tag could improve the score are decoded.
        """
        windows = _Windows.of(texts, keep_letters)
        candidates = self._contested(windows)
        if not len(candidates):
            return
        window_ids, rows = np.unique(candidates // WINDOW_CORE, return_inverse=True)
        scores = np.empty((len(candidates), len(self.bias)), np.float32)
        for batch_start, core_scores in self._cores(windows, window_ids):
            batch = slice(
                *np.searchsorted(
                    rows, [batch_start, batch_start + core_scores.shape[2]]
                )
            )
            scores[batch] = core_scores[
                candidates[batch] % WINDOW_CORE, :, rows[batch] - batch_start
            ]

        is_start = run_starts(candidates - np.arange(len(candidates)))
        tags = viterbi(
            scores, np.append(np.flatnonzero(is_start), len(is_start)), self.transitions
        )
        span_types = (tags - 1) // 2
        starts = np.flatnonzero(is_start | run_starts(span_types) | (tags % 2 == 1))
        for start, length in zip(starts, np.diff(starts, append=len(tags))):
            if tags[start]:
                text_idx, offset = windows.locate(candidates[start])
                yield text_idx, int(span_types[start]), offset, offset + int(length)

    def _cores(
        self, windows: "_Windows", window_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch_start in range(0, len(window_ids), INFERENCE_BATCH_SIZE):
            symbols = windows.read(
                window_ids[batch_start : batch_start + INFERENCE_BATCH_SIZE]
            )
            yield batch_start, self.emissions(symbols)[WINDOW_MARGIN:-WINDOW_MARGIN]

    def _contested(self, windows: "_Windows") -> np.ndarray:
        """Return positions in regions whose upper-bound score exceeds that of all-zero tags."""
        transitions = self.transitions - self.transitions[0, 0]
        max_in_span = transitions[1:, 1:].max(0)
        boundary_gain = (transitions[0, 1:] - max_in_span).max() + transitions[
            1:, 0
        ].max()
        gains = np.empty((len(windows.starts), WINDOW_CORE), np.float32)
        for batch_start, core_scores in self._cores(windows, np.arange(len(gains))):
            best = (core_scores[:, 1:] + max_in_span[:, None]).max(1)
            gains[batch_start : batch_start + INFERENCE_BATCH_SIZE] = (
                best - core_scores[:, 0]
            ).T

        gains = gains.ravel()
        positions = [np.empty(0, np.int64)]
        for offset, length in zip(WINDOW_CORE * windows.bounds, windows.lengths):
            text_gains = gains[offset : offset + length]
            if text_gains.max(initial=-np.inf) + max(boundary_gain, 0) > 0:
                prefix_sums = np.append(0, np.cumsum(text_gains, dtype=float))
                suffix_max = np.maximum.accumulate(prefix_sums[::-1])[-2::-1]
                max_region_gain = suffix_max - np.minimum.accumulate(prefix_sums[:-1])
                positions.append(
                    offset + np.flatnonzero(max_region_gain + boundary_gain > 0)
                )
        return np.concatenate(positions)


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags per segment of (character, tag) scores, assuming tag 0 on both sides."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths)
    starts = bounds[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0]))

    best = transitions[0] + scores[starts]
    backpointers = np.zeros(scores.shape, np.int16)
    for step, count in enumerate(active_counts[1:], 1):
        path_scores = best[:count, :, None] + transitions
        backpointers[starts[:count] + step] = path_scores.argmax(1)
        best[:count] = path_scores.max(1) + scores[starts[:count] + step]

    tags = np.zeros(len(scores), np.int64)
    current = (best + transitions[:, 0]).argmax(1)
    for step, count in reversed(list(enumerate(active_counts))):
        positions = starts[:count] + step
        tags[positions] = current[:count]
        current[:count] = backpointers[positions, current[:count]]
    return tags


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over space-padded texts. A *position* indexes the concatenated cores."""

    symbols: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str], keep_letters: bool = False) -> Self:
        lengths = np.array([len(text) for text in texts], np.int64)
        bounds = lengths_to_bounds(-(-lengths // WINDOW_CORE))
        padded = [
            " " * WINDOW_MARGIN + text + " " * (-len(text) % WINDOW_CORE)
            for text in texts
        ]
        starts = WINDOW_CORE * np.arange(bounds[-1]) + WINDOW_MARGIN * segment_ids(
            bounds
        )
        return cls(
            encode_symbols([*padded, " " * WINDOW_MARGIN], keep_letters),
            starts,
            bounds,
            lengths,
        )

    def read(self, window_ids: np.ndarray) -> np.ndarray:
        views = np.lib.stride_tricks.sliding_window_view(
            self.symbols, WINDOW_CORE + 2 * WINDOW_MARGIN
        )
        return views[self.starts[window_ids]].T

    def locate(self, position: int) -> tuple[int, int]:
        text_idx = np.searchsorted(self.bounds, position // WINDOW_CORE, "right") - 1
        return int(text_idx), int(position - WINDOW_CORE * self.bounds[text_idx])


def _softsign(values: np.ndarray, out: np.ndarray, scratch: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += 1
    np.divide(values, scratch, out=out)


def _run_cell(
    weights: np.ndarray, inputs: np.ndarray, trace: list | None
) -> Iterator[np.ndarray]:
    """Yield the LSTM hidden state after each step. The next step overwrites the yielded array."""
    _, embedding_dim, num_windows = inputs.shape
    hidden_size = len(weights) // 4
    cell_input = np.zeros((embedding_dim + hidden_size + 1, num_windows), weights.dtype)
    cell_input[-1] = 1
    state = cell_input[embedding_dim:-1]
    gates = np.empty((4 * hidden_size, num_windows), weights.dtype)
    input_gate, forget_gate, output_gate, candidate = gates.reshape(
        4, hidden_size, num_windows
    )
    cell_state, cell_activation, scratch = np.zeros(
        (3, hidden_size, num_windows), weights.dtype
    )
    sigmoids, (gate_min, gate_max) = gates[: 3 * hidden_size], np.array(
        [0, 1], weights.dtype
    )
    for step_input in inputs:
        cell_input[:embedding_dim] = step_input
        np.matmul(weights, cell_input, out=gates)
        sigmoids.clip(gate_min, gate_max, out=sigmoids)
        _softsign(candidate, candidate, scratch)
        cell_state *= forget_gate
        cell_state += np.multiply(input_gate, candidate, out=scratch)
        _softsign(cell_state, cell_activation, scratch)
        saved_input = None if trace is None else cell_input.copy()
        np.multiply(output_gate, cell_activation, out=state)
        if trace is not None:
            trace.append(
                (
                    saved_input,
                    gates.copy(),
                    cell_state.copy(),
                    cell_activation.copy(),
                    state.copy(),
                )
            )
        yield state


@dataclass(frozen=True)
class _Trace:
    """LSTM activations cached at each step for backpropagation through time."""

    joined: np.ndarray
    gates: np.ndarray
    memories: np.ndarray
    squashed: np.ndarray
    states: np.ndarray

    def unroll(
        self, weights: np.ndarray, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate the hidden state gradients and return the weight and input gradients."""
        num_steps, hidden_size, num_windows = self.states.shape
        gates = self.gates.reshape(num_steps, 4, hidden_size, num_windows)
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        prev_cells = np.concatenate(
            [np.zeros_like(self.memories[:1]), self.memories[:-1]]
        )
        grad_gates = np.stack(
            [
                candidate,
                prev_cells,
                self.squashed,
                input_gate * (1 - np.abs(candidate)) ** 2,
            ],
            1,
        )
        grad_gates[:, :3] *= (gates[:, :3] > 0) & (gates[:, :3] < 1)
        dstate_dcell = output_gate * (1 - np.abs(self.squashed)) ** 2

        recurrent = weights[:, -hidden_size - 1 : -1].T.copy()
        grad_cell = 0
        grad_next = 0
        for step in reversed(range(num_steps)):
            grad_state = grad_states[step] + grad_next
            grad_cell = grad_cell + grad_state * dstate_dcell[step]
            grad_gates[step] *= (grad_cell, grad_cell, grad_state, grad_cell)
            grad_next = recurrent @ grad_gates[step].reshape(-1, num_windows)
            grad_cell = grad_cell * forget_gate[step]
        grad_gates = grad_gates.reshape(num_steps, -1, num_windows)
        grad_weights = np.tensordot(grad_gates, self.joined, ((0, 2), (0, 2)))
        return grad_weights, weights[:, : -hidden_size - 1].T @ grad_gates


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using scaled forward-backward."""
    shifted = (scores - scores.max(1, keepdims=True)).astype(float)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((len(scores), 1, scores.shape[2]))
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        scales[step] = forward[step].sum(0)
        forward[step] /= scales[step]
    exp_scores /= scales
    for step in reversed(range(1, len(scores))):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    axes = ((0, 2), (0, 2))
    observed = np.tensordot(one_hot[:-1], one_hot[1:], axes)
    expected = exp_transitions * np.tensordot(
        forward[:-1], (exp_scores * backward)[1:], axes
    )
    loss = (
        np.log(scales).sum()
        - (one_hot * shifted).sum()
        - (observed * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected - observed,
    )
