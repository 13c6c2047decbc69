"""A gated recurrent unit (GRU) network with a class-factored softmax, small enough to train inside a task.

The network reads symbol streams in which ``END`` terminates each document. ``END`` is also the input for a
document's first symbol and resets the hidden state, so no context leaks between documents. Arrays use the last
axis for streams, which makes each gate a contiguous slice.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from landfall.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

END = 0
_SYMBOLS_PER_WINDOW = 8192
# Adam optimizer hyperparameters: beta1, beta2 and epsilon.
_MOMENTUM = 0.9
_VARIANCE_MOMENTUM = 0.99
_EPSILON = 1e-5
# Maximum contributions of the hidden state and the bias to a logit, so that its exponential fits in float32.
_MAX_FROM_STATE, _MAX_BIAS = 45, 25


@dataclass(frozen=True)
class NetworkDimensions:
    """The network's dimensions. Class ``c`` covers the symbols from ``class_offsets[c]`` up to the next offset."""

    hidden: int
    class_offsets: np.ndarray

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        """The shape of each weight matrix. Gate order is update, reset, candidate; an extra column holds the bias."""
        n_classes = len(self.class_offsets) - 1
        n_symbols = int(self.class_offsets[-1])
        hidden = self.hidden
        return {
            "embedding": (n_symbols, hidden),
            "input": (3 * hidden, hidden + 1),
            "recurrent": (3 * hidden, hidden),
            "output": (n_symbols + n_classes, hidden + 1),
        }

    def matrices(self, vector: np.ndarray) -> SimpleNamespace:
        """Return the named matrices as views into the flat ``vector``."""
        parts = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self.shapes.values()])
        )
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(self.shapes.items(), parts)
            }
        )


class Network:
    """A GRU whose weights are stored in the flat vector ``parameters``, which training updates in place."""

    def __init__(self, layout: NetworkDimensions, parameters: np.ndarray):
        self.layout, self.parameters = layout, parameters
        self._weights = layout.matrices(parameters)
        self._class_of = lengths_to_segment_ids(np.diff(layout.class_offsets)).astype(
            np.int16
        )

    @classmethod
    def initial(
        cls, layout: NetworkDimensions, symbol_counts: np.ndarray, seed: int
    ) -> "Network":
        """Initialize a network to predict unigram frequencies, so training only has to learn context."""
        network = cls(
            layout, np.zeros(sum(map(math.prod, layout.shapes.values())), np.float32)
        )
        weights = network._weights
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input, weights.recurrent):
            matrix[:] = rng.normal(0, layout.hidden**-0.5, matrix.shape)
        # Initialize the update gate biases to retain state over timescales from 1 to about 20 symbols.
        weights.input[: layout.hidden, -1] = np.linspace(-0.5, 1.5, layout.hidden)
        counts = symbol_counts + 0.5
        class_counts = np.add.reduceat(counts, layout.class_offsets[:-1])
        weights.output[:, -1] = np.log(
            np.append(
                counts / class_counts[network._class_of], class_counts / counts.sum()
            )
        )
        return network

    def train(
        self,
        symbols: np.ndarray,
        window: int,
        min_steps: int,
        lr_range: tuple[float, float],
    ) -> None:
        """Train on ``symbols`` for one epoch with Adam, interpolating the learning rate linearly over ``lr_range``.

        Symbols are split into parallel streams, few enough to give ``min_steps`` updates. Backpropagation through
        time is truncated: the hidden state carries over from one ``window`` to the next, but gradients do not.
        """
        n_streams = max(
            1, min(len(symbols) // min_steps, _SYMBOLS_PER_WINDOW) // window
        )
        length = math.ceil(len(symbols) / n_streams)
        inputs, targets = _build_stream_batch(
            symbols, np.arange(len(symbols)), n_streams, length
        )
        state = np.zeros((self.layout.hidden, n_streams), self.parameters.dtype)
        mean = np.zeros_like(self.parameters)
        variance = np.zeros_like(self.parameters)
        limits = np.full_like(
            self._weights.output, _MAX_FROM_STATE / self.layout.hidden
        )
        limits[:, -1] = _MAX_BIAS
        for step, start in enumerate(range(0, length, window), 1):
            gradient, state = self.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            mean += (1 - _MOMENTUM) * (gradient - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * (gradient * gradient - variance)
            step_size = (lr_range[0] + (lr_range[1] - lr_range[0]) * start / length) / (
                1 - _MOMENTUM**step
            )
            self.parameters -= (
                step_size
                * mean
                / (np.sqrt(variance / (1 - _VARIANCE_MOMENTUM**step)) + _EPSILON)
            )
            np.maximum(
                np.minimum(self._weights.output, limits),
                -limits,
                out=self._weights.output,
            )

    def log_probabilities(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability, conditioned on the preceding symbols in its document."""
        n_streams = max(1, min(len(symbols) // int(lengths.max()), 512))
        stream_heap = [(0, stream) for stream in range(n_streams)]
        positions = np.zeros((len(lengths), 2), np.int64)
        for document in np.argsort(-lengths).tolist():
            positions[document] = offset, stream = stream_heap[0]
            heapq.heapreplace(stream_heap, (offset + int(lengths[document]), stream))
        length = max(stream_heap)[0]
        cells = concat_ranges(positions[:, 1] * length + positions[:, 0], lengths)
        inputs, targets = _build_stream_batch(symbols, cells, n_streams, length)

        state = np.zeros((self.layout.hidden, n_streams), self.parameters.dtype)
        log_probs = np.zeros(targets.shape, self.parameters.dtype)
        window = 2 * _SYMBOLS_PER_WINDOW // n_streams
        for start in range(0, length, window):
            states, _ = self._forward(inputs[start : start + window], state)
            order, rows, sorted_targets = self._by_class(
                states, targets[start : start + window]
            )
            log_probs[start : start + window].reshape(-1)[order] = self._predict(
                rows, sorted_targets
            )
            state = states[-1]
        return log_probs.T.reshape(-1)[cells]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's mean negative log-likelihood and its final state. Target -1 is padding."""
        hidden = self.layout.hidden
        weights = self._weights
        gradient = np.zeros_like(self.parameters)
        grads = self.layout.matrices(gradient)
        states, tape = self._forward(inputs, state)
        order, rows, sorted_targets = self._by_class(states, targets)
        cell_to_row = np.full(targets.shape, len(order))
        cell_to_row.reshape(-1)[order] = np.arange(len(order))
        d_outputs = self._output_gradient(rows, sorted_targets, grads.output).take(
            cell_to_row, axis=0
        )

        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * hidden, state.shape[1]), gradient.dtype)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        d_embedded = np.empty((hidden, *inputs.shape))
        for t, (
            step_input,
            state_mask,
            prev_state,
            gates,
            candidate_proj,
            candidate,
        ) in reversed(list(enumerate(tape))):
            d_state += d_outputs[t].T
            d_carry = d_state * gates[:hidden]
            np.multiply(d_state - d_carry, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_state, prev_state - candidate, out=d_update)
            np.multiply(d_candidate, candidate_proj, out=d_reset)
            d_gates[:-hidden] *= gates * (2 - 2 * gates)
            grads.input += d_gates @ step_input
            d_embedded[:, t] = weights.input[:, :-1].T @ d_gates
            d_candidate *= gates[hidden:]
            grads.recurrent += d_gates @ prev_state.T
            d_state = (d_carry + weights.recurrent.T @ d_gates) * state_mask
        input_ids = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(d_embedded):
            grads.embedding[:, unit] = np.bincount(
                input_ids, values.ravel(), len(grads.embedding)
            )
        return gradient / len(order), states[-1]

    def _forward(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the hidden state after each input and the per-step activations needed for backpropagation.

        Gates use ``(1 + tanh(x)) / 2``, which equals the sigmoid of ``2 * x``.
        """
        hidden = self.layout.hidden
        weights = self._weights
        half = np.array(0.5, state.dtype)
        embedded = _append_bias_column(weights.embedding).take(inputs, axis=0)
        input_projs = weights.input @ embedded.transpose(0, 2, 1)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        tape = []
        for step_input, input_proj, state_mask, next_state in zip(
            embedded, input_projs, (inputs != END).astype(state.dtype), states
        ):
            prev_state = state * state_mask
            recurrent_proj = weights.recurrent @ prev_state
            gates = input_proj[:-hidden]
            candidate = input_proj[-hidden:]
            candidate_proj = recurrent_proj[-hidden:]
            gates += recurrent_proj[:-hidden]
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            candidate += gates[hidden:] * candidate_proj
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= gates[:hidden]
            state += candidate
            tape.append(
                (step_input, state_mask, prev_state, gates, candidate_proj, candidate)
            )
        return states, tape

    def _by_class(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat indices, hidden states and targets of non-padding positions, sorted by target class."""
        targets = targets.ravel()
        order = np.flatnonzero(targets >= 0)
        order = order[np.argsort(self._class_of.take(targets[order]), kind="stable")]
        rows = _append_bias_column(states.transpose(0, 2, 1)).reshape(len(targets), -1)
        return order, rows.take(order, axis=0), targets[order]

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, tuple[np.ndarray, np.ndarray]]]:
        """Yield the output slice, row slice and target logit indices of each softmax for class-sorted ``targets``.

        A target is predicted by a softmax over classes and then one within its class, never over all symbols.
        """
        classes = self._class_of.take(targets)
        offsets = self.layout.class_offsets.tolist()
        bounds = lengths_to_offsets(np.bincount(classes)).tolist()
        rows = np.arange(len(targets))
        yield slice(offsets[-1], None), slice(None), (classes, rows)
        index_in_class = targets - self.layout.class_offsets.take(classes)
        for low, high, start, end in zip(offsets, offsets[1:], bounds, bounds[1:]):
            if end > start and high - low > 1:
                yield slice(low, high), slice(start, end), (
                    index_in_class[start:end],
                    rows[: end - start],
                )

    def _predict(self, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        log_probs = np.zeros(len(rows), rows.dtype)
        for output_slice, row_slice, target_indices in self._choices(targets):
            logits = self._weights.output[output_slice] @ rows[row_slice].T
            log_probs[row_slice] += logits[target_indices] - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def _output_gradient(
        self, rows: np.ndarray, targets: np.ndarray, d_weights: np.ndarray
    ) -> np.ndarray:
        """Write output layer gradients to ``d_weights``; return per-row state gradients plus a zero row for padding."""
        d_states = np.zeros((len(rows) + 1, self.layout.hidden), rows.dtype)
        for output_slice, row_slice, target_indices in self._choices(targets):
            weights = self._weights.output[output_slice]
            d_logits = weights @ rows[row_slice].T
            d_logits *= 1 / np.exp(d_logits, out=d_logits).sum(axis=0)
            d_logits[target_indices] -= 1
            np.matmul(d_logits, rows[row_slice], out=d_weights[output_slice])
            d_states[:-1][row_slice] += d_logits.T @ weights[:, :-1]
        return d_states


def _append_bias_column(values: np.ndarray) -> np.ndarray:
    """Append a constant 1 along the last axis of ``values``, so that a matrix product includes the bias."""
    extended = np.ones((*values.shape[:-1], values.shape[-1] + 1), values.dtype)
    extended[..., :-1] = values
    return extended


def _build_stream_batch(
    symbols: np.ndarray, cells: np.ndarray, n_streams: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build (time, stream) inputs and targets, with ``symbols`` at indices ``cells`` of the concatenated streams."""
    inputs = np.full(n_streams * length, END, np.int32)
    targets = np.full(n_streams * length, -1, np.int32)
    inputs[cells[1:]], targets[cells] = symbols[:-1], symbols
    return (
        inputs.reshape(n_streams, length).T.copy(),
        targets.reshape(n_streams, length).T.copy(),
    )
