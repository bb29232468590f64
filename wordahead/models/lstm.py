"""NumPy kernels for the LSTM forward pass, losses and gradients, run per batch within a task.

Each time step splits ``z = x·lstm_w + h·lstm_rw + lstm_b`` into the gates g, f, o and i, and sets
``c = σ(f)·c + σ(i)·tanh(g)`` and ``h = σ(o)·tanh(c)``. All computation uses the weights' dtype.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from wordahead.models.network import Network
from wordahead.models.workspace import Workspace

GATE_BYTES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Sequences:
    """A ragged batch of non-empty sequences, stored as slices of ``items`` (token ids or vectors)."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def consecutive(cls, items: np.ndarray, lengths: np.ndarray) -> "Sequences":
        return cls(items, np.cumsum(lengths) - lengths, lengths)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, rows: slice | np.ndarray) -> "Sequences":
        return Sequences(self.items, self.starts[rows], self.lengths[rows])


@np.errstate(over="ignore")
def final_hidden(
    network: Network, inputs: Sequences, space: Workspace | None = None
) -> np.ndarray:
    """Return each sequence's final hidden state, computing common prefixes of adjacent rows once."""
    space = space or Workspace(network.weights.dtype)
    result = np.zeros(
        (len(inputs), network.architecture.hidden_size), network.weights.dtype
    )
    rows = np.arange(len(inputs))
    state_indices = np.zeros(len(inputs), np.intp)
    states = np.zeros((2, 1, result.shape[1]), result.dtype)
    for step in range(inputs.lengths.max(initial=0)):
        is_active = inputs.lengths[rows] > step
        rows = rows[is_active]
        state_indices = state_indices[is_active]
        x = _embed(network, inputs.items[inputs.starts[rows] + step])
        is_new_prefix = np.ones(len(rows), bool)
        is_new_prefix[1:] = (state_indices[1:] != state_indices[:-1]) | (
            x[1:] != x[:-1]
        ).any(axis=1)
        prev_indices = state_indices[is_new_prefix]
        state_indices = np.cumsum(is_new_prefix) - 1
        states = _lstm_step(
            network, step, x[is_new_prefix], states, prev_indices, space
        )
        is_last_step = inputs.lengths[rows] == step + 1
        result[rows[is_last_step]] = states[0, state_indices[is_last_step]]
    return result


class UnrolledPass:
    """A forward pass that caches the activations needed for backpropagation through time.

    ``z`` holds ``x·lstm_w + lstm_b`` for all steps, packed in time-major order. ``batch_sizes``
    gives the number of active sequences at each step; active sequences always come first.
    ``recurrent_matmul`` multiplies by ``lstm_rw``. Any axes between the first and the last may
    index multiple workers.
    """

    @np.errstate(over="ignore")
    def __init__(
        self,
        z: np.ndarray,
        batch_sizes: Sequence[int],
        recurrent_matmul: Callable[..., np.ndarray],
        space: Workspace,
    ):
        self._z, self._steps = z, []
        state_shape = (*z.shape[:-1], z.shape[-1] // 4)
        self.hidden_before, self._kept, self._squashed = space.array(
            "states", (3, *state_shape)
        )
        self.hidden, cell = current_state = space.array(
            "latest", (2, batch_sizes[0], *state_shape[1:])
        )
        current_state[:] = 0
        self._spare = space.array("spare", (5, *cell.shape))
        all_gates = space.array("gates", z.shape)
        for n, end in zip(batch_sizes, accumulate(batch_sizes)):
            step = slice(end - n, end)
            if step.start:
                self.hidden_before[step] = self.hidden[:n]
                z[step] += recurrent_matmul(self.hidden[:n])
            candidate, forget_gate, output_gate, input_gate = gates = _activate_gates(
                z[step], all_gates[step]
            )
            retained_cell = np.multiply(forget_gate, cell[:n], out=self._kept[step])
            np.multiply(input_gate, candidate, out=cell[:n])
            cell[:n] += retained_cell
            np.multiply(
                output_gate, _tanh(cell[:n], self._squashed[step]), out=self.hidden[:n]
            )
            self._steps.append((step, n, gates))

    def backward(
        self, d_hidden: np.ndarray, recurrent_backward: Callable[..., np.ndarray]
    ) -> np.ndarray:
        """Backpropagate from the final ``hidden``, overwriting ``z`` with its gradient."""
        self._spare[0] = 0
        for step, n, gates in reversed(self._steps):
            candidate, forget_gate, output_gate, input_gate = gates
            d_cell, d_tanh_cell, d_candidate, d_input_term, d_forget_term = self._spare[
                :, :n
            ]
            tanh_cell = self._squashed[step]
            np.multiply(d_hidden[:n], output_gate, out=d_tanh_cell)
            tanh_squared = np.multiply(tanh_cell, tanh_cell, out=d_forget_term)
            d_cell += _scale_complement(tanh_squared, d_tanh_cell)
            np.multiply(d_cell, input_gate, out=d_candidate)
            np.multiply(d_candidate, candidate, out=d_input_term)
            np.multiply(d_cell, self._kept[step], out=d_forget_term)
            d_cell *= forget_gate
            candidate *= d_input_term
            np.subtract(d_candidate, candidate, out=candidate)
            d_tanh_cell *= tanh_cell
            _scale_complement(forget_gate, d_forget_term)
            _scale_complement(output_gate, d_tanh_cell)
            _scale_complement(input_gate, d_input_term)
            _split_gates(self._z[step])[:] = gates
            if step.start:
                d_hidden[:n] = recurrent_backward(self._z[step])
        return self._z


def compute_outputs(network: Network, hidden: np.ndarray) -> np.ndarray:
    """Apply the linear output layer, producing a predicted vector or one logit per token."""
    result = hidden @ network["out_w"].T
    result += network["out_b"]
    return result


@np.errstate(over="ignore", divide="ignore")
def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise log-sum-exp; subtracting it from the logits gives log-probabilities."""
    # Process rows in small chunks so that they stay in the CPU cache between the two passes.
    chunks = np.array_split(logits, min(logits.nbytes >> 17, len(logits)) or 1)
    result = np.log(np.concatenate([np.exp(chunk).sum(axis=1) for chunk in chunks]))
    # Only rows close to overflow or underflow need to be shifted by their maximum logit.
    unstable_rows = np.flatnonzero(~(np.abs(result) < 50))
    row_max = logits[unstable_rows].max(axis=1)
    result[unstable_rows] = row_max + np.log(
        np.exp(logits[unstable_rows] - row_max[:, None]).sum(axis=1)
    )
    return result


def cosine_loss(
    predicted: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative cosine similarity and its gradient with respect to ``predicted``.

    Both are 0 if either vector is zero.
    """
    labels = labels.astype(predicted.dtype)
    inverse_norms = _inverse_norms(predicted)
    unit_predicted = predicted * inverse_norms
    unit_labels = labels * _inverse_norms(labels)
    cosines = (unit_predicted * unit_labels).sum(axis=-1).clip(-1, 1)
    return (
        0 - cosines,
        (unit_predicted * cosines[..., None] - unit_labels) * inverse_norms,
    )


def _lstm_step(
    network: Network,
    step: int,
    x: np.ndarray,
    states: np.ndarray,
    before: np.ndarray,
    space: Workspace,
) -> np.ndarray:
    """Return the next ``h`` and ``c`` per row of ``x``; ``before`` indexes its previous state."""
    (hidden, cell), lstm_w, lstm_b = states, network["lstm_w"], network["lstm_b"]
    if step:
        recurrent = space.array("recurrent", (len(hidden), lstm_b.size))
        np.matmul(hidden, network["lstm_rw"], out=recurrent)
    next_states = space.array(f"states_{step % 2}", (2, len(x), cell.shape[1]))
    # Process rows in small chunks so that their gates stay in the CPU cache across all passes.
    chunk_size = max(GATE_BYTES_PER_BATCH // lstm_b.nbytes, 1)
    for start in range(0, len(x), chunk_size):
        rows = slice(start, start + chunk_size)
        new_hidden, new_cell = next_states[:, rows]
        z, buffer = space.array("gates", (2, len(new_cell), lstm_b.size))
        np.matmul(x[rows], lstm_w, out=z)
        z += lstm_b
        if step:
            z += recurrent[before[rows]]
        candidate, forget_gate, output_gate, input_gate = _activate_gates(z, buffer)
        forget_gate *= cell[before[rows]]
        input_gate *= candidate
        np.add(forget_gate, input_gate, out=new_cell)
        np.multiply(output_gate, _tanh(new_cell, out=input_gate), out=new_hidden)
    return next_states


def _embed(network: Network, items: np.ndarray) -> np.ndarray:
    if network.reads_tokens:
        return network["embedding"][items]
    return items.astype(network.weights.dtype, copy=False)


def _split_gates(z: np.ndarray) -> np.ndarray:
    """Return a view of ``z`` with the four gates along a new leading axis."""
    last_axis = z.ndim - 1
    return z.reshape(*z.shape[:last_axis], 4, -1).transpose(
        last_axis, *range(last_axis), last_axis + 1
    )


def _activate_gates(z: np.ndarray, buffer: np.ndarray) -> np.ndarray:
    """Return the gate activations of ``z``. Since tanh(g) = 2σ(2g) - 1, one exp covers all four.

    The result is written to ``buffer``, which has the same size as ``z``. Each gate is stored
    contiguously because NumPy is much faster on contiguous arrays than on strided views.
    """
    preactivations = _split_gates(z)
    gates = buffer.reshape(preactivations.shape)
    gates[:] = preactivations
    candidate, sigmoid_gates = gates[0], gates[1:]
    candidate *= -2
    sigmoid_gates *= -1
    np.exp(gates, out=gates)
    gates += 1
    np.reciprocal(gates, out=gates)
    candidate *= 2
    candidate -= 1
    return gates


def _tanh(values: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute tanh via ``np.exp``, which is twice as fast as ``np.tanh``."""
    np.exp(np.multiply(values, -2, out=out), out=out)
    out += 1
    np.divide(2, out, out=out)
    out -= 1
    return out


def _scale_complement(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Overwrite ``values`` in place with ``(1 - values) * factors``."""
    np.subtract(1, values, out=values)
    values *= factors
    return values


def _inverse_norms(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt((vectors * vectors).sum(axis=-1, keepdims=True))
    return np.divide(1, norms, out=np.zeros_like(norms), where=norms > 0)
