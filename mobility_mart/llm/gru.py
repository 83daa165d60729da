"""A small bidirectional GRU for per-byte classification, implemented in NumPy.

Byte windows are arrays of shape (time, window), padded with ``PADDING``. Both directions are
computed together along a leading axis, with the second reversed in time.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_N_SYMBOLS = 257
_N_GATES = 3
# Row offset of each (gate, direction) block in the flattened input weights.
_GATE_ROW_OFFSETS = np.arange(_N_GATES * 2).reshape(_N_GATES, 2, 1) * _N_SYMBOLS


class Network(NamedTuple):
    """GRU weights. The gates are update, reset and candidate, in that order."""

    inputs: np.ndarray
    """(gate, direction, symbol, unit): each byte's input to each gate, including the bias."""
    recurrent: np.ndarray
    """(gate, direction, unit, unit)"""
    outputs: np.ndarray
    """(direction, label, unit)"""
    bias: np.ndarray
    """(label, 1, 1)"""


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(n_labels: int, n_units: int, rng: np.random.Generator) -> Network:
    """Initialize small random weights, biasing the update gates to retain most of the state."""
    inputs = rng.normal(0, 0.3, (_N_GATES, 2, _N_SYMBOLS, n_units))
    inputs[0] += 1
    recurrent = rng.normal(0, n_units**-0.5, (_N_GATES, 2, n_units, n_units))
    outputs = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
    weights = (inputs, recurrent, outputs, np.zeros((n_labels, 1, 1)))
    return Network(*[weight.astype(np.float32) for weight in weights])


def predict_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return the probability of each label at each position, with shape (label, time, window)."""
    return _softmax_output(network, _run(network, windows))


def loss_and_gradients(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Compute the mean per-byte cross-entropy and its gradients by backpropagation through time."""
    steps = [_Step(*map(np.copy, step)) for step in _run(network, windows)]
    probabilities = _softmax_output(network, steps)
    is_byte = windows != PADDING
    loss_weights = (is_byte / is_byte.sum()).astype(probabilities.dtype)
    one_hot = (np.arange(len(network.bias))[:, None] == labels)[:, None]
    loss = -(np.log((probabilities * one_hot).sum(axis=0) + 1e-30) * loss_weights).sum()

    d_logits = (probabilities - one_hot) * loss_weights
    d_step_logits = _stack_bidirectional(d_logits.swapaxes(0, 1))
    d_state = np.zeros_like(steps[0].state)
    d_recurrent = np.zeros_like(network.recurrent)
    d_outputs = np.zeros_like(network.outputs)
    d_gates = []
    for step, d_logit in zip(steps[::-1], d_step_logits[::-1]):
        d_outputs += d_logit @ step.state
        d_state = d_state + d_logit.mT @ network.outputs
        d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
        d_update = (
            d_state * (step.before - step.candidate) * step.update * (1 - step.update)
        )
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_gates.append(np.stack([d_update, d_reset, d_candidate]))
        d_projections = np.stack([d_update, d_reset, d_candidate * step.reset])
        d_recurrent += step.before.mT @ d_projections
        d_state = d_state * step.update + (d_projections @ network.recurrent.mT).sum(
            axis=0
        )

    rows = (_stack_bidirectional(windows)[::-1, None] + _GATE_ROW_OFFSETS).ravel()
    unit_grads = np.stack(d_gates).reshape(len(rows), -1).T
    d_inputs = np.stack(
        [np.bincount(rows, grad, network.inputs[..., 0].size) for grad in unit_grads]
    )
    d_inputs = d_inputs.T.reshape(network.inputs.shape).astype(network.inputs.dtype)
    d_bias = d_logits.sum(axis=(1, 2), keepdims=True)
    return float(loss), Network(d_inputs, d_recurrent, d_outputs, d_bias)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    *,
    n_units: int,
    n_steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> Network:
    """Train a network with Adam, using class-balanced batch sampling."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(labels)
    network = init_network(len(counts), n_units, rng)
    first_moments = [np.zeros_like(weight) for weight in network]
    second_moments = [np.zeros_like(weight) for weight in network]
    sample_probs = 1 / (len(counts) * counts[labels])
    for step, batch in enumerate(
        rng.choice(len(labels), (n_steps, batch_size), p=sample_probs), 1
    ):
        _, gradients = loss_and_gradients(network, windows[:, batch], labels[batch])
        norm = max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / n_steps)
        for weight, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * ((gradient / norm) ** 2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _run(network: Network, windows: np.ndarray) -> Iterator[_Step]:
    """Run the forward pass. Each step overwrites the previous step's arrays for cache locality."""
    n_units = network.inputs.shape[-1]
    embeddings = network.inputs.reshape(-1, n_units)
    prev_state, state = np.zeros((2, 2, windows.shape[1], n_units), embeddings.dtype)
    gates, projections = np.empty((2, _N_GATES, *state.shape), embeddings.dtype)
    update, reset, candidate = gates
    for symbols in _stack_bidirectional(np.ascontiguousarray(windows, np.intp)):
        prev_state, state = state, prev_state
        # Any non-default mode avoids a copy; the indices are always in range.
        embeddings.take(symbols + _GATE_ROW_OFFSETS, axis=0, out=gates, mode="clip")
        np.matmul(prev_state, network.recurrent, out=projections)
        gates[:2] += projections[:2]
        _sigmoid_in_place(gates[:2])
        candidate += np.multiply(reset, projections[2], out=state)
        np.tanh(candidate, out=candidate)
        np.subtract(prev_state, candidate, out=state)
        state *= update
        state += candidate
        yield _Step(prev_state, update, reset, projections[2], candidate, state)


def _softmax_output(network: Network, steps: Iterable[_Step]) -> np.ndarray:
    forward, backward = np.stack(
        [network.outputs @ step.state.mT for step in steps], axis=2
    )
    logits = forward + backward[:, ::-1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
