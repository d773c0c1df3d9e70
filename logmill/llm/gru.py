"""Training and inference for a small bidirectional GRU that labels every byte.

The cell follows Cho et al. (2014), but uses the softsign activation ``x / (1 + |x|)`` in place of tanh and sigmoid,
since exponentials would dominate the runtime of a pass over a corpus.

Byte windows have shape ``[position, window]``. Both directions advance in the same step, so hidden states have shape
``[direction, window, unit]``. Gate pre-activations have an extra leading axis: reset, update, candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Token that pads a window past the end of its text. It saturates the update gate, leaving the hidden state unchanged.
PADDING = 256
_VOCAB_SIZE = 257
_GATE_SATURATION = 1e12


class Network(NamedTuple):
    """The network weights, or the gradient of the loss with respect to each of them."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    symbols: np.ndarray
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    """Return a randomly initialised network with ``hidden_size`` units per direction."""
    inputs = rng.normal(0, 0.3, (3, 2, _VOCAB_SIZE, hidden_size))
    inputs[1] += 1
    inputs[1, :, PADDING] = _GATE_SATURATION
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    outputs = rng.normal(0, 1 / np.sqrt(hidden_size), (2, num_classes, hidden_size))
    weights = (
        inputs.reshape(3, -1, hidden_size),
        recurrent,
        outputs,
        np.zeros((num_classes, 1)),
    )
    return Network(*(param.astype(np.float32) for param in weights))


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape ``[position, class, window]``."""
    return _class_probabilities(network, _forward_steps(network, windows))


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, Network]:
    """Compute the weighted cross-entropy over all positions, and its gradient by backpropagation through time."""
    steps = list(_forward_steps(network, windows))
    probabilities = _class_probabilities(network, steps)
    one_hot = labels[:, None, :] == np.arange(len(network.bias))[:, None]
    loss = -(weights * np.log((probabilities * one_hot).sum(axis=1) + 1e-30)).sum()

    d_logits = (probabilities - one_hot) * weights[:, None, :]
    d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_states = d_direction_logits.swapaxes(2, 3) @ network.outputs
    d_outputs = (d_direction_logits @ np.stack([step.state for step in steps])).sum(
        axis=0
    )
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = 0
    d_input_proj = np.empty(
        (3, len(steps), *steps[0].state.shape), network.inputs.dtype
    )
    recurrent_transposed = np.ascontiguousarray(network.recurrent.swapaxes(2, 3))
    for t, step in reversed(list(enumerate(steps))):
        reset, update = step.gates
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - np.abs(step.candidate)) ** 2
        d_preactivations = np.stack(
            [
                d_candidate * step.recalled,
                d_state * (step.before - step.candidate),
                d_candidate,
            ]
        )
        d_preactivations[:2] *= 2 * np.minimum(step.gates, 1 - step.gates) ** 2
        d_input_proj[:, t] = d_preactivations
        d_preactivations[2] *= reset
        d_recurrent += step.before.swapaxes(1, 2) @ d_preactivations
        d_state = d_state * update + (d_preactivations @ recurrent_transposed).sum(
            axis=0
        )

    _, num_rows, hidden_size = network.inputs.shape
    flat_indices = (
        np.stack([step.symbols for step in steps])[..., None] * hidden_size
        + np.arange(hidden_size)
    ).ravel()
    d_inputs = np.stack(
        [
            np.bincount(flat_indices, grad.ravel(), num_rows * hidden_size)
            for grad in d_input_proj
        ]
    ).reshape(3, num_rows, hidden_size)
    return float(loss), Network(
        d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]
    )


def train(
    network: Network,
    batches: Iterable[tuple],
    num_steps: int,
    learning_rate: float = 0.05,
) -> None:
    """Train the network in place with Adam on ``num_steps`` batches of windows, labels and weights."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch in zip(range(1, num_steps + 1), batches):
        _, grads = loss_and_gradient(network, *batch)
        clip_divisor = max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads)))
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward_steps(network: Network, windows: np.ndarray) -> Iterator[_Step]:
    state = np.zeros(
        (2, windows.shape[1], network.recurrent.shape[-1]), network.inputs.dtype
    )
    for symbols in np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp
    ):
        input_proj = network.inputs.take(symbols, axis=1, mode="clip")
        recurrent_proj = state @ network.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += recurrent_proj[:2]
        _activate_in_place(gates)
        gates *= 0.5
        gates += 0.5
        candidate += gates[0] * recurrent_proj[2]
        _activate_in_place(candidate)
        prev_state, state = state, state - candidate
        state *= gates[1]
        state += candidate
        yield _Step(symbols, prev_state, gates, recurrent_proj[2], candidate, state)


def _activate_in_place(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _class_probabilities(network: Network, steps: Iterable[_Step]) -> np.ndarray:
    direction_logits = np.stack(
        [network.outputs @ step.state.swapaxes(1, 2) for step in steps]
    )
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
