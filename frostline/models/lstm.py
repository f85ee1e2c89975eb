"""Forward and backward passes of a single-layer, single-output LSTM, vectorized over a batch of sequences.

The parameters are ``w1`` (input weights), ``u`` (recurrent weights) and ``b1`` (bias), with the gates in the order
input, forget, candidate, output; ``w2`` and ``b2`` map the final hidden state to the output.
``_StepState`` holds the input, forget and output gates as ``admit``, ``keep`` and ``emit``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from frostline.models.weights import Shapes, Tensors


class _StepState(NamedTuple):
    inputs: np.ndarray
    hidden_before: np.ndarray
    cell_before: np.ndarray
    admit: np.ndarray
    keep: np.ndarray
    candidate: np.ndarray
    emit: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def layer_shapes(n_inputs: int, units: int) -> Shapes:
    return {
        "w1": (n_inputs, 4 * units),
        "u": (units, 4 * units),
        "b1": (1, 4 * units),
        "w2": (units, 1),
        "b2": (1, 1),
    }


def initialize_layers(n_inputs: int, units: int, output_bias: float) -> Tensors:
    """Initialize small random weights, raising the forget gate bias so that early time steps affect the output."""
    rng = np.random.default_rng(0)
    layers = {
        name: rng.normal(0, 0.2, shape)
        for name, shape in layer_shapes(n_inputs, units).items()
    }
    layers["b1"][0, units : 2 * units] += 1
    layers["b2"][0, 0] = output_bias
    return layers


def run(layers: Tensors, sequences: np.ndarray) -> np.ndarray:
    """Run the forward pass on an array of shape (batch, time steps, features), returning one output per sequence."""
    *_, last_step = _steps(layers, sequences)
    return _compute_output(layers, last_step)


def absolute_error_gradient(
    layers: Tensors,
    sequences: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> Tensors:
    """Compute the gradient of ``sum(sample_weights * |output - targets|)`` by backpropagation through time."""
    steps = list(_steps(layers, sequences))
    grad_output = (
        np.sign(_compute_output(layers, steps[-1]) - targets) * sample_weights
    )[:, None]
    grads = {name: np.zeros_like(matrix) for name, matrix in layers.items()}
    grads["w2"] += steps[-1].hidden.T @ grad_output
    grads["b2"] += grad_output.sum()

    grad_hidden = grad_output @ layers["w2"].T
    grad_cell = 0.0
    for step in reversed(steps):
        grad_cell = grad_cell + grad_hidden * step.emit * (1 - step.squashed_cell**2)
        grad_gates = np.hstack(
            [
                grad_cell * step.candidate * step.admit * (1 - step.admit),
                grad_cell * step.cell_before * step.keep * (1 - step.keep),
                grad_cell * step.admit * (1 - step.candidate**2),
                grad_hidden * step.squashed_cell * step.emit * (1 - step.emit),
            ]
        )
        grads["w1"] += step.inputs.T @ grad_gates
        grads["u"] += step.hidden_before.T @ grad_gates
        grads["b1"] += grad_gates.sum(0)
        grad_hidden = grad_gates @ layers["u"].T
        grad_cell = grad_cell * step.keep
    return grads


def _steps(layers: Tensors, sequences: np.ndarray) -> Iterator[_StepState]:
    hidden = cell = np.zeros((len(sequences), len(layers["u"])))
    for inputs in sequences.swapaxes(0, 1):
        i_gate, f_gate, candidate, o_gate = np.hsplit(
            inputs @ layers["w1"] + hidden @ layers["u"] + layers["b1"], 4
        )
        i_gate = _sigmoid(i_gate)
        f_gate = _sigmoid(f_gate)
        candidate = np.tanh(candidate)
        o_gate = _sigmoid(o_gate)
        new_cell = f_gate * cell + i_gate * candidate
        tanh_cell = np.tanh(new_cell)
        step = _StepState(
            inputs,
            hidden,
            cell,
            i_gate,
            f_gate,
            candidate,
            o_gate,
            tanh_cell,
            o_gate * tanh_cell,
        )
        yield step
        hidden, cell = step.hidden, new_cell


def _compute_output(layers: Tensors, last_step: _StepState) -> np.ndarray:
    return (last_step.hidden @ layers["w2"] + layers["b2"])[:, 0]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the sigmoid via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
