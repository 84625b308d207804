"""A character-level bidirectional LSTM in NumPy that computes emission scores and their gradients.

The activations are piecewise linear (hard sigmoid and hard tanh), at a tenth of the cost of the smooth versions.
The cell state is also clipped, so on long windows it cannot drift outside the range seen on short training windows.
Arrays have shape (position, feature, window), so each time step operates on contiguous rows across many windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]

# The vocabulary has one symbol per ASCII character, one for all non-ASCII characters, and one for padding.
OTHER, PADDING, SYMBOLS = 128, 129, 130


def init_weights(
    num_tags: int, hidden_size: int, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialise weights. `gates` maps (previous state, embedding, bias) to input, forget, output and cell gates."""
    gates = rng.normal(0, 0.1, (2, 4 * hidden_size, hidden_size + embedding_dim + 1))
    gates[:, :, -1] = np.repeat([0.5, 0.8, 0.6, 0.0], hidden_size)
    weights = {
        "embedding": rng.normal(0, 0.7, (embedding_dim, SYMBOLS)),
        "gates": gates,
        "readout": rng.normal(0, 0.3, (2, num_tags, hidden_size)),
        "bias": np.zeros((num_tags, 1)),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def compute_emissions(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Map symbols (position, window) to emissions (position, tag, window), saving activations to `tape` if given."""
    scores = np.tile(weights["bias"], (len(symbols), 1, symbols.shape[1]))
    for direction in (0, 1):
        for position, state, activations in _steps(weights, symbols, direction):
            scores[position] += weights["readout"][direction] @ state
            if tape is not None:
                tape.append(
                    (
                        direction,
                        position,
                        state.copy(),
                        *(array.copy() for array in activations),
                    )
                )
    return scores


def _steps(
    weights: Weights, symbols: np.ndarray, direction: int
) -> Iterator[tuple[int, np.ndarray, tuple]]:
    kernel = weights["gates"][direction]
    hidden_size = weights["readout"].shape[2]
    inputs, gates, cell, prev_cell, state = (
        np.zeros((n, symbols.shape[1]), kernel.dtype)
        for n in (*kernel.shape[::-1], hidden_size, hidden_size, hidden_size)
    )
    inputs[-1] = 1
    input_gate, forget_gate, output_gate, cell_gate = gates.reshape(4, hidden_size, -1)
    for position in range(len(symbols))[:: -1 if direction else 1]:
        inputs[:hidden_size] = state
        weights["embedding"].take(
            symbols[position], axis=1, out=inputs[hidden_size:-1], mode="clip"
        )
        np.matmul(kernel, inputs, out=gates)
        gates[: 3 * hidden_size].clip(0, 1, out=gates[: 3 * hidden_size])
        cell_gate.clip(-1, 1, out=cell_gate)
        cell, prev_cell = prev_cell, cell
        np.multiply(forget_gate, prev_cell, out=cell)
        cell += np.multiply(input_gate, cell_gate, out=state)
        np.multiply(cell.clip(-1, 1, out=cell), output_gate, out=state)
        yield position, state, (inputs, gates, cell, prev_cell)


def gradients(
    weights: Weights, symbols: np.ndarray, tape: list, d_scores: np.ndarray
) -> Weights:
    """Backpropagate `d_scores`, the loss gradient with respect to the emissions, through the steps on `tape`."""
    grads = {name: np.zeros_like(weights[name]) for name in ("gates", "readout")}
    hidden_size = weights["readout"].shape[2]
    embedding_dim = len(weights["embedding"])
    d_embedding = np.zeros((embedding_dim, *symbols.shape), d_scores.dtype)
    for steps in (tape[: len(symbols)], tape[len(symbols) :]):
        d_state = d_cell = 0
        for direction, position, state, inputs, gates, cell, prev_cell in reversed(
            steps
        ):
            input_gate, forget_gate, output_gate, cell_gate = gates.reshape(
                4, hidden_size, -1
            )
            grads["readout"][direction] += d_scores[position] @ state.T
            d_state = d_state + weights["readout"][direction].T @ d_scores[position]
            d_cell = (d_cell + d_state * output_gate) * (np.abs(cell) < 1)
            d_gates = np.concatenate(
                [
                    d_cell * cell_gate,
                    d_cell * prev_cell,
                    d_state * cell,
                    d_cell * input_gate,
                ]
            )
            d_gates *= (gates != 0) & (np.abs(gates) < 1)
            grads["gates"][direction] += d_gates @ inputs.T
            d_inputs = weights["gates"][direction].T @ d_gates
            d_embedding[:, position] += d_inputs[hidden_size:-1]
            d_state = d_inputs[:hidden_size]
            d_cell = d_cell * forget_gate
    grads["embedding"] = np.array(
        [np.bincount(symbols.ravel(), row.ravel(), SYMBOLS) for row in d_embedding]
    )
    grads["bias"] = d_scores.sum(axis=(0, 2))[:, None]
    return grads
