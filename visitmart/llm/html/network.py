"""A NumPy bidirectional LSTM that predicts a probability for each item in a sequence.

A batch is a matrix of concatenated sequences, plus their lengths. Each timestep processes only the sequences that are
still active, so no padding or truncation is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

EMBEDDING_SIZE = 32
STATE_SIZE = 24
DIRECTIONS = ("forward", "backward")
SEQUENCES_PER_BATCH = 32
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.01
MAX_GRADIENT_NORM = 1.0

Arrays = dict[str, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _timestep_indices(lengths: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return the row indices for each timestep, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    ends = lengths.cumsum()[order]
    lengths = lengths[order]
    starts, stride = (ends - lengths, 1) if direction == "forward" else (ends - 1, -1)
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + stride * t for t, count in enumerate(batch_sizes)]


def _lstm_forward(
    gates: np.ndarray, recurrent_weights: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one direction's hidden and cell states. Overwrites the pre-activations in ``gates`` with activations."""
    states, cells = np.zeros((2, len(gates), STATE_SIZE), gates.dtype)
    state = cell = np.zeros((len(steps[0]) if steps else 0, STATE_SIZE), gates.dtype)
    for rows in steps:
        step_gates = gates[rows] + (state[: len(rows)] @ recurrent_weights).reshape(
            -1, 4, STATE_SIZE
        )
        step_gates[:, :3], step_gates[:, 3] = _sigmoid(step_gates[:, :3]), np.tanh(
            step_gates[:, 3]
        )
        input_gate, forget_gate, output_gate, candidate = step_gates.swapaxes(0, 1)
        cell = forget_gate * cell[: len(rows)] + input_gate * candidate
        state = output_gate * np.tanh(cell)
        gates[rows], states[rows], cells[rows] = step_gates, state, cell
    return states, cells


def _lstm_backward(
    d_states: np.ndarray,
    recurrent_weights: np.ndarray,
    steps: list[np.ndarray],
    gates: np.ndarray,
    states: np.ndarray,
    cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return the gradients for the gate pre-activations and recurrent weights."""
    prev_states, prev_cells = np.zeros((2, *states.shape), states.dtype)
    for prev_rows, rows in zip(steps, steps[1:]):
        prev_states[rows], prev_cells[rows] = (
            states[prev_rows[: len(rows)]],
            cells[prev_rows[: len(rows)]],
        )
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    tanh_cells = np.tanh(cells)
    gate_derivatives = np.stack(
        [candidate, prev_cells, tanh_cells, input_gate * (1 - candidate**2)], axis=1
    )
    gate_derivatives[:, :3] *= gates[:, :3] * (1 - gates[:, :3])
    cell_derivatives = output_gate * (1 - tanh_cells**2)

    d_gates = np.zeros((len(gates), 4 * STATE_SIZE), gates.dtype)
    d_state_next, d_cell_next = np.zeros((2, len(steps[0]), STATE_SIZE), gates.dtype)
    for rows in reversed(steps):
        count = len(rows)
        d_state = d_states[rows] + d_state_next[:count]
        d_cell = d_state * cell_derivatives[rows] + d_cell_next[:count]
        d_step_gates = (
            gate_derivatives[rows] * np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
        ).reshape(count, -1)
        d_gates[rows] = d_step_gates
        d_state_next[:count], d_cell_next[:count] = (
            d_step_gates @ recurrent_weights.T,
            d_cell * forget_gate[rows],
        )
    return d_gates, prev_states.T @ d_gates


@dataclass
class SequenceNetwork:
    """A dense embedding layer, a bidirectional LSTM, and a sigmoid output over the embedding and both hidden states."""

    weights: Arrays

    @classmethod
    def untrained(cls, input_size: int, rng: np.random.Generator) -> "SequenceNetwork":
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        weights = {
            "embedding": init_normal(0.03, input_size, EMBEDDING_SIZE),
            "embedding_bias": init_normal(0.0, EMBEDDING_SIZE),
            "output": init_normal(0.1, EMBEDDING_SIZE + 2 * STATE_SIZE),
            "output_bias": init_normal(0.0, 1),
        }
        for direction in DIRECTIONS:
            weights[f"{direction}_input"] = init_normal(
                0.15, EMBEDDING_SIZE, 4 * STATE_SIZE
            )
            weights[f"{direction}_recurrent"] = init_normal(
                0.15, STATE_SIZE, 4 * STATE_SIZE
            )
            # Initialize the forget gate bias to 1 so cells retain their state early in training.
            weights[f"{direction}_bias"] = np.repeat(
                np.float32([0, 1, 0, 0]), STATE_SIZE
            )
        return cls(weights)

    def embed(self, vectors: np.ndarray) -> np.ndarray:
        return np.tanh(
            vectors @ self.weights["embedding"] + self.weights["embedding_bias"]
        )

    def predict(self, embeddings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each item in the embedded sequences."""
        return self._run(embeddings, lengths)[0]

    def _run(
        self, embeddings: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        caches = []
        for direction in DIRECTIONS:
            inputs = (
                embeddings @ self.weights[f"{direction}_input"]
                + self.weights[f"{direction}_bias"]
            )
            gates = inputs.reshape(-1, 4, STATE_SIZE)
            steps = _timestep_indices(lengths, direction)
            caches.append(
                (
                    steps,
                    gates,
                    *_lstm_forward(
                        gates, self.weights[f"{direction}_recurrent"], steps
                    ),
                )
            )
        features = np.hstack([embeddings, *(states for _, _, states, _ in caches)])
        return (
            _sigmoid(features @ self.weights["output"] + self.weights["output_bias"]),
            features,
            caches,
        )

    def gradients(
        self, vectors: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Arrays:
        """Compute the gradients of the mean cross-entropy loss. Items with a NaN label only provide context."""
        embeddings = self.embed(vectors)
        probabilities, features, caches = self._run(embeddings, lengths)
        d_logits = np.nan_to_num(probabilities - labels) / len(labels)
        grads = {
            "output": d_logits @ features,
            "output_bias": d_logits.sum(keepdims=True),
        }
        split_indices = [EMBEDDING_SIZE, EMBEDDING_SIZE + STATE_SIZE]
        d_embeddings, *d_states_by_direction = np.split(
            np.outer(d_logits, self.weights["output"]), split_indices, axis=1
        )
        for direction, d_states, cache in zip(
            DIRECTIONS, d_states_by_direction, caches
        ):
            d_gates, d_recurrent = _lstm_backward(
                d_states, self.weights[f"{direction}_recurrent"], *cache
            )
            grads[f"{direction}_recurrent"] = d_recurrent
            grads[f"{direction}_input"], grads[f"{direction}_bias"] = (
                embeddings.T @ d_gates,
                d_gates.sum(axis=0),
            )
            d_embeddings = d_embeddings + d_gates @ self.weights[f"{direction}_input"].T
        d_preactivations = d_embeddings * (1 - embeddings**2)
        return grads | {
            "embedding": vectors.T @ d_preactivations,
            "embedding_bias": d_preactivations.sum(axis=0),
        }


def train_network(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], epochs: int, seed: int = 0
) -> SequenceNetwork:
    """Train a network on non-empty sequences of labelled vectors, using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = SequenceNetwork.untrained(examples[0][0].shape[1], rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in network.weights.items()}
        for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, start in enumerate(range(0, len(order), SEQUENCES_PER_BATCH), 1):
        vectors, labels = zip(
            *(examples[i] for i in order[start : start + SEQUENCES_PER_BATCH])
        )
        lengths = np.array([len(sequence) for sequence in labels])
        gradients = network.gradients(
            np.vstack(vectors, dtype=np.float32), lengths, np.concatenate(labels)
        )
        norm = (
            sum(float(np.vdot(values, values)) for values in gradients.values()) ** 0.5
        )
        learning_rate = LEARNING_RATE * (1 - start / len(order))
        for name, weights in network.weights.items():
            gradient = gradients[name] / max(1.0, norm / MAX_GRADIENT_NORM)
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return network
