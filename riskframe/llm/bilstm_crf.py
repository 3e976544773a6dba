"""A small bidirectional LSTM with a linear-chain CRF on top (Huang, Xu and Yu, 2015), in numpy.

Arrays have shape (position, feature, window), so each time step is vectorized over a batch of windows.
Tag 0 means "outside any span". Gates and cells use the softsign activation, x / (1 + |x|), which performs as well
as tanh here at a fifth of the cost.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


def init_weights(
    symbols: int,
    n_tags: int,
    hidden_size: int,
    embedding: int,
    rng: np.random.Generator,
) -> Weights:
    """Initialize random weights, with a positive bias so the forget gates start open."""

    def random_matrix(n_rows: int, n_cols: int) -> np.ndarray:
        return rng.normal(0, n_cols**-0.5, (n_rows, n_cols))

    weights = {
        "embedding": rng.normal(0, 1, (embedding, symbols)),
        "bias": np.zeros((n_tags, 1)),
        "transitions": np.zeros((n_tags, n_tags)),
    }
    for direction in _DIRECTIONS:
        weights[direction] = random_matrix(4 * hidden_size, hidden_size + embedding + 1)
        weights[direction][hidden_size : 2 * hidden_size, -1] = 3
        weights[f"{direction}_output"] = random_matrix(n_tags, hidden_size)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def emissions(
    weights: Weights, symbols: np.ndarray, traces: dict | None = None
) -> np.ndarray:
    """Compute emission scores per tag and position. If given, ``traces`` stores activations for backpropagation."""
    embedded = weights["embedding"].take(symbols, axis=1).transpose(1, 0, 2)
    scores = np.tile(weights["bias"], (len(symbols), 1, symbols.shape[1]))
    for direction, order in _DIRECTIONS.items():
        steps = _run_lstm(weights[direction], embedded[order])
        if traces is not None:
            steps = list(steps)
            traces[direction] = _LstmStep(*map(np.array, zip(*steps)))
        for step_scores, step in zip(scores[order], steps):
            step_scores += weights[f"{direction}_output"] @ step.hidden
    return scores


def has_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Check whether each window's best path contains a nonzero tag, using Viterbi without backtracking."""
    best_scores = scores[0]
    outside_score = scores[0, 0]
    for step_scores in scores[1:]:
        best_scores = (best_scores[:, None] + transitions[:, :, None]).max(
            axis=0
        ) + step_scores
        outside_score = outside_score + transitions[0, 0] + step_scores[0]
    return best_scores.max(axis=0) > outside_score


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window, using the Viterbi algorithm."""
    best_scores = scores[0].astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int16)
    for position in range(1, len(scores)):
        candidate_scores = best_scores[:, None] + transitions[:, :, None]
        backpointers[position] = candidate_scores.argmax(axis=0)
        best_scores = candidate_scores.max(axis=0) + scores[position]
    tags = np.empty((len(scores), scores.shape[2]), np.int16)
    window_indices = np.arange(scores.shape[2])
    tags[-1] = best_scores.argmax(axis=0)
    for position in range(len(scores) - 1, 0, -1):
        tags[position - 1] = backpointers[position, tags[position], window_indices]
    return tags


def compute_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute the gradients of the negative log-likelihood of ``tags``, summed over the windows."""
    traces = {}
    d_scores, d_transitions = _crf_gradients(
        emissions(weights, symbols, traces), weights["transitions"], tags
    )
    grads = {"transitions": d_transitions, "bias": d_scores.sum(axis=(0, 2))[:, None]}
    d_inputs = 0
    for direction, order in _DIRECTIONS.items():
        output_weights = weights[f"{direction}_output"]
        trace = traces[direction]
        grads[f"{direction}_output"] = _outer_sum(d_scores[order], trace.hidden)
        d_gates = _backprop_lstm(
            weights[direction], trace, output_weights.T @ d_scores[order]
        )
        grads[direction] = _outer_sum(d_gates, trace.inputs)
        d_inputs = (
            d_inputs
            + (weights[direction][:, output_weights.shape[1] : -1].T @ d_gates)[order]
        )
    vocab_size = weights["embedding"].shape[1]
    d_embedding = [
        np.bincount(symbols.ravel(), grad.ravel(), vocab_size)
        for grad in d_inputs.transpose(1, 0, 2)
    ]
    return grads | {"embedding": np.array(d_embedding)}


def fit(
    weights: Weights,
    symbols: np.ndarray,
    tags: np.ndarray,
    steps: int,
    rng: np.random.Generator,
    batch: int = 32,
    learning_rate: float = 0.12,
) -> None:
    """Train the weights in place with Adam on random mini-batches of windows, scaling gradients to unit norm."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=batch)
        grads = compute_gradients(
            weights, symbols[:, batch_indices], tags[:, batch_indices]
        )
        grad_norm = (
            np.sqrt(sum(np.square(grad).sum() for grad in grads.values())) + 1e-9
        )
        step_size = (
            learning_rate
            * min(1, 2 * (1 - (step - 1) / steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            first_moments[name] += 0.1 * (grad / grad_norm - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(grad / grad_norm) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def _softsign(values: np.ndarray) -> np.ndarray:
    scale = np.abs(values)
    scale += 1
    return np.divide(values, scale, out=scale)


def _run_lstm(gate_weights: np.ndarray, embedded: np.ndarray) -> Iterator[_LstmStep]:
    """Run the LSTM forward pass. Gate inputs are the previous hidden state, the embedding and a 1 for the bias."""
    n_hidden = len(gate_weights) // 4
    n_windows = embedded.shape[2]
    hidden = cell = np.zeros((n_hidden, n_windows), gate_weights.dtype)
    ones = np.ones((1, n_windows), gate_weights.dtype)
    for char_embeddings in embedded:
        inputs = np.concatenate([hidden, char_embeddings, ones])
        gates = _softsign(gate_weights @ inputs)
        control_gates = gates[: 3 * n_hidden]
        control_gates += 1
        control_gates *= 0.5
        in_gate, forget_gate, out_gate, candidate = gates.reshape(
            4, n_hidden, n_windows
        )
        prev_cell = cell
        cell = forget_gate * cell + in_gate * candidate
        cell_activation = _softsign(cell)
        hidden = out_gate * cell_activation
        yield _LstmStep(inputs, gates, prev_cell, cell_activation, hidden)


def _backprop_lstm(
    gate_weights: np.ndarray, trace: _LstmStep, d_hidden: np.ndarray
) -> np.ndarray:
    """Backpropagate through time from the hidden state gradients to the gate pre-activation gradients."""
    n_hidden = len(gate_weights) // 4
    in_gate, forget_gate, out_gate, candidate = np.split(trace.gates, 4, axis=1)
    derivatives = 2 * np.square(np.minimum(trace.gates, 1 - trace.gates))
    derivatives[:, 3 * n_hidden :] = np.square(1 - np.abs(candidate))
    d_gates = (
        np.concatenate(
            [candidate, trace.cell_before, trace.squashed_cell, in_gate], axis=1
        )
        * derivatives
    )
    dh_dc = out_gate * np.square(1 - np.abs(trace.squashed_cell))
    hidden_weights = gate_weights[:, :n_hidden].T.copy()
    d_hidden_next, d_cell = 0, 0
    for position in reversed(range(len(d_gates))):
        d_hidden_total = d_hidden[position] + d_hidden_next
        d_cell = d_cell + d_hidden_total * dh_dc[position]
        d_gates[position] *= np.concatenate([d_cell, d_cell, d_hidden_total, d_cell])
        d_hidden_next = hidden_weights @ d_gates[position]
        d_cell = d_cell * forget_gate[position]
    return d_gates


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute expected minus observed tag and transition counts with the scaled forward-backward algorithm."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_trans = np.exp(transitions, dtype=np.float64)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    for position in range(len(scores)):
        unscaled_alpha = exp_scores[position] * (
            exp_trans.T @ alpha[position - 1] if position else 1
        )
        scale = unscaled_alpha.sum(axis=0)
        alpha[position] = unscaled_alpha / scale
        exp_scores[position] /= scale
    for position in range(len(scores) - 1, 0, -1):
        beta[position - 1] = exp_trans @ (exp_scores[position] * beta[position])
    observed = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(np.float64)
    d_trans = exp_trans * _outer_sum(alpha[:-1], (exp_scores * beta)[1:]) - _outer_sum(
        observed[:-1], observed[1:]
    )
    return (alpha * beta - observed).astype(scores.dtype), d_trans


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
