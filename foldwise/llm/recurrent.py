"""A bidirectional GRU (Cho et al., 2014) with attention pooling, in NumPy.

A batch of windows has shape (step, feature, window), so each gate of a time step is one contiguous block.
Both directions run in the same loop, along a leading axis of size two.
"""

from collections.abc import Callable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the weights. Rows of `input`, `state` and `bias` are the update gate, reset gate and candidate state.

    The two `heads` project each hidden state to an attention score and a per-step logit.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "heads": rng.normal(0, 0.1, (2, 2, hidden_size)),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def window_logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return one logit per window. `mask` has shape (step, window) and is true for non-padding steps."""
    head_outputs = np.stack(
        [weights["heads"] @ state for state, *_ in _unroll(weights, inputs)]
    )
    return _attention_pool(weights, head_outputs, mask)[0]


def gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    loss_grad_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Weights, np.ndarray]:
    """Return the loss gradients w.r.t. the weights and inputs. `loss_grad_fn` gives the gradient w.r.t. the logits."""
    steps = list(_unroll(weights, inputs))
    states = np.stack([state for state, *_ in steps])
    logits, attention, step_logits = _attention_pool(
        weights, weights["heads"] @ states, mask
    )
    grad_logits = loss_grad_fn(logits).astype(inputs.dtype)
    grad_step_logits = attention * grad_logits
    grad_heads = _stack_directions(
        np.stack(
            [
                grad_step_logits * (step_logits + weights["offset"] - logits),
                grad_step_logits,
            ],
            axis=1,
        )
    )
    grad_from_heads = weights["heads"].mT @ grad_heads

    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    hidden_size, grad_from_next = states.shape[2], 0
    grad_input_proj, grad_state_proj = np.empty(
        (2, len(steps), 2, 3 * hidden_size, inputs.shape[2]), inputs.dtype
    )
    for t in reversed(range(len(steps))):
        _, update, reset, candidate_proj, candidate = steps[t]
        grad_state = grad_from_next + grad_from_heads[t]
        grad_candidate = grad_state * update * (1 - candidate * candidate)
        grad_update = grad_state * (candidate - prev_states[t]) * update * (1 - update)
        grad_reset = grad_candidate * candidate_proj * reset * (1 - reset)
        np.concatenate(
            [grad_update, grad_reset, grad_candidate], axis=1, out=grad_input_proj[t]
        )
        np.concatenate(
            [grad_update, grad_reset, grad_candidate * reset],
            axis=1,
            out=grad_state_proj[t],
        )
        grad_from_next = (
            grad_state * (1 - update) + weights["state"].mT @ grad_state_proj[t]
        )
    grad_weights = {
        "input": (grad_input_proj @ _stack_directions(inputs).mT).sum(axis=0),
        "state": (grad_state_proj @ prev_states.mT).sum(axis=0),
        "bias": grad_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "heads": (grad_heads @ states.mT).sum(axis=0),
        "offset": grad_logits.sum(keepdims=True),
    }
    return grad_weights, _sum_directions(weights["input"].mT @ grad_input_proj)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019), which updates the weights in place."""

    def __init__(self, weights: Weights, decay: float):
        self.weights = weights
        self.decay = decay
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, grad_weights: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in grad_weights.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**self.steps)
                / (np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-4)
            )
            self.weights[name] -= learning_rate * (
                direction + self.decay * self.weights[name]
            )


def _stack_directions(values: np.ndarray) -> np.ndarray:
    """Stack the forward and time-reversed sequences along a new direction axis."""
    return np.stack([values, values[::-1]], axis=1)


def _sum_directions(values: np.ndarray) -> np.ndarray:
    """Sum the forward and backward values at each position."""
    return values[:, 0] + values[::-1, 1]


def _unroll(weights: Weights, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per time step, the new state, both gates, the candidate's recurrent projection, and the candidate."""
    hidden_size = weights["state"].shape[2]
    state = np.zeros((2, hidden_size, inputs.shape[2]), inputs.dtype)
    for t in range(len(inputs)):
        input_proj = weights["input"] @ inputs[[t, -1 - t]] + weights["bias"]
        state_proj = weights["state"] @ state
        gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate = np.tanh(
            input_proj[:, -hidden_size:] + reset * state_proj[:, -hidden_size:]
        )
        state = state + update * (candidate - state)
        yield state, update, reset, state_proj[:, -hidden_size:], candidate


def _attention_pool(
    weights: Weights, head_outputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window logits, attention weights and step logits. The output layer is linear, so it can precede pooling."""
    scores, step_logits = _sum_directions(head_outputs).swapaxes(0, 1)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    return (
        (attention * step_logits).sum(axis=0) + weights["offset"],
        attention,
        step_logits,
    )
