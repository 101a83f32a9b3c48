"""A bidirectional GRU (Cho et al., EMNLP 2014) with attention pooling and a single output.

Inputs have shape (steps, windows, features). Internally, the window axis comes last so that each gate is contiguous
in memory, and both directions are computed together along a separate axis.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.tanh(values * 0.5) * 0.5 + 0.5


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights and zero biases. Gates are stacked in the order reset, update, candidate."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "recurrent": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Compute ``logits`` for a batch of windows, attending only to steps where ``attention_mask`` is true."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, attention_mask: np.ndarray
    ):
        self._weights = weights
        self._hidden = weights["recurrent"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        hidden_size, (num_steps, num_windows) = self._hidden, attention_mask.shape
        self._states = states = np.zeros(
            (num_steps + 1, 2, hidden_size, num_windows), inputs.dtype
        )
        for step in range(num_steps):
            _, update, candidate, _ = self._gates(step)
            states[step + 1] = candidate + update * (states[step] - candidate)

        self._both = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        scores = np.where(attention_mask, weights["attention"] @ self._both, -np.inf)
        self._shares = np.exp(scores - scores.max(axis=0))
        self._shares /= self._shares.sum(axis=0)
        self._votes = weights["output"] @ self._both
        self.logits = (self._shares * self._votes).sum(axis=0) + weights["bias"]

    def _gates(self, step: int) -> tuple[np.ndarray, ...]:
        """Return the reset gate, update gate, candidate state and the candidate's recurrent term."""
        weights, hidden_size = self._weights, self._hidden
        input_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ self._states[step]
        gates = sigmoid(
            input_proj[:, : 2 * hidden_size] + hidden_proj[:, : 2 * hidden_size]
        )
        reset = gates[:, :hidden_size]
        recurrent_term = hidden_proj[:, 2 * hidden_size :]
        return (
            reset,
            gates[:, hidden_size:],
            np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term),
            recurrent_term,
        )

    def backward(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients with respect to the weights and inputs."""
        weights = self._weights
        hidden_size = self._hidden
        states = self._states
        grad_step_logits = self._shares * grad_logits
        grad_scores = grad_step_logits * (self._votes - (self.logits - weights["bias"]))
        grad_concat = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_states = np.stack(
            [grad_concat[:, :hidden_size], grad_concat[::-1, hidden_size:]], axis=1
        )

        grad_input_proj = np.empty(
            (len(grad_states), 2, 3 * hidden_size, len(grad_logits)), states.dtype
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_carry = 0
        for step in reversed(range(len(grad_states))):
            reset, update, candidate, recurrent_term = self._gates(step)
            grad_state = grad_states[step] + grad_carry
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            np.concatenate(
                [grad_reset, grad_update, grad_candidate],
                axis=1,
                out=grad_input_proj[step],
            )
            np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset],
                axis=1,
                out=grad_hidden_proj[step],
            )
            grad_carry = (
                grad_state * update + weights["recurrent"].mT @ grad_hidden_proj[step]
            )

        grad_inputs = grad_input_proj.mT @ weights["input"]
        gradients = {
            "input": (grad_input_proj @ self._inputs).sum(axis=0),
            "recurrent": (grad_hidden_proj @ states[:-1].mT).sum(axis=0),
            "attention": np.einsum("sw,shw->h", grad_scores, self._both),
            "output": np.einsum("sw,shw->h", grad_step_logits, self._both),
            "gate_bias": grad_input_proj.sum(axis=(0, 3))[..., None],
            "bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_inputs[:, 0] + grad_inputs[::-1, 1]


@dataclass
class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates weights in place."""

    weights: Weights
    steps: int = 0
    means: Weights = field(default_factory=dict)
    squares: Weights = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            self.squares[name] = 0.99 * self.squares.get(name, 0) + 0.01 * gradient**2
            self.weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-6)
            )
