"""A bidirectional GRU that classifies each byte in a window.

Inputs have shape [position, window], so each time step is vectorized across all windows.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tickspark.llm.adam import Adam

# Padding token for partial windows; the first id after the 256 byte values.
PADDING = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.03
_MAX_GRADIENT_NORM = 1.0


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class BiGru(NamedTuple):
    """GRU weights, indexed by direction and cell component (reset gate, update gate, candidate state)."""

    inputs: (
        np.ndarray
    )  # [direction, component, token, unit]; one-hot inputs make biases redundant
    recurrent: np.ndarray  # [direction, component, unit, unit]
    outputs: np.ndarray  # [direction, class, unit]

    @classmethod
    def random(
        cls, num_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        inputs = rng.normal(0, 0.2, (2, 3, PADDING + 1, hidden_size))
        inputs[
            :, 1
        ] += 0.5  # Bias the update gate toward retaining the previous hidden state.
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, num_classes, hidden_size))
        return cls(
            *(weights.astype(np.float32) for weights in (inputs, recurrent, outputs))
        )

    def probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Return class probabilities with shape [position, class, window]; padded positions are all 0."""
        logits = self._no_logits(tokens)
        for direction, order in enumerate(_DIRECTIONS):
            for step_logits, step in zip(
                logits[order], self._run(direction, tokens[order])
            ):
                step_logits += self.outputs[direction] @ step.state.T
        return _softmax(logits, tokens)

    def gradients(self, tokens: np.ndarray, labels: np.ndarray) -> Self:
        """Compute gradients of the mean per-byte cross-entropy, using each window's label as the target."""
        caches = [
            list(self._run(direction, tokens[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = [
            np.stack([step.state for step in cache])[order]
            for cache, order in zip(caches, _DIRECTIONS)
        ]
        logits = sum(
            weights @ state.transpose(0, 2, 1)
            for weights, state in zip(self.outputs, states)
        )
        is_text = tokens != PADDING
        grad_logits = _softmax(logits, tokens)
        grad_logits[:, labels, np.arange(len(labels))] -= is_text
        grad_logits /= int(is_text.sum())
        grads_by_direction = [
            (
                *self._back_through_time(
                    direction, caches[direction], tokens[order], grad_logits[order]
                ),
                (grad_logits @ states[direction]).sum(axis=0),
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return type(self)(*map(np.stack, zip(*grads_by_direction)))

    def fit(
        self,
        tokens: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train the model in place on random mini-batches of windows."""
        optimizer = Adam(self)
        for step in range(steps):
            batch_indices = rng.integers(len(labels), size=_BATCH_WINDOWS)
            gradients = self.gradients(tokens[:, batch_indices], labels[batch_indices])
            norm = (
                sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
            )
            clipped = [
                gradient / max(1.0, norm / _MAX_GRADIENT_NORM) for gradient in gradients
            ]
            optimizer.step(clipped, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))

    def _no_logits(self, tokens: np.ndarray) -> np.ndarray:
        return np.zeros(
            (len(tokens), self.outputs.shape[1], tokens.shape[1]), self.outputs.dtype
        )

    def _run(self, direction: int, tokens: np.ndarray) -> Iterator[_StepCache]:
        input_weights = self.inputs[direction]
        recurrent_weights = self.recurrent[direction]
        state = np.zeros(
            (tokens.shape[1], recurrent_weights.shape[-1]), recurrent_weights.dtype
        )
        # Use in-place operations because this loop runs for every byte in the corpus.
        for step_tokens in tokens:
            prev_state = state
            input_proj = input_weights.take(step_tokens, axis=1)
            hidden_proj = state @ recurrent_weights
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is the fastest way to compute it.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= gates[1]
            state += candidate
            yield _StepCache(prev_state, gates, hidden_proj[2], candidate, state)

    def _back_through_time(
        self,
        direction: int,
        cache: list[_StepCache],
        tokens: np.ndarray,
        grad_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to get the input and recurrent weight gradients for one direction."""
        prev_state, gates, hidden_proj, candidate, _ = map(np.stack, zip(*cache))
        reset, update = gates[:, 0], gates[:, 1]
        candidate_deriv = (1 - update) * (1 - candidate**2)
        reset_deriv = candidate_deriv * hidden_proj * 2 * reset * (1 - reset)
        update_deriv = (prev_state - candidate) * 2 * update * (1 - update)
        input_proj_deriv = np.stack([reset_deriv, update_deriv, candidate_deriv])
        hidden_proj_deriv = np.stack(
            [reset_deriv, update_deriv, candidate_deriv * reset]
        )

        grad_state = grad_logits.transpose(0, 2, 1) @ self.outputs[direction]
        recurrent_transposed = np.ascontiguousarray(
            self.recurrent[direction].transpose(0, 2, 1)
        )
        for position in range(len(cache) - 1, 0, -1):
            grad_step = grad_state[position]
            grad_via_gates = (
                hidden_proj_deriv[:, position] * grad_step
            ) @ recurrent_transposed
            grad_state[position - 1] += grad_step * update[
                position
            ] + grad_via_gates.sum(axis=0)

        hidden_size = prev_state.shape[-1]
        unique_tokens, token_indices = np.unique(tokens.ravel(), return_inverse=True)
        one_hot = np.eye(len(unique_tokens), dtype=prev_state.dtype)[token_indices]
        grad_inputs = np.zeros_like(self.inputs[direction])
        grad_inputs[:, unique_tokens] = one_hot.T @ (
            input_proj_deriv * grad_state
        ).reshape(3, -1, hidden_size)
        return grad_inputs, prev_state.reshape(-1, hidden_size).T @ (
            hidden_proj_deriv * grad_state
        ).reshape(3, -1, hidden_size)


def _softmax(logits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (tokens != PADDING)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
