"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a segment.

Segments are batched as the columns of a symbol matrix, so each time step advances all of them in
both directions with a few array operations. Gate arrays are indexed by gate (update, reset,
candidate), direction, segment and hidden unit.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

PADDING = 256
_VOCAB_SIZE = 257
# A saturated update gate leaves the hidden state unchanged, which masks out padding.
_GATE_SATURATION = 1e4


def _bidirectional_inputs(segments: np.ndarray) -> np.ndarray:
    """Return the input embedding index for each time step, direction and segment."""
    return np.stack([segments, segments[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


@dataclass(frozen=True)
class ByteNetwork:
    """GRU weights. ``inputs`` holds each symbol's embedding for each gate, including the bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden: int, labels: int, generator: np.random.Generator
    ) -> "ByteNetwork":
        """Create a network with randomly initialized weights."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return generator.normal(0, scale, shape).astype(np.float32)

        inputs = init_weights(0.1, 3, 2 * _VOCAB_SIZE, hidden)
        # Vary the update gate bias so initial timescales range from a byte or two to several words.
        inputs[0] += np.linspace(-0.5, 2, hidden, dtype=np.float32)
        inputs[0, [PADDING, _VOCAB_SIZE + PADDING]] = _GATE_SATURATION
        recurrent = init_weights(0.5 / hidden**0.5, 3, 2, hidden, hidden)
        return cls(
            inputs,
            recurrent,
            init_weights(0.3, 2, labels, hidden),
            init_weights(0, labels, 1),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        """All trainable parameters."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def label(self, segments: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return probabilities indexed by position, label and segment, with zeros for padding.

        If given, ``tape`` records the per-step activations needed by :meth:`gradients`.
        """
        steps, batch_size = segments.shape
        state = np.zeros((2, batch_size, self.inputs.shape[-1]), self.inputs.dtype)
        logits = np.empty((steps, 2, len(self.bias), batch_size), state.dtype)
        for step, symbols in enumerate(_bidirectional_inputs(segments)):
            gates = self.inputs.take(symbols, axis=1)
            state_proj = state @ self.recurrent
            sigmoid_gates, (update, reset, candidate) = gates[:2], gates
            # (1 + tanh(x)) / 2 is the fastest way to compute a sigmoid in NumPy.
            sigmoid_gates += state_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * state_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            np.matmul(self.outputs, state.swapaxes(1, 2), out=logits[step])
            if tape is not None:
                tape.append((prev_state, gates, state_proj[2], state))
        probs = logits[:, 0] + logits[::-1, 1] + self.bias
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs *= ((segments != PADDING) / probs.sum(axis=1))[:, None]
        return probs

    def gradients(self, segments: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of mean per-position cross-entropy by backpropagation through time."""
        tape: list = []
        mask = segments != PADDING
        d_logits = self.label(segments, tape)
        d_logits[:, labels, np.arange(len(labels))] -= mask
        d_logits /= mask.sum()
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_directional_logits.swapaxes(2, 3) @ self.outputs

        d_gates = np.empty((3, *d_output_states.shape), d_logits.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_outputs = np.zeros_like(self.outputs)
        d_state = np.zeros_like(d_output_states[0])
        for step in reversed(range(len(tape))):
            prev_state, (update, reset, candidate), state_proj, state = tape[step]
            d_outputs += d_directional_logits[step] @ state
            d_state = d_state + d_output_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * state_proj * 2 * reset * (1 - reset)
            d_gates[:, step] = d_state_proj = np.array([d_update, d_reset, d_candidate])
            d_state_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_state_proj
            d_state = d_state * update + (
                d_state_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        input_ids, inverse = np.unique(
            _bidirectional_inputs(segments).ravel(), return_inverse=True
        )
        one_hot = (inverse == np.arange(len(input_ids))[:, None]).astype(d_logits.dtype)
        d_inputs = np.zeros_like(self.inputs)
        d_inputs[:, input_ids] = one_hot @ d_gates.reshape(3, len(inverse), -1)
        return [d_inputs, d_recurrent, d_outputs, d_logits.sum(axis=(0, 2))[:, None]]

    def learn(self, batches: Iterable[tuple[np.ndarray, np.ndarray, float]]) -> None:
        """Run one Adam step per ``(segments, labels, learning_rate)`` batch."""
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step, (segments, labels, learning_rate) in enumerate(batches, start=1):
            grads = self.gradients(segments, labels)
            clip_factor = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
            for weight, grad, (mean, mean_sq) in zip(
                self.weights, grads, moments, strict=True
            ):
                mean += 0.1 * (grad / clip_factor - mean)
                mean_sq += 0.01 * ((grad / clip_factor) ** 2 - mean_sq)
                denom = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8
                weight -= learning_rate * mean / (1 - 0.9**step) / denom
