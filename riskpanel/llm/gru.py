"""Forward and backward passes of a bidirectional GRU with attention pooling.

Inputs have the shape (steps, windows, features). Both directions run in one batched matrix product
per step, with the windows along the last axis so that each gate is a contiguous block.
"""

from __future__ import annotations

import numpy as np

from riskpanel.llm.adam import Weights, normal, sigmoid, softmax


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights. Gate rows are in the order reset, update, candidate."""
    return {
        "input": normal(rng, input_size**-0.5, 2, 3 * hidden_size, input_size),
        "recurrent": normal(
            rng, 0.5 * hidden_size**-0.5, 2, 3 * hidden_size, hidden_size
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """A forward pass that computes ``logits`` per window.

    Attention ignores steps where ``mask`` is false. Set ``tape`` to record the activations needed
    for backpropagation.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, mask: np.ndarray, tape: bool
    ):
        self._weights = weights
        self._tape = []
        num_steps, num_windows, _ = self._shape = inputs.shape
        hidden_size = weights["recurrent"].shape[2]
        state = np.zeros((2, hidden_size, num_windows), inputs.dtype)
        states = np.empty((num_steps, *state.shape), inputs.dtype)
        for step in range(num_steps):
            step_inputs = inputs[[step, -1 - step]]
            input_proj = weights["input"] @ step_inputs.mT
            input_proj += weights["gate_bias"]
            state_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, :-hidden_size] + state_proj[:, :-hidden_size])
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent_term = state_proj[:, -hidden_size:]
            candidate = np.tanh(input_proj[:, -hidden_size:] + reset * recurrent_term)
            if tape:
                self._tape.append(
                    (step_inputs, state, reset, update, recurrent_term, candidate)
                )
            state = candidate + update * (state - candidate)
            states[step, 0], states[-1 - step, 1] = state
        self._states = states.reshape(num_steps, 2 * hidden_size, num_windows)
        self._shares = softmax(
            np.where(mask, weights["attention"] @ self._states, -np.inf), 0
        )
        self._votes = weights["output"] @ self._states
        self._pooled = (self._shares * self._votes).sum(0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate and return the weight and input gradients. Requires ``tape=True``."""
        weights = self._weights
        d_step_logits = self._shares * d_logits
        d_attention = d_step_logits * (self._votes - self._pooled)
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grads["attention"] = np.einsum("sfw,sw->f", self._states, d_attention)
        grads["output"] = np.einsum("sfw,sw->f", self._states, d_step_logits)
        grads["output_bias"] = d_logits.sum(keepdims=True)
        d_states = weights["output"][:, None] * d_step_logits[:, None]
        d_states += weights["attention"][:, None] * d_attention[:, None]
        d_states = d_states.reshape(len(d_states), 2, -1, len(d_logits))

        d_inputs = np.zeros(self._shape, d_states.dtype)
        d_state = 0.0
        for step in reversed(range(len(self._tape))):
            step_inputs, prev_state, reset, update, recurrent_term, candidate = (
                self._tape[step]
            )
            d_state = d_state + d_states[[step, -1 - step], [0, 1]]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * recurrent_term * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ step_inputs
            grads["gate_bias"] += d_input_proj.sum(2, keepdims=True)
            grads["recurrent"] += d_state_proj @ prev_state.mT
            d_forward, d_backward = d_input_proj.mT @ weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = d_state * update + weights["recurrent"].mT @ d_state_proj
        return grads, d_inputs
