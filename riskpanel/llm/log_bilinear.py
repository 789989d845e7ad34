"""A log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the two previous token embeddings, each multiplied by a
position-specific matrix. A token's logit is its bias plus the inner product of its output embedding
with that prediction. Training only discriminates target tokens from noise samples, so it never
normalises over the vocabulary. Scoring does, with one matrix multiplication per batch of contexts.
"""

from __future__ import annotations

import numpy as np

from riskpanel.llm.adam import Adam, Weights, normal, sigmoid, scatter_add_rows

CONTEXT_SIZE = 2

_NUM_NOISE_SAMPLES = 8
_EXAMPLES_PER_NOISE_GROUP = 16
_MATMUL_BATCH_CONTEXTS = 128


def init_weights(
    unigram_probs: np.ndarray, embedding_dim: int, rng: np.random.Generator
) -> Weights:
    """Initialise the weights so that the model approximates the unigram distribution."""
    return {
        "context": normal(rng, 0.1, len(unigram_probs), embedding_dim),
        "position": np.tile(
            np.eye(embedding_dim, dtype=np.float32), (CONTEXT_SIZE, 1, 1)
        ),
        "output": normal(rng, 0.1, len(unigram_probs), embedding_dim),
        "bias": np.log(unigram_probs).astype(np.float32),
    }


def noise_contrastive_gradients(
    weights: Weights, examples: np.ndarray, noise: np.ndarray, unigram_probs: np.ndarray
) -> Weights:
    """Compute the gradients of the mean NCE loss, with each example's last token as the target.

    ``examples`` has shape (CONTEXT_SIZE + 1, num_groups, group_size). The examples in a group share
    one row of ``noise`` tokens, sampled from ``unigram_probs``.
    """
    *context, targets = examples
    vocab_size = len(unigram_probs)
    projected = weights["context"] @ weights["position"]
    predicted = sum(
        table.take(tokens, axis=0) for table, tokens in zip(projected, context)
    )
    offset = weights["bias"] - np.log(noise.shape[1] * unigram_probs).astype(
        weights["bias"].dtype
    )
    target_emb = weights["output"].take(targets, axis=0)
    noise_emb = weights["output"][noise]

    d_target = (
        sigmoid(np.einsum("gmf,gmf->gm", predicted, target_emb) + offset[targets]) - 1
    )
    d_noise = sigmoid(predicted @ noise_emb.mT + offset[noise][:, None])
    d_predicted = d_target[..., None] * target_emb + d_noise @ noise_emb
    d_projected = np.stack(
        [scatter_add_rows(tokens, d_predicted, vocab_size) for tokens in context]
    )
    gradient_sums = {
        "context": (d_projected @ weights["position"].mT).sum(axis=0),
        "position": weights["context"].T @ d_projected,
        "output": scatter_add_rows(targets, d_target[..., None] * predicted, vocab_size)
        + scatter_add_rows(noise, d_noise.mT @ predicted, vocab_size),
        "bias": np.bincount(targets.ravel(), d_target.ravel(), vocab_size)
        + np.bincount(noise.ravel(), d_noise.sum(axis=1).ravel(), vocab_size),
    }
    return {name: gradient / targets.size for name, gradient in gradient_sums.items()}


def run_gradient_descent(
    initial_weights: Weights,
    tokens: np.ndarray,
    target_positions: np.ndarray,
    unigram_probs: np.ndarray,
    learning_rates: np.ndarray,
    rng: np.random.Generator,
) -> Weights:
    """Train on all ``target_positions`` in a token stream, taking one step per learning rate."""
    weights = {name: value.copy() for name, value in initial_weights.items()}
    optimiser = Adam(weights)
    num_groups = -(
        -len(target_positions) // (len(learning_rates) * _EXAMPLES_PER_NOISE_GROUP)
    )
    batches = np.resize(
        rng.permutation(target_positions),
        (len(learning_rates), num_groups, _EXAMPLES_PER_NOISE_GROUP),
    )
    noise_batches = rng.choice(
        len(unigram_probs),
        (len(learning_rates), num_groups, _NUM_NOISE_SAMPLES),
        p=unigram_probs,
    )
    window_offsets = np.arange(-CONTEXT_SIZE, 1)[:, None, None]
    for batch, noise, learning_rate in zip(
        batches, noise_batches, learning_rates.tolist()
    ):
        examples = tokens.take(batch + window_offsets).astype(np.intp)
        optimiser.step(
            noise_contrastive_gradients(weights, examples, noise, unigram_probs),
            learning_rate,
        )
    return weights


class Scorer:
    """Computes normalised log probabilities, caching the normaliser of each context."""

    def __init__(self, weights: Weights):
        self._earlier, self._later = weights["context"] @ weights["position"]
        self._output = weights["output"]
        self._bias = weights["bias"]
        self._log_totals = np.full(len(self._bias) ** CONTEXT_SIZE, np.nan, np.float32)
        self._earlier_scores = self._earlier @ self._output.T
        self._later_scores = self._later @ self._output.T + self._bias

    def log_probabilities(
        self, first_tokens: np.ndarray, second_tokens: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its two preceding tokens."""
        contexts = first_tokens.astype(np.intp) * len(self._bias) + second_tokens
        uncached = np.unique_counts(
            contexts[np.isnan(self._log_totals[contexts])]
        ).values
        for start in range(0, len(uncached), _MATMUL_BATCH_CONTEXTS):
            batch = uncached[start : start + _MATMUL_BATCH_CONTEXTS]
            first, second = np.divmod(batch, len(self._bias))
            logits = (self._earlier[first] + self._later[second]) @ self._output.T
            logits += self._bias
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            self._log_totals[batch] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        logits = (
            self._earlier_scores[first_tokens, targets]
            + self._later_scores[second_tokens, targets]
        )
        return (logits - self._log_totals[contexts]).astype(np.float64)
