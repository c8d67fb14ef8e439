"""A text classifier: subword embeddings, averaged over the text and fed to a linear softmax.

The embeddings and softmax are trained jointly (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2017). An out-of-vocabulary word, such as a misspelling, still gets a vector
because it shares character n-grams with words in the training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowgauge.llm.batches import chunks
from flowgauge.llm.subwords import subword_bags

# Bags smaller than this have noisy frequencies, so they are down-weighted in bucket selection.
_FULL_WEIGHT_BAG_SIZE = 4_000


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Only the ``n_embedded`` buckets most strongly associated with the label get a non-zero
    embedding. Toxicity depends on a few words, so a trainable embedding for every n-gram would
    overfit to the rest of the text.
    """

    bucket_bits: int = 21
    n_embedded: int = 2_048
    dimension: int = 16
    steps: int = 300
    learning_rate: float = 0.03
    sparsity: float = 0.03
    seed: int = 0


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class SubwordModel:
    """A binary softmax classifier with one row of ``embeddings`` per entry in ``buckets``."""

    bucket_bits: int
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each full text.

        Averaging and the output layer are both linear, so each embedding is first projected onto
        the difference of the two output weight vectors, and only that scalar is averaged.
        """
        bucket_scores = np.zeros(1 << self.bucket_bits)
        bucket_scores[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        margins = subword_bags(texts, self.bucket_bits).average(bucket_scores)
        return pa.array(_softmax(np.outer(margins, [0, 1]) + self.bias)[:, 1])


def _select_informative_buckets(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the buckets with the largest label covariance relative to its standard error."""
    residuals = labels - labels.mean()
    covariance, variance = np.zeros((2, 1 << config.bucket_bits))
    start = 0
    for chunk in chunks(texts):
        bags = subword_bags(chunk, config.bucket_bits)
        chunk_residuals = residuals[start : start + len(chunk)]
        start = start + len(chunk)
        weight = np.minimum(bags.bag_sizes, _FULL_WEIGHT_BAG_SIZE)
        covariance += bags.spread(weight * chunk_residuals)
        variance += bags.spread(
            weight**2 * (chunk_residuals**2 + residuals.var()) / bags.bag_sizes
        )
    observed_buckets = np.flatnonzero(variance)
    scores = covariance[observed_buckets] ** 2 / variance[observed_buckets]
    return observed_buckets[np.argsort(-scores, kind="stable")[: config.n_embedded]]


def _optimize_with_adam(
    features: np.ndarray,
    labels: np.ndarray,
    model: SubwordModel,
    config: TrainingConfig,
) -> None:
    """Minimise cross-entropy in place using Adam, with a group lasso penalty on the embeddings."""
    embeddings, output, bias = parameters = model.embeddings, model.output, model.bias
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [0.0] * len(parameters)
    penalty = config.sparsity / np.sqrt(len(labels))
    for step in range(1, config.steps + 1):
        logits = features @ (embeddings @ output).astype(np.float32) + bias
        logit_grad = (_softmax(logits) - np.eye(2)[labels]) / len(labels)
        bucket_grad = (logit_grad.astype(np.float32).T @ features).T
        weight_decay = penalty * np.linalg.norm(embeddings, axis=1).sum() / 2
        output_grad = embeddings.T @ bucket_grad + weight_decay * output
        gradients = bucket_grad @ output.T, output_grad, logit_grad.sum(axis=0)
        learning_rate = config.learning_rate * min(
            step / 20, 1 - (step - 1) / config.steps
        )
        for i, (param, grad) in enumerate(zip(parameters, gradients)):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * grad
            second_moments[i] = 0.99 * second_moments[i] + 0.01 * (grad**2).mean(
                axis=-1, keepdims=True
            )
            step_size = learning_rate / (
                np.sqrt(second_moments[i] / (1 - 0.99**step)) + 1e-8
            )
            param -= step_size * first_moments[i] / (1 - 0.9**step)
            if param is embeddings:
                norms = np.linalg.norm(param, axis=1, keepdims=True)
                param *= 1 - step_size * penalty / np.maximum(
                    norms, step_size * penalty + 1e-30
                )


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train on 0/1 labels. If either class is missing, the model predicts smoothed class priors."""
    class_counts = np.bincount(labels, minlength=2)
    buckets = (
        _select_informative_buckets(texts, labels, config)
        if class_counts.all()
        else np.zeros(0, int)
    )
    output = np.random.default_rng(config.seed).standard_normal((config.dimension, 2))
    model = SubwordModel(
        config.bucket_bits,
        buckets,
        embeddings=np.zeros((len(buckets), config.dimension)),
        output=output / np.sqrt(config.dimension),
        bias=np.log(class_counts + 1.0),
    )
    if not len(buckets):
        return model

    bags_by_chunk = (subword_bags(chunk, config.bucket_bits) for chunk in chunks(texts))
    features = np.vstack([bags.columns(buckets) for bags in bags_by_chunk])
    # Train on standardised features, then fold the standardisation into the model parameters.
    means = features.mean(axis=0)
    features -= means
    std_devs = np.sqrt(np.einsum("tb,tb->b", features, features) / len(texts))
    scales = 1 / (std_devs + np.median(std_devs) + 1e-9)
    features *= scales
    _optimize_with_adam(features, labels, model, config)
    model.embeddings[:] *= scales[:, None]
    model.bias[:] -= means @ model.embeddings @ model.output
    return model
