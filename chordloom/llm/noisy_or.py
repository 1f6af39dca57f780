"""Noisy-OR multiple-instance logistic regression: a bag is positive if any of its instances is.

An instance is positive with probability ``sigmoid(bias - log(bag size) + sum of feature weights)``,
and a bag with probability ``1 - prod(1 - p)``. The bag size term prevents large bags from scoring
as positive on size alone. The product is computed in log space as a sum of hazards, ``-log(1 - p)``.
"""

from typing import NamedTuple

import numpy as np

# Baseline hazard added to every bag during training, to bound the loss on mislabelled bags.
_LEAK = 1e-3
_INITIAL_BIAS = -5.0
_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.4


class Bags(NamedTuple):
    """Sparse training data. Instances without features are not stored, only counted in ``sizes``."""

    labels: np.ndarray
    sizes: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_entry: np.ndarray
    feature_of_entry: np.ndarray


def softplus(logits: np.ndarray) -> np.ndarray:
    return np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))


def probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards)


def base_logits(bias: float, sizes: np.ndarray) -> np.ndarray:
    """Return the logit of a featureless instance for each bag size."""
    return bias - np.log(np.maximum(sizes, 1))


def _gradient(bags: Bags, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Return the gradient of the bags' negative log-likelihood with respect to the weights and the bias."""
    base = base_logits(bias, bags.sizes)
    bag_ids = bags.bag_of_instance
    n_featureless = bags.sizes - np.bincount(bag_ids, minlength=len(base))
    hazards = softplus(
        base[bag_ids]
        + np.bincount(
            bags.instance_of_entry, weights[bags.feature_of_entry], len(bag_ids)
        )
    )
    bag_hazards = (
        np.bincount(bag_ids, hazards, len(base))
        + n_featureless * softplus(base)
        + _LEAK
    )
    grad_hazards = np.where(
        bags.labels, -np.exp(-bag_hazards) / probability(bag_hazards), 1.0
    )
    grad_logits = grad_hazards[bag_ids] * probability(hazards)
    grad_weights = np.bincount(
        bags.feature_of_entry, grad_logits[bags.instance_of_entry], len(weights)
    )
    return (
        grad_weights,
        grad_logits.sum()
        + (grad_hazards * n_featureless * probability(softplus(base))).sum(),
    )


def fit_noisy_or(bags: Bags, penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using projected Adam with a per-weight L2 penalty.

    Weights are constrained to be non-negative so that benign words cannot offset offensive ones.
    """
    params = np.append(np.ones(len(penalties)), _INITIAL_BIAS)
    first_moment, second_moment = np.zeros((2, len(params)))
    for step in range(1, _NUM_ITERATIONS + 1):
        grad_weights, grad_bias = _gradient(bags, params[:-1], params[-1])
        gradient = np.append(grad_weights + penalties * params[:-1], grad_bias)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
