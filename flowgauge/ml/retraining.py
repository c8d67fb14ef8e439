"""Expanding-window training of the tunnel classifier, with data passes shared across windows.

The objective matches :func:`flowgauge.ml.logistic.fit`. The proximal Newton method (Lee, Sun and
Saunders, 2014) converges in about ten passes. In each pass, the executors aggregate all flows into
one loss, gradient and Hessian per cutoff day, so no fit needs its own copy of the data.
"""

import datetime as dt
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flowgauge.ml.logistic import L1_RATIO, MAX_ITERATIONS, REG_PARAM, TOLERANCE
from flowgauge.ml.models import LinearModel
from flowgauge.schema import FEATURES

_L1 = REG_PARAM * L1_RATIO
_L2 = REG_PARAM * (1 - L1_RATIO)
# A parameter vector holds the intercept followed by the weights of the standardised features.
_N_TERMS = 1 + len(FEATURES)
# Sized so that a block fits in the CPU cache during matrix multiplication.
_BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class Moments:
    """Total and positive row counts, with each feature's mean and sum of squared deviations."""

    n_rows: int
    n_positive: int
    mean: np.ndarray
    squares: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        weight = other.n_rows / n_rows
        squares = self.squares + other.squares + delta**2 * self.n_rows * weight
        return Moments(
            n_rows,
            self.n_positive + other.n_positive,
            self.mean + delta * weight,
            squares,
        )


def daily_moments(examples: DataFrame) -> dict[dt.date, Moments]:
    """Compute the moments for each ``day``, in chronological order."""
    summary = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(col("features"))
    )
    daily_stats = (
        examples.groupBy("day").agg(count("*"), F.sum("label"), summary).collect()
    )
    return {
        day: Moments(
            n_rows, n_positive, mean.toArray(), variance.toArray() * (n_rows - 1)
        )
        for day, n_rows, n_positive, (mean, variance) in sorted(daily_stats)
    }


def _penalty(params: np.ndarray) -> float:
    weights = params[1:]
    return _L1 * np.abs(weights).sum() + _L2 / 2 * weights @ weights


def _proximal_newton_step(
    params: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimise the penalty plus the quadratic approximation of the loss around ``params``.

    The intercept is solved in closed form. The weights use accelerated proximal gradient descent,
    where the condition number bounds the iterations needed per digit of accuracy.
    """
    coupling = hessian[0, 1:] / hessian[0, 0]
    reduced_hessian = hessian[1:, 1:] - np.outer(coupling, hessian[0, 1:])
    linear_term = gradient[1:] - coupling * gradient[0] - reduced_hessian @ params[1:]
    reduced_hessian += _L2 * np.identity(len(linear_term))
    lipschitz = np.linalg.norm(reduced_hessian)
    sqrt_cond = math.sqrt(lipschitz / _L2)
    weights = lookahead = params[1:]
    for _ in range(math.ceil(30 * sqrt_cond)):
        updated = lookahead - (reduced_hessian @ lookahead + linear_term) / lipschitz
        updated -= updated.clip(-_L1 / lipschitz, _L1 / lipschitz)
        weights, lookahead = updated, updated + (sqrt_cond - 1) / (sqrt_cond + 1) * (
            updated - weights
        )
    intercept = (
        params[0] - gradient[0] / hessian[0, 0] - coupling @ (weights - params[1:])
    )
    return np.append(intercept, weights)


class _OptimizerState:
    """Optimizer state for one cutoff day. ``point`` is the next parameter vector to evaluate."""

    def __init__(self, day: dt.date, moments: Moments) -> None:
        stddevs = np.sqrt(moments.squares / (moments.n_rows - 1))
        self.day, self.past = day, moments
        self.scale = 1 / np.where(stddevs > 0, stddevs, np.inf)
        log_odds = math.log(moments.n_positive / (moments.n_rows - moments.n_positive))
        self.point = self.best_point = np.append(log_odds, np.zeros(len(FEATURES)))
        self.best_objective = math.inf
        self.converged = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a proximal Newton step, or halve the last step if it increased the objective."""
        (loss,), gradient, hessian = np.split(
            sums / self.past.n_rows, [1, 1 + _N_TERMS]
        )
        objective = loss + _penalty(self.point)
        if objective > self.best_objective:
            self.point = (self.point + self.best_point) / 2
            return
        start = self.point
        self.best_point, self.best_objective = start, objective
        self.point = _proximal_newton_step(
            start, gradient, hessian.reshape(_N_TERMS, _N_TERMS)
        )
        decrement = (
            _penalty(start) - _penalty(self.point) - gradient @ (self.point - start)
        )
        self.converged = decrement <= TOLERANCE * objective

    def model(self) -> LinearModel:
        weights = self.point[1:] * self.scale
        return LinearModel(
            float(self.point[0] - weights @ self.past.mean), tuple(weights.tolist())
        )


def _loss_sums(
    examples: DataFrame, states: Sequence[_OptimizerState]
) -> list[np.ndarray]:
    """Sum the log loss, gradient and Hessian into one flat array per training window."""
    trials = [
        (np.datetime64(state.day), state.past.mean, state.scale, state.point)
        for state in states
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(trials), 1 + _N_TERMS + _N_TERMS**2))
        buffer = np.empty((_BLOCK_ROWS, _N_TERMS))
        for unsorted_batch in batches:
            batch = unsorted_batch.sort_by("day")
            days = batch["day"].to_numpy(zero_copy_only=False)
            signs = 1.0 - 2 * batch["label"].to_numpy()
            terms = np.ones((len(days), _N_TERMS))
            terms[:, 1:] = (
                batch["features"].flatten().to_numpy().reshape(-1, _N_TERMS - 1)
            )
            for total, (day, mean, scale, params) in zip(totals, trials):
                offsets = np.append(0, mean)
                scale_factors = np.append(1, scale)
                n_train = days.searchsorted(day)
                for start in range(0, n_train, _BLOCK_ROWS):
                    end = min(start + _BLOCK_ROWS, n_train)
                    design = np.subtract(
                        terms[start:end], offsets, out=buffer[: end - start]
                    )
                    design *= scale_factors
                    neg_margins = signs[start:end] * (design @ params)
                    losses = np.logaddexp(0, neg_margins)
                    errors = np.exp(neg_margins - losses)
                    total[0] += losses.sum()
                    total[1 : 1 + _N_TERMS] += (signs[start:end] * errors) @ design
                    design *= np.exp(neg_margins / 2 - losses)[:, None]
                    total[1 + _N_TERMS :] += (design.T @ design).ravel()
        yield pa.record_batch({"trial": np.arange(len(trials)), "sums": list(totals)})

    train_df = examples.filter(col("day") < max(state.day for state in states))
    partials_df = train_df.mapInArrow(
        aggregate_partition, "trial BIGINT, sums ARRAY<DOUBLE>"
    )
    totals_df = partials_df.groupBy("trial").agg(
        Summarizer.sum(array_to_vector(col("sums")))
    )
    return [sums.toArray() for _, sums in sorted(totals_df.collect())]


def fit_expanding_windows(
    examples: DataFrame, windows: Sequence[tuple[dt.date, Moments]]
) -> list[LinearModel]:
    """Fit one model per window on all flows before that window's cutoff day.

    Each window is a cutoff day paired with the moments of its training data, which must contain
    both labels. ``examples`` is scanned once per iteration, so it should be cached.
    """
    states = [_OptimizerState(day, moments) for day, moments in windows]
    for _ in range(MAX_ITERATIONS):
        active_states = [state for state in states if not state.converged]
        if not active_states:
            break
        for state, sums in zip(
            active_states, _loss_sums(examples, active_states), strict=True
        ):
            state.advance(sums)
    return [state.model() for state in states]
