"""Fit sampling rates that mix a corpus to target domain weights, using soft domain assignments.

A document with ``t`` tokens, posterior ``p`` and rate ``r`` adds an expected ``r * t * p[d]`` tokens
to domain ``d``. Projected gradient descent with momentum minimises the squared residuals between
those totals and their targets. Rates stay in a DataFrame: each step aggregates one value per domain
and sends one back, so no documents are shuffled and no source or domain can become a hot key.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.domains import DomainModel
from ledgerfold.llm.frames import (
    compact_partitions,
    document_key,
    checkpoint_and_release_shuffles,
    uniform,
    unwrap_row,
    wrap_row,
)
from ledgerfold.operators.joins import ROWS_PER_TASK, lookup

MAX_RATE = 4.0

_MAX_STEPS, _STEPS_PER_CHECKPOINT = 200, 8
# Keeps updates stable when the classifier can barely distinguish two domains.
_RIDGE_PENALTY = 0.01
# A relative change in loss below this threshold indicates that the targets are infeasible.
_MIN_IMPROVEMENT = 1e-3

_log = logging.getLogger(__name__)


def _compute_totals(
    df: DataFrame, row_count: int, exprs: Sequence[Column]
) -> np.ndarray:
    """Sum each expression over ``df``, avoiding a shuffle if ``row_count`` rows fit in one task."""
    (totals,) = (
        df.coalesce(row_count // ROWS_PER_TASK + 1).agg(*map(F.sum, exprs)).collect()
    )
    return np.array([total or 0.0 for total in totals])


def _run_projected_gradient_descent(
    state_df: DataFrame,
    row_count: int,
    tokens: Column,
    domain_probs: Sequence[Column],
    targets: np.ndarray,
    preconditioner: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> DataFrame:
    """Run accelerated projected gradient descent, restarting momentum if the loss does not fall."""
    rate = F.col("rate")
    prev_residuals = np.zeros_like(targets)
    prev_loss = np.inf
    steps_since_restart = -1
    for step in range(1, _MAX_STEPS + 1):
        residuals = (
            _compute_totals(
                state_df, row_count, [rate * tokens * prob for prob in domain_probs]
            )
            - targets
        )
        if np.abs(residuals).max() <= tolerance * targets.sum():
            return state_df
        loss = residuals @ preconditioner @ residuals
        if abs(prev_loss - loss) <= _MIN_IMPROVEMENT * loss:
            break
        steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0
        momentum = steps_since_restart / (steps_since_restart + 3)
        domain_grads = preconditioner @ (
            residuals + momentum * (residuals - prev_residuals)
        )
        gradient = sum(
            prob * float(grad) for prob, grad in zip(domain_probs, domain_grads)
        )
        updated_rate = rate + momentum * (rate - F.col("previous")) - gradient
        projected_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        state_df = state_df.select(
            "row", projected_rate.alias("rate"), rate.alias("previous")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state_df = checkpoint_and_release_shuffles(state_df)
        prev_residuals, prev_loss = residuals, loss
    _log.warning(
        "the closest mix misses its target shares by %s", residuals / targets.sum()
    )
    return state_df


def fit_sampling_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    size: float = 1.0,
    max_rate: float = MAX_RATE,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add a sampling ``rate`` from 0 to ``max_rate`` to rows with ``n_tokens`` and ``posterior``.

    The target is ``size`` times the input token count, split across domains by ``weights``, given
    in posterior order. Fitting starts from uniform rates and stops when every domain is within
    ``tolerance`` of its target share. If the bounds make that infeasible, the closest rates are
    returned with a warning, with residuals weighted more heavily for smaller domains. Rows with no
    tokens get a rate of 0, missing probabilities count as 0, and equal posteriors get equal rates.
    """
    if min(weights, default=0) < 0 or size <= 0 or max_rate <= 0:
        raise ValueError(
            "weights must not be negative, and size and max_rate must be positive"
        )
    domains = range(len(weights))
    domain_probs = [
        F.coalesce(F.get("row.posterior", domain), F.lit(0.0)) for domain in domains
    ]
    tokens = F.greatest(F.col("row.n_tokens").cast("double"), F.lit(0.0))
    initial_rate = F.lit(float(min(size, max_rate)))
    state_df = checkpoint_and_release_shuffles(
        wrap_row(posteriors_df, rate=initial_rate, previous=initial_rate)
    )
    row_count = state_df.count()
    state_df = compact_partitions(state_df, row_count)

    overlap_exprs = [
        tokens * prob_i * prob_j for prob_i, prob_j in product(domain_probs, repeat=2)
    ]
    total_tokens, *overlaps = _compute_totals(
        state_df, row_count, [tokens, *overlap_exprs]
    )
    if total_tokens and sum(weights):
        overlap_matrix = np.reshape(overlaps, (len(weights), len(weights)))
        targets = np.array(weights) / sum(weights) * size * total_tokens
        # Weight residuals by the inverse domain overlap matrix, which makes the optimal step size 1.
        preconditioner = np.linalg.pinv(
            overlap_matrix + _RIDGE_PENALTY * np.diag(overlap_matrix.sum(axis=1))
        )
        fitted_df = _run_projected_gradient_descent(
            state_df,
            row_count,
            tokens,
            domain_probs,
            targets,
            preconditioner,
            max_rate,
            tolerance,
        )
        # Each step references the previous two rates. Without a checkpoint, a pushed-down predicate
        # would more than double in size with each step and soon be too large to compile.
        state_df = checkpoint_and_release_shuffles(fitted_df)
    return unwrap_row(state_df, rate=F.when(tokens > 0, F.col("rate")).otherwise(0.0))


def compute_document_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    n_tokens: Column,
    size: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return ``key``, ``n_tokens``, ``posterior``, ``rate`` and sampled ``copies`` for each row.

    ``key`` holds the ``doc_id``. ``copies`` is the rate after stochastic rounding, determined by
    the key and ``seed``, so duplicate rows get the same count. Domains missing from ``weights`` get
    a weight of 0, and weights of domains unknown to the model are redistributed among the others.
    If no weight remains, rates stay uniform. Texts are classified in full, with nulls treated as
    empty. Other columns are ignored, and empty input returns no rows. See
    :func:`fit_sampling_rates` for details.
    """
    posteriors_df = docs.select(
        document_key().alias("key"),
        n_tokens.alias("n_tokens"),
        model.posterior().alias("posterior"),
    )
    rates_df = fit_sampling_rates(
        posteriors_df, [weights.get(name, 0) for name in model.domains], size, max_rate
    )
    return rates_df.withColumn(
        "copies", F.floor(F.col("rate") + uniform(F.lit(seed), "key"))
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` unchanged ``copies`` times, per :func:`compute_document_rates`."""
    copies_df = (
        rates.filter("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    )
    joined_df = lookup(wrap_row(docs, key=document_key()), copies_df, "key")
    return unwrap_row(
        joined_df.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    )
