"""Risk parity: portfolio weights that give every holding an equal risk contribution.

With ``Z`` the assets' unit return series, the correlations are shrunk to ``C = 0.9 ZZ' + 0.1 I``.
The weights are ``x`` divided by the volatilities and scaled to sum to 1, where ``x_i (Cx)_i = 1``.

Small portfolios are solved in a single task. Large ones are never collected into one task: each
``x_i`` has a closed form given the portfolio return series ``y = Z'x``, which has one value per
day, so Newton's method runs on ``y`` and Spark only sums over the holdings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.series import collect_sorted
from ledgerfold.operators.joins import lookup, spread
from ledgerfold.operators.vectors import sum_vectors
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

FACTOR_WEIGHT = 0.9
SHRINKAGE = 1.0 - FACTOR_WEIGHT
HOLDINGS_PER_TASK = 1_024
TOLERANCE = 1e-10
MAX_STEPS = 200

_SOLVER_STATE_SCHEMA = "owner_id bigint, trial array<double>, step array<double>, miss double, done boolean"


def _solve_in_task(unit_returns: np.ndarray) -> np.ndarray:
    """Minimise ``x'Cx / 2 - sum(log x)`` by Newton steps, damped so that ``x`` stays positive."""
    num_assets = len(unit_returns)
    correlation = FACTOR_WEIGHT * unit_returns @ unit_returns.T + SHRINKAGE * np.eye(
        num_assets
    )
    x = np.full(num_assets, np.sqrt(num_assets / correlation.sum()))
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(correlation + np.diag(x**-2), correlation @ x - 1.0 / x)
        max_relative_step = np.abs(step / x).max()
        x -= step / (1.0 + max_relative_step)
        if max_relative_step < TOLERANCE:
            return x
    raise ArithmeticError("risk parity did not converge")


def _solve_raw_weights(
    unit_returns: np.ndarray, portfolio_returns: np.ndarray
) -> np.ndarray:
    """Return the positive root of ``SHRINKAGE x^2 + b x = 1`` without catastrophic cancellation."""
    b = FACTOR_WEIGHT * np.einsum("ij,ij->i", unit_returns, portfolio_returns)
    stable_term = np.sqrt(b**2 + 4.0 * SHRINKAGE) + np.abs(b)
    return np.where(b > 0, 2.0 / stable_term, stable_term / (2.0 * SHRINKAGE))


def _compute_partial_sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield partial sums of ``Z'x`` and its negated Jacobian for each owner in each batch."""
    for batch in batches:
        for owner_id, group in batch.groupby("owner_id"):
            unit_returns = np.stack(group["unit_returns"])
            x = _solve_raw_weights(unit_returns, np.stack(group["trial"]))
            neg_jacobian = (
                unit_returns.T * (FACTOR_WEIGHT * x**2 / (1.0 + SHRINKAGE * x**2))
            ) @ unit_returns
            sums = np.concatenate([x @ unit_returns, neg_jacobian.ravel()])
            yield pd.DataFrame({"owner_id": [owner_id], "sums": [sums]})


def _advance_newton_step(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take a Newton step if converged or the residual shrank; otherwise backtrack half a step."""
    for batch in batches:
        states = []
        for row in batch.itertuples():
            num_days = len(row.trial)
            residual = row.sums[:num_days] - row.trial
            residual_norm = np.linalg.norm(residual)
            step = np.linalg.solve(
                np.eye(num_days) + row.sums[num_days:].reshape(num_days, num_days),
                residual,
            )
            converged = np.linalg.norm(step) < TOLERANCE * (
                1.0 + np.linalg.norm(row.trial)
            )
            if converged or residual_norm < row.miss:
                states.append(
                    (row.owner_id, row.trial + step, step, residual_norm, converged)
                )
            else:
                half_step = row.step / 2
                states.append(
                    (row.owner_id, row.trial - half_step, half_step, row.miss, False)
                )
        yield pd.DataFrame(
            states, columns=["owner_id", "trial", "step", "miss", "done"]
        )


def _solve_weights_locally(holdings: DataFrame) -> DataFrame:
    def solve_weights(returns: pd.Series, volatilities: pd.Series) -> pd.Series:
        raw_weights = (
            _solve_in_task(flat_returns.reshape(len(volatility), -1)) / volatility
            for flat_returns, volatility in zip(returns, volatilities)
        )
        return pd.Series([weights / weights.sum() for weights in raw_weights])

    weights = F.pandas_udf(solve_weights, "array<double>")(
        F.flatten("assets.unit_returns"), "assets.daily_volatility"
    )
    asset = F.col("assets")[F.col("index")]
    return (
        spread(holdings, "owner_id")
        .groupBy("owner_id")
        .agg(
            collect_sorted("asset_id", "daily_volatility", "unit_returns").alias(
                "assets"
            )
        )
        .select(
            "owner_id",
            "assets",
            F.posexplode_outer(weights).alias("index", "target_weight"),
        )
        .select(
            "owner_id",
            asset["asset_id"].alias("asset_id"),
            asset["daily_volatility"].alias("daily_volatility"),
            "target_weight",
        )
    )


def _solve_weights_distributed(holdings: DataFrame) -> DataFrame:
    def compute_raw_weights(
        unit_returns: pd.Series, portfolio_returns: pd.Series
    ) -> pd.Series:
        return pd.Series(
            _solve_raw_weights(np.stack(unit_returns), np.stack(portfolio_returns))
        )

    def zeros(name: str) -> Column:
        return F.array_repeat(F.lit(0.0), F.max(F.size("unit_returns"))).alias(name)

    holdings = materialize(
        holdings.repartitionByRange(*HOLDING).sortWithinPartitions(*HOLDING)
    )
    states = holdings.groupBy("owner_id").agg(
        zeros("trial"),
        zeros("step"),
        F.lit(float("inf")).alias("miss"),
        F.lit(False).alias("done"),
    )
    for _ in range(MAX_STEPS):
        pending = states.filter(~F.col("done"))
        if pending.isEmpty():
            break
        pending_holdings = lookup(
            holdings, pending.select("owner_id", "trial"), "owner_id"
        )
        partial_sums = pending_holdings.mapInPandas(
            _compute_partial_sums, "owner_id bigint, sums array<double>"
        )
        with_sums = pending.join(
            sum_vectors(partial_sums, ["owner_id"], "sums"), "owner_id"
        )
        next_states = with_sums.mapInPandas(_advance_newton_step, _SOLVER_STATE_SCHEMA)
        states = materialize(next_states.union(states.filter("done")).hint("rebalance"))
    else:
        raise ArithmeticError("risk parity did not converge")

    raw_weight = F.pandas_udf(compute_raw_weights, "double")("unit_returns", "trial")
    unnormalized_weights = lookup(holdings, states, "owner_id").select(
        *HOLDING,
        "daily_volatility",
        (raw_weight / F.col("daily_volatility")).alias("raw"),
    )
    totals = unnormalized_weights.groupBy("owner_id").agg(F.sum("raw").alias("total"))
    return lookup(unnormalized_weights, totals, "owner_id").select(
        *HOLDING,
        "daily_volatility",
        (F.col("raw") / F.col("total")).alias("target_weight"),
    )


def risk_parity_weights(
    active_holdings: DataFrame,
    returns: DataFrame,
    holdings_per_task: int = HOLDINGS_PER_TASK,
) -> DataFrame:
    """Compute the ``target_weight`` of every holding whose asset has standardized ``returns``."""
    eligible = materialize(
        lookup(active_holdings.select(*HOLDING), returns, "asset_id", "left_semi")
    )
    portfolio_sizes = eligible.groupBy("owner_id").count()
    large_portfolios = portfolio_sizes.filter(F.col("count") > holdings_per_task)
    if large_portfolios.isEmpty():
        return _solve_weights_locally(lookup(eligible, returns, "asset_id"))

    def select_holdings(how: str) -> DataFrame:
        return lookup(
            lookup(eligible, large_portfolios, "owner_id", how), returns, "asset_id"
        )

    small_portfolio_weights = _solve_weights_locally(select_holdings("left_anti"))
    return small_portfolio_weights.union(
        _solve_weights_distributed(select_holdings("left_semi"))
    )
