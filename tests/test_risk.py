"""Tests that check solvers, searches and sketches against defining equations or exact results."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgerfold.models.factors import compute_factor_loadings
from ledgerfold.operators import identity, overlap, parity, vectors
from ledgerfold.operators.risk import standardized_returns
from ledgerfold.plans import estimates, exposure, inputs, ledger, risk
from ledgerfold.settings import RISK_WINDOW_DAYS
from ledgerfold.sources.tables import Tables
from tests.comparison import assert_rows, reference_rows, group_rows


def complete_returns(data_dir):
    days = sorted(
        row["report_date"] for row in reference_rows("trading_calendar", data_dir)
    )
    prices = sorted(
        reference_rows("asof_prices", data_dir), key=lambda row: row["report_date"]
    )
    recent = [
        r for r in prices if r["report_date"] >= days[-RISK_WINDOW_DAYS] and r["growth"]
    ]
    by_asset = group_rows(recent, "asset_id")
    returns = {
        asset: np.log([row["growth"] for row in rows])
        for asset, rows in by_asset.items()
    }
    return {
        a: s for a, s in returns.items() if len(s) == RISK_WINDOW_DAYS and np.ptp(s) > 0
    }


def parity_across_tasks(spark, data_dir):
    tables = Tables(spark, data_dir)
    returns = standardized_returns(inputs.market(tables), RISK_WINDOW_DAYS)
    return parity.risk_parity_weights(
        inputs.active_holdings(tables), returns, holdings_per_task=4
    )


@pytest.mark.parametrize(
    "solved",
    [
        pytest.param("in tasks", marks=pytest.mark.job(run=risk.risk_parity_weights)),
        pytest.param("across tasks", marks=pytest.mark.job(run=parity_across_tasks)),
    ],
)
def test_every_holding_contributes_the_same_risk(solved, result, data_dir):
    returns = complete_returns(data_dir)
    active_holdings = reference_rows("active_assets", data_dir)
    eligible = [row for row in active_holdings if row["asset_id"] in returns]
    portfolios = group_rows(result.to_pylist(), "owner_id")

    assert_rows(
        result.select([0, 1]), [(row["owner_id"], row["asset_id"]) for row in eligible]
    )
    assert max(map(len, portfolios.values())) > 4, solved
    for rows in portfolios.values():
        covariance = np.atleast_2d(np.cov([returns[row["asset_id"]] for row in rows]))
        shrunk_cov = 0.9 * covariance + 0.1 * np.diag(covariance.diagonal())
        weights = np.array([row["target_weight"] for row in rows])
        contributions = weights * (shrunk_cov @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        assert contributions / contributions.mean() == pytest.approx(1, rel=1e-8)
        assert [row["daily_volatility"] ** 2 for row in rows] == pytest.approx(
            shrunk_cov.diagonal()
        )


def assert_leading_eigenvectors(result, correlation):
    factors = group_rows(result.sort_by("asset_id").to_pylist(), "factor_no")
    loadings = np.array(
        [[row["loading"] for row in factors[factor_no]] for factor_no in (1, 2, 3)]
    )
    eigenvalues = np.linalg.eigvalsh(correlation)[::-1][:3]

    variance_ratios = [
        factors[factor_no][0]["explained_share"] for factor_no in (1, 2, 3)
    ]
    assert variance_ratios == pytest.approx(eigenvalues / len(correlation), abs=1e-9)
    assert loadings @ correlation == pytest.approx(
        eigenvalues[:, None] * loadings, abs=1e-9
    )
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    assert loadings.sum(axis=1).min() >= -1e-12


@pytest.mark.job(run=estimates.return_factors)
def test_factors_are_leading_eigenvectors_of_correlation_matrix(result, data_dir):
    series = [returns for _, returns in sorted(complete_returns(data_dir).items())]

    assert_leading_eigenvectors(result, np.corrcoef(series))


def factors_of_copies(spark, _):
    returns_df = spark.range(4).selectExpr(
        "id AS asset_id", "array(.5D, .5D, -.5D, -.5D) unit_returns"
    )
    return compute_factor_loadings(returns_df, 3)


@pytest.mark.job(run=factors_of_copies)
def test_perfectly_correlated_assets_yield_three_orthogonal_factors(result):
    assert_leading_eigenvectors(result, np.ones((4, 4)))


def similar_pairs(portfolios, threshold, min_assets):
    eligible = sorted(item for item in portfolios.items() if len(item[1]) >= min_assets)
    for (owner_a, assets_a), (owner_b, assets_b) in combinations(eligible, 2):
        jaccard = Fraction(len(assets_a & assets_b), len(assets_a | assets_b))
        if jaccard >= threshold:
            yield owner_a, owner_b, len(assets_a & assets_b), float(jaccard)


@pytest.mark.job(run=exposure.similar_portfolios, tables="sf0.01")
def test_all_similar_portfolios_are_found(result, data_dir):
    by_owner = group_rows(reference_rows("active_assets", data_dir), "owner_id")
    portfolios = {
        owner: {row["asset_id"] for row in rows} for owner, rows in by_owner.items()
    }

    assert_rows(result, similar_pairs(portfolios, Fraction(3, 5), 5))


def make_skewed_portfolios():
    """Build portfolios that all hold asset 0, including duplicates and a few very large ones."""
    rng = random.Random(3)
    small = [{0, *rng.sample(range(12), rng.randint(2, 9))} for _ in range(60)]
    large = [{0, *rng.sample(range(90), size)} for size in range(25, 90, 4)]
    nested = [set(range(size)) for size in (3, 5, 14, 20, 21, 24, 35, 40)]
    portfolios = [
        {asset * 1_000 for asset in assets}
        for assets in small + small[:9] + large + nested
    ]
    return dict(enumerate(portfolios))


def make_skewed_holdings(spark):
    rows = [
        (owner, asset)
        for owner, assets in make_skewed_portfolios().items()
        for asset in assets
    ]
    return spark.createDataFrame(rows, "owner_id bigint, asset_id bigint")


def skewed_similarity_case(threshold):
    def run(spark, _):
        return overlap.find_similar_portfolios(
            make_skewed_holdings(spark), threshold, min_assets=1
        )

    return pytest.param(threshold, marks=pytest.mark.job(run=run))


@pytest.mark.parametrize(
    "threshold", [skewed_similarity_case(Fraction(n, 5)) for n in (1, 3)]
)
def test_similarity_search_handles_skewed_portfolio_sizes(threshold, result):
    assert_rows(result, similar_pairs(make_skewed_portfolios(), threshold, 1))


@pytest.mark.job(
    run=lambda spark, _: overlap.find_co_held_assets(make_skewed_holdings(spark), 3)
)
def test_co_held_pair_counts_include_largest_portfolios(result):
    owner_counts = defaultdict(int)
    for assets in make_skewed_portfolios().values():
        for pair in combinations(sorted(assets), 2):
            owner_counts[pair] += 1

    assert_rows(
        result, [(*pair, count) for pair, count in owner_counts.items() if count >= 3]
    )


def two_long_chains(spark, _):
    ids_df = spark.range(200).filter("id != 120")
    return identity.resolve_identity_groups(
        ids_df.selectExpr(
            "id AS asset_id", "string(id div 2) ticker", "string((id + 1) div 2) isin"
        )
    )


@pytest.mark.job(run=two_long_chains)
def test_relisting_chains_resolve_to_connected_components(result):
    first, second = range(120), range(121, 200)

    assert_rows(
        result, [(a, chain[0], len(chain)) for chain in (first, second) for a in chain]
    )


MEDIAN_SIZES = (1, 2, 5, 6, 30_000, 30_001)


def medians_of_squares(spark, _):
    df = spark.range(max(MEDIAN_SIZES)).selectExpr(
        "id", f"explode(array{MEDIAN_SIZES}) AS size"
    )
    values_df = df.filter("id < size").selectExpr(
        "size AS day", "double(id * id % 99991) AS value"
    )
    return vectors.daily_median(values_df, "value")


@pytest.mark.job(run=medians_of_squares)
def test_daily_median_is_exact(result):
    expected = [
        (n, statistics.median(i * i % 99991 for i in range(n))) for n in MEDIAN_SIZES
    ]

    assert_rows(result, expected)


@pytest.mark.job(run=ledger.approx_trading_owners, tables="sf0.01")
def test_approx_distinct_owner_counts_are_within_tolerance(result, data_dir):
    owners = defaultdict(list)
    for row in reference_rows("running_quantity", data_dir):
        for period in (f"{row['trade_date']:%Y-%m}", f"{row['trade_date']:%Y}", "all"):
            owners[row["asset_id"], period].append(row["owner_id"])

    assert result.num_rows == len(owners)
    for row in result.to_pylist():
        owner_ids = owners[row["asset_id"], row["period"]]
        assert row["trades"] == len(owner_ids)
        assert row["owners"] == pytest.approx(len(set(owner_ids)), rel=0.03)


@pytest.mark.job(run=ledger.approx_trade_sizes)
def test_trade_size_percentiles_are_within_rank_tolerance(result, data_dir):
    rows = [
        r
        for r in reference_rows("finite_ledger", data_dir)
        if r["amount"] and r["asset_id"]
    ]
    by_asset = group_rows(rows, "asset_id")

    assert result.num_rows == len(by_asset)
    for row in result.to_pylist():
        sizes = sorted(abs(trade["amount"]) for trade in by_asset[row["asset_id"]])
        assert (row["trades"], row["max_eur"]) == (len(sizes), sizes[-1])
        for percentile in (50, 90, 99):
            size, tolerance = row[f"p{percentile}_eur"], 0.005 * len(sizes) + 1
            ranks = range(bisect_left(sizes, size) + 1, bisect_right(sizes, size) + 1)
            assert any(
                abs(rank - len(sizes) * percentile / 100) <= tolerance for rank in ranks
            )
