"""Tests for fitting sampling rates to target weights and classifying unlabelled documents by domain."""

from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerfold.llm.domains import train_domain_model
from ledgerfold.llm.mixing import compute_document_rates, fit_sampling_rates, resample
from ledgerfold.llm.queries import DOMAIN_WEIGHTS, mixing_rates
from tests.llm.builders import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_dataframe,
    job,
    prose,
    to_tuples,
    with_conflicting_columns,
)

MEMBERS_SCHEMA = "n_tokens bigint, posterior array<double>"
LABELS_SCHEMA = "doc_id bigint, domain string"


def soft_members(weights, max_rate, spark, _):
    rng = np.random.default_rng(0)
    rows = list(zip(rng.integers(1, 500, 600), rng.dirichlet([0.9, 0.3, 0.2], 600)))
    edge_cases = [
        (None, [1, 0, 0]),
        (0, [0, 1, 0]),
        (5, None),
        (5, [None, 1]),
        rows[0],
        rows[0],
    ]
    memberships_df = with_conflicting_columns(
        make_dataframe(spark, MEMBERS_SCHEMA, rows + edge_cases), "rate", "previous"
    )
    return fit_sampling_rates(memberships_df, weights, max_rate=max_rate)


def expected_shares(result):
    rows = [row for row in to_tuples(result, "n_tokens", "rate", "posterior") if row[0]]
    totals = np.zeros(3)
    for n_tokens, rate, posterior in rows:
        for domain, probability in enumerate(posterior or []):
            totals[domain] += n_tokens * rate * (probability or 0)
    return totals / sum(n_tokens for n_tokens, _, _ in rows)


@job(partial(soft_members, [1, 2, 2], 4.0))
def test_infeasible_targets_with_soft_memberships_match_projected_descent(result):
    rows = [row for row in to_tuples(result, "n_tokens", "posterior") if row[0]]
    token_shares = np.array([count for count, _ in rows]) / sum(
        count for count, _ in rows
    )
    posteriors = np.array(
        [[p or 0 for p in [*(posterior or []), 0, 0, 0][:3]] for _, posterior in rows]
    )
    gram_matrix = posteriors.T * token_shares @ posteriors
    rates = np.ones(len(rows))
    for _ in range(5_000):
        residuals = rates * token_shares @ posteriors - [0.2, 0.4, 0.4]
        rates = (rates - posteriors @ np.linalg.solve(gram_matrix, residuals)).clip(
            0, 4
        )

    assert residuals.max() > 0.1
    assert expected_shares(result) == pytest.approx(
        rates * token_shares @ posteriors, abs=5e-3
    )


@job(partial(soft_members, [4, 3, 3], 4.0))
def test_rates_meet_targets_within_bounds(result):
    rates = [
        rate for n_tokens, rate in to_tuples(result, "n_tokens", "rate") if n_tokens
    ]

    assert expected_shares(result) == pytest.approx([0.4, 0.3, 0.3], abs=1e-3)
    assert (min(rates), max(rates)) == (0, 4)
    assert all(
        rate == 0
        for n_tokens, rate in to_tuples(result, "n_tokens", "rate")
        if not n_tokens
    )
    assert_conflicting_columns_preserved(result)


def hard_members_out_of_reach(spark, _):
    return fit_sampling_rates(
        make_dataframe(spark, MEMBERS_SCHEMA, [(90, [1, 0]), (10, [0, 1])]),
        [1, 1],
        max_rate=2,
    )


@job(hard_members_out_of_reach)
def test_infeasible_targets_yield_closest_feasible_rates(result):
    assert dict(to_tuples(result, "n_tokens", "rate")) == pytest.approx(
        {90: 5 / 9, 10: 2}, abs=0.01
    )


def make_two_domain_corpus():
    return [(n, prose(n, 40, "north" if n % 4 == 0 else "south")) for n in range(1_200)]


def mixed_to_equal_parts(spark, _):
    rows = make_two_domain_corpus() + [
        (None, prose(1, 9)),
        (5, None),
        (6, ""),
        (7, prose(2, 50_000)),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, DOCS_SCHEMA, rows), "copies", "domain"
    )
    labels = [(n, "rare" if n % 4 == 0 else "common") for n in range(300)] * 2
    edge_cases = [(None, "rare"), (1, None), (-1, "absent")]
    model = train_domain_model(
        docs_df,
        make_dataframe(spark, LABELS_SCHEMA, labels + edge_cases),
        max_examples=200,
    )
    assert model.domains == ["common", "rare"]
    unit_token_count = F.least(F.length("text"), F.lit(1)) * F.isnotnull("text").cast(
        "int"
    )
    weights = {"rare": 1, "common": 1, "absent": 5}
    return resample(
        docs_df, compute_document_rates(docs_df, model, weights, unit_token_count)
    )


@job(mixed_to_equal_parts)
def test_resamples_unlabelled_documents_to_true_domain_weights(result):
    unlabelled_ids = [
        doc_id for doc_id in result["doc_id"].to_pylist() if (doc_id or 0) >= 300
    ]
    sample_counts = Counter(doc_id % 4 == 0 for doc_id in unlabelled_ids)

    assert [sample_counts[True], sample_counts[False]] == pytest.approx(
        [450, 450], rel=0.1
    )
    assert all(result["text"].to_pylist())
    assert_conflicting_columns_preserved(result)


def mixed_without_labels(spark, _):
    docs_df = make_dataframe(
        spark, DOCS_SCHEMA, [(1, "a"), (1, "a"), (None, "b"), (2, "")]
    )
    model = train_domain_model(docs_df, make_dataframe(spark, LABELS_SCHEMA, []))
    assert compute_document_rates(
        docs_df.limit(0), model, {"any": 1}, F.length("text")
    ).isEmpty()
    return resample(
        docs_df, compute_document_rates(docs_df, model, {"any": 1}, F.length("text"))
    )


@job(mixed_without_labels)
def test_resampling_without_labels_keeps_each_nonempty_row_once(result):
    assert Counter(to_tuples(result)) == {(1, "a"): 2, (None, "b"): 1}


@job(mixing_rates, "sf0.01")
def test_mixing_rates_match_domain_weights(result):
    rates_pdf = result.to_pandas()
    token_shares = rates_pdf["n_tokens"] / rates_pdf["n_tokens"].sum()

    for name, weight in DOMAIN_WEIGHTS.items():
        assert (
            token_shares * rates_pdf["rate"] * rates_pdf[f"p_{name}"]
        ).sum() == pytest.approx(weight, abs=2e-3)
    assert ((rates_pdf["copies"] - rates_pdf["rate"]).abs() < 1).all()
