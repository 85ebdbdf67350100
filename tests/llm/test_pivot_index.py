"""Test pivot index search against brute-force scoring of all pairs."""

import math
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerfold.llm.pivot_index import PivotIndex
from ledgerfold.llm.queries import nearest_vectors
from tests.comparison import assert_columns, assert_same_rows
from tests.llm.builders import (
    reference_table,
    make_dataframe,
    job,
    to_tuples,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, [1, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [99, 99]),
]


def make_tied_vectors():
    """Generate low-dimensional vectors with varied norms to exercise pruning and tight bounds."""
    rng = np.random.default_rng(5)
    rows = list(
        enumerate((rng.integers(-4, 5, (300, 3)) * rng.integers(1, 3, (300, 1))))
    )
    rows += [(vec_id, [2, 2, 1]) for vec_id in range(300, 450)]
    rows += [
        (460, []),
        (470, [0, 0, 0]),
        (480, [9]),
        (490, [9, 9, 9]),
        (490, [9, 9, 9]),
    ]
    return [(vec_id, [int(x) for x in vector]) for vec_id, vector in rows]


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


def search_tied_vectors(k, spark, _):
    vectors_df = with_conflicting_columns(
        make_dataframe(spark, VECTORS_SCHEMA, make_tied_vectors() + INVALID_VECTORS),
        "vector",
        "score",
    )
    index = PivotIndex.build(vectors_df, n_pivots=5, sample_rows=50, block_rows=20)
    return index.search(vectors_df.filter("vec_id % 10 = 0"), k)


@pytest.mark.parametrize(
    "k",
    [pytest.param(k, marks=job(partial(search_tied_vectors, k))) for k in (5, 1_000)],
)
def test_ranking_is_exact_with_ties_duplicates_and_invalid_vectors(k, result):
    queries = [row for row in make_tied_vectors() if row[0] % 10 == 0]

    assert Counter(to_tuples(result)) == Counter(
        brute_force_top_k(make_tied_vectors(), queries, k)
    )


def search_with_far_annuli_spoiled(spark, _):
    """Search two opposite unit-vector clusters, overwriting the far one to rank first if scored."""
    angles = [
        base_angle + step / 500 for base_angle in (0, math.pi) for step in range(100)
    ]
    vectors_df = make_dataframe(
        spark, VECTORS_SCHEMA, enumerate([math.cos(a), math.sin(a)] for a in angles)
    )
    index = PivotIndex.build(vectors_df, n_pivots=4, block_rows=10)
    is_far = F.array_min("ids") >= 100
    sentinel_vectors = F.when(is_far, F.transform("vectors", lambda _: F.lit(9.0)))
    annuli_df = index.annuli.withColumn(
        "vectors", F.coalesce(sentinel_vectors, "vectors")
    )
    query_df = make_dataframe(spark, VECTORS_SCHEMA, [(0, [1, 0, 5])])
    return replace(index, annuli=annuli_df).search(query_df, 3, exclude_own=False)


@job(search_with_far_annuli_spoiled)
def test_annuli_beyond_bound_are_pruned(result):
    assert sorted(to_tuples(result, "rank", "vec_id")) == [(1, 0), (2, 1), (3, 2)]


def search_large_whole_numbers(spark, _):
    vectors = [[2**30, 1], [2**30, 2], [2**30, 3], [2**40, 0], [-(2**40), 0]]
    vectors_df = make_dataframe(
        spark, "vec_id bigint, embedding array<bigint>", enumerate(vectors)
    )
    return PivotIndex.build(vectors_df, n_pivots=2).search(
        vectors_df.filter("vec_id = 0"), 5
    )


@job(search_large_whole_numbers)
def test_integer_scores_are_exact_beyond_double_precision(result):
    expected = [(3, 2**63 - 1), (2, 2**60 + 3), (1, 2**60 + 2), (4, 1 - 2**63)]

    assert to_tuples(result.sort_by("rank"), "vec_id", "score") == expected


def search_nothing(spark, _):
    index = PivotIndex.build(make_dataframe(spark, VECTORS_SCHEMA, INVALID_VECTORS))
    return index.search(make_dataframe(spark, VECTORS_SCHEMA, [(1, [1])]), 5)


@job(search_nothing)
def test_empty_index_returns_no_rows(result):
    assert result.shape == (0, 4)


@job(nearest_vectors, "sf0.01")
def test_nearest_vectors_matches_reference(result, data_dir):
    assert result.num_rows > 0
    assert_columns(result, "query_id bigint, rank int, vec_id bigint, score bigint")
    assert_same_rows(result, reference_table("nearest_vectors", data_dir))
