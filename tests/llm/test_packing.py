"""Tests that sequence packing matches a naive best-fit reference and preserves every token."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerfold.llm.packing import pack_best_fit, pack_sequences
from ledgerfold.llm.queries import packed_sequences
from tests.llm.builders import make_dataframe, job, to_tuples, with_conflicting_columns

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}
SIZES_SCHEMA = "doc_id bigint, n_tokens int"


def test_opens_bin_with_lowest_cost_per_token_and_shrinks_last_bin():
    assert pack_best_fit([20, 10, 9, 7, 3, 2], COSTS) == [
        (32, [0, 1, 5]),
        (16, [2, 3]),
        (8, [4]),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), max_size=60))
def test_best_fit_matches_naive_reference(lengths):
    free_space, bins = [], []
    for item, length in enumerate(lengths):
        if not any(space >= length for space in free_space):
            free_space.append(16 if length <= 16 else 32)
            bins.append([])
        best_bin = free_space.index(
            min(space for space in free_space if space >= length)
        )
        free_space[best_bin] -= length
        bins[best_bin].append(item)
    loads = (sum(lengths[item] for item in items) for items in bins)
    capacities = (min(size for size in COSTS if size >= load) for load in loads)

    assert pack_best_fit(lengths, COSTS) == list(zip(capacities, bins))


def make_edge_case_sizes():
    rng = random.Random(4)
    rows = [(doc_id, rng.randint(1, 40)) for doc_id in range(2_000)] + [(7, 5)] * 1_100
    return rows + [
        (None, 3),
        (None, 3),
        (-1, None),
        (-2, 0),
        (-3, -4),
        (-4, 64),
        (-5, 10_001),
    ]


def packed_in_two_orders(spark, _):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, SIZES_SCHEMA, make_edge_case_sizes()), "length", "shard"
    )
    packed_df = pack_sequences(docs_df, COSTS, shard_pieces=1_000)
    shuffled_df = pack_sequences(docs_df.repartition(3), COSTS, shard_pieces=1_000)
    assert sorted(packed_df.collect()) == sorted(shuffled_df.collect())
    return packed_df


@job(packed_in_two_orders)
def test_packs_every_token_once_and_splits_only_long_documents(result):
    expected = Counter(
        (doc_id, copy, start, min(32, size - start))
        for (doc_id, size), copies in Counter(make_edge_case_sizes()).items()
        for copy in range(copies)
        for start in range(0, size or 0, 32)
    )
    sequences = to_tuples(result, "capacity", "n_tokens", "cost", "pieces")

    assert (
        Counter(tuple(piece.values()) for *_, pieces in sequences for piece in pieces)
        == expected
    )
    assert len(result["sequence_id"].unique()) == len(result)
    for capacity, n_tokens, cost, pieces in sequences:
        assert n_tokens == sum(piece["length"] for piece in pieces)
        assert (
            capacity == min(size for size in COSTS if size >= n_tokens)
            and cost == COSTS[capacity]
        )


@job(lambda spark, _: pack_sequences(make_dataframe(spark, SIZES_SCHEMA, [])))
def test_empty_input_produces_no_sequences(result):
    assert result.shape == (0, 5)


@job(packed_sequences, "sf0.01")
def test_packed_sequences_use_multiple_capacities_with_low_padding(result):
    assert len(result["capacity"].unique()) > 2
    assert (
        result["n_tokens"].to_numpy().sum() > 0.99 * result["capacity"].to_numpy().sum()
    )
