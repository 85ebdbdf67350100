"""Test Golay blocking keys, SimHash fingerprints and groups against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerfold.llm import golay
from ledgerfold.llm.graph import connected_components
from ledgerfold.llm.queries import near_duplicates
from ledgerfold.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.builders import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_dataframe,
    job,
    prose,
    to_tuples,
    with_conflicting_columns,
)


def test_fingerprints_within_hamming_distance_three_share_blocking_key():
    patterns = [bits for count in range(4) for bits in combinations(range(64), count)]
    error_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in patterns] * 3, np.uint64
    )
    fingerprints = np.random.default_rng(0).integers(
        0, 2**64, len(error_masks), np.uint64
    )

    keys, flipped_keys = (
        golay.generate_blocking_keys(batch, golay.build_error_table())
        for batch in (fingerprints, fingerprints ^ error_masks)
    )

    assert (
        ((keys[:, :, None] == flipped_keys[:, None]) & (keys >= 0)[:, :, None])
        .any(axis=(1, 2))
        .all()
    )


def test_decoding_returns_one_or_six_codewords():
    indices = golay.find_nearby_codewords(
        np.arange(1 << 11, dtype=np.int32), golay.build_error_table()
    )

    assert Counter((indices >= 0).sum(axis=1).tolist()) == {1: 1 + 23 + 253, 6: 1_771}


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=3):
    groups = []
    for fingerprint in set(fingerprints):
        matches = [
            g
            for g in groups
            if any((fingerprint ^ member).bit_count() <= max_distance for member in g)
        ]
        groups = [g for g in groups if g not in matches] + [
            frozenset({fingerprint}.union(*matches))
        ]
    return set(groups)


def partition(result):
    groups = {}
    for node, component in to_tuples(result):
        groups.setdefault(component, set()).add(node % 2**64)
    return set(map(frozenset, groups.values()))


def make_edge_case_corpus():
    rng = random.Random(2)
    rows = [
        (3, None),
        (2, ""),
        (4, " \n"),
        (5, "One"),
        (6, "oNE"),
        (7, "É a"),
        (8, "é a"),
    ]
    rows += [
        (None, "one"),
        (None, "alone"),
        (9, prose(9, 9)),
        (9, prose(9, 9)),
        (9, prose(8, 9)),
    ]
    rows += [(10, prose(10, 20_000)), (11, prose(10, 20_000) + " end")]
    for doc_id in range(20, 140):
        words = prose(doc_id % 3, 300).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(300)] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    for group in brute_force_groups(fingerprint for _, fingerprint in doc_fingerprints):
        members = [row for row in doc_fingerprints if row[1] in group]
        yield members, min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )


@job(
    lambda spark, _: find_near_duplicate_groups(
        with_conflicting_columns(
            make_dataframe(spark, DOCS_SCHEMA, make_edge_case_corpus())
        )
    )
)
def test_fingerprints_and_groups_match_reference_on_edge_cases(result):
    expected = [
        (*row, min_id)
        for rows, min_id in expected_groups(make_edge_case_corpus())
        for row in rows
    ]

    actual = [
        (doc_id, fingerprint % 2**64, min_id)
        for doc_id, fingerprint, min_id in to_tuples(result)
    ]
    assert Counter(actual) == Counter(expected)


@job(
    lambda spark, _: drop_near_duplicates(
        with_conflicting_columns(
            make_dataframe(spark, DOCS_SCHEMA, make_edge_case_corpus())
        )
    )
)
def test_deduplication_keeps_one_row_per_group(result):
    expected_ids = [min_id for _, min_id in expected_groups(make_edge_case_corpus())]

    assert Counter(result["doc_id"].to_pylist()) == Counter(expected_ids)
    assert_conflicting_columns_preserved(result)


def make_dense_fingerprints():
    rng = random.Random(3)
    return {sum(1 << bit for bit in rng.sample(range(20, 46), 5)) for _ in range(400)}


def crowd_in_small_blocks(spark, _):
    fingerprints_df = make_dataframe(
        spark,
        "fingerprint bigint",
        [(fingerprint,) for fingerprint in make_dense_fingerprints()],
    )
    return connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance=2, block_rows=16)
    )


@job(crowd_in_small_blocks)
def test_splitting_skewed_key_preserves_edges_across_blocks(result):
    groups = brute_force_groups(make_dense_fingerprints(), 2)

    assert partition(result) == {group for group in groups if len(group) > 1}


def chain_and_star(spark, _):
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 600)] * 2
    return connected_components(
        make_dataframe(spark, "a bigint, b bigint", edges + [(700, 700), (1, None)])
    )


@job(chain_and_star)
def test_components_span_chains_and_stars_and_ignore_self_loops(result):
    assert partition(result) == {frozenset(range(41)), frozenset(range(100, 600))}


@job(lambda spark, _: drop_near_duplicates(make_dataframe(spark, DOCS_SCHEMA, [])))
def test_empty_input_returns_no_rows(result):
    assert result.shape == (0, 2)


def test_shingle_hash_matches_xxhash64_and_unsupported_distance_raises(session):
    short_doc_df = make_dataframe(session, DOCS_SCHEMA, [(1, " Two\tWörds ")])

    assert short_doc_df.select(simhash() == F.xxhash64(F.lit("two wörds"))).first()[0]
    with pytest.raises(ValueError, match="distances from 0 to 3"):
        build_fingerprint_edges(short_doc_df, max_distance=4)


@job(near_duplicates, "sf0.001")
def test_near_duplicates_returns_hex_fingerprints_and_min_id_per_group(result):
    rows = to_tuples(result)
    groups = brute_force_groups(int(fingerprint, 16) for _, fingerprint, _ in rows)

    assert len(groups) < len(rows) and {
        len(fingerprint) for _, fingerprint, _ in rows
    } == {16}
    for group in groups:
        members = [row for row in rows if int(row[1], 16) in group]
        assert {min_id for _, _, min_id in members} == {min(members)[0]}


def dropped_from_one_row_repeated_often(spark, _):
    rows = [(n, prose(n, 60)) for n in range(20)] + [
        (7, prose(7, 60)),
        (30, prose(8, 60)),
    ] * 500
    return drop_near_duplicates(make_dataframe(spark, DOCS_SCHEMA, rows).repartition(8))


@job(dropped_from_one_row_repeated_often)
def test_removes_duplicates_across_partitions(result):
    assert sorted(to_tuples(result)) == [(n, prose(n, 60)) for n in range(20)]
