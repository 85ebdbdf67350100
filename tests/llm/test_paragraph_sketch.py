"""Test paragraph diffs decoded from sketches against exact set differences."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerfold.llm.paragraph_sketch import compare_fingerprints, compare_versions
from tests.llm.builders import (
    assert_conflicting_columns_preserved,
    assert_native,
    make_dataframe,
    job,
    to_tuples,
    with_conflicting_columns,
)

VERSIONS_SCHEMA = "old string, new string"


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def digests(text):
    lines = (line.strip(" ") for line in (text or "").replace("\r", "\n").split("\n"))
    unsigned = (xxhash.xxh64_intdigest(line.encode(), 42) for line in lines if line)
    return {(digest + 2**63) % 2**64 - 2**63 for digest in unsigned}


def make_edge_case_versions():
    rng = random.Random(6)
    rows = [
        (None, None),
        (None, " \n\n"),
        ("", "a"),
        ("a\nb\na", " b \r\na"),
        ("é😀", "é😀\nb"),
    ] * 2
    rows.append((make_paragraphs(range(5_000)), make_paragraphs(range(2, 5_001))))
    rows.append((make_paragraphs(range(3_000)), make_paragraphs(range(2_000, 5_000))))
    for size in range(0, 120, 2):
        rows.append(tuple(make_paragraphs(rng.sample(range(150), size)) for _ in "ab"))
    return rows


def compared_odd_versions(spark, _):
    versions_df = with_conflicting_columns(
        make_dataframe(spark, VERSIONS_SCHEMA, make_edge_case_versions()),
        "changes",
        "likeness",
    )
    compared_df = compare_versions(versions_df.repartition(4), "old", "new")
    assert_native(compared_df)
    fingerprint_diff = compare_fingerprints(
        F.col("old_fingerprint"), F.col("new_fingerprint")
    )
    return compared_df.withColumn("stored", fingerprint_diff)


@job(compared_odd_versions)
def test_version_diffs_are_exact_and_fingerprints_recover_small_diffs(result):
    fingerprints, undecoded_count = {}, 0
    for row in result.to_pylist():
        old = digests(row["old"])
        new = digests(row["new"])
        jaccard = pytest.approx(len(old & new) / len(old | new) if old | new else 1)
        expected = {
            "removed": sorted(old - new),
            "added": sorted(new - old),
            "likeness": jaccard,
        }

        assert {name: row[name] for name in expected} == expected
        if row["stored"]["likeness"] is None:
            undecoded_count += 1
            assert len(old ^ new) > 4
        else:
            assert row["stored"] == expected
        for hashes, fingerprint in (
            (old, row["old_fingerprint"]),
            (new, row["new_fingerprint"]),
        ):
            assert (
                fingerprints.setdefault(frozenset(hashes), fingerprint) == fingerprint
            )

    assert undecoded_count > 40
    assert len(set(fingerprints.values())) == len(fingerprints)
    assert max(map(len, fingerprints.values())) < 1_000
    assert_conflicting_columns_preserved(result)


@job(
    lambda spark, _: compare_versions(
        make_dataframe(spark, VERSIONS_SCHEMA, []), "old", "new"
    )
)
def test_empty_input_returns_no_rows(result):
    assert to_tuples(result) == []
