"""Tests that write WARC archives, deliberately corrupt them and audit their fixity."""

import gzip
import hashlib
import shutil
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerfold.llm.fixity import MerkleForest, audit_replicas
from ledgerfold.llm.warc import compute_record_digests, write_warc
from tests.llm.builders import (
    make_dataframe,
    job,
    prose,
    to_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)


def corrupt_byte(path, offset):
    data = bytearray(path.read_bytes())
    data[offset] ^= 0xFF
    path.write_bytes(data)


def test_edge_case_pages_round_trip_through_warc(session, tmp_path):
    pages = [(1, "http://a.test/ä", "<p>é\r\n\r\nWARC/1.1</p>")] * 2 + [
        (None, None, None)
    ]
    pages += [
        (2, "http://a.test/\r\nFake: header", ""),
        (3, "http://a.test/", prose(3, 200_000)),
    ]
    archive_dir = tmp_path / "a b%20+c"
    pages_df = with_conflicting_columns(
        make_dataframe(session, PAGES_SCHEMA, pages), "file"
    ).coalesce(1)

    index = write_warc(
        pages_df, str(archive_dir), CAPTURED_AT, file_bytes=500
    ).collect()

    stored_records = {
        (row.file, row.offset): (archive_dir / row.file).read_bytes()[row.offset :][
            : row.length
        ]
        for row in index
    }
    blocks = [
        gzip.decompress(data).partition(b"\r\n\r\n")[2][:-4]
        for data in stored_records.values()
    ]
    assert Counter(blocks) == Counter((html or "").encode() for _, _, html in pages)
    assert (
        len({row.file for row in index}) > 1
        and len({row.record_id for row in index}) == 5
    )
    digest_rows = compute_record_digests(session, str(archive_dir)).collect()
    assert {
        (row.file, row.offset): row.digest for row in digest_rows if row.is_sound
    } == {
        location: hashlib.sha256(data).hexdigest()
        for location, data in stored_records.items()
    }
    assert {"about:blank", "http://a.test/%0D%0AFake:%20header"} < {
        row.url for row in digest_rows
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive_dir), CAPTURED_AT)


def test_uncompressed_scan_continues_past_corrupt_records(session, tmp_path):
    def make_record(block):
        digest = hashlib.sha1(b"good").hexdigest()
        header = (
            f"WARC/1.0\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: 4\r\n\r\n"
        )
        return f"{header}{block}\r\n\r\n".encode()

    parts = [
        make_record("good"),
        make_record("evil"),
        make_record("too long"),
        make_record("good"),
        b"WARC/1.0\r\n",
    ]
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "plain.warc").write_bytes(b"".join(parts))

    records = compute_record_digests(session, str(tmp_path)).toArrow().sort_by("offset")

    assert to_tuples(records, "file", "length", "is_sound") == [
        ("sub/plain.warc", len(part), is_valid)
        for part, is_valid in zip(parts, [True, False, False, True, False])
    ]


def plain_record(block):
    return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)


def stored_member(block):
    """Wrap a record in an uncompressed gzip member so that nested records stay recognisable."""
    return gzip.compress(plain_record(block), compresslevel=0, mtime=0)


def make_malformed_archive_parts(make_record):
    """Build records with junk bytes before, between and after them. One contains a nested archive."""
    pages = [make_record(prose(n, 3 * n).encode()) for n in range(30)]
    nested = make_record(b"".join(pages[:20]))
    return [
        b"junk",
        *pages[:10],
        nested,
        *pages[10:20],
        b"?" * 2_000,
        *pages[20:],
        b"tail",
    ]


ARCHIVES = {
    "nested.warc": make_malformed_archive_parts(plain_record),
    "nested.warc.gz": make_malformed_archive_parts(stored_member),
    "regular.warc.gz": [stored_member(prose(n, 20).encode()) for n in range(20)],
    "empty.warc": [],
}


def digests_in_ranges(spark, data_dir, range_bytes):
    archive_dir = Path(data_dir, f"ranges-of-{range_bytes}")
    archive_dir.mkdir()
    for name, parts in ARCHIVES.items():
        (archive_dir / name).write_bytes(b"".join(parts))
    records_df = compute_record_digests(spark, str(archive_dir), range_bytes)
    return records_df.withColumn("task", F.spark_partition_id())


@pytest.mark.parametrize(
    "is_divided",
    [
        pytest.param(
            is_divided, marks=job(partial(digests_in_ranges, range_bytes=size))
        )
        for size, is_divided in [(7, True), (700, True), (1 << 40, False)]
    ],
)
def test_records_are_independent_of_split_size(result, is_divided):
    assert sorted(to_tuples(result, "file", "offset", "length", "digest")) == sorted(
        (name, offset, len(part), hashlib.sha256(part).hexdigest())
        for name, parts in ARCHIVES.items()
        for offset, part in zip(accumulate(map(len, parts), initial=0), parts)
    )
    task_counts = Counter(name for name, _ in set(to_tuples(result, "file", "task")))
    assert (task_counts["nested.warc"] > 1, task_counts["nested.warc.gz"] > 1) == (
        is_divided,
        is_divided,
    )


def audit_of_three_damaged_replicas(spark, data_dir):
    a, b, c = (Path(data_dir, "damaged", name) for name in "abc")
    pages = [(n, f"http://a.test/{n}", prose(n, 1_000)) for n in range(600)]
    index_df = write_warc(
        make_dataframe(spark, PAGES_SCHEMA, pages).coalesce(1),
        str(a),
        CAPTURED_AT,
        400_000,
    )
    locations = {row.page_id: row for row in index_df.collect()}
    shutil.copytree(a, b)
    shutil.copytree(a, c)

    def corrupt_record(replica, page_id, byte_offset):
        corrupt_byte(
            replica / locations[page_id].file, locations[page_id].offset + byte_offset
        )

    # Offset 4 of a gzip member is in the MTIME field, which the checksum does not cover.
    corrupt_record(a, 10, 100)
    corrupt_record(b, 11, 4)
    corrupt_record(a, 300, 4)
    corrupt_record(b, 300, 100)
    last_file = c / locations[599].file
    last_file.write_bytes(last_file.read_bytes()[: locations[599].offset])
    (b / "stray.warc.gz").write_bytes(b"not an archive")

    forest = MerkleForest.build(spark, {path.name: str(path) for path in (a, b, c)})
    assert forest.suspect_records().count() < 0.25 * 3 * len(pages)
    return forest.findings()


@job(audit_of_three_damaged_replicas)
def test_audit_reports_each_fault_and_its_repair_source(result):
    assert Counter(
        to_tuples(result, "url", "replica", "problem", "repair_from")
    ) == Counter(
        [
            ("http://a.test/10", "a", "corrupt", "b"),
            ("http://a.test/11", "b", "altered", "a"),
            ("http://a.test/300", "a", "disputed", None),
            ("http://a.test/300", "b", "corrupt", None),
            ("http://a.test/300", "c", "disputed", None),
            ("http://a.test/599", "c", "missing", "a"),
            (None, "b", "corrupt", None),
        ]
    )


def audit_of_equal_replicas(spark, data_dir):
    replica_dirs = {name: f"{data_dir}/equal/{name}" for name in "ab"}
    for replica_dir in replica_dirs.values():
        write_warc(
            make_dataframe(spark, PAGES_SCHEMA, [(1, "http://a.test/", "text")]),
            replica_dir,
            CAPTURED_AT,
        )
    forest = MerkleForest.build(spark, replica_dirs)
    assert forest.findings().isEmpty()
    return forest.roots


@job(audit_of_equal_replicas)
def test_identical_replicas_have_equal_merkle_roots(result):
    assert len(result) == 2 and len(result["digest"].unique()) == 1


def audit_of_nothing(spark, data_dir):
    assert write_warc(
        make_dataframe(spark, PAGES_SCHEMA, []), f"{data_dir}/no-pages", CAPTURED_AT
    ).isEmpty()
    return audit_replicas(spark, dict.fromkeys("ab", f"{data_dir}/no-pages"))


@job(audit_of_nothing)
def test_empty_replicas_have_no_findings(result):
    assert result.shape == (0, 8)
