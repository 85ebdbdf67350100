"""Write pages as WARC records and compute per-record digests of arbitrary WARC files.

Tasks stream byte ranges, so reading never requires a whole file or record to fit in memory, and
large files are split across tasks.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import batched, count
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.llm.frames import checkpoint_and_release_shuffles
from ledgerfold.operators.joins import lookup, spread
from ledgerfold.sources.files import open_root
from ledgerfold.sources.paths import create_marker, list_names_descending, qualify_path

FILE_BYTES = 1 << 30
RANGE_BYTES = 1 << 27

_GZIP = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_PLAIN_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 13
_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 4_096
_RECORD_LOCATION_SCHEMA = "file string, offset bigint, length bigint"

Rows = Iterator[dict[str, Any]]


def _map_partitions(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple[Any, ...]]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for output_rows in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema_ddl)


def _build_compressed_record(
    page: dict[str, Any], record_id: str, captured_at: datetime
) -> bytes:
    block = page["html"] or b""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write each page's ``html`` as a gzip-compressed record to a new or empty ``output_dir``.

    Returns the ``file``, ``offset``, ``length`` and ``record_id`` of each ``page_id``. Rows are not
    deduplicated. Null HTML is written as an empty block, a null ``url`` as ``about:blank``, and
    other columns are ignored. Tasks write hidden temporary files, and only those from attempts that
    Spark accepted are committed by renaming, so executor loss cannot duplicate records. A page is
    never split, even if it exceeds ``file_bytes``. Empty input produces no WARC files.
    """
    spark = pages.sparkSession
    if any(list_names_descending(spark, output_dir)):
        raise FileExistsError(f"{output_dir} is not empty")
    root = qualify_path(spark, output_dir)

    def write_partition(rows: Rows) -> Iterator[tuple[Any, ...]]:
        filesystem, base_path = open_root(root)
        page, file_numbers = next(rows, None), count()
        while page is not None:
            file_name = f"part-{TaskContext.get().partitionId():06d}-{next(file_numbers):04d}.warc.gz"
            temp_name = f".{uuid.uuid4().hex}.draft"
            filesystem.create_dir(base_path)
            with filesystem.open_output_stream(f"{base_path}/{temp_name}") as stream:
                while page is not None and (offset := stream.tell()) < max(
                    1, file_bytes
                ):
                    record_key = (
                        f"{page['url']} {captured_at.timestamp()} {file_name} {offset}"
                    )
                    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
                    length = stream.write(
                        _build_compressed_record(page, record_id, captured_at)
                    )
                    yield file_name, offset, length, page[
                        "page_id"
                    ], record_id, temp_name
                    page = next(rows, None)

    def commit_files(rows: Rows) -> Iterator[tuple[str]]:
        filesystem, base_path = open_root(root)
        for row in rows:
            if (
                filesystem.get_file_info(f"{base_path}/{row['file']}").type
                == fs.FileType.NotFound
            ):
                filesystem.move(
                    f"{base_path}/{row['draft']}", f"{base_path}/{row['file']}"
                )
            yield (row["file"],)

    prepared_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        F.col("html").cast("binary"),
    )
    written_records = _map_partitions(
        prepared_pages,
        write_partition,
        f"{_RECORD_LOCATION_SCHEMA}, page_id bigint, record_id string, draft string",
    )
    record_index = checkpoint_and_release_shuffles(written_records)
    _map_partitions(
        record_index.filter("offset = 0"), commit_files, "file string"
    ).count()
    create_marker(spark, f"{output_dir}/_SUCCESS")
    return record_index.drop("draft")


class _Record(NamedTuple):
    end: int
    fields: dict[str, str]
    is_sound: bool


def _fields(header: bytes) -> dict[str, str]:
    lines = header.partition(_BLANK_LINE)[0].decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def _hash_byte_range(
    stream: BinaryIO, start: int, end: int, algorithm: str = "sha256"
) -> bytes:
    hasher = hashlib.new(algorithm)
    stream.seek(start)
    for position in range(start, end, _BUFFER_BYTES):
        hasher.update(stream.read(min(_BUFFER_BYTES, end - position)))
    return hasher.digest()


def _read_gzip_record(stream: BinaryIO, offset: int) -> _Record | None:
    """Read the gzip member at ``offset``; return None if it is truncated or corrupt."""
    stream.seek(offset)
    decompressor = zlib.decompressobj(_GZIP)
    header = b""
    try:
        while not decompressor.eof and (chunk := stream.read(_CHUNK_BYTES)):
            header += decompressor.decompress(chunk)[: _HEADER_BYTES - len(header)]
    except zlib.error:
        return None
    end = stream.tell() - len(decompressor.unused_data)
    return (
        _Record(end, _fields(header), header.startswith(_PLAIN_MAGIC))
        if decompressor.eof
        else None
    )


def _read_plain_record(stream: BinaryIO, offset: int) -> _Record | None:
    """Read the uncompressed record at ``offset``.

    Returns None unless a record starts there and matches its declared length. ``is_sound`` is false
    only on a block digest mismatch.
    """
    stream.seek(offset)
    header = stream.read(len(_PLAIN_MAGIC))
    if header != _PLAIN_MAGIC:
        return None
    while not header.endswith(_BLANK_LINE) and (
        line := stream.readline(_HEADER_BYTES - len(header))
    ):
        header += line
    fields, start = _fields(header), stream.tell()
    if not re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
        return None
    end = start + int(fields["content-length"])
    stream.seek(min(end, stream.raw.size()))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    is_valid = True
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual_digest = _hash_byte_range(stream, start, end, algorithm)
        encoded_digests = actual_digest.hex(), base64.b32encode(
            actual_digest
        ).decode().lower().rstrip("=")
        is_valid = expected_digest.rstrip("=") in encoded_digests
    return _Record(end + len(_BLANK_LINE), fields, is_valid)


def _find_magic_bytes(stream: BinaryIO, magic: bytes, start: int, stop: int) -> int:
    """Return the first offset of ``magic`` in ``start:stop``, or at least ``stop`` if absent."""
    for position in range(start, stop, _CHUNK_BYTES):
        stream.seek(position)
        match_index = stream.read(_CHUNK_BYTES + len(magic) - 1).find(magic)
        if match_index >= 0:
            return position + match_index
    return stop


def _iter_records(
    stream: BinaryIO, file: str, start: int, stop: int
) -> Iterator[tuple[int, _Record]]:
    """Yield each record starting in ``start:stop`` with its offset; the last may pass ``stop``."""
    is_gzip = file.endswith(".gz")
    read_record, magic = (
        (_read_gzip_record, _GZIP_MAGIC)
        if is_gzip
        else (_read_plain_record, _PLAIN_MAGIC)
    )
    offset = start
    while offset < stop:
        record = read_record(stream, offset)
        if record is None:
            offset = _find_magic_bytes(stream, magic, offset + 1, stop)
        else:
            yield offset, record
            offset = record.end


def _iter_records_and_gaps(
    stream: BinaryIO, file: str, start: int, stop: int
) -> Iterator[tuple[int, _Record]]:
    """Yield the results of :func:`_iter_records` plus any unreadable gaps, covering every byte."""
    previous_end = start
    for offset, record in _iter_records(stream, file, start, stop):
        if previous_end < offset:
            yield previous_end, _Record(offset, {}, False)
        yield offset, record
        previous_end = record.end
    if previous_end < stop:
        yield previous_end, _Record(stop, {}, False)


def _open_ranges(root: str, ranges: Rows) -> Iterator[tuple[BinaryIO, str, int, int]]:
    """Yield ``(stream, file, start, stop)`` for each range; a null ``stop`` means end of file."""
    filesystem, base_path = open_root(root)
    for row in ranges:
        source = filesystem.open_input_file(f"{base_path}/{row['file']}")
        with io.BufferedReader(source, _BUFFER_BYTES) as stream:
            yield stream, row["file"], row["start"], row["stop"] or source.size()


def _find_split_offsets(spark: SparkSession, root: str, range_bytes: int) -> DataFrame:
    """Find each file's split offsets: 0, and the first candidate record in each later range."""

    def find_offsets(rows: Rows) -> Iterator[tuple[str, int]]:
        file_ranges = (
            row | {"file": unquote(row["path"]).removeprefix(f"{root}/")}
            for row in rows
        )
        for stream, file, start, stop in _open_ranges(root, file_ranges):
            if start == 0:
                yield file, 0
            elif first_record := next(_iter_records(stream, file, start, stop), None):
                yield file, first_record[0]

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    listing = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(root)
        .filter("length > 0")
    )
    ranges = listing.select(
        F.col("_metadata.file_path").alias("path"),
        "length",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias(
            "start"
        ),
    ).withColumn("stop", F.least(F.col("start") + range_bytes, "length"))
    return checkpoint_and_release_shuffles(
        _map_partitions(
            spread(ranges, "path", "start"), find_offsets, "file string, start bigint"
        )
    )


def _scan(root: str, split_offsets: DataFrame) -> DataFrame:
    """Compute record digests per split; ``overruns`` flags records that cross a split boundary."""

    def scan_ranges(rows: Rows) -> Iterator[tuple[Any, ...]]:
        for stream, file, start, stop in _open_ranges(root, rows):
            for offset, (end, fields, is_valid) in _iter_records_and_gaps(
                stream, file, start, stop
            ):
                digest = _hash_byte_range(stream, offset, end).hex()
                identifiers = fields.get("warc-record-id"), fields.get(
                    "warc-target-uri"
                )
                yield file, offset, end - offset, digest, is_valid, *identifiers, end > stop

    next_start = F.lead("start").over(Window.partitionBy("file").orderBy("start"))
    ranges = spread(split_offsets.withColumn("stop", next_start), "file", "start")
    digest_schema = "digest string, is_sound boolean, record_id string, url string, overruns boolean"
    return checkpoint_and_release_shuffles(
        _map_partitions(
            ranges, scan_ranges, f"{_RECORD_LOCATION_SCHEMA}, {digest_schema}"
        )
    )


def compute_record_digests(
    spark: SparkSession, input_dir: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Compute the SHA-256 ``digest`` of the stored bytes of each record under ``input_dir``.

    Recursively reads ``.warc`` files, and ``.warc.gz`` files with one gzip member per record. Also
    returns ``file`` (relative to ``input_dir``), ``offset``, ``length``, ``record_id``, ``url`` and
    ``is_sound`` (whether the record passes its own checksum). Unparseable bytes also get a row,
    with ``is_sound`` false and no ID, and reading resumes at the next record. Empty files produce
    no rows.

    Large files are split at record boundaries roughly every ``range_bytes`` and read in parallel.
    A split offset can fall inside a record that contains a nested archive. Such a file is rescanned
    without that offset, so the result always matches a sequential read.
    """
    if range_bytes < 1:
        raise ValueError(f"a range needs at least one byte: {range_bytes}")
    root = qualify_path(spark, input_dir)
    split_offsets = _find_split_offsets(spark, root, range_bytes)
    completed_scans = []
    while True:
        records = _scan(root, split_offsets)
        overruns = records.filter("overruns").select("file", "offset", "length")
        if overruns.isEmpty():
            return reduce(DataFrame.unionByName, completed_scans, records).drop(
                "overruns"
            )
        completed_scans.append(lookup(records, overruns, "file", "left_anti"))
        is_inside_record = F.bool_or(
            F.expr("offset < start AND start < offset + length")
        ).alias("inside")
        flagged_offsets = (
            lookup(split_offsets, overruns, "file")
            .groupBy("file", "start")
            .agg(is_inside_record)
        )
        split_offsets = checkpoint_and_release_shuffles(
            flagged_offsets.filter("NOT inside").drop("inside")
        )
