"""Executor-side I/O for report files with custom names and per-file schemas.

Spark's CSV source generates its own file names and uses one header for all files, whereas each
owner's report has a fixed name and a column per asset. Spark builds and sorts the text; the tasks
here only stream it to and from files, and never hold a whole file in memory.
"""

from __future__ import annotations

import csv
import io
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from functools import cache, partial
from itertools import batched, chain, groupby, zip_longest
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple, TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from ledgerfold.sources.paths import qualify_path, scratch_folder
from ledgerfold.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_OUTCOMES_PER_BATCH = 1_000
_CHUNK_BYTES = 1 << 20
_CHUNKS_PER_BATCH = 32
_WRITE_RESULT_SCHEMA = pa.schema([("stem", pa.string()), ("error", pa.string())])


def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified URI to a PyArrow filesystem and a path within it."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


class _TextRun(NamedTuple):
    """Concatenated text of consecutive rows with the same stem, one buffer per output file."""

    stem: str
    is_last: bool
    texts: list[pa.Buffer]


def _iter_text_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[_TextRun]:
    for batch in batches:
        stems, is_last, *text_columns = batch.columns
        runs = pc.run_end_encode(stems)
        run_ends = runs.run_ends.to_pylist()
        concatenated = [
            pc.binary_join(
                pa.ListArray.from_arrays([0, *run_ends], col), pa.scalar("", col.type)
            )
            for col in text_columns
        ]
        for stem, end, *parts in zip(runs.values.to_pylist(), run_ends, *concatenated):
            yield _TextRun(
                stem, is_last[end - 1].as_py(), [part.as_buffer() for part in parts]
            )


def _publish(
    filesystem: fs.FileSystem, paths: Sequence[str], runs: Iterable[_TextRun]
) -> None:
    """Write each missing file to a hidden temporary path, then rename it to its final path."""
    parent_dir = paths[0].rpartition("/")[0]
    temp_paths = {
        index: f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        for index, info in enumerate(filesystem.get_file_info(list(paths)))
        if info.type != fs.FileType.File
    }
    if not temp_paths:
        return
    filesystem.create_dir(parent_dir)
    try:
        with ExitStack() as stack:
            streams = {
                index: stack.enter_context(filesystem.open_output_stream(temp_path))
                for index, temp_path in temp_paths.items()
            }
            for run in runs:
                for index, stream in streams.items():
                    stream.write(run.texts[index])
        # A failed task's input can appear to end normally, so check for truncation.
        if not run.is_last:
            raise EOFError(f"the text of {run.stem} was cut off")
        for index in list(temp_paths):
            filesystem.move(temp_paths[index], paths[index])
            del temp_paths[index]
    finally:
        for temp_path in temp_paths.values():
            with suppress(OSError):
                filesystem.delete_file(temp_path)


def _try_publish(
    filesystem: fs.FileSystem, paths: Sequence[str], runs: Iterable[_TextRun]
) -> str | None:
    """Publish the files. Return the error message on ``OSError``, or ``None`` on success."""
    try:
        _publish(filesystem, paths, runs)
    except OSError as error:
        logging.getLogger(__name__).warning("could not write %s: %s", paths[0], error)
        return str(error)
    return None


def _run_writers(
    rows: DataFrame, outcomes: Callable[..., Iterable[dict[str, Any]]]
) -> DataFrame:
    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(outcomes(batches), _OUTCOMES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), _WRITE_RESULT_SCHEMA)

    return materialize(rows.mapInArrow(write_partition, "stem string, error string"))


def write_text_files(
    pieces: DataFrame, output_dir: str, suffix_by_column: Mapping[str, str]
) -> DataFrame:
    """Write ``<output_dir>/<stem><suffix>`` per ``stem`` and text column in ``suffix_by_column``.

    A stem's rows must be contiguous and sorted within one partition, with ``is_last`` true on the
    final row. Writes are idempotent: files appear only when complete and existing files are
    skipped, so task retries and resumed runs neither duplicate nor truncate output. Returns each
    ``stem`` with its write ``error``, if any; such an error does not stop the other stems.
    """
    root_uri = qualify_path(pieces.sparkSession, output_dir)
    suffixes = list(suffix_by_column.values())

    def write_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[dict[str, str | None]]:
        filesystem, base_dir = open_root(root_uri)
        for stem, runs in groupby(_iter_text_runs(batches), key=attrgetter("stem")):
            paths = [f"{base_dir}/{stem}{suffix}" for suffix in suffixes]
            yield {"stem": stem, "error": _try_publish(filesystem, paths, runs)}

    return _run_writers(
        pieces.select("stem", "is_last", *suffix_by_column), write_files
    )


def _iter_fragment_runs(
    filesystem: fs.FileSystem, stem: str, fragments: list[list[str]]
) -> Iterator[_TextRun]:
    for paths in fragments:
        with ExitStack() as stack:
            streams = [
                stack.enter_context(filesystem.open_input_stream(path))
                for path in paths
            ]
            chunks = (
                iter(partial(stream.read, _CHUNK_BYTES), b"") for stream in streams
            )
            for texts in zip_longest(*chunks, fillvalue=b""):
                yield _TextRun(stem, False, list(texts))
    yield _TextRun(stem, True, [b""] * len(fragments[0]))


def join_text_files(
    manifest: DataFrame, output_dir: str, file_suffixes: Iterable[str]
) -> DataFrame:
    """Concatenate fragments written by this run, with the guarantees of :func:`write_text_files`.

    The ``fragments`` column lists their stems in order. Their bytes are copied unchanged, and the
    fragment files are then deleted.
    """
    root_uri = qualify_path(manifest.sparkSession, output_dir)
    suffixes = list(file_suffixes)

    def merge_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[dict[str, str | None]]:
        filesystem, base_dir = open_root(root_uri)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            stems = [row["stem"], *row["fragments"]]
            paths, *fragments = (
                [f"{base_dir}/{stem}{suffix}" for suffix in suffixes] for stem in stems
            )
            error = _try_publish(
                filesystem,
                paths,
                _iter_fragment_runs(filesystem, row["stem"], fragments),
            )
            for path in chain.from_iterable(fragments):
                with suppress(OSError):
                    filesystem.delete_file(path)
            yield {"stem": row["stem"], "error": error}

    return _run_writers(manifest, merge_fragments)


@contextmanager
def shared_texts(texts: DataFrame) -> Iterator[DataFrame]:
    """Stage each binary ``text`` value once in temporary files that last until the context exits.

    The yielded DataFrame replaces ``text`` with its location: the staging file URI (``bundle``),
    byte offset (``start``) and length (``size``).
    """
    schema = (
        f"{texts.drop('text').schema.toDDL()}, bundle string, start bigint, size bigint"
    )
    with scratch_folder(texts.sparkSession) as root_uri:

        def stage_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_dir = open_root(root_uri)
            for batch in batches:
                name = uuid.uuid4().hex
                sizes = pc.binary_length(batch["text"]).cast(pa.int64())
                with filesystem.open_output_stream(f"{base_dir}/{name}") as stream:
                    for text in batch["text"]:
                        stream.write(text.as_buffer())
                yield (
                    batch.drop_columns("text")
                    .append_column(
                        "bundle", pa.repeat(f"{root_uri}/{name}", len(batch))
                    )
                    .append_column(
                        "start", pc.subtract(pc.cumulative_sum(sizes), sizes)
                    )
                    .append_column("size", sizes)
                )

        yield materialize(texts.mapInArrow(stage_texts, schema))


def write_shared_texts(
    pieces: DataFrame, output_dir: str, suffix: str, header: bytes
) -> DataFrame:
    """Write files consisting of ``header`` followed by text staged by :func:`shared_texts`.

    Behaves like :func:`write_text_files`. Staged text is copied directly into each output file,
    so only its location is shuffled.
    """
    root_uri = qualify_path(pieces.sparkSession, output_dir)

    def write_files(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[dict[str, str | None]]:
        (filesystem, base_dir), cached_open_root = open_root(root_uri), cache(open_root)

        def iter_runs(
            stem: str, locations: Iterable[dict[str, Any]]
        ) -> Iterator[_TextRun]:
            yield _TextRun(stem, False, [header])
            for location in locations:
                staging_uri, _, name = location["bundle"].rpartition("/")
                staging_fs, staging_dir = cached_open_root(staging_uri)
                with staging_fs.open_input_file(
                    f"{staging_dir}/{name}"
                ) as staging_file:
                    text = staging_file.read_at(location["size"], location["start"])
                if len(text) != location["size"]:
                    raise OSError(f"{location['bundle']} was cut off")
                yield _TextRun(stem, location["is_last"], [text])

        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for stem, locations in groupby(rows, key=itemgetter("stem")):
            error = _try_publish(
                filesystem, [f"{base_dir}/{stem}{suffix}"], iter_runs(stem, locations)
            )
            yield {"stem": stem, "error": error}

    return _run_writers(
        pieces.select("stem", "is_last", "bundle", "start", "size"), write_files
    )


def raise_on_write_error(outcomes: DataFrame) -> DataFrame:
    """Return the results of :func:`write_text_files`, or raise ``OSError`` if any write failed."""
    failure = outcomes.filter("error IS NOT NULL").first()
    if failure:
        raise OSError(f"could not write the files of {failure.stem}: {failure.error}")
    return outcomes


def _column_chunks(text: TextIO) -> Iterator[dict[str, Any]]:
    """Transpose each chunk of CSV lines into one row per column, skipping the first column."""
    _, *headers = next(csv.reader(iter(text.readline, "")))
    for chunk_no, lines in enumerate(iter(lambda: text.readlines(_CHUNK_BYTES), [])):
        cells = pc.split_pattern(pc.ascii_rtrim(pa.array(lines), "\n"), ",").flatten()
        indices_by_column = (
            np.arange(len(cells)).reshape(len(lines), len(headers) + 1).T[1:]
        )
        cells = cells.take(indices_by_column.ravel())
        values = pc.if_else(pc.equal(cells, ""), None, cells).cast(pa.float64())
        yield {
            "column_no": pa.array(range(1, len(headers) + 1), pa.int32()),
            "heading": headers,
            "chunk_no": [chunk_no] * len(headers),
            "cells": pa.ListArray.from_arrays(
                range(0, len(values) + 1, len(lines)), values
            ),
        }


def read_number_columns(file_names: DataFrame, input_dir: str) -> DataFrame:
    """Read the numeric columns of CSV files with varying schemas, skipping the first (label) column.

    ``file_names`` has a ``name`` column of paths relative to ``input_dir``. Returns ``name``,
    ``column_no``, ``heading``, and the column's ``cells`` in chunks numbered by ``chunk_no``.
    """
    root_uri = qualify_path(file_names.sparkSession, input_dir)

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        filesystem, base_dir = open_root(root_uri)
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with filesystem.open_input_stream(f"{base_dir}/{name}") as stream:
                for chunk in _column_chunks(
                    io.TextIOWrapper(stream, "utf-8", newline="")
                ):
                    yield pa.record_batch(
                        {"name": [name] * len(chunk["heading"]), **chunk}
                    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pa.concat_batches, batched(iter_chunks(batches), _CHUNKS_PER_BATCH))

    schema = "name string, column_no int, heading string, chunk_no bigint, cells array<double>"
    return file_names.select("name").mapInArrow(read_partition, schema)
