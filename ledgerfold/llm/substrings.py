"""Cross-document substring deduplication using recompression.

1. Find candidates. Texts are recompressed, and each span of consecutive windows is shuffled as one
   row keyed by its anchor, a hash of its high-level symbols. Anchors shared between documents
   indicate possible duplicates.
2. Verify only the candidate windows, using 128-bit digests of all their words. This also identifies
   the first document that contains each window.
3. Remove the words of every window that appears in an earlier document.

To avoid skew, each task resolves duplicate hashes among its own rows before the shuffle. Those rows
are merged into one per passage and salted, so even a passage shared by a third of all documents
does not create a hot partition. A hash that recurs within one document, as in spam, is emitted once
and flagged as having internal repeats. A task therefore contributes one row per hash, however often
that hash occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.frames import checkpoint_and_release_shuffles, unwrap_row, wrap_row
from ledgerfold.llm.recompression import combine, window_anchors, window_digests
from ledgerfold.operators.joins import lookup

WINDOW_WORDS = 13

_MAX_BUFFERED_TEXT_BYTES = 1 << 18
_MAX_BUFFERED_SPANS = 1_000_000
# The version is a checksum that distinguishes different texts with the same id.
_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
_HASH_COLUMNS = ("name", "rest")

# Task-local duplicate status of a span: its hash appears in no other document, only in later
# documents, or in an earlier document.
_ALONE, _FIRST, _LATER = 0, 1, 2
# Set on a packed span that represents all spans with the same hash in its document.
_INTERNAL_REPEATS_FLAG = 1 << 31

# Maps (word hashes, window start positions, window width) to window hashes.
_WindowHasher = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _pack_spans(starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Pack each span's starting word offset and length in windows into a single integer."""
    return starts << 32 | lengths


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, spans & (_INTERNAL_REPEATS_FLAG - 1)


def _build_coverage_mask(spans: np.ndarray, size: int, overhang: int = 0) -> np.ndarray:
    """Mark which of ``size`` words start a window in ``spans`` or follow within ``overhang``."""
    starts, lengths = _unpack_spans(spans)
    start_counts = np.bincount(starts, minlength=size + 1)
    end_counts = np.bincount(starts + lengths + overhang, minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _expand_internal_repeats(
    spans: np.ndarray, text: bytes, hasher: _WindowHasher, width: int
) -> np.ndarray:
    """Expand ``spans`` to all windows in the text with a matching hash, if any span is flagged."""
    if not (spans & _INTERNAL_REPEATS_FLAG).any():
        return spans
    words = _hash_words(text)
    windows = np.arange(len(words) - width + 1)
    hashes = np.ascontiguousarray(np.atleast_2d(hasher(words, windows, width)).T)
    _, hash_ids = np.unique(
        hashes.view(f"V{hashes[0].nbytes}").ravel(), return_inverse=True
    )
    return _pack_spans(
        windows[np.isin(hash_ids, hash_ids[_build_coverage_mask(spans, len(windows))])],
        1,
    )


def _find_document_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    """Return whether each row after the first has a different document key from the row before."""
    return np.diff([batch[column].to_numpy() for column in _DOCUMENT_KEY_COLUMNS]).any(
        axis=0
    )


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sorted documents in small chunks, deduplicating rows within each batch."""
    for raw_batch in batches:
        batch = raw_batch.filter(np.append(True, _find_document_boundaries(raw_batch)))
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            // _MAX_BUFFERED_TEXT_BYTES
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _build_hashed_spans(
    chunk: pa.RecordBatch,
    texts: list[np.ndarray],
    windows: list[np.ndarray],
    hasher: _WindowHasher,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Hash each text's ``windows`` and merge consecutive ones with equal hashes into one span."""
    positions = np.concatenate(windows)
    if not len(positions):
        return
    row_indices = np.repeat(
        np.arange(len(texts)), [len(doc_windows) for doc_windows in windows]
    )
    offsets = np.cumsum([0, *map(len, texts)])
    hashes = np.atleast_2d(
        hasher(np.concatenate(texts), offsets[row_indices] + positions, width)
    )
    is_boundary = (
        (np.diff(positions) != 1)
        | (np.diff(row_indices) != 0)
        | np.diff(hashes).any(axis=0)
    )
    group_starts = np.flatnonzero(np.r_[True, is_boundary])
    yield pa.record_batch(
        {
            **{
                column: values[group_starts].view(np.int64)
                for column, values in zip(_HASH_COLUMNS, hashes)
            },
            **{
                column: chunk[column].take(row_indices[group_starts])
                for column in _DOCUMENT_KEY_COLUMNS
            },
            "stretch": _pack_spans(
                positions[group_starts], np.diff(group_starts, append=len(positions))
            ),
        }
    )


def _build_anchor_spans(chunk: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    texts = list(map(_hash_words, chunk["text"].to_pylist()))
    windows = [np.arange(len(words) - width + 1) for words in texts]
    return _build_hashed_spans(chunk, texts, windows, window_anchors, width)


def _hash_candidate_windows(
    chunk: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    texts, windows = [], []
    for text, candidate_spans in zip(chunk["text"].to_pylist(), chunk["stretches"]):
        texts.append(_hash_words(text))
        spans = _expand_internal_repeats(
            candidate_spans.values.to_numpy(), text, window_anchors, width
        )
        windows.append(np.flatnonzero(_build_coverage_mask(spans, len(texts[-1]))))
    return _build_hashed_spans(chunk, texts, windows, window_digests, width)


def _with_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _merge_adjacent_duplicate_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each run of adjacent duplicate spans in a document into a single row."""
    spans = batch["stretch"].to_numpy()
    is_later = batch["standing"].to_numpy() == _LATER
    starts, lengths = _unpack_spans(spans)
    is_adjacent = (np.diff(starts) == lengths[:-1]) & ~_find_document_boundaries(batch)
    group_starts = np.flatnonzero(
        np.append(True, ~(is_adjacent & is_later[1:] & is_later[:-1]))
    )
    extra_lengths = np.add.reduceat(lengths, group_starts) - lengths[group_starts]
    return _with_columns(
        batch.take(group_starts), stretch=spans[group_starts] + extra_lengths
    )


def _mark_duplicates_in_batch(
    batch: pa.RecordBatch, hash_columns: Iterable[str]
) -> pa.RecordBatch:
    """Mark duplicate spans in a batch sorted by document key.

    The first row with each hash keeps it, and rows from later documents get a salted hash.
    """
    doc_ids, versions = (batch[column].to_numpy() for column in _DOCUMENT_KEY_COLUMNS)
    hashes = batch["name"].to_numpy().copy()
    spans = batch["stretch"].to_numpy().copy()
    order = np.argsort(hashes)
    is_boundary = np.r_[
        True,
        np.diff([batch[column].to_numpy()[order] for column in hash_columns]).any(
            axis=0
        ),
    ]
    group_starts = np.flatnonzero(is_boundary)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_boundary) - 1
    first, last = (
        ufunc.reduceat(order, group_starts)[group_ids]
        for ufunc in (np.minimum, np.maximum)
    )

    is_later = doc_ids > doc_ids[first]
    is_internal_repeat = (
        ~is_later & (versions == versions[first]) & (first != np.arange(len(batch)))
    )
    hashes[is_later] = combine(
        *(values[is_later].view(np.uint64) for values in (hashes, doc_ids))
    )
    spans[first[is_internal_repeat]] |= _INTERNAL_REPEATS_FLAG
    status = np.select(
        [is_later, doc_ids < doc_ids[last]], [_LATER, _FIRST], _ALONE
    ).astype(np.int8)
    marked = _with_columns(batch, name=hashes, stretch=spans, standing=status)
    return _merge_adjacent_duplicate_spans(marked.filter(~is_internal_repeat))


def _mark_duplicate_spans(
    docs: DataFrame,
    build_spans: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    *hash_columns: str,
) -> DataFrame:
    """Build spans for all texts and flag those found in an ``earlier`` or ``later`` document."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in _iter_document_chunks(batches):
            buffer += build_spans(chunk)
            if sum(map(len, buffer)) >= _MAX_BUFFERED_SPANS:
                yield _mark_duplicates_in_batch(pa.concat_batches(buffer), hash_columns)
                buffer = []
        if buffer:
            yield _mark_duplicates_in_batch(pa.concat_batches(buffer), hash_columns)

    schema = ", ".join(f"{column} bigint" for column in hash_columns)
    schema += ", doc_id bigint, version int, stretch bigint, standing tinyint"
    # Sort for determinism, so a retried task salts the same rows as its first attempt.
    spans = docs.sortWithinPartitions(*_DOCUMENT_KEY_COLUMNS).mapInArrow(
        process_partition, schema
    )
    hash_window = Window.partitionBy(*hash_columns)
    doc_id = F.col("doc_id")
    status = F.col("standing")
    return spans.withColumns(
        {
            "earlier": (status == _LATER) | (F.min(doc_id).over(hash_window) < doc_id),
            "later": (status == _FIRST) | (F.max(doc_id).over(hash_window) > doc_id),
        }
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into one row, bounded in size by the document's word count."""
    partitioned = spans.select(*_DOCUMENT_KEY_COLUMNS, "stretch").repartition(
        *_DOCUMENT_KEY_COLUMNS
    )
    return checkpoint_and_release_shuffles(
        partitioned.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set("stretch").alias("stretches")
        )
    )


def _remove_spans(
    text: bytes, spans: np.ndarray | None, width: int
) -> tuple[bytes | None, int, int]:
    """Return the cleaned text (``None`` if unchanged) and the original and removed word counts."""
    data = np.frombuffer(text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.flatnonzero(~is_whitespace & np.append(True, is_whitespace)[:-1])
    if spans is None:
        return None, len(word_starts), 0
    duplicate_spans = _expand_internal_repeats(spans, text, window_digests, width)
    is_removed = _build_coverage_mask(
        duplicate_spans, len(word_starts), overhang=width - 1
    )
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(word_starts, prepend=0, append=len(data))
    )
    cleaned = data[keep_mask].tobytes()
    return (
        cleaned.rstrip() if is_removed[-1] else cleaned,
        len(word_starts),
        int(is_removed.sum()),
    )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove from ``text`` every window that also appears in a document with a lower ``doc_id``.

    A window is ``window_words`` consecutive words, split on ASCII whitespace and compared without
    normalization. Matching uses the original input, so a passage's first occurrence always counts.
    Every window is checked regardless of text length. Each word is removed along with its trailing
    whitespace, and all other whitespace is preserved.

    Returns every row with the cleaned ``text``, ``n_words`` (before removal) and ``n_removed``,
    overwriting columns with those names. Empty input returns no rows.

    Repeats within a document, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching. Null texts stay null and have zero words, and texts shorter than one
    window are unchanged.
    """
    if window_words < 1:
        raise ValueError(f"a window needs at least one word: {window_words}")

    def clean_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [
            _remove_spans(
                text.as_py(),
                spans.values.to_numpy() if spans.is_valid else None,
                window_words,
            )
            for text, spans in zip(texts, span_lists)
        ]
        fields = {"rest": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        return pa.array(results, pa.struct(fields))

    rows = wrap_row(docs, doc_id=F.col("doc_id").cast("long"), version=F.hash("text"))
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    texts = rows.select(*_DOCUMENT_KEY_COLUMNS, text.alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    anchor_spans = _mark_duplicate_spans(
        texts, partial(_build_anchor_spans, width=window_words), "name"
    )
    candidates = lookup(
        texts,
        _group_spans_by_document(anchor_spans.filter("earlier OR later")),
        _DOCUMENT_KEY_COLUMNS,
    )
    verified_spans = _mark_duplicate_spans(
        candidates, partial(_hash_candidate_windows, width=window_words), *_HASH_COLUMNS
    )
    marked = lookup(
        rows,
        _group_spans_by_document(verified_spans.filter("earlier")),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )

    result = F.arrow_udf(clean_texts, "rest binary, n_words bigint, n_removed bigint")(
        text, "stretches"
    )
    return unwrap_row(
        marked.select("row", result.alias("cut")),
        text=F.coalesce(F.col("cut.rest").cast("string"), "row.text"),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
    )
