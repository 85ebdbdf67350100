"""Near-duplicate detection using SimHash fingerprints joined on Golay-code blocking keys.

Fingerprints are deduplicated before the join, so any number of exact duplicates costs one row.
Skewed keys are split into blocks that are compared pairwise in separate tasks. Each task reduces
its verified pairs to spanning edges, which preserves connectivity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.frames import (
    compact_partitions,
    document_key,
    apply_text_udf,
    checkpoint_and_release_shuffles,
    unwrap_row,
    wrap_row,
)
from ledgerfold.llm.golay import (
    MAX_DISTANCE,
    MAX_KEYS,
    build_error_table,
    generate_blocking_keys,
)
from ledgerfold.llm.graph import connected_components, relabel
from ledgerfold.operators.joins import lookup, spread

SHINGLE_WORDS = 3
BLOCK_ROWS = 512

_SHINGLE_SEED = 42
_PAIRS_IN_MEMORY = 500_000


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word: {shingle_words}")
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "bigint", text
    )


def _build_candidate_blocks(fingerprints: DataFrame, block_rows: int) -> DataFrame:
    """Group fingerprints that share a blocking key into blocks of target size ``block_rows``."""
    error_table = build_error_table()

    def compute_blocking_keys(column: pa.Array) -> pa.Array:
        padded_keys = generate_blocking_keys(column.to_numpy(), error_table)
        end_offsets = np.cumsum((padded_keys >= 0).sum(axis=1))
        return pa.ListArray.from_arrays(
            np.r_[0, end_offsets], padded_keys[padded_keys >= 0]
        )

    max_rows = fingerprints.count() * MAX_KEYS
    keyed = compact_partitions(fingerprints, max_rows).select(
        "fingerprint",
        F.explode_outer(
            F.arrow_udf(compute_blocking_keys, "array<int>")("fingerprint")
        ).alias("key"),
    )
    shared_keys = compact_partitions(
        keyed.groupBy("key").count().filter("count > 1"), max_rows
    )
    block_counts = shared_keys.select(
        "key", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    block = F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
    members = F.collect_list("fingerprint").alias("members")
    candidates = compact_partitions(lookup(keyed, block_counts, "key"), max_rows)
    return compact_partitions(
        candidates.groupBy("key", "blocks", block).agg(members), max_rows
    )


def _find_close_pairs(
    block_pairs: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield a (2, n) array per block pair of the fingerprints within the Hamming distance limit."""
    for batch in block_pairs:
        for block_pair in zip(batch["left"], batch["right"]):
            left, right = (block.values.to_numpy() for block in block_pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(distances <= max_distance)
            yield np.stack([left[left_indices], right[right_indices]])


def _batch_pairs(found: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays of pairs into batches that fit in memory."""
    pairs, count = [], 0
    for chunk in found:
        pairs.append(chunk)
        count += chunk.shape[1] + 1
        if count > _PAIRS_IN_MEMORY:
            yield np.hstack(pairs)
            pairs, count = [], 0
    if pairs:
        yield np.hstack(pairs)


def _build_spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce the pairs to a spanning forest with the same connected components."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"left": nodes[has_parent], "right": nodes[roots[has_parent]]}
    )


def _buffer_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return _batch_pairs(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Apply path compression within each bounded batch of edges, preserving connectivity.

    A large near-duplicate cluster gets edges from many tasks and would otherwise need many
    connected-components iterations to converge.
    """

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_build_spanning_edges, _buffer_edges(batches))

    edges = checkpoint_and_release_shuffles(edges)
    return edges.coalesce(edges.count() // _PAIRS_IN_MEMORY + 1).mapInArrow(
        compress_partition, edges.schema
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The result has the same connected components as the graph of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the keys find distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _build_spanning_edges,
            _batch_pairs(_find_close_pairs(batches, max_distance)),
        )

    blocks = checkpoint_and_release_shuffles(
        _build_candidate_blocks(fingerprints, block_rows)
    )
    left = blocks.selectExpr(
        "key",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "members AS left",
    )
    right = blocks.selectExpr(
        "key", "explode(sequence(0, block)) AS low", "block AS high", "members AS right"
    )
    join_keys = ["key", "low", "high"]
    block_pairs = spread(left, *join_keys).join(right.hint("merge"), join_keys)
    return block_pairs.select("left", "right").mapInArrow(
        verify_candidates, "left bigint, right bigint"
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, int]:
    """Return each document's ``key``, ``fingerprint`` and ``group``, plus the document count."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = checkpoint_and_release_shuffles(
        docs.select(document_key().alias("key"), fingerprint)
    )
    n_docs = fingerprinted.count()
    fingerprinted = compact_partitions(fingerprinted, n_docs)
    distinct = checkpoint_and_release_shuffles(
        compact_partitions(fingerprinted.select("fingerprint").distinct(), n_docs)
    )
    components = connected_components(
        _compress_paths(build_fingerprint_edges(distinct, max_distance))
    )
    grouped = relabel(
        fingerprinted.withColumn("group", F.col("fingerprint")), "group", components
    )
    return compact_partitions(grouped, n_docs), n_docs


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected when they differ in at most ``max_distance`` bits. ``component_id``
    is the minimum ``doc_id`` in the connected component, or null if all its ids are null. Rows
    with a null id are still matched, as are null and empty texts, which have fingerprint zero.

    Every shingle contributes to the fingerprint regardless of text length, and tied bits are 0.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    grouped, _ = _assign_duplicate_groups(docs, shingle_words, max_distance)
    grouped = checkpoint_and_release_shuffles(grouped)
    component_ids = grouped.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return lookup(grouped, component_ids, "group").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the lowest ``doc_id`` (nulls last) is kept, once even if it has exact duplicates.
    Only those duplicated rows go through ``dropDuplicates``, with map-side partial aggregation.
    """
    grouped, n_docs = _assign_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = compact_partitions(grouped.groupBy("group", "key").count(), n_docs)
    first = F.min_by(F.struct("key", "count"), F.struct(F.isnull("key.doc_id"), "key"))
    canonical_keys = (
        key_counts.groupBy("group").agg(first.alias("first")).select("first.*")
    )
    canonical_keys = checkpoint_and_release_shuffles(
        compact_partitions(canonical_keys, n_docs)
    )
    rows = wrap_row(docs, key=document_key())
    duplicate_keys = canonical_keys.filter("count > 1")
    deduplicated = lookup(rows, canonical_keys.filter("count = 1"), "key", "left_semi")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            lookup(rows, duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return unwrap_row(deduplicated)
