"""Best-fit bin packing of documents into training sequences of several allowed lengths.

Only lengths are shuffled, never texts. They are hash-partitioned into shards of bounded size, so
every shard sees the full range of lengths and packs about as tightly as one global pass would.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.frames import checkpoint_and_release_shuffles
from ledgerfold.operators.joins import spread

PIECES_PER_SHARD = 20_000

_COPIES_PER_ROW = 1_000
_PIECE_COLUMNS = ("doc_id", "copy", "start", "length")
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, capacity bigint, n_tokens bigint, cost double, "
    "pieces array<struct<doc_id: bigint, copy: bigint, start: bigint, length: bigint>>"
)


def compute_training_costs(
    lengths: Sequence[int], overhead: float = 256, attention_parity: float = 24_576
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    Each sequence has a fixed ``overhead``, and its quadratic attention cost equals its linear cost
    at ``attention_parity`` tokens, so the cost per token is lowest at an intermediate length.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


DEFAULT_SEQUENCE_COSTS = compute_training_costs((512, 1024, 2048, 4096, 8192))


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack ``lengths`` in the given order and return each bin's capacity and item indices.

    Each item goes into the bin with the least free space that fits it. If none fits, a new bin is
    opened with the lowest cost per token among capacities large enough for the item. Finally, each
    bin is resized to the cheapest capacity that fits its contents.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))

    def find_capacity(capacities: list[int], n_tokens: int) -> int:
        return next(capacity for capacity in capacities if capacity >= n_tokens)

    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item_index, length in enumerate(lengths):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space = find_capacity(by_unit_cost, length)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(item_index)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return [
        (find_capacity(by_cost, sum(lengths[i] for i in indices)), indices)
        for indices in bins
    ]


def _split_documents(docs: DataFrame, max_length: int) -> DataFrame:
    """Number each document's copies and split them into pieces of at most ``max_length`` tokens.

    Copies are distributed across tasks in blocks.
    """
    sizes_df = docs.selectExpr(
        "CAST(doc_id AS bigint) doc_id", "CAST(n_tokens AS bigint) n_tokens"
    )
    counts_df = sizes_df.groupBy("doc_id", "n_tokens").agg(
        F.count_if(F.col("n_tokens") > 0).alias("n")
    )
    blocks_df = counts_df.filter("n > 0").selectExpr(
        "*", f"explode(sequence(0, n - 1, {_COPIES_PER_ROW}L)) AS first"
    )
    return (
        spread(blocks_df, "doc_id", "n_tokens", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_COPIES_PER_ROW}, n) - 1)) copy",
        )
        .selectExpr("*", f"explode(sequence(0, n_tokens - 1, {max_length}L)) AS start")
        .selectExpr(
            "doc_id",
            "copy",
            "start",
            f"least(n_tokens - start, {max_length}) AS length",
        )
    )


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = DEFAULT_SEQUENCE_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack rows with a ``doc_id`` and ``n_tokens`` into sequences of the lengths in ``costs``.

    Returns ``sequence_id``, ``capacity``, ``n_tokens``, ``cost`` and ``pieces``. Each piece covers
    ``length`` tokens from offset ``start`` in one ``copy`` of a ``doc_id``. Every token is in exactly
    one piece, and only documents that exceed the longest sequence are split. Duplicate rows are
    packed as copies 0, 1 and so on, null ids are packed like any other, and rows with no tokens
    produce no pieces. Ties in length are broken by id, so the result does not depend on input
    order. Other columns are ignored, and empty input returns no sequences.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "there must be a permitted length, and lengths and costs must be positive"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            *((name, "ascending") for name in _PIECE_COLUMNS[:-1]),
        ]
        pieces = shard.select(_PIECE_COLUMNS).sort_by(sort_keys)
        lengths = pieces["length"].to_pylist()
        capacities, bins = zip(*pack_best_fit(lengths, costs))
        packed = pieces.take(np.concatenate(bins)).to_struct_array().combine_chunks()
        return pa.table(
            {
                "sequence_id": (shard["shard"][0].as_py() << 32) + np.arange(len(bins)),
                "capacity": capacities,
                "n_tokens": [sum(lengths[i] for i in indices) for indices in bins],
                "cost": [float(costs[capacity]) for capacity in capacities],
                "pieces": pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, bins)]), packed
                ),
            }
        )

    pieces_df = checkpoint_and_release_shuffles(_split_documents(docs, max(costs)))
    n_shards = max(1, math.ceil(pieces_df.count() / shard_pieces))
    sharded_df = pieces_df.withColumn(
        "shard", F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(n_shards))
    )
    return (
        spread(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _SEQUENCE_SCHEMA)
    )
