"""Portfolio overlap: co-held asset pairs and owners with similar portfolios.

Both searches are exact and use prefix filtering. If two sets with the same sort order share k
elements, the first shared element is followed by at least k - 1 others in each set. The last
k - 1 elements can therefore be skipped when generating candidate pairs, and the sort order puts
the most expensive ones last: an asset's largest portfolios, and an owner's most popular assets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.functions.series import array_literal
from ledgerfold.operators.joins import lookup, spread
from ledgerfold.operators.running import SUM, asset_block, aggregate_preceding
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import materialize

ASSET_PAIR = ["asset_a", "asset_b"]
# Sets of up to this many assets use two rare assets as a signature; larger sets use one.
SMALL_SET_THRESHOLD = 24
OWNER_BLOCK_BITS = 12

_MASK_BITS = 64


def _count_pairs(holdings: DataFrame) -> DataFrame:
    """Sum the owners' ``weight`` per asset pair, exploding one pair of asset blocks at a time."""
    blocks = holdings.groupBy("owner_id", "weight", asset_block()).agg(
        F.collect_list("asset_id")
    )
    join_keys = ["owner_id", "weight"]
    left, right = (
        blocks.toDF(*join_keys, f"block_{side}", f"assets_{side}") for side in "ab"
    )
    block_pairs = left.join(right, join_keys).filter(
        F.col("block_a") <= F.col("block_b")
    )
    return (
        spread(block_pairs, "owner_id", "block_a", "block_b")
        .withColumn("asset_a", F.explode("assets_a"))
        .withColumn("asset_b", F.explode("assets_b"))
        .filter(F.col("asset_a") < F.col("asset_b"))
        .groupBy(*ASSET_PAIR)
        .agg(F.sum("weight").alias("counted"))
    )


def find_co_held_assets(active_holdings: DataFrame, min_owners: int) -> DataFrame:
    """Return asset pairs held together by at least ``min_owners`` owners, with exact counts.

    Each asset has a bitmask of which of the 64 largest portfolios hold it, so those owners are
    counted with one bitwise AND per pair. They generate candidate pairs only from assets that
    enough larger portfolios also hold. Assets with too few holders are pruned up front.
    """
    if min_owners < 2:
        raise ValueError(f"a pair needs at least two owners: {min_owners}")
    holdings = materialize(active_holdings.select(*HOLDING))
    portfolio_sizes = (
        holdings.groupBy("owner_id").count().orderBy(F.desc("count"), "owner_id")
    )
    top_owners = array_literal(
        (row.owner_id for row in portfolio_sizes.take(_MASK_BITS)), "bigint"
    )
    rank = F.array_position(top_owners, F.col("owner_id")).cast("int")
    owner_bit = F.when(
        rank > 0, F.call_function("shiftleft", F.lit(1).cast("long"), _MASK_BITS - rank)
    )
    masks = materialize(
        holdings.groupBy("asset_id")
        .agg(
            zero_if_null(F.bit_or(owner_bit)).alias("mask"),
            F.count("*").alias("holders"),
        )
        .filter(F.col("holders") >= min_owners)
        .drop("holders")
    )
    self_and_larger_mask = F.call_function(
        "shiftrightunsigned", F.col("mask"), _MASK_BITS - rank
    )
    pairs = _count_pairs(
        lookup(holdings, masks, "asset_id")
        .filter((rank == 0) | (F.bit_count(self_and_larger_mask) >= min_owners))
        .withColumn("weight", (rank == 0).cast("int"))
    )
    for side in "ab":
        pairs = lookup(
            pairs, masks.toDF(f"asset_{side}", f"mask_{side}"), f"asset_{side}"
        )
    pair_counts = pairs.selectExpr(
        *ASSET_PAIR, "counted + bit_count(mask_a & mask_b) AS owners"
    )
    return pair_counts.filter(F.col("owners") >= min_owners)


def _group_identical_sets(holdings: DataFrame, min_assets: int) -> DataFrame:
    """Return the ``size`` and ``set_id`` of each portfolio with at least ``min_assets`` assets.

    ``set_id`` is the lowest owner ID among portfolios with identical assets.
    """
    hash_cols = ["hash_1", "hash_2"]
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(name), "asset_id")).alias(name) for name in hash_cols
    ]
    owners = (
        holdings.groupBy("owner_id")
        .agg(F.count("*").alias("size"), *fingerprint)
        .filter(F.col("size") >= min_assets)
    )
    distinct_sets = owners.groupBy("size", *hash_cols).agg(
        F.min("owner_id").alias("set_id")
    )
    return lookup(owners, distinct_sets, ["size", *hash_cols]).select(
        "owner_id", "set_id", "size"
    )


def _rank_assets_by_rarity(members: DataFrame) -> DataFrame:
    """Add ``remaining``: the number of assets in the set from this one on, sorted rarest first."""
    popularity = members.groupBy("asset_id").agg(F.count("*").alias("popularity"))
    with_popularity = lookup(members, popularity, "asset_id").select(
        "*", asset_block(), F.lit(1).alias("one")
    )
    sort_keys = (("popularity", "asset_block"), ("asset_id",))
    return aggregate_preceding(
        with_popularity, ["set_id"], sort_keys, SUM, "one", "rarer"
    ).select(
        "asset_id",
        "set_id",
        "size",
        (F.col("size") - zero_if_null("rarer")).alias("remaining"),
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _build_prefix_signatures(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the prefix signatures of each set, with an upper bound on the overlap for each.

    A signature is a candidate for the rarest assets shared with another set. Small sets may hold
    only popular assets, so they must match on two. Large sets have rare assets, so one is enough.
    """
    size = F.col("size")
    remaining = F.col("remaining")
    can_match_on_one_asset = _meets_jaccard_threshold(
        F.lit(1), size, F.lit(1), threshold
    )
    single_signatures = members.filter(
        (size > SMALL_SET_THRESHOLD) | can_match_on_one_asset
    ).select(
        "asset_id", F.col("asset_id").alias("second_id"), "set_id", "size", "remaining"
    )
    prefix = members.filter(size <= int(SMALL_SET_THRESHOLD / threshold)).filter(
        _meets_jaccard_threshold(remaining + 1, size, remaining + 1, threshold)
    )
    pair_signatures = (
        prefix.join(
            prefix.toDF("second_id", "set_id", "size", "rest"), ["set_id", "size"]
        )
        .filter(F.col("rest") < remaining)
        .select("asset_id", "second_id", "set_id", "size", F.col("rest") + 1)
    )
    return single_signatures.union(pair_signatures)


def _find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of distinct sets (``small``, ``large``) that meet the Jaccard threshold."""
    signatures = _build_prefix_signatures(members, threshold)
    signature_cols = ["asset_id", "second_id"]

    def select_signatures(side: str, min_partner_size_col: str) -> DataFrame:
        can_meet_threshold = _meets_jaccard_threshold(
            *map(F.col, ("remaining", "size", min_partner_size_col)), threshold
        )
        return signatures.filter(can_meet_threshold).toDF(
            *signature_cols, side, f"{side}_size", f"{side}_most"
        )

    small_size = F.col("small_size")
    large_size = F.col("large_size")
    pair_cols = ["small", "small_size", "large", "large_size"]
    candidates = (
        lookup(
            select_signatures("large", "remaining"),
            select_signatures("small", "size"),
            signature_cols,
        )
        .filter(F.array(small_size, "small") < F.array(large_size, "large"))
        .filter(
            _meets_jaccard_threshold(
                F.least("small_most", "large_most"), small_size, large_size, threshold
            )
        )
        .select(*pair_cols)
        .distinct()
    )
    assets = members.select("set_id", "asset_id")
    return (
        lookup(candidates, assets.toDF("small", "asset_id"), "small")
        .transform(
            lookup, assets.toDF("large", "asset_id"), ["large", "asset_id"], "left_semi"
        )
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared_assets"))
        .filter(
            _meets_jaccard_threshold(
                F.col("shared_assets"), small_size, large_size, threshold
            )
        )
        .select("small", "large", "shared_assets")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, exploding one pair of owner ID blocks at a time."""
    block_id = F.shiftright("owner_id", OWNER_BLOCK_BITS)
    blocks = owners.groupBy("set_id", "size", block_id).agg(F.collect_list("owner_id"))
    block_pairs = set_pairs
    for side in ("small", "large"):
        side_blocks = blocks.toDF(
            side, f"{side}_size", f"{side}_block", f"{side}_owners"
        )
        block_pairs = lookup(block_pairs, side_blocks, side)

    small_owner = F.col("small_owner")
    large_owner = F.col("large_owner")
    overlap = F.col("shared_assets")
    return (
        spread(block_pairs, "small", "small_block", "large", "large_block")
        .withColumn("small_owner", F.explode("small_owners"))
        .withColumn("large_owner", F.explode("large_owners"))
        .filter((F.col("small") != F.col("large")) | (small_owner < large_owner))
        .select(
            F.least(small_owner, large_owner).alias("owner_a"),
            F.greatest(small_owner, large_owner).alias("owner_b"),
            overlap,
            (overlap / (F.col("small_size") + F.col("large_size") - overlap)).alias(
                "jaccard"
            ),
        )
    )


def find_similar_portfolios(
    active_holdings: DataFrame, threshold: Fraction, min_assets: int
) -> DataFrame:
    """Return all owner pairs whose asset sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before the search and expanded back to owners in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    holdings = materialize(active_holdings.select(*HOLDING))
    owners = materialize(_group_identical_sets(holdings, min_assets))
    distinct_sets = owners.filter(F.col("owner_id") == F.col("set_id"))
    members = materialize(
        _rank_assets_by_rarity(lookup(holdings, distinct_sets, "owner_id"))
    )
    set_pairs = _find_similar_sets(members, threshold).union(
        distinct_sets.select("set_id", "set_id", "size")
    )
    return _expand_to_owner_pairs(set_pairs, owners)
