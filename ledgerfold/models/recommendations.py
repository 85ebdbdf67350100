"""Asset recommendations based on the purchases of similar owners.

Owners are clustered by purchase history, and an asset's score is its buyer count in the owner's
cluster. Ties, including zero scores, are broken by overall popularity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.functions.numbers import zero_if_null
from ledgerfold.models.tastes import cluster_owners_by_purchases
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.positions import complete_trades
from ledgerfold.operators.running import (
    ASSET_BLOCK_BITS,
    SUM,
    aggregate_preceding,
    top_rows,
)
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.workspace import materialize


def _rank_by_buyer_count(
    purchases: DataFrame, group_cols: list[str], tiebreak_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's assets from 0 by descending ``buyers``, without a group-wide window.

    Only the distinct counts go to a single task, and n purchases give fewer than sqrt(2n) of those.
    """
    buyer_counts = purchases.groupBy(
        *dict.fromkeys([*group_cols, "asset_id", tiebreak_col])
    ).agg(F.count("*").alias("buyers"))
    block_expr = f"shiftright({tiebreak_col}, {ASSET_BLOCK_BITS}) AS block"
    bucketed = buyer_counts.selectExpr(
        "*", "-buyers AS fewer_buyers", block_expr, "1 AS one"
    )
    sort_keys = (("fewer_buyers",), ("block",), (tiebreak_col,))
    ranked = aggregate_preceding(bucketed, group_cols, sort_keys, SUM, "one", rank_col)
    return ranked.select(
        *group_cols, "asset_id", "buyers", zero_if_null(rank_col).alias(rank_col)
    )


def suggest_top_assets(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` assets each owner has not bought, given their purchase counts.

    For an owner of n assets, the top n + ``top_k`` in their cluster and overall provide enough
    candidates, so the ranking is exact for the model without cross joining owners and assets.
    """
    global_ranks = materialize(
        _rank_by_buyer_count(purchases, [], "asset_id", "rank").drop("buyers")
    )
    ranked_purchases = lookup(purchases, global_ranks, "asset_id")
    clusters = cluster_owners_by_purchases(ranked_purchases)
    cluster_ranks = _rank_by_buyer_count(
        lookup(ranked_purchases, clusters, "owner_id"), ["taste"], "rank", "place"
    )
    candidate_ranks = (
        purchases.groupBy("owner_id")
        .count()
        .join(clusters, "owner_id")
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.col("count") + top_k - 1))
        )
    )
    cluster_candidates = lookup(
        candidate_ranks, cluster_ranks, ["taste", "place"]
    ).selectExpr(*HOLDING, "buyers AS score")
    global_candidates = lookup(
        candidate_ranks.withColumnRenamed("place", "rank"), global_ranks, "rank"
    ).select(*HOLDING)
    candidates = (
        cluster_candidates.unionByName(global_candidates, allowMissingColumns=True)
        .unionByName(purchases.select(*HOLDING, "purchases"), allowMissingColumns=True)
        .groupBy(*HOLDING)
        .agg(
            zero_if_null(F.sum("score")).alias("score"),
            F.count("purchases").alias("known"),
        )
        .filter(F.col("known") == 0)
        .transform(lookup, global_ranks, "asset_id")
    )
    rank_window = Window.partitionBy("owner_id").orderBy(F.desc("score"), "rank")
    return top_rows(candidates, rank_window, top_k, "choice_no").select(
        "owner_id", "choice_no", "asset_id"
    )


def recommend(ledger: DataFrame, cutoff: date, top_k: int) -> DataFrame:
    """Recommend assets based on purchases before ``cutoff``, and flag those bought later."""
    is_before_cutoff = F.col("trade_date") < cutoff
    history = materialize(
        complete_trades(ledger)
        .filter(F.col("quantity") > 0)
        .groupBy(*HOLDING)
        .agg(
            F.count_if(is_before_cutoff).alias("purchases"),
            F.max(~is_before_cutoff).alias("bought_later"),
        )
    )
    recommendations = suggest_top_assets(
        history.filter(F.col("purchases") > 0).drop("bought_later"), top_k
    )
    return (
        recommendations.join(history, HOLDING, "left")
        .fillna({"bought_later": False})
        .select("owner_id", "choice_no", "asset_id", "bought_later")
    )
