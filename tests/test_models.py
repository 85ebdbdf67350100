"""Tests that evaluate the ML models on held-out data."""

import math
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerfold.definitions import build_sql_definition
from ledgerfold.plans import estimates
from ledgerfold.sources.schemas import SCHEMAS
from ledgerfold.sources.tables import table_path
from tests.builders import (
    at,
    bar,
    rate,
    read_tables,
    sample_folder,
    trade,
    write_tables,
)
from tests.comparison import assert_rows, group_rows, run_sql


def segments_with_centres(spark, data_dir):
    return estimates.owner_segments(spark, data_dir, output_dir=f"{data_dir}/segments")


@pytest.mark.job(run=segments_with_centres)
def test_segments_converge_and_beat_largest_weight_baseline(result, data_dir):
    def compute_squared_error(labels):
        clusters = (weights[labels == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    owners = result.to_pandas().set_index("owner_id")
    segments = owners.pop("segment").to_numpy()
    weights = owners.to_numpy()
    centroids = owners.groupby(segments).mean()
    distances = ((weights[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert weights.sum(axis=1) == pytest.approx(1) and set(segments) <= set(range(6))
    assert np.mean(centroids.index[distances.argmin(axis=1)] == segments) >= 0.99
    assert compute_squared_error(segments) <= compute_squared_error(
        weights.argmax(axis=1)
    )
    written = (
        pq.read_table(f"{data_dir}/segments/segment_centres")
        .sort_by("segment")
        .to_pandas()
    )
    assert written[owners.columns].to_numpy() == pytest.approx(centroids.to_numpy())


@pytest.mark.job(run=estimates.asset_recommendations, tables="sf0.1")
def test_recommendations_beat_popularity_baseline(result, data_dir):
    purchases = run_sql(
        f"SELECT DISTINCT owner_id, asset_id, trade_date < '{estimates.CUTOFF_DATE}' AS early"
        f" FROM ({build_sql_definition('ordered_trades')}) WHERE quantity > 0",
        data_dir,
    ).to_pylist()
    train, holdout = (
        {
            (row["owner_id"], row["asset_id"])
            for row in purchases
            if row["early"] == is_train
        }
        for is_train in (True, False)
    )
    buyer_counts = Counter(asset for _, asset in train)
    popular_assets = sorted(
        buyer_counts, key=lambda asset: (-buyer_counts[asset], asset)
    )
    recommendations = group_rows(result.sort_by("choice_no").to_pylist(), "owner_id")

    assert recommendations.keys() == {owner for owner, _ in train}
    baseline_hits = 0
    for owner, rows in recommendations.items():
        candidates = [asset for asset in popular_assets if (owner, asset) not in train]
        baseline_hits += sum((owner, asset) in holdout for asset in candidates[:10])
        assert [row["choice_no"] for row in rows] == list(range(1, 11))
        assert len({row["asset_id"] for row in rows}.intersection(candidates)) == 10
        assert all(
            row["bought_later"] == ((owner, row["asset_id"]) in holdout) for row in rows
        )
    assert sum(result["bought_later"].to_pylist()) > 1.5 * baseline_hits


def suggestions_from_wide_portfolios(spark, data_dir):
    """Recommend for new owner 99; five owners bought assets 0-29 once each, and twenty 100-129."""
    portfolios = {
        owner: range(30) if owner < 5 else range(100, 130) for owner in range(25)
    }
    purchases = [
        (owner, asset)
        for owner, assets in (portfolios | {99: range(15)}).items()
        for asset in assets
    ]
    ledger = [
        trade(seq, *purchase, date(2025, 1, 2), 1)
        for seq, purchase in enumerate(purchases)
    ]
    input_dir = write_tables(
        Path(data_dir, "wide-portfolios"), asset_transactions=ledger
    )
    return estimates.asset_recommendations(spark, input_dir).filter("owner_id = 99")


@pytest.mark.job(run=suggestions_from_wide_portfolios, tables="empty")
def test_similarity_to_large_uniform_portfolios_outweighs_popularity(result):
    assert sorted(result["asset_id"].to_pylist()) == list(range(15, 25))


def suggestions_from_three_assets(spark, data_dir):
    early, late = date(2025, 6, 30), date(2025, 7, 1)
    purchases = [
        (1, 1, early),
        (1, 2, early),
        (1, 3, early),
        (2, 2, early),
        (2, 3, late),
    ]
    purchases += [
        (2, 4, late),
        (3, 2, early),
        (3, 3, early),
        (4, 1, late),
        (None, 5, early),
    ]
    ledger = [trade(seq, *purchase, 1) for seq, purchase in enumerate(purchases)]
    input_dir = write_tables(Path(data_dir, "three-assets"), asset_transactions=ledger)
    return estimates.asset_recommendations(spark, input_dir)


@pytest.mark.job(run=suggestions_from_three_assets)
def test_recommends_all_candidates_when_fewer_than_top_k(result):
    assert_rows(result, [(2, 1, 3, True), (2, 2, 1, False), (3, 1, 1, False)])


@pytest.mark.job(run=estimates.industry_prediction, tables="sf0.1")
def test_industry_prediction_beats_majority_class_baseline(result):
    labelled = [row for row in result.to_pylist() if row["industry"]]
    majority_count = max(Counter(row["industry"] for row in labelled).values())
    correct_count = sum(
        row["industry"] == row["predicted_industry"] for row in labelled
    )

    assert 200 <= len(labelled) < result.num_rows
    assert result["predicted_industry"].null_count == 0
    assert (correct_count - majority_count) / len(labelled) >= 0.4


def industries_with_one_label(spark, data_dir):
    tables = read_tables(data_dir)
    tables["asset_info"] = [
        {"asset_id": asset_id, "instrument": "Share", "industry": industry}
        for asset_id, industry in ((-7, "Mining"), (3, None), (1, None), (9_001, None))
    ]
    return estimates.industry_prediction(
        spark, write_tables(Path(data_dir, "one-label"), **tables)
    )


@pytest.mark.job(run=industries_with_one_label)
def test_labels_do_not_leak_into_their_own_fold(result):
    same_fold_rows = [(-7, 3, "MINING", None), (3, 3, None, None)]

    assert_rows(
        result, [*same_fold_rows, (1, 1, None, "MINING"), (9_001, 1, None, "MINING")]
    )


@pytest.mark.job(run=estimates.volatility_forecast, tables="sf0.1")
def test_volatility_forecast_beats_previous_month_baseline(result):
    forecasts = result.to_pandas()
    forecast_error, baseline_error = (
        np.log(forecasts[column] / forecasts["actual_volatility"]).abs().mean()
        for column in ("forecast_volatility", "previous_volatility")
    )

    assert (
        len(forecasts) >= 1_000
        and forecasts["quote_month"].min() == estimates.CUTOFF_DATE
    )
    assert np.isfinite(forecasts["forecast_volatility"]).all()
    assert forecast_error <= 0.9 * baseline_error


def tickers_that_part_in_july(spark, data_dir):
    days = [date(2025, 6, 1) + timedelta(offset) for offset in range(61)]
    bars = [
        bar(
            ticker,
            day,
            math.exp((july_volatility if day.month == 7 else 0.01) * (1 - index % 2)),
        )
        for ticker, july_volatility in (("CALM", 0.01), ("WILD", 0.2))
        for index, day in enumerate(days)
    ]
    input_dir = write_tables(Path(data_dir, "parting"), price_bars=bars)
    return estimates.volatility_forecast(spark, input_dir)


@pytest.mark.job(run=tickers_that_part_in_july)
def test_volatility_forecast_has_no_lookahead_bias(result):
    july = estimates.CUTOFF_DATE

    assert_rows(
        result, [("CALM", july, 0.01, 0.01, 0.01), ("WILD", july, 0.01, 0.2, 0.01)]
    )


def proxies_for_withheld_feeds(spark, data_dir):
    sample_dir = sample_folder("sf0.1")
    input_dir = write_tables(Path(data_dir, "withheld"))
    for name in SCHEMAS:
        table = pq.read_table(table_path(sample_dir, name))
        if name == "price_bars":
            holdout_tickers = sorted(table["ticker"].unique().to_pylist())[::4]
            table = table.filter(~pc.field("ticker").isin(holdout_tickers))
        pq.write_table(table, table_path(input_dir, name))
    return estimates.proxy_prices(spark, input_dir)


@pytest.mark.job(run=proxies_for_withheld_feeds)
def test_proxy_prices_beat_last_trade_baseline_on_holdout_tickers(result):
    # Exclude forward-filled closes, which are not ground truth for the report date.
    actuals_sql = (
        f"{build_sql_definition('asof_prices')} WHERE close_date = report_date"
    )
    actuals = run_sql(actuals_sql, sample_folder("sf0.1")).to_pandas()
    proxies = result.to_pandas()
    join_keys = ["asset_id", "report_date"]
    joined = proxies.merge(
        actuals, on=join_keys, suffixes=("", "_true"), validate="1:1"
    )
    joined = joined[joined["last_trade_date"] < joined["report_date"]]
    proxy_error, baseline_error = (
        np.log(joined[column] / joined["price_eur_true"]).abs().median()
        for column in ("price_eur", "trade_price_eur")
    )

    assert (proxies["price_eur"] > 0).all()
    assert (proxies["last_trade_date"] <= proxies["report_date"]).all()
    assert proxy_error < 0.95 * baseline_error


def proxies_across_a_split(spark, data_dir):
    """Price a 4:1 split on the 11th (asset 1), an equal non-split drop (2) and one outlier (3)."""
    days = {day: date(2025, 3, day) for day in range(3, 15)}
    events = [(asset_id, day, 10, 100) for asset_id in (1, 2, 3) for day in range(3, 8)]
    events += [(1, 11, 150, 0), (1, 12, 1, 25), (1, 13, 1, 26), (2, 12, 1, 25)]
    rows = [(owner, *event) for owner in (1, 2, 3) for event in events] + [
        (1, 3, 12, 1, 25)
    ]
    input_dir = write_tables(
        Path(data_dir, "split-proxies"),
        asset_transactions=[
            trade(seq, owner, asset_id, days[day], quantity, price)
            for seq, (owner, asset_id, day, quantity, price) in enumerate(rows)
        ],
        fx_rates=[rate("EURUSD=X", day, 1) for day in days.values()],
    )
    return estimates.proxy_prices(spark, input_dir, start_date="2025-03-10")


@pytest.mark.job(run=proxies_across_a_split, tables="empty")
def test_proxy_prices_track_splits_and_confirmed_jumps_but_ignore_outliers(result):
    by_asset = group_rows(result.sort_by("report_date").to_pylist(), "asset_id")

    assert {
        asset_id: [row["price_eur"] for row in rows]
        for asset_id, rows in by_asset.items()
    } == {
        1: [100, 25, 25, 26, 26],
        2: [100, 100, 25, 25, 25],
        3: [100] * 5,
    }


def ledger_with_planted_slips(spark, data_dir):
    def make_normal_trade(seq):
        day = date(2025, 3, 3) + timedelta(weeks=seq % 4, days=seq % 5)
        return trade(seq, 1, 1, day, 10, 20 + seq % 3 / 10, amount=200.0 + 9 * seq)

    ledger = [make_normal_trade(seq) for seq in range(40)]
    ledger[1]["amount"] *= 1_000
    ledger[2]["price_eur"] *= 100
    ledger[3]["booked_at"] = at(date(2026, 3, 1))
    ledger.append(trade(40, None, None, None, None))
    input_dir = write_tables(Path(data_dir, "slips"), asset_transactions=ledger)
    return estimates.unusual_trades(spark, input_dir)


@pytest.mark.job(run=ledger_with_planted_slips)
def test_injected_anomalies_rank_highest_with_correct_reason(result):
    ranked = result.sort_by([("score", "descending")]).to_pylist()

    assert len(ranked) == 41 and ranked[2]["score"] > 5 > 2 > ranked[3]["score"]
    assert {row["txn_seq"]: row["main_reason"] for row in ranked[:3]} == {
        1: "size",
        2: "price",
        3: "timing",
    }
