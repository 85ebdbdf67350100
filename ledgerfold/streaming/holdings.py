"""Holdings, turnover and portfolio values, updated incrementally as trades and quotes arrive.

These tables accept arbitrarily late data, so none of the jobs uses a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.dates import utc_date
from ledgerfold.functions.numbers import zero_if_null, stable_sum
from ledgerfold.operators.joins import lookup
from ledgerfold.operators.ledger import cash_flow_aggregates
from ledgerfold.operators.positions import net_positions, with_values
from ledgerfold.operators.pricing import convert_latest, latest_valid_quotes
from ledgerfold.operators.quotes import latest_fetched
from ledgerfold.operators.registers import quotable_assets
from ledgerfold.operators.upkeep import add_to_balances, balance_store, newer_downloads
from ledgerfold.sources.schemas import HOLDING
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import Tables
from ledgerfold.streaming.runner import Pace, read_stream, run_aggregation, run_stream
from ledgerfold.workspace import materialize, output_folder

_ACTIVE_HOLDING_SCHEMA = "owner_id bigint, asset_id bigint, ticker string, total_quantity decimal(38,8), trades bigint"
_SERIES_KEY = ["feed", "symbol"]
_QUOTE_SCHEMA = (
    "feed string, symbol string, quote_date date, quote double, fetched_at timestamp"
)
_LATEST_QUOTE_SCHEMA = f"{_QUOTE_SCHEMA}, quoted_in bigint"
_OWNER_VALUE_SCHEMA = (
    "owner_id bigint, holdings bigint, unpriced_holdings bigint, total_eur double"
)


def stream_active_assets(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return each owner's active holdings as trades are booked.

    Spark's state store holds every balance. A holding whose balance changed is upserted if it is
    still positive and deleted otherwise.
    """
    folder = output_folder(spark, store_dir, "stream-active-assets")
    holdings = StoredTable(spark, f"{folder}/holdings", _ACTIVE_HOLDING_SCHEMA, HOLDING)

    def apply_batch(updates: DataFrame, version: int) -> None:
        quotable_holdings = lookup(
            updates, quotable_assets(Tables(spark, data_dir).asset_ids), "asset_id"
        )
        holdings.write(
            version, quotable_holdings, deleted=zero_if_null("total_quantity") <= 0
        )

    ledger = read_stream(spark, data_dir, "asset_transactions", pace)
    run_aggregation(
        net_positions(ledger, F.count("*").alias("trades")), folder, apply_batch, pace
    )
    return holdings.read()


def stream_daily_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily turnover per asset, attributing late bookings to their trade date."""
    folder = output_folder(spark, store_dir, "stream-daily-turnover")
    columns = (
        "asset_id bigint, trade_date date, trades bigint, paid_eur double, received_eur double,"
        " late_trades bigint"
    )
    turnover_table = StoredTable(
        spark, f"{folder}/days", columns, ["asset_id", "trade_date"], "trade_date"
    )
    is_late = utc_date("booked_at") > F.col("trade_date")
    turnover = (
        with_values(
            read_stream(spark, data_dir, "asset_transactions", pace),
            *turnover_table.key,
        )
        .groupBy(*turnover_table.key)
        .agg(*cash_flow_aggregates(), F.count_if(is_late).alias("late_trades"))
    )
    run_aggregation(
        turnover,
        folder,
        lambda updates, version: turnover_table.write(version, updates),
        pace,
    )
    return turnover_table.read()


def _as_quotes(downloads: DataFrame, symbol_col: str, value_col: str) -> DataFrame:
    """Normalize price bars or FX rates to a common quote schema.

    ``feed`` names the ``asset_ids`` column that ``symbol`` joins to.
    """
    return downloads.select(
        F.lit(symbol_col).alias("feed"),
        F.col(symbol_col).alias("symbol"),
        "quote_date",
        F.col(value_col).alias("quote"),
        "fetched_at",
    )


def _priced_assets(
    assets: DataFrame, latest_quotes: DataFrame, version: int
) -> DataFrame:
    """Return each asset's current ``price_eur``.

    ``requoted`` is true if this batch updated the asset's close or FX rate.
    """

    def select_feed(symbol_col: str, value_col: str) -> DataFrame:
        return latest_quotes.filter(F.col("feed") == symbol_col).select(
            F.col("symbol").alias(symbol_col),
            F.col("quote").alias(value_col),
            F.col("quoted_in").alias(f"{value_col}_quoted_in"),
        )

    prices = convert_latest(
        assets, select_feed("ticker", "close_price"), select_feed("fx_pair", "rate")
    )
    is_requoted = F.greatest("close_price_quoted_in", "rate_quoted_in") == version
    return prices.select("asset_id", "price_eur", is_requoted.alias("requoted"))


class _PortfolioValues:
    """Portfolio values per owner, with the balances and quotes used to compute them.

    The full quote history is retained because a revision can invalidate the latest close,
    requiring a fallback to an earlier one.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        spark, self.tables = tables.spark, tables
        self.balances = balance_store(spark, f"{folder}/balances")
        self.quotes = StoredTable(
            spark,
            f"{folder}/quotes",
            _QUOTE_SCHEMA,
            [*_SERIES_KEY, "quote_date"],
            "quote_date",
        )
        self.latest = StoredTable(
            spark, f"{folder}/latest", _LATEST_QUOTE_SCHEMA, _SERIES_KEY
        )
        self.owners = StoredTable(
            spark, f"{folder}/owners", _OWNER_VALUE_SCHEMA, ["owner_id"]
        )

    def apply_batch(self, events: DataFrame, version: int) -> None:
        trades = events.filter("feed IS NULL")
        add_to_balances(self.balances, trades, version)
        self._update_quotes(
            with_values(events, "feed").drop(*HOLDING, "quantity"), version
        )
        self._revalue(trades.select("owner_id"), version)

    def _update_quotes(self, downloads: DataFrame, version: int) -> None:
        """Upsert quotes, reading a series' full history only if its latest quote was revised."""
        updates = materialize(newer_downloads(self.quotes, downloads))
        current_quotes = self.latest.read(among=updates.select(*_SERIES_KEY)).drop(
            "quoted_in"
        )
        revised_series = updates.join(
            current_quotes, self.quotes.key, "left_semi"
        ).select(*_SERIES_KEY)
        candidates = updates.unionByName(current_quotes)
        if not revised_series.isEmpty():
            candidates = candidates.unionByName(self.quotes.read(among=revised_series))
        latest_quotes = latest_valid_quotes(
            latest_fetched(candidates, self.quotes.key), _SERIES_KEY, "quote"
        )
        self.latest.write(
            version, latest_quotes.withColumn("quoted_in", F.lit(version))
        )
        self.quotes.write(version, updates)

    def _revalue(self, affected_owners: DataFrame, version: int) -> None:
        assets = quotable_assets(self.tables.read("asset_ids"))
        prices = materialize(_priced_assets(assets, self.latest.read(), version))
        requoted_assets = prices.filter("requoted").select("asset_id")
        if not requoted_assets.isEmpty():
            holders = self.balances.read(among=requoted_assets).select("owner_id")
            affected_owners = materialize(affected_owners.union(holders).distinct())
        affected_balances = self.balances.read(among=affected_owners)
        quantity = F.col("total_quantity")
        price = F.col("price_eur")
        portfolio_values = (
            lookup(affected_balances, prices, "asset_id")
            .groupBy("owner_id")
            .agg(
                F.count_if(quantity > 0).alias("holdings"),
                F.count_if((quantity > 0) & price.isNull()).alias("unpriced_holdings"),
                zero_if_null(stable_sum(F.when(quantity > 0, quantity * price))).alias(
                    "total_eur"
                ),
            )
        )
        self.owners.write(version, portfolio_values, deleted=F.col("holdings") == 0)


def stream_portfolio_values(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain each owner's portfolio value as trades, price bars and FX rates arrive.

    Each batch revalues the portfolios of owners who traded or hold assets with a new close or rate.
    """
    folder = output_folder(spark, store_dir, "stream-portfolio-values")
    state = _PortfolioValues(Tables(spark, data_dir), folder)
    ledger, bars, rates = (
        read_stream(spark, data_dir, name, pace)
        for name in ("asset_transactions", "price_bars", "fx_rates")
    )
    quotes = _as_quotes(bars, "ticker", "close_price").union(
        _as_quotes(rates, "fx_pair", "rate")
    )
    events = ledger.select(*HOLDING, "quantity").unionByName(
        quotes, allowMissingColumns=True
    )
    run_stream(events, folder, state.apply_batch, pace)
    return state.owners.read()
