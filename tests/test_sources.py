"""Tests for ad hoc SQL, the database source, the shared folder and the CLI."""

from datetime import date, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ParseException

from ledgerfold import cli
from ledgerfold.settings import today
from ledgerfold.sources.sql import run_select
from ledgerfold.sources.tables import Tables
from ledgerfold.workspace import shared_folder
from tests.builders import asset, bar, rate, write_tables
from tests.comparison import assert_rows, reference_rows


def test_bound_parameters_prevent_sql_injection(spark, data_dir):
    statement = (
        "SELECT asset_id, '{x}' FROM Asset_Ids WHERE ticker = :ticker ORDER BY 1 DESC;"
    )

    def query_by_ticker(ticker):
        return [
            tuple(row)
            for row in run_select(tables, statement, {"ticker": ticker}).collect()
        ]

    tables = Tables(spark, data_dir)
    assert query_by_ticker("ODD") == [(4, "{x}"), (3, "{x}")]
    assert query_by_ticker("x' OR '1' = '1") == []


@pytest.mark.parametrize("ending", ["; -- it's done", ";; /* a; */ -- b\n", " -- c;"])
def test_allows_comments_after_trailing_semicolon(spark, ending):
    assert (
        run_select(Tables(spark, ""), f"SELECT '; -- kept'{ending}").first()[0]
        == "; -- kept"
    )


@pytest.mark.parametrize(
    ("statement", "error"),
    [
        ("SELECT nothing FROM asset_ids", AnalysisException),
        ("SELECT * FROM asset_ids WHERE asset_id = :unbound", AnalysisException),
        ("DROP TABLE asset_ids", ParseException),
    ],
)
def test_invalid_statement_raises(spark, data_dir, statement, error):
    with pytest.raises(error):
        run_select(Tables(spark, data_dir), statement)


def test_cli_run_date_defaults_to_today():
    def parse_run_date(*options):
        return (
            cli.build_parser()
            .parse_args(["holding_trends", "tables", *options])
            .run_date
        )

    assert today() <= parse_run_date() <= today()
    assert parse_run_date("--run-date", "2025-06-30") == date(2025, 6, 30)


def test_cli_sets_calendar_pair_and_null_threshold(spark, tmp_path):
    days = [date(2025, 3, 3), date(2025, 3, 4)]
    input_dir = write_tables(
        tmp_path / "tables",
        asset_ids=[asset(1, "FULL"), asset(2, "HALF")],
        price_bars=[
            bar("FULL", days[0], 5),
            bar("HALF", days[0], 6),
            bar("HALF", days[1], None),
        ],
        fx_rates=[rate("EURSEK=X", days[0], 11), rate("EURUSD=X", days[1], 1)],
    )
    options = ["--calendar-pair", "EURSEK=X", "--max-null-share", "0.4"]

    cli.main(
        ["eur_prices", input_dir, *options, "--result", str(tmp_path / "prices")], spark
    )

    prices = pq.read_table(tmp_path / "prices").select(
        ["asset_id", "report_date", "price_eur"]
    )
    assert_rows(prices, [(1, days[0], 5)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_passes_options_to_job(spark, data_dir, tmp_path):
    filters = "--assets 6 3 --start-date 2024-12-28 --end-date 2025-01-03".split()
    output = ["--result", str(tmp_path / "rows")]

    cli.main(
        ["scan_table", data_dir, "--table", "asset_transactions", *filters, *output],
        spark,
    )

    days = {date(2024, 12, 28) + timedelta(offset) for offset in range(7)}
    assert set(pq.read_table(tmp_path / "rows")["txn_seq"].to_pylist()) == {
        row["txn_seq"]
        for row in reference_rows("finite_ledger", data_dir)
        if row["asset_id"] in (3, 6) and row["trade_date"] in days
    }


def test_cli_runs_sql(spark, data_dir, capsys):
    statement = "SELECT asset_name FROM asset_ids WHERE ticker = :ticker"

    cli.main(["sql", data_dir, statement, "--bind", "ticker", "BIG"], spark)

    assert "Big id" in capsys.readouterr().out
