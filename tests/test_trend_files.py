"""Trend files contain each owner's complete price series and are gzip-compressed."""

import csv
import gzip
import io
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgerfold.operators import joins
from ledgerfold.plans import close, trends
from ledgerfold.settings import RUN_DATE, START_DATE
from ledgerfold.sources import files
from ledgerfold.workspace import shared_folder
from tests.builders import asset, bar, rate, trade, write_tables

pytestmark = pytest.mark.usefixtures("alone")

DAYS = [START_DATE + timedelta(offset) for offset in range(120)]
# Asset names and prices are synthetic test data.
ASSET_NAMES = {1: "Common fund", 2: 'Rare, "odd"\nfund', 3: "Ärtig Oyj"}
ASSETS_BY_OWNER = {7: [1, 2, 3], 8: [1]}


def make_close_price(asset_id, quote_date):
    return 50.0 + asset_id + (quote_date - START_DATE).days / 4


@pytest.fixture
def tables(tmp_path):
    holdings = [
        (owner_id, asset_id)
        for owner_id, asset_ids in ASSETS_BY_OWNER.items()
        for asset_id in asset_ids
    ]
    return write_tables(
        tmp_path / "tables",
        asset_transactions=[
            trade(seq, *holding, START_DATE, 1, 50.0, amount=50.0)
            for seq, holding in enumerate(holdings)
        ],
        asset_ids=[
            asset(asset_id, f"T{asset_id}", name=name)
            for asset_id, name in ASSET_NAMES.items()
        ],
        price_bars=[
            bar(f"T{asset_id}", day, make_close_price(asset_id, day))
            for asset_id in ASSET_NAMES
            for day in DAYS
        ],
        fx_rates=[rate("EURUSD=X", day, 1.1) for day in DAYS],
    )


def assert_whole_and_compressed(output_dir: Path):
    for owner_id, asset_ids in ASSETS_BY_OWNER.items():
        (path,) = (output_dir / f"owner_{owner_id}").glob("Trends*")
        csv_text = gzip.decompress(path.read_bytes()).decode()
        header, *rows = csv.reader(io.StringIO(csv_text, newline=""))
        assert path.name.endswith(".csv.gz") and path.stat().st_size < len(csv_text) / 3
        assert (
            ",".join(header)
            == "asset_id,asset_name,quote_date,close_price,ma_20,ma_50,ma_200"
        )
        assert [row[:4] for row in rows] == [
            [
                str(asset_id),
                ASSET_NAMES[asset_id],
                str(day),
                str(make_close_price(asset_id, day)),
            ]
            for asset_id in asset_ids
            for day in DAYS
        ]


def test_daily_close_publishes_compressed_trends(spark, tables, tmp_path):
    close.daily_close(spark, tables, output_dir=tmp_path / "close")

    published_dir = close.published_close(spark, tmp_path / "close", RUN_DATE)
    assert_whole_and_compressed(Path(published_dir, "owners"))


def test_broadcast_and_shuffled_series_are_written_to_same_file(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SERIES_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "POPULAR_SERIES_BYTES", 30_000)

    trends.holding_trends(spark, tables, output_dir=tmp_path / "trends")

    assert_whole_and_compressed(tmp_path / "trends")


def test_series_are_written_without_being_shuffled(
    spark, tables, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    writer_input_types = set()
    original_run_writers = files._run_writers

    def spy_run_writers(df, outcomes):
        writer_input_types.update(dict(df.dtypes).values())
        return original_run_writers(df, outcomes)

    monkeypatch.setattr(files, "_run_writers", spy_run_writers)

    trends.holding_trends(session, tables, output_dir=tmp_path / "trends")

    assert_whole_and_compressed(tmp_path / "trends")
    assert writer_input_types == {"string", "boolean", "bigint"}
    assert not list(Path(urlparse(shared_folder(session)).path).glob("scratch-*"))
