"""Test the daily close against the other jobs' reference results on manually cleaned tables."""

import csv

import pyarrow.parquet as pq
import pytest

from ledgerfold.plans import close
from ledgerfold.sources.files import write_text_files
from tests.builders import read_tables, write_tables

TREND_COLUMNS = ("quote_date", "close_price", "ma_20", "ma_50", "ma_200")


def write_filtered_tables(source_dir, target_dir, predicate):
    tables = read_tables(source_dir).items()
    return write_tables(
        target_dir, **{name: list(filter(predicate, rows)) for name, rows in tables}
    )


def run_daily_close(spark, data_dir):
    return close.daily_close(spark, data_dir, output_dir=f"{data_dir}/close")


def test_only_successful_run_replaces_published_output(spark, tmp_path, monkeypatch):
    def run_close(run_date):
        close.daily_close(spark, input_dir, run_date=run_date, output_dir=output_dir)
        return close.published_close(spark, output_dir, run_date)

    def fail_on_output_write(chunks, target_dir, endings):
        if target_dir.startswith(str(output_dir)):
            raise OSError("the storage is full")
        return write_text_files(chunks, target_dir, endings)

    input_dir = write_tables(tmp_path / "tables")
    output_dir = tmp_path / "close"
    with pytest.raises(ValueError, match="not a real date"):
        run_close("2025-02-30")
    assert not output_dir.exists()
    first_run = run_close("2025-03-03")
    second_run = run_close("2025-03-03")
    monkeypatch.setattr(close, "write_text_files", fail_on_output_write)
    with pytest.raises(OSError, match="full"):
        run_close("2025-03-03")

    assert (
        first_run
        != second_run
        == close.published_close(spark, output_dir, "2025-03-03")
    )
    assert close.published_close(spark, output_dir, "2025-03-04") is None
