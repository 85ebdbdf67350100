"""The files that report runs leave behind."""

import csv
import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from ledgerfold.definitions import build_sql_definition
from ledgerfold.plans import quality, requests, trends
from ledgerfold.sources.files import write_text_files
from tests.builders import write_tables
from tests.comparison import reference_rows, group_rows

RUN_TIMESTAMP = "20260102_030405"


def read_csv(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def read_gzipped_csv(path):
    with gzip.open(path, "rt", encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def parse_numbers(cells):
    return [None if cell in ("", None) else float(cell) for cell in cells]


HUGE_PORTFOLIO = range(-100, 4_400)


def test_text_that_is_cut_off_never_becomes_a_file(spark, tmp_path):
    pieces = spark.range(0, 3, 1, 1).selectExpr(
        "IF(id < 2, 'whole', 'cut') AS stem", "id = 1 AS is_last", "string(id) AS text"
    )

    with pytest.raises(PythonException, match="cut off"):
        write_text_files(pieces, str(tmp_path), {"text": ".txt"})

    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "whole.txt": "01"
    }


@pytest.mark.parametrize("assets_per_file", [1_000, 2])
def test_trends_are_written_to_one_file_per_owner(
    spark, data_dir, tmp_path, assets_per_file
):
    options = {"start_date": "2025-12-01", "run_date": "2025-12-20", "periods": [1, 3]}
    options |= {
        "output_dir": tmp_path,
        "stamp": RUN_TIMESTAMP,
        "assets_per_file": assets_per_file,
    }
    series = trends.holding_trends(spark, data_dir, owners=[4, 5], **options)

    order = [("asset_id", "ascending"), ("quote_date", "ascending")]
    owners = group_rows(series.toArrow().sort_by(order).to_pylist(), "owner_id")
    assert len(owners) == 2
    for owner, rows in owners.items():
        paths = (tmp_path / f"owner_{owner}").rglob(f"Trends_{RUN_TIMESTAMP}.csv.gz")
        files = list(map(read_gzipped_csv, paths))
        assert (len(files) == 1) == (assets_per_file > 2)
        assert {",".join(file[0]) for file in files} == {
            "asset_id,asset_name,quote_date,close_price,ma_1,ma_3"
        }
        lines = sorted(
            (line for file in files for line in file[1:]), key=lambda line: int(line[0])
        )
        assert all("2025-12-01" <= line[2] < "2025-12-20" for line in lines)
        assert [[*line[:3], *parse_numbers(line[3:])] for line in lines] == [
            [str(row["asset_id"]), row["asset_name"] or "", str(row["quote_date"])]
            + [row["close_price"], row["close_price"], row["ma_3"]]
            for row in rows
        ]


@pytest.mark.parametrize("job", [trends.holding_trends, trends.moving_averages])
def test_a_period_below_one_is_refused(spark, data_dir, job):
    with pytest.raises(ValueError, match="at least 1"):
        job(spark, data_dir, periods=[20, 0])


def test_rejected_requests_are_reported_with_the_reason(spark, tmp_path):
    folder = write_tables(
        tmp_path / "tables",
        report_requests=[
            {"request_id": 1, "owner_id": 1},
            {"request_id": 2},
            {
                "request_id": 3,
                "owner_id": 1,
                "start_date": "2025-03-02",
                "end_date": "2025-03-01",
            },
            {"request_id": 4, "owner_id": 1, "ma_periods": [20, None]},
        ],
    )

    def reasons(job):
        job(spark, folder, output_dir=tmp_path / job.__name__)
        files = (tmp_path / job.__name__ / "rejected_requests").glob("*.csv")
        return {int(line[0]): line[2] for path in files for line in read_csv(path)[1:]}

    no_owner = {2: "owner_id is missing"}
    assert reasons(requests.scan_transactions) == no_owner | {
        3: "end_date is before start_date"
    }
    assert reasons(requests.requested_trends) == no_owner | {
        4: "a period is missing or below 1"
    }


def test_every_ledger_row_is_either_accepted_or_quarantined(spark, data_dir, tmp_path):
    quality.ledger_validation(spark, data_dir, output_dir=tmp_path / "checked")

    accepted, quarantined = (
        pq.read_table(tmp_path / "checked" / f"verdict={verdict}")[
            "txn_seq"
        ].to_pylist()
        for verdict in ("accepted", "quarantine")
    )
    errors = group_rows(reference_rows("ledger_validation", data_dir), "severity")[
        "error"
    ]
    assert set(quarantined) == {row["txn_seq"] for row in errors}
    assert sorted(accepted + quarantined) == sorted(
        row["txn_seq"] for row in reference_rows("finite_ledger", data_dir)
    )
