import csv

import pytest

from growthlens import cli
from growthlens.jobs.catalog import discover_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(awkward_dir, tmp_path):
    output_dir = tmp_path / "mrr"
    options = ["--first", "2024-02-01", "--last", "2024-03-01", "--format", "csv"]
    cli.main(["monthly_mrr", awkward_dir, *options, "--save", str(output_dir)])
    lines_per_file = [
        file.read_text().splitlines() for file in output_dir.glob("part-*")
    ]
    months = [row["month"] for lines in lines_per_file for row in csv.DictReader(lines)]
    assert sorted(months) == ["2024-02-01", "2024-03-01"]


@pytest.mark.parametrize(
    "flags, expected", [([], "latest_date"), (["--explain"], "Scan parquet")]
)
def test_prints_result_or_query_plan(awkward_dir, capsys, flags, expected):
    cli.main(["latest_inventory_report", awkward_dir, *flags])
    assert expected in capsys.readouterr().out
