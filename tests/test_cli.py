import json
import re
from pathlib import Path

import pytest

from marketmill import cli
from marketmill.plans.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_and_docs_list_every_job():
    documented_jobs = re.findall(
        r"(?m)^\| `(\w+)`",
        Path(__file__).parents[1].joinpath("docs/jobs.md").read_text(),
    )
    assert sorted(documented_jobs) == sorted(JOBS)
    assert set(JOBS) <= set(cli.build_parser().format_help().split())


def test_prints_job_result(sample_source, capsys):
    cli.main(["top_categories", sample_source, "--n", "2"])
    header, *rows = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert "total_revenue" in header and len(rows) == 2


@pytest.mark.parametrize(
    ("name", "file_format"), [("matrix", "parquet"), ("matrix.csv", "csv")]
)
def test_save_writes_result_and_fails_if_path_exists(
    spark, sample_source, tmp_path, name, file_format
):
    args = ["retention_matrix", sample_source, "--save", str(tmp_path / name)]
    cli.main(args)
    saved_df = spark.read.load(str(tmp_path / name), file_format, header=True)
    assert saved_df.count() == JOBS["retention_matrix"](spark, sample_source).count()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(args)
