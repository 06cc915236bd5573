import pytest

from clanlens import cli
from clanlens.catalog import JOBS
from clanlens.sources.store import TableStore
from tests import made_up


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_ingested_csv_is_readable_by_downstream_jobs(tmp_path, capsys):
    rows = [made_up.clan(1, clan_points="5"), made_up.clan(2, clan_points="70")]
    files = {"a.csv": [made_up.HEADER, *map(made_up.csv_record, rows)]}
    source_dir = made_up.write_csv_files(tmp_path / "csv", files)

    cli.main(["csv_scan", source_dir, "--save", f"{tmp_path}/clans.parquet"])
    cli.main(["top_clans", str(tmp_path), "--k", "1"])

    stdout = capsys.readouterr().out
    assert "#C2" in stdout and "#C1" not in stdout


def test_stream_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    options = ["--out-dir", str(tmp_path), "--files-per-batch", "1"]
    cli.main(["stream_model_metrics", awkward_dir, *options])
    assert TableStore(spark, tmp_path).position() == 1
