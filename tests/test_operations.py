"""Test the CLI, directory handling and query plan structure."""

import re
from pathlib import Path

import pytest

from ampyard import catalog, cli
from ampyard.sources import storage
from ampyard.sources.tables import write_tables
from tests.support.rows import assert_same_rows, run_query, read_rows

JOBS = catalog.discover_jobs()


def test_cli_runs_job_and_leaves_no_scratch_tables(
    spark, awkward_dir, tmp_path, settings, scratch_tables
):
    settings({"spark.sql.session.timeZone": "UTC"})
    output_args = [
        "--output",
        str(tmp_path),
        "--result",
        str(tmp_path / "result.parquet"),
    ]
    cli.main(["price_upsert", "--input", awkward_dir, *output_args])
    assert_same_rows(
        read_rows(tmp_path, "result"),
        run_query(awkward_dir, catalog.get_reference_queries()["price_upsert"]),
    )
    assert read_rows(tmp_path, "station_prices")
    assert not scratch_tables()


@pytest.mark.parametrize("name", [None, *JOBS])
def test_cli_prints_help_for_every_job(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"] if name else ["--help"])
    assert ("--input" if name else "plan_tick") in capsys.readouterr().out


def test_documentation_lists_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE)) == sorted(JOBS)


def test_write_tables_is_atomic(spark, tmp_path):
    output_dir = str(tmp_path / "state")
    failing_df = spark.range(1).selectExpr(
        "cast(raise_error('made-up failure') AS long) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_tables(output_dir, {"good": spark.range(3), "bad": failing_df})
    assert not Path(output_dir).exists()

    assert write_tables(output_dir, {"good": spark.range(3)})["good"].count() == 3
    with pytest.raises(FileExistsError):
        write_tables(output_dir, {"good": spark.range(5)})


def test_materialize_requires_shared_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "spark.ampyard.never.set")
    with pytest.raises(RuntimeError, match="all executors"):
        storage.materialize(spark.range(1))


def get_physical_plan(spark, input_dir, job_name, capsys):
    JOBS[job_name](spark, input_dir).explain("formatted")
    return capsys.readouterr().out
