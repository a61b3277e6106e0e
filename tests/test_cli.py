"""Test that the CLI dispatches to the jobs and reports errors clearly."""

import pyarrow.parquet as pq
import pytest

from bounceback.cli import main, discover_queries
from bounceback.plans import layout
from bounceback.sources.schemas import ENCOUNTER_HEADERS


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_jobs_run_end_to_end(run, data_dirs, tmp_path):
    input_dir = data_dirs["awkward"]
    dataset_path = tmp_path / "dataset.csv"
    model_path = tmp_path / layout.BOOSTED_MODEL
    holdout_path = tmp_path / layout.HOLDOUT
    run("dataset", input_dir, dataset_path)
    assert "logistic" in run(
        "train", dataset_path, tmp_path, "--trees", 2, "--depth", 2
    )
    assert "age_band" in run("audit", tmp_path)
    assert "Age Group" in run(
        "fairness", model_path, holdout_path, tmp_path / "fairness.csv"
    )
    run("explain", model_path, holdout_path, tmp_path)
    assert (tmp_path / layout.SHAP_RANKING).is_dir()
    assert "predicted" in run(
        "score", input_dir, model_path, tmp_path / "scores.parquet"
    )


def test_raw_files_can_be_loaded_and_searched(run, tmp_path):
    raw_dir = tmp_path / "files"
    raw_dir.mkdir()
    # Synthetic encounters.
    lines = [
        ",".join(ENCOUNTER_HEADERS.values()),
        "e1,,,p1,home,Sprain,1,",
        "e2,,,p1,home,Flu,2,",
    ]
    (raw_dir / "visits.csv").write_text("\n".join(lines))
    assert "visits.csv" in run("load", raw_dir, tmp_path)
    search_output = run("search", tmp_path, "encounters", "SPRAIN", tmp_path)
    assert "e1" in search_output and "e2" not in search_output
    assert "bigint" in run("infer", raw_dir, tmp_path / "typed.parquet")
    assert pq.read_table(tmp_path / "typed.parquet")[
        "TOTAL_CLAIM_COST"
    ].to_pylist() == [1, 2]


def test_runs_query_by_name_and_writes_output(run, data_dirs, tmp_path):
    assert "patients" in run(
        "query", "table_profile", data_dirs["awkward"], "--output", tmp_path
    )
    assert pq.read_table(tmp_path).num_rows == 6


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in discover_queries().values())


def test_reports_missing_input_without_traceback(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("dataset", tmp_path, tmp_path / "dataset.csv")
    assert exc_info.value.code == 1
    assert "There is no CSV file at" in capsys.readouterr().err
