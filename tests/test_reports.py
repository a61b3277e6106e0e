"""Tests for the reports that queries write as side outputs, and for reading external files."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from bounceback.definitions import LABEL
from bounceback.operators.ingest import filter_by_folder
from bounceback.plans import layout
from bounceback.plans.explanation import explain_model, show_importance_table
from bounceback.plans.ingest import load_encounters
from bounceback.plans.training import train_and_compare
from bounceback.queries import explanation, modelling, rates, records
from bounceback.sources.scratch import get_scratch_dir
from bounceback.sources.tables import read_table
from tests.support import (
    as_pandas,
    assert_same_rows,
    read_csv_lines,
    roc_auc,
    read_pandas_table,
)


@pytest.fixture
def run_and_read(spark, data_dirs):
    """Run a query and return its result with the rows of the named CSV report that it wrote."""
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)

    def run_query(query, file_name, *args):
        existing_paths = set(scratch_dir.glob(f"*/{file_name}"))
        result_pdf = as_pandas(query(spark, data_dirs["learnable"], *args))
        (report_path,) = set(scratch_dir.glob(f"*/{file_name}")) - existing_paths
        return result_pdf, list(csv.DictReader(read_csv_lines(report_path)))

    return run_query


def test_stratified_split_writes_summary(run_and_read):
    result_pdf, report = run_and_read(modelling.stratified_split, layout.SPLIT_SUMMARY)
    expected = result_pdf.groupby("split")[LABEL].agg(["size", "mean"])
    assert len(report) == 2
    for row in report:
        actual = int(row["n"]), float(row["positive_rate"])
        assert actual == pytest.approx(tuple(expected.loc[row["split"]]))


def test_backtest_report_covers_every_year(run_and_read):
    result_pdf, report = run_and_read(
        modelling.temporal_backtest, layout.VALIDATION_METRICS
    )
    counts_by_year = {int(row["admit_year"]): int(row["n"]) for row in report}
    assert counts_by_year == result_pdf["admit_year"].value_counts().to_dict()


def test_explain_model_writes_top_features(run_and_read):
    result_pdf, report = run_and_read(
        explanation.explain_model, layout.LEADING_FEATURES
    )
    ranked_pdf = result_pdf.sort_values(
        ["mean_abs_shap", "feature"], ascending=[False, True]
    )
    assert [row["feature"] for row in report] == ranked_pdf["feature"][:20].tolist()


def test_dashboard_overview_writes_outcome_counts(run_and_read):
    result_pdf, report = run_and_read(rates.dashboard_overview, "outcomes.csv")
    assert {row["outcome"]: int(row["encounters"]) for row in report} == {
        "No readmission": result_pdf["no_readmissions"][0],
        "30-day readmission": result_pdf["readmissions"][0],
    }


def test_search_export_is_named_after_source_table(run_and_read):
    result_pdf, report = run_and_read(
        records.search_and_export, "encounters_preview.csv"
    )
    assert report and [row["id"] for row in report] == sorted(result_pdf["id"])


def test_load_encounters_is_idempotent(spark, data_dirs, tmp_path):
    lines_df = filter_by_folder(
        read_table(spark, data_dirs["awkward"], "export_lines"), "encounters"
    )

    def load_and_count():
        load_encounters(lines_df, str(tmp_path))
        return {
            path.name: spark.read.parquet(str(path)).count()
            for path in tmp_path.iterdir()
        }

    row_counts = load_and_count()
    assert all(row_counts.values()) and load_and_count() == row_counts


def test_importance_table_is_ranked_or_falls_back_to_preview(spark, tmp_path):
    def get_displayed_rows(header):
        path = tmp_path / f"{header}.csv"
        path.write_text(f"{header}\n" + "".join(f"f{i},{i}\n" for i in range(150)))
        return sorted(show_importance_table(spark, str(path)).collect())

    assert [row.feature for row in get_displayed_rows("Name,Mean_SHAP")] == [
        f"f{149 - i}" for i in range(20)
    ]
    assert get_displayed_rows("Name,gain") == [(i + 1, f"f{i}", i) for i in range(100)]
