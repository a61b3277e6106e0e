"""Publish the tables for the dashboard's overview, performance and explorer pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.operators.admissions import select_index_admissions
from bounceback.operators.dataset import outcome_distribution
from bounceback.operators.explore import preview_rows, search_rows
from bounceback.operators.ranking import best_model, ranking_curves, ranking_metrics
from bounceback.operators.rates import overall_rate
from bounceback.sources.csv_files import write_and_reload_csv, write_csv
from bounceback.sources.reports import materialize_summary, read_metrics, write_metrics
from bounceback.sources.scratch import materialize
from bounceback.sources.tables import create_small_df

SEARCH_PREVIEW_ROWS = 500
CURVE_PREVIEW_ROWS = 100


def publish_overview(
    patients: DataFrame, encounters: DataFrame, cases: DataFrame, output_dir: str
) -> DataFrame:
    """One row of headline figures for the cohort and its best model. Writes ``outcomes.csv``."""
    spark = encounters.sparkSession
    (cohort_row, cohort_schema), (best_model_row, best_model_schema) = run_concurrently(
        spark,
        lambda: _collect_single_row(
            overall_rate(select_index_admissions(encounters), patients)
        ),
        lambda: _collect_single_row(best_model(ranking_metrics(cases, ["model"]))),
    )
    overview = create_small_df(
        spark, [(*cohort_row, *best_model_row)], cohort_schema | best_model_schema
    )
    write_csv(outcome_distribution(overview), f"{output_dir}/outcomes.csv")
    return overview


def publish_metrics(cases: DataFrame, path: str) -> DataFrame:
    """Write each model's ROC-AUC and average precision as JSON; return all its metrics."""
    metrics = materialize_summary(ranking_metrics(cases, ["model"]))
    write_metrics(metrics, path)
    return metrics.drop("roc_auc", "pr_auc").join(
        read_metrics(cases.sparkSession, path), "model"
    )


def publish_curves(cases: DataFrame, output_dir: str) -> DataFrame:
    """Write all curve points as ``curves.csv``, and the first as ``curves_preview.csv``."""
    curves = materialize(ranking_curves(cases, ["model"]))
    sort_keys = ["model", F.desc("threshold")]
    preview = preview_rows(curves, sort_keys, CURVE_PREVIEW_ROWS)
    run_concurrently(
        cases.sparkSession,
        lambda: write_csv(curves.orderBy(*sort_keys), f"{output_dir}/curves.csv"),
        lambda: write_csv(preview, f"{output_dir}/curves_preview.csv"),
    )
    return curves


def export_search(
    df: DataFrame,
    name: str,
    pattern: str,
    output_dir: str,
    order: Sequence[str] | None = None,
    limit: int = SEARCH_PREVIEW_ROWS,
) -> DataFrame:
    """Write the first ``search_rows`` matches to ``<name>_preview.csv`` and return its contents.

    Matches are sorted by ``order``, which defaults to all columns from left to right.
    """
    sort_keys = order or [df[index] for index in range(len(df.columns))]
    matches = preview_rows(search_rows(df, pattern), sort_keys, limit)
    return write_and_reload_csv(matches, f"{output_dir}/{name}_preview.csv")


def _collect_single_row(df: DataFrame) -> tuple[tuple, dict[str, str]]:
    return tuple(df.first()), dict(df.dtypes)
