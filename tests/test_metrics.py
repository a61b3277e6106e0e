"""Tests for metrics and audits on hand-computed examples and externally produced tables."""

import csv

import pytest

from bounceback.definitions import LABEL
from bounceback.functions.numbers import predict_above, predict_at
from bounceback.operators import roles
from bounceback.operators.calibration import (
    apply_calibration,
    fit_calibration,
    count_outcomes_by_score,
)
from bounceback.operators.classification import confusion_counts
from bounceback.operators.fairness import bias_audit, fairness_metrics
from bounceback.operators.ranking import ranking_metrics
from bounceback.plans.audits import report_fairness
from bounceback.plans.dashboard import publish_curves
from bounceback.queries import fairness_sql, inputs
from bounceback.sources.csv_files import write_csv
from bounceback.sources.tables import create_small_df
from tests.support import (
    assert_same_rows,
    index_by_key,
    read_csv_lines,
    run_sql,
    settings,
)


@pytest.fixture
def tied_cases(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0)]
    schema = {"model": "string", "proba": "double", LABEL: "int"}
    return create_small_df(spark, [("m", *row) for row in rows], schema)


def make_string_df(spark, columns, *rows):
    return create_small_df(spark, rows, dict.fromkeys(columns, "string"))


def test_roc_auc_counts_ties_as_half_and_pr_auc_is_not_interpolated(tied_cases):
    metrics = ranking_metrics(tied_cases).first()
    assert (metrics.roc_auc, metrics.pr_auc) == pytest.approx((13 / 18, 34 / 45))


def test_confusion_counts_with_inclusive_and_exclusive_threshold(tied_cases):
    assert confusion_counts(tied_cases, predict_at("proba")).first() == (2, 2, 1, 1)
    assert confusion_counts(tied_cases, predict_above("proba")).first() == (2, 1, 1, 2)


def test_fitted_calibration_applies_to_new_scores(spark, tied_cases):
    expected = {0.0: 0.0, 0.29: 0.0, 0.3: 0.5, 0.85: 0.5, 1.0: 1.0, None: None}
    rows = [*[("m", score) for score in expected], ("unknown model", 0.7)]
    scores = create_small_df(spark, rows, {"model": "string", "proba": "double"})
    calibration = fit_calibration(count_outcomes_by_score(tied_cases))
    assert index_by_key(
        apply_calibration(scores, calibration), "proba", "calibrated"
    ) == expected | {0.7: None}


def test_calibration_is_independent_of_partitioning(spark, data_dirs):
    outcomes = count_outcomes_by_score(inputs.cases(spark, data_dirs["sf0.01"]))
    single_partition_result = fit_calibration(outcomes).toArrow()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(fit_calibration(outcomes), single_partition_result)


def test_subgroup_rates_are_null_for_zero_denominator(spark):
    counts_by_group = {"large": (3, 5, 1, 11), "all negative": (0, 0, 0, 4)}
    outcomes = [(1, 1), (0, 1), (1, 0), (0, 0)]
    rows = [
        (race, *outcome)
        for race, counts in {**counts_by_group, None: (1, 1, 1, 1)}.items()
        for outcome, count in zip(outcomes, counts, strict=True)
        for _ in range(count)
    ]
    predictions = create_small_df(
        spark, rows, {"race": "string", LABEL: "int", "predicted": "int"}
    )
    report = fairness_metrics(predictions, {"Race": "race"})
    assert index_by_key(
        report, "group", "n", "accuracy", "precision", "tpr", "fnr", "fpr", "tnr"
    ) == {
        "large": (20, 14 / 20, 3 / 8, 3 / 4, 1 / 4, 5 / 16, 11 / 16),
        "all negative": (4, 1.0, None, None, None, 0.0, 1.0),
    }


def test_bias_audit_suppresses_rates_for_groups_under_ten_rows(spark):
    rows = [("nine", None, 50, 0, 0.2)] * 9 + [("ten", None, 50, 0, 0.5)] * 10
    schema = {"race": "string", "gender": "string", "age_at_admit": "int", LABEL: "int"}
    audit = bias_audit(create_small_df(spark, rows, {**schema, "proba": "double"}))
    metric_cols = ("n", "roc_auc", "false_negative_rate", "false_positive_rate", "note")
    assert index_by_key(audit, "group", *metric_cols) == {
        "nine": (9, None, None, None, "sample too small (<10) for a reliable estimate"),
        "ten": (10, None, 0.0, 1.0, None),
        "40-64": (19, None, 0.0, 0.526, None),
    }


def test_publish_curves_writes_sorted_csv_and_preview(spark, data_dirs, tmp_path):
    curves = publish_curves(inputs.cases(spark, data_dirs["awkward"]), str(tmp_path))
    lines = read_csv_lines(tmp_path / "curves.csv")
    points = [(row["model"], -float(row["threshold"])) for row in csv.DictReader(lines)]
    assert points == sorted(points) and len(points) == curves.count() > 100
    assert read_csv_lines(tmp_path / "curves_preview.csv") == lines[:101]


def test_non_numeric_labels_are_dropped(spark):
    labels = ["1", "0", "1.0", "x", "NaN", None]
    holdout = make_string_df(
        spark, ["y", "target"], *[("0", label) for label in labels]
    )
    assert index_by_key(roles.filter_valid_labels(holdout), "target", LABEL) == {
        "1": 1,
        "0": 0,
        "1.0": 1,
    }


def test_holdout_requires_label_and_demographic_columns(spark):
    holdout = make_string_df(spark, ["income"], ["1"])
    with pytest.raises(ValueError, match="No label column"):
        roles.filter_valid_labels(holdout)
    with pytest.raises(ValueError, match="No gender, race or age column"):
        roles.demographic_dimensions(holdout)


@pytest.mark.parametrize(
    "groups", [{"40": "35-49", "old": None}, {"young": "young", "old": "old"}]
)
def test_ages_are_bucketed_unless_all_are_non_numeric(spark, groups):
    holdout = make_string_df(spark, ["Age"], *zip(groups))
    grouped = holdout.withColumn(
        "group", roles.demographic_dimensions(holdout)["Age Group"]
    )
    assert index_by_key(grouped, "Age", "group") == groups


def test_fairness_job_resolves_column_aliases(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    holdout_path = str(tmp_path / "in")
    output = str(tmp_path / "out")
    aliases = {LABEL: "target", "gender": "Sex", "age_at_admit": "age_years"}
    renamed = inputs.cohort(spark, data_dir).withColumnsRenamed(aliases)
    write_csv(renamed, holdout_path)
    report = report_fairness(spark, data_dir, holdout_path, output)
    assert_same_rows(report, run_sql(data_dir, fairness_sql.FAIRNESS_REPORT))
    groups = [line[:2] for line in csv.reader(read_csv_lines(output)[1:])]
    assert groups == sorted(groups)

    write_csv(renamed.drop("race"), holdout_path)
    report = report_fairness(spark, data_dir, holdout_path, output)
    assert {row.dimension for row in report.collect()} == {"Gender", "Age Group"}


def test_unpivot_metrics_detects_columns_by_name(spark):
    report = make_string_df(
        spark, ["RACE", "n", "Recall", "Miss Rate"], ["white ", "3", "0.5", "n/a"]
    )
    assert index_by_key(
        roles.unpivot_metrics(report), "metric", "dimension", "group", "metric_value"
    ) == {
        "Recall": ("RACE", "white ", 0.5),
        "Miss Rate": ("RACE", "white ", None),
    }


def test_top_features_drops_invalid_rows_and_breaks_ties_by_name(spark):
    rows = [
        ("b", "0.5000000000001"),
        ("a", "0.5"),
        (None, "9"),
        ("c", "high"),
        ("d", "0"),
    ]
    ranked = roles.top_features(make_string_df(spark, ["Name", "SHAP value"], *rows))
    assert index_by_key(ranked, "feature_rank", "feature") == {1: "a", 2: "b", 3: "d"}
