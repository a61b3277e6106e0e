"""Tests that approximate results are within their error bounds of exact Python references."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bounceback.definitions import FEATURES, KEY, LABEL, NUMERIC_FEATURES
from bounceback.models.attribution import feature_importance, sampled_shap_importance
from bounceback.models.trees import TreeModel
from bounceback.models.what_if import add_permuted_columns
from bounceback.operators.sketches import binned_ranking_metrics
from bounceback.operators.uncertainty import bootstrap_auc
from bounceback.queries import estimates, evaluation_sql, explanation_sql, inputs
from tests.support import (
    as_pandas,
    assert_same_rows,
    index_by_key,
    pairwise_concordance,
    roc_auc,
    run_sql,
    read_pandas_table,
)

parametrize_datasets = pytest.mark.parametrize("tables", ["awkward", "sf0.1"])


def delong_std_error(labels, scores):
    concordance = pairwise_concordance(labels, scores)
    placements = concordance.mean(axis=0), concordance.mean(axis=1)
    return math.sqrt(sum(values.var(ddof=1) / len(values) for values in placements))


def assert_interval_matches_delong(interval, predictions):
    labels = predictions[LABEL]
    scores = predictions["proba"]
    assert (interval.n, interval.roc_auc) == pytest.approx(
        (len(predictions), roc_auc(labels, scores))
    )
    if labels.value_counts().min() >= 50:
        std_error = delong_std_error(labels, scores)
        assert interval.std_error == pytest.approx(std_error, rel=0.3)
        for margin in (
            interval.roc_auc - interval.ci_low,
            interval.ci_high - interval.roc_auc,
        ):
            assert std_error <= margin <= 3.2 * std_error


@parametrize_datasets
def test_approx_distinct_patients_is_within_five_percent(spark, data_dirs, tables):
    encounters = read_pandas_table(data_dirs[tables], "encounters").dropna(
        subset=["organization", "start_time"]
    )
    patients_by_group = {}
    for org, time, patient in encounters[
        ["organization", "start_time", "patient"]
    ].to_numpy():
        for key in ((org, time.year), (org, None), (None, time.year), (None, None)):
            patients_by_group.setdefault(key, []).append(patient)
    rows = estimates.approx_distinct_patients(spark, data_dirs[tables]).collect()
    assert len(rows) == len(patients_by_group)
    for org, year, n_encounters, n_patients in rows:
        assert n_encounters == len(patients_by_group[org, year])
        assert n_patients == pytest.approx(
            len(set(patients_by_group[org, year])), rel=0.05, abs=2
        )


@parametrize_datasets
def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, data_dirs, tables
):
    cohort = read_pandas_table(data_dirs[tables], "study_cohort")
    rows = estimates.approx_feature_quantiles(spark, data_dirs[tables]).collect()
    assert len(rows) == 2 * len(NUMERIC_FEATURES) * 7
    for label, feature, pct, n, quantile in rows:
        values = cohort.loc[cohort[LABEL] == label, feature].dropna()
        ranks = np.flatnonzero(np.sort(values) == quantile) + 1
        assert n == len(values)
        assert np.abs(ranks - n * pct / 100).min() <= 0.001 * n + 1


@parametrize_datasets
def test_approx_frequent_values_includes_frequent_and_excludes_rare(
    spark, data_dirs, tables
):
    encounters = read_pandas_table(data_dirs[tables], "encounters")
    actual = as_pandas(estimates.approx_frequent_values(spark, data_dirs[tables]))
    for column in ("patient", "organization", "payer", "reasondescription"):
        frequencies = encounters[column].value_counts() / len(encounters)
        reported = actual[actual["column_name"] == column].set_index("item")[
            "estimated_count"
        ]
        assert set(frequencies.index[frequencies >= 0.01]) <= set(reported.index)
        assert set(reported.index) <= set(frequencies.index[frequencies >= 0.008])
        assert (
            reported / len(encounters) - frequencies[reported.index]
        ).abs().max() <= 0.002


@pytest.mark.parametrize("tables", ["awkward", "one-class", "sf0.1"])
def test_binned_metrics_are_close_to_exact_metrics(spark, data_dirs, tables):
    columns = ("model", "n", "positives", "roc_auc", "pr_auc")
    exact = index_by_key(
        run_sql(data_dirs[tables], evaluation_sql.MODEL_METRICS), *columns
    )
    assert index_by_key(
        estimates.approx_ranking_metrics(spark, data_dirs[tables]), *columns
    ) == {
        model: (
            n,
            positives,
            pytest.approx(roc, abs=0.002),
            pytest.approx(pr, abs=0.01),
        )
        for model, (n, positives, roc, pr) in exact.items()
    }


def test_binned_metrics_fall_back_to_exact_for_clustered_scores(spark):
    predictions = spark.range(100).selectExpr(
        "'crowded' AS model", "0.3d + id * 1e-12 AS proba", f"int(id >= 80) AS {LABEL}"
    )
    assert binned_ranking_metrics(predictions, ["model"]).first() == (
        "crowded",
        100,
        20,
        1.0,
        1.0,
    )


def test_binned_metrics_meet_tolerance_for_ten_million_positives_in_one_pass(
    spark, monkeypatch
):
    monkeypatch.delattr("bounceback.operators.sketches.ranking_metrics")
    predictions = spark.range(300_000).selectExpr(
        "'any' AS model",
        f"int(id % 12 = 0) AS {LABEL}",
        f"1 / (1 + exp(randn(1) - {LABEL})) AS proba",
    )
    tolerance = 0.1 / math.sqrt(10_000_000)
    estimate = binned_ranking_metrics(predictions, ["model"], tolerance, 1.0).first()
    pdf = as_pandas(predictions)
    mean_rank = pdf["proba"].rank()[pdf[LABEL] == 1].mean()
    exact = (mean_rank - (estimate.positives + 1) / 2) / (
        estimate.n - estimate.positives
    )
    assert abs(estimate.roc_auc - exact) <= tolerance


def test_bootstrap_intervals_agree_with_delong(spark, data_dirs):
    predictions = as_pandas(inputs.cases(spark, data_dirs["learnable"])).assign(
        all="all"
    )
    groups = {
        (model, dimension, group): group_pdf
        for dimension in ("all", "gender", "race")
        for (model, group), group_pdf in predictions.groupby(["model", dimension])
        if len(group_pdf) >= 10 and group_pdf[LABEL].nunique() == 2
    }
    intervals = estimates.bootstrap_auc_intervals(
        spark, data_dirs["learnable"]
    ).collect()
    assert sorted(interval[:3] for interval in intervals) == sorted(groups)
    for interval in intervals:
        assert_interval_matches_delong(interval, groups[interval[:3]])


def test_chunked_bootstrap_is_deterministic_across_partitionings(
    spark, data_dirs, as_if_large
):
    predictions = inputs.cases(spark, data_dirs["sf0.01"]).where("model = 'boosted'")
    intervals = bootstrap_auc(predictions, ["model"], stretch=100)
    assert_interval_matches_delong(intervals.first(), as_pandas(predictions))
    assert_same_rows(
        bootstrap_auc(predictions.repartition(5), ["model"], stretch=100), intervals
    )


def test_approx_shap_importance_is_exact_for_small_cohort(spark, data_dirs):
    exact = run_sql(data_dirs["awkward"], explanation_sql.FEATURE_IMPORTANCE)
    actual = estimates.approx_shap_importance(spark, data_dirs["awkward"]).toArrow()
    assert_same_rows(actual.drop("n_rows"), exact.drop("importance"))
    assert set(actual["n_rows"].to_pylist()) == {160}


def test_sampled_shap_importance_is_close_to_exact(spark, data_dirs):
    cohort = inputs.cohort(spark, data_dirs["sf0.1"])
    model = TreeModel.load(spark, data_dirs["sf0.1"])
    exact = index_by_key(feature_importance(model, cohort), "feature", "mean_abs_shap")
    sampled = sampled_shap_importance(model, cohort, 0.15, 0.01, first_sample=500)
    actual = index_by_key(sampled, "feature", "mean_abs_shap")
    assert actual != exact and actual == pytest.approx(exact, rel=0.15, abs=0.01)


def test_permuted_columns_are_uncorrelated_global_permutations(spark):
    df = spark.range(3000).select("id", F.col("id").cast("string").alias(KEY))
    permuted = as_pandas(add_permuted_columns(df, "id", 3000, shuffles=2, seed=1)).drop(
        columns=KEY
    )
    assert all(sorted(permuted[name]) == list(range(3000)) for name in permuted)
    assert np.abs(permuted.corr() - np.eye(3)).max(axis=None) < 0.07


def test_permutation_importance_matches_numpy_reference(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    rng = np.random.default_rng(3)
    cohort = read_pandas_table(data_dir, "study_cohort").dropna(subset=LABEL)
    shuffled = [
        cohort.assign(
            **{feature: rng.permutation(cohort[feature])},
            feature=feature,
            shuffle=repeat,
        )
        for feature in FEATURES
        for repeat in range(3)
    ]
    table = pa.table(pd.concat([cohort.assign(feature="none", shuffle=0), *shuffled]))
    scored = as_pandas(
        TreeModel.load(spark, data_dir).score(spark.createDataFrame(table))
    )
    runs = scored.groupby(["feature", "shuffle"])[[LABEL, "proba"]]
    mean_aucs = (
        runs.apply(lambda run: roc_auc(run[LABEL], run["proba"]))
        .groupby("feature")
        .mean()
    )

    actual = as_pandas(estimates.permutation_importance(spark, data_dir)).set_index(
        "feature"
    )
    assert sorted(actual.index) == sorted(FEATURES)
    assert np.allclose(actual["baseline_auc"], mean_aucs["none"], atol=1e-12)
    assert np.allclose(
        actual["auc_drop"], actual["baseline_auc"] - actual["permuted_auc"]
    )
    errors = actual["permuted_auc"] - mean_aucs[actual.index]
    assert (
        errors.abs().max()
        < 0.4 / math.sqrt(cohort[LABEL].sum())
        < actual["auc_drop"].max()
    )


def test_permutation_importance_is_null_for_single_class(spark, data_dirs):
    actual = estimates.permutation_importance(spark, data_dirs["one-class"])
    assert index_by_key(actual, *actual.columns) == dict.fromkeys(
        FEATURES, (None, None, None)
    )
