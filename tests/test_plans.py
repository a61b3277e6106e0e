"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from bounceback.operators.ingest import validate_encounter_lines, filter_by_folder
from bounceback.queries import cohort, evaluation, explanation, rates
from bounceback.sources.sizing import BROADCAST_BYTES
from bounceback.sources.tables import read_table
from tests.support import assert_same_rows, settings

AUTO_BROADCAST_DISABLED = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cohort.admission_features,
        cohort.prior_utilization_windows,
        cohort.label_follow_up_status,
        cohort.care_episodes,
        rates.readmission_rates_by_demographics,
        evaluation.compare_models,
        evaluation.threshold_sweep,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(
    spark, data_dirs, as_if_large, plan_of, query
):
    plan = plan_of(query(spark, data_dirs["awkward"]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan
    )
    assert not re.search(r"Window.*\n.*Sort.*\n.*Exchange SinglePartition", plan)


def test_admission_features_prunes_columns_and_pushes_down_filters(
    spark, data_dirs, plan_of
):
    plan = plan_of(cohort.admission_features(spark, data_dirs["sf0.01"]))
    scans = re.findall(r"FileScan.*/(\w+)\.parquet.*ReadSchema: struct<(.*)>", plan)
    assert len(scans) == 6
    assert [columns for table, columns in scans if table == "conditions"] == [
        "encounter:string"
    ]
    assert sum("reasondescription" in columns for _, columns in scans) == 1
    assert "In(encounterclass, [emergency,inpatient])" in plan


def test_readmission_horizons_uses_one_scan_and_one_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(cohort.readmission_horizons(spark, data_dirs["sf0.01"]))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_shap_values_are_computed_without_a_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(explanation.tree_shap_values(spark, data_dirs["awkward"]))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_lines_are_shuffled_only_if_headers_exceed_broadcast_limit(
    spark, data_dirs, as_if_large, plan_of
):
    lines_df = filter_by_folder(
        read_table(spark, data_dirs["awkward"], "export_lines"), "encounters"
    )
    with settings(spark, AUTO_BROADCAST_DISABLED):
        shuffled_df = validate_encounter_lines(lines_df)
        assert "SortMergeJoin [file_name" in plan_of(shuffled_df)
        with settings(spark, {BROADCAST_BYTES.setting: "10000"}):
            broadcast_join_df = validate_encounter_lines(lines_df)
        assert "Exchange hashpartitioning" not in plan_of(broadcast_join_df)
        assert_same_rows(broadcast_join_df, shuffled_df)
