"""Test that a hot key with a third of all rows is spread across tasks with AQE disabled."""

import pytest
from pyspark.sql import functions as F

from bounceback.definitions import KEY
from bounceback.operators.admissions import (
    attach_demographics,
    labelled_with_demographics,
)
from bounceback.operators.ordered import (
    OrderedGroups,
    add_running_aggregates,
    inclusive,
)
from bounceback.operators.rates import tallies_by_patient
from bounceback.operators.skew import HotKeys, salted_join
from bounceback.operators.utilization import days_before_admission, aggregate_history
from bounceback.sources.sizing import SKEWED_GROUP_ROWS, SMALL_INPUT_BYTES
from tests.support import as_pandas, assert_same_rows, settings

SIZE, TASKS = 30_000, 24


@pytest.fixture(autouse=True)
def many_plain_tasks(spark):
    conf = {
        SMALL_INPUT_BYTES.setting: "0",
        SKEWED_GROUP_ROWS.setting: "1000",
        "spark.sql.shuffle.partitions": str(TASKS),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


def make_skewed_df(spark, hot_key="0"):
    return spark.range(SIZE).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")


def assert_no_task_skew(df):
    """Assert that no final-stage task outputs far more rows than average, and return the rows."""
    result_pdf = as_pandas(df.withColumn("task", F.spark_partition_id()))
    assert result_pdf["task"].value_counts().max() < 2.5 * len(result_pdf) / TASKS
    return result_pdf


@pytest.mark.parametrize("position", ["id", "0"], ids=["distinct", "all-tied"])
def test_running_aggregates(spark, position):
    df = make_skewed_df(spark).withColumn("at", F.expr(position))
    ranked_df = add_running_aggregates(
        df, ["key"], ["at"], spread=["id"], rank=inclusive(F.sum, F.lit(1))
    )
    hot_rows = assert_no_task_skew(ranked_df).query("key == 0")
    assert sorted(hot_rows["rank"]) == list(range(1, SIZE // 3 + 1))


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", "0"), ("semi", "0"), ("left", "null")]
)
def test_salted_join(spark, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(SIZE).selectExpr("id - id % 2 AS key", "id AS detail")
    joined_df = salted_join(df, lookup_df, ["key"], spread=["id"], how=how)
    assert_no_task_skew(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "operator", [attach_demographics, labelled_with_demographics, tallies_by_patient]
)
def test_placeholder_patient_does_not_skew_patient_joins(spark, operator):
    admissions_df = make_skewed_df(spark).selectExpr(
        f"id AS {KEY}",
        "key AS patient_id",
        "timestamp_seconds(id) AS admit_time",
        "timestamp_seconds(id + 1) AS discharge_time",
    )
    patients_df = spark.range(SIZE).selectExpr("id", "date '1900-01-01' AS birthdate")
    result_pdf = assert_no_task_skew(operator(admissions_df, patients_df))
    assert result_pdf["patient_id"].nunique() == SIZE * 2 / 3 + 1


@pytest.mark.parametrize("position", ["id", "0"], ids=["distinct", "all-tied"])
def test_one_pass_downsampling_keeps_partitions_balanced(spark, position):
    df = make_skewed_df(spark).withColumn("at", F.expr(position))
    with settings(spark, {SKEWED_GROUP_ROWS.setting: "8000"}):
        groups = OrderedGroups.of(df, ["key"], ["at"], spread=["id"], one_pass=True)
    ranked_df = groups.with_columns(rank=inclusive(F.sum, F.lit(1))).rows()
    hot_rows = assert_no_task_skew(ranked_df).query("key == 0")
    assert sorted(hot_rows["rank"]) == list(range(1, SIZE // 3 + 1))


def test_one_pass_detects_null_hot_key_and_ignores_keys_below_threshold(spark):
    def find_hot_keys(df, threshold):
        with settings(spark, {SKEWED_GROUP_ROWS.setting: str(threshold)}):
            return HotKeys.of(df, ["key"], one_pass=True).table

    assert find_hot_keys(make_skewed_df(spark, "null"), 8000)["key"].to_pylist() == [
        None
    ]
    assert find_hot_keys(make_skewed_df(spark), 12_000) is None
    assert find_hot_keys(make_skewed_df(spark).limit(0), 8000) is None


def test_placeholder_patient_is_detected_in_one_scan_of_encounters(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    encounters_df = make_skewed_df(spark).selectExpr(
        "id",
        "key AS patient",
        "if(id % 5 = 0, 'inpatient', 'wellness') AS encounterclass",
        "timestamp_seconds(id) AS start_time",
    )
    history = aggregate_history(
        encounters_df.mapInArrow(count_rows, encounters_df.schema),
        moments={"arrival": days_before_admission(0)},
        measures={"visits": (F.sum, F.lit(1))},
    )
    assert history.hot_patients.table["patient"].to_pylist() == [0]
    assert rows_read.value == SIZE
