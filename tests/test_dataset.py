"""Tests for the readmission dataset against hand-computed results, and the jobs that write it."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL
from bounceback.operators.dataset import (
    CLINICAL_COUNTS,
    cohort_summary,
    outcome_distribution,
    readmission_dataset,
)
from bounceback.operators.explore import search_rows
from bounceback.operators.skew import sample_for_skew
from bounceback.plans import corrections
from bounceback.plans.dataset import (
    build_dataset,
    publish_by_year,
    read_dataset,
    read_published,
)
from bounceback.queries import cohort_sql, records_sql
from bounceback.sources.records import read_records
from bounceback.sources.schemas import DATASET
from bounceback.sources.scratch import materialize
from bounceback.sources.tables import read_table, create_small_df
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    read_csv_lines,
    get_commit_times,
    mark_uncommitted,
    run_sql,
)

# Synthetic patients and encounters. p9 has no matching patient record.
BIRTHDATES = {"p1": "2000-12-31", "p2": "1955-06-15", "p3": "1980-01-01"}
VISITS = [
    ("e01", "p1", "ambulatory", "2019-01-01 10:49", "2019-01-01 11:00"),
    ("e02", "p1", "wellness", "2019-01-01 10:50", "2019-01-01 11:00"),
    ("e03", "p1", "emergency", "2020-01-01 10:50", "2020-01-01 11:10"),
    ("e04", "p1", "inpatient", "2020-01-31 11:10", "2020-02-02 11:10"),
    ("e05", "p1", "ambulatory", "2020-02-10 09:00", "2020-02-10 09:30"),
    ("e06", "p1", "emergency", "2020-03-03 11:11", "2020-03-03 11:59"),
    ("e07", "p2", "emergency", "2021-05-01 08:00", "2021-05-01 09:00"),
    ("e08", "p2", "inpatient", "2021-05-01 09:00", None),
    ("e09", "p3", "inpatient", "2022-01-01 00:00", "2022-01-10 00:00"),
    ("e10", "p3", "emergency", "2022-01-05 00:00", "2022-01-05 01:00"),
    ("e11", "p3", "emergency", "2022-02-08 00:00", "2022-02-08 02:00"),
    ("e12", "p3", "emergency", "2022-02-08 00:00", "2022-02-08 03:00"),
    ("e13", "p3", "emergency", "2024-01-02 00:00", "2024-01-01 00:00"),
    ("e14", "p3", "emergency", None, None),
    ("e15", "p9", "inpatient", "2022-01-01 00:00", "2022-01-02 00:00"),
]
CLINICAL_ROWS = {
    "conditions": ["e04"] * 2,
    "medications": ["e04"] * 3,
    "procedures": ["e99"],
}

MEASURES = ("length_of_stay_days", "age_at_admit", "encounters_prior_year", LABEL)
EXPECTED = {
    "e03": (
        1 / 24,
        20,
        1,
        1,
    ),  # Prior encounter at exactly 365 days, readmission at exactly 30.
    "e04": (
        2.0,
        20,
        1,
        0,
    ),  # The next admission is one minute outside the 30-day window.
    "e06": (0.0, 20, 3, 0),
    "e07": (1 / 24, 66, 0, 0),  # A transfer at the discharge time is not a readmission.
    "e08": (None, 66, 1, 0),
    "e09": (
        9.0,
        42,
        0,
        1,
    ),  # The next row is a nested stay; the readmission comes after it.
    "e10": (1 / 24, 42, 1, 0),
    "e11": (
        2 / 24,
        42,
        2,
        0,
    ),  # An encounter with the same start time does not count as prior.
    "e12": (3 / 24, 42, 2, 0),
    "e13": (
        -1.0,
        44,
        0,
        1,
    ),  # Starts after its discharge, so it counts as its own readmission.
    "e14": (None, None, 0, 0),
}


@pytest.fixture
def records(spark, tmp_path):
    clinical = {
        name: [{"encounter": encounter_id} for encounter_id in ids]
        for name, ids in CLINICAL_ROWS.items()
    }
    clinical["clinical_procedures"] = clinical.pop("procedures")
    patients = [
        {"id": patient_id, "birthdate": dt.date.fromisoformat(dob)}
        for patient_id, dob in BIRTHDATES.items()
    ]
    fields = ("id", "patient", "encounterclass", "start_time", "stop_time")
    encounters = [
        dict(zip(fields, (*row[:3], *map(at, row[3:])), strict=True)) for row in VISITS
    ]
    data_dir = awkward.write(
        {"patients": patients, "encounters": encounters, **clinical}, tmp_path
    )
    return read_records(spark, data_dir)


@pytest.fixture
def exports(tmp_path):
    """Write the same test data as CSV files with raw export headers."""

    def to_iso_timestamp(time):
        return time and f"{time.replace(' ', 'T')}:00Z"

    files = {name: [["ENCOUNTER"], *zip(ids)] for name, ids in CLINICAL_ROWS.items()}
    files["patients"] = [
        ["Id", "BIRTHDATE", "ZIP", "MARITAL", "RACE", "ETHNICITY", "GENDER", "INCOME"],
        *[
            [*patient, "01234", "", "white", "hispanic", "F", "9"]
            for patient in BIRTHDATES.items()
        ],
    ]
    files["encounters"] = [
        "Id PATIENT ENCOUNTERCLASS START STOP".split()
        + ["REASONDESCRIPTION", "PAYER_COVERAGE", "TOTAL_CLAIM_COST"],
        *[
            [*row[:3], *map(to_iso_timestamp, row[3:]), 'a "b", c', "1.5", ""]
            for row in VISITS[::-1]
        ],
    ]
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for name, rows in files.items():
        with (export_dir / f"{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows(rows)
    return export_dir


def test_label_and_feature_edge_cases(records, either_size):
    dataset = readmission_dataset(records)
    assert dict(dataset.dtypes) == DATASET
    actual = dataset.toArrow()
    assert index_by_key(actual, KEY, *MEASURES) == EXPECTED
    expected_counts = dict.fromkeys(EXPECTED, (0, 0, 0)) | {"e04": (2, 3, 0)}
    assert index_by_key(actual, KEY, *CLINICAL_COUNTS) == expected_counts


def test_dataset_handles_duplicates_null_keys_and_empty_input(
    spark, records, either_size
):
    def collect_dataset(encounters):
        df = readmission_dataset(records._replace(encounters=encounters))
        return sorted(df.select(KEY, "encounters_prior_year", LABEL).collect())

    # Synthetic invalid encounters: one with a null ID, one with a null patient.
    base_row = {"encounterclass": "inpatient", "start_time": at("2020-02-20")}
    invalid = awkward.to_arrow_table(
        "encounters", [base_row | {"patient": "p1"}, base_row | {"id": "e16"}]
    )
    input_df = records.encounters.where("patient = 'p1'")
    input_df = input_df.union(input_df.where("id = 'e04'")).union(
        spark.createDataFrame(invalid)
    )
    assert collect_dataset(input_df) == [
        ("e03", 1, 1),
        ("e04", 1, 1),
        ("e04", 1, 1),
        ("e06", 5, 0),
    ]
    assert collect_dataset(input_df.where("patient = 'nobody'")) == []


def test_encounter_classes_and_time_windows_are_configurable(records):
    dataset = readmission_dataset(
        records, classes=["emergency"], days=63, look_back_days=30
    )
    actual = index_by_key(
        dataset.where("patient_id = 'p1'"), KEY, "encounters_prior_year", LABEL
    )
    assert actual == {"e03": (0, 1), "e06": (1, 0)}


def test_records_can_be_queried_in_sql(spark, records):
    records.create_views()
    assert (
        spark.sql("SELECT * FROM encounters JOIN medications ON encounter = id").count()
        == 3
    )


def test_outcome_distribution_includes_zero_counts(spark):
    outcomes = outcome_distribution(
        cohort_summary(spark.range(3).withColumn(LABEL, F.lit(0)))
    )
    assert dict(outcomes.collect()) == {"No readmission": 3, "30-day readmission": 0}


@pytest.mark.parametrize(
    ("pattern", "hits"),
    [
        ("INPAT", ["e04", "e08", "e09", "e15"]),
        ("^e0[12]$", ["e01", "e02"]),
        ("^2021-05-01 08", ["e07"]),
        ("nan|null|e01.*p1", []),
        ("", [encounter_id for encounter_id, *_ in VISITS]),
    ],
)
def test_search_matches_each_column_independently(records, pattern, hits):
    assert (
        sorted(index_by_key(search_rows(records.encounters, pattern), "id", "patient"))
        == hits
    )


@pytest.mark.parametrize("words", ["Sick|fi", "ss", "E", "NaN|nit", "true"])
def test_literal_search_matches_equivalent_regex(spark, words):
    texts = ["SICK", "ſıcK", "ﬁne", "groß", "ö sick", "sic k", None]
    numbers = [1e30, float("nan"), float("-inf"), 1.5]
    rows = [(text, None, None) for text in texts] + [
        (None, x, x == 1.5) for x in numbers
    ]
    schema = {"id": "int", "text": "string", "number": "double", "flag": "boolean"}
    df = create_small_df(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )
    matches = index_by_key(search_rows(df, words), "id", "text")
    assert matches == index_by_key(search_rows(df, f"(?:{words})"), "id", "text")


def test_build_dataset_writes_single_sorted_csv_from_raw_exports(
    spark, exports, tmp_path
):
    output = str(tmp_path / "dataset.csv")
    for _ in range(2):
        totals = build_dataset(spark, str(exports), output)
    assert (totals["encounters"], totals["readmissions"]) == (11, 3)
    assert totals["readmission_rate"] == 3 / 11
    assert index_by_key(read_dataset(spark, output), KEY, *MEASURES) == EXPECTED
    header, *rows = csv.reader(read_csv_lines(output))
    assert header == list(DATASET)
    assert [row[0] for row in rows] == list(EXPECTED)


def test_build_dataset_reports_missing_file_or_column(spark, exports, tmp_path):
    (exports / "conditions.csv").write_text("CODE\n1\n")
    with pytest.raises(ValueError, match="conditions.csv lacks the columns encounter"):
        build_dataset(spark, str(exports), str(tmp_path / "dataset.csv"))
    (exports / "patients.csv").unlink()
    with pytest.raises(FileNotFoundError, match="patients.csv"):
        build_dataset(spark, str(exports), str(tmp_path / "dataset.csv"))


def test_year_partitions_are_rebuilt_and_resumed_independently(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    output = str(tmp_path)
    full_build = run_sql(data_dir, cohort_sql.READMISSION_DATASET)

    def publish_and_get_written_partitions(**options):
        previous_times = get_commit_times(output)
        publish_by_year(spark, data_dir, output, **options)
        assert_same_rows(read_published(spark, output).drop("admit_year"), full_build)
        return {
            name
            for name, time in get_commit_times(output).items()
            if previous_times.get(name) != time
        }

    assert len(publish_and_get_written_partitions()) > 4
    assert publish_and_get_written_partitions(years=[2021]) == {"admit_year=2021"}
    uncommitted = {"admit_year=2020", "admit_year=__HIVE_DEFAULT_PARTITION__"}
    for name in uncommitted:
        mark_uncommitted(tmp_path / name)
    assert publish_and_get_written_partitions(resume=True) == uncommitted


def test_merge_updates_is_idempotent_and_order_independent(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    updates = read_table(spark, data_dir, "encounter_updates")
    encounters = read_table(spark, data_dir, "encounters")
    for batch_filter in ("update_id >= 45", "update_id < 45", "update_id % 2 = 0"):
        table = corrections.get_or_create_encounter_table(encounters, str(tmp_path))
        corrections.merge_updates(table, updates.where(batch_filter))
    expected = run_sql(data_dir, records_sql.CORRECTED_ENCOUNTERS)
    assert_same_rows(
        corrections.read_active_encounters(table).select(*expected.column_names),
        expected,
    )


def test_incremental_refresh_matches_full_rebuild(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    source = read_records(spark, data_dir)
    updates = read_table(spark, data_dir, "encounter_updates")

    def refresh(batch_df):
        table = corrections.get_or_create_dataset_table(source, str(tmp_path))
        return (
            corrections.refresh_dataset(table, source, batch_df).count(),
            table.read(),
        )

    assert refresh(updates.where("update_id < 45"))[0] > 0
    assert refresh(updates)[0] > 0
    n_changes, refreshed_df = refresh(updates)
    assert n_changes == 0
    assert_same_rows(refreshed_df, run_sql(data_dir, cohort_sql.CORRECTED_DATASET))


def test_batched_and_interrupted_refreshes_match_full_rebuild(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    source = read_records(spark, data_dir)
    updates = read_table(spark, data_dir, "encounter_updates")
    table = corrections.get_or_create_dataset_table(source, str(tmp_path))
    for batch_id in range(3):
        corrections.refresh_dataset(
            table, source, updates.where(f"update_id % 3 = {batch_id}")
        )
        if batch_id == 1:
            mark_uncommitted(tmp_path / "changes" / "version=2")
    assert_same_rows(table.read(), run_sql(data_dir, cohort_sql.CORRECTED_DATASET))


def test_refresh_applies_updates_once(
    spark, data_dirs, tmp_path, as_if_large, monkeypatch
):
    data_dir, plans = data_dirs["awkward"], []
    source = read_records(spark, data_dir)
    table = corrections.get_or_create_dataset_table(source, str(tmp_path))

    def capture_plan(func):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        "bounceback.operators.skew.sample_for_skew", capture_plan(sample_for_skew)
    )
    monkeypatch.setattr(
        "bounceback.operators.corrections.materialize", capture_plan(materialize)
    )
    corrections.refresh_dataset(
        table, source, read_table(spark, data_dir, "encounter_updates")
    )
    assert_same_rows(table.read(), run_sql(data_dir, cohort_sql.CORRECTED_DATASET))
    anti_join_subplans = [
        plan.split("LeftAnti")[1] for plan in plans if "LeftAnti" in plan
    ]
    assert len(anti_join_subplans) == 1
    assert anti_join_subplans[0].index("LeftSemi") < anti_join_subplans[0].index(
        "Relation"
    )


def test_refresh_handles_duplicates_null_keys_and_empty_input(
    spark, records, tmp_path, either_size
):
    def make_encounter(encounter_id, patient, start):
        return dict(
            id=encounter_id,
            patient=patient,
            encounterclass="inpatient",
            start_time=at(start),
        )

    def refresh(rows):
        cdc_fields = {
            "changed_at": at("2025-01-01"),
            "is_deleted": False,
            "update_id": 1,
        }
        updates = awkward.to_arrow_table(
            "encounter_updates", [row | cdc_fields for row in rows]
        )
        changes = corrections.refresh_dataset(
            table, source, spark.createDataFrame(updates)
        )
        return sorted(map(tuple, changes.collect()))

    # Synthetic invalid encounters and updates.
    invalid = [
        make_encounter(None, "p1", "2020-02-20"),
        make_encounter("e16", None, "2020-02-20"),
    ]
    encounters = records.encounters.union(records.encounters.where("id = 'e06'")).union(
        spark.createDataFrame(awkward.to_arrow_table("encounters", invalid))
    )
    source = records._replace(encounters=encounters)
    table = corrections.get_or_create_dataset_table(source, str(tmp_path / "dataset"))
    assert refresh([]) == []
    updates = [
        make_encounter("e05", "p9", "2020-02-10"),
        make_encounter("e07", None, "2021-05-01"),
        make_encounter("e16", "p2", None),
        make_encounter(None, "p3", "2010-01-01"),
    ]
    assert refresh(updates * 2) == [
        *[("e06", "update", 0, 0, 4, 3)] * 4,
        ("e07", "delete", 0, None, 0, None),
        ("e08", "update", 0, 0, 1, 0),
        ("e16", "insert", None, 0, None, 0),
    ]
