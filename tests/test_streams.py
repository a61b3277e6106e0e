"""Test that streaming jobs produce correct results after a restart, even one in mid-batch."""

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bounceback.models.trees import TreeModel
from bounceback.plans.corrections import (
    read_active_encounters,
    get_or_create_encounter_table,
)
from bounceback.queries import records_sql, streams_sql
from bounceback.sources import schemas
from bounceback.sources.sizing import BUCKET_ROWS, SMALL_INPUT_BYTES
from bounceback.sources.tables import read_table, create_small_df
from bounceback.streaming import ingest, lookup, monitors, timelines
from bounceback.streaming.feeds import read_text_stream, read_parquet_stream
from bounceback.streaming.lookup import LookupTable
from bounceback.streaming.scoring import score_admission_stream
from tests import awkward
from tests.support import (
    assert_same_rows,
    at,
    index_by_key,
    mark_uncommitted,
    run_sql,
    settings,
)

SMALL_BUCKET_SETTINGS = {SMALL_INPUT_BYTES.setting: "0", BUCKET_ROWS.setting: "50"}


class FeedSimulator:
    """Writes the synthetic tables to landing directories, half of the rows at a time."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.output = str(folder / "output")

    def table(self, name):
        return read_table(self.spark, self.data_dir, name)

    def deliver(self, name):
        """Write the next half of a table and return a stream over its landing directory."""
        landing_dir = self.folder / name
        landing_dir.mkdir(exist_ok=True)
        half_index = len(list(landing_dir.iterdir()))
        arrow_table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        pq.write_table(arrow_table[half_index::2], self.folder / "arriving")
        (self.folder / "arriving").rename(landing_dir / f"half-{half_index}.parquet")
        return read_parquet_stream(self.spark, str(landing_dir), schemas.TABLES[name])

    def assert_recovers(self, run_job, reference_sql):
        run_job()
        delete_first_commit(self.output)
        expected = run_sql(self.data_dir, reference_sql)
        assert_same_rows(run_job().select(*expected.column_names), expected)


def delete_first_commit(output_dir):
    """Simulate a crash after the first micro-batch is written but before it is committed."""
    for name in ("0", ".0.crc"):
        Path(output_dir, "checkpoint", "commits", name).unlink()


@pytest.fixture
def hospital(spark, data_dirs, tmp_path):
    return FeedSimulator(spark, data_dirs["awkward"], tmp_path)


@pytest.mark.parametrize(
    ("track", "statement"),
    [
        (timelines.track_labels, streams_sql.READMISSION_LABELS),
        (timelines.track_alerts, streams_sql.READMISSION_ALERTS),
        (timelines.track_prior_utilization, streams_sql.PRIOR_UTILIZATION),
        (monitors.track_daily_activity, streams_sql.DAILY_ACTIVITY),
    ],
    ids=["labels", "alerts", "utilization", "activity"],
)
def test_encounter_streams_recover_with_small_batches_and_large_history(
    spark, hospital, track, statement
):
    with settings(spark, {SMALL_INPUT_BYTES.setting: "0"}):
        hospital.assert_recovers(
            lambda: track(hospital.deliver("encounters"), hospital.output), statement
        )


@pytest.fixture
def files_looked_up(spark, monkeypatch):
    """Record the files that each lookup reads, with tables split into small buckets."""
    files_per_lookup = []
    original_matching = LookupTable.matching

    def spy_matching(table, *args):
        matched_df = original_matching(table, *args)
        files_per_lookup.append(
            [file for file in matched_df.inputFiles() if "/_runs/" in file]
        )
        return matched_df

    monkeypatch.setattr(LookupTable, "matching", spy_matching)
    with settings(spark, SMALL_BUCKET_SETTINGS):
        yield files_per_lookup


def test_late_encounter_reads_only_relevant_history_partitions(
    spark, tmp_path, files_looked_up
):
    def process_batch(name, stays):
        admissions = [
            (patient, at("2018-01-01") + dt.timedelta(day)) for patient, day in stays
        ]
        encounters = [
            {
                "id": f"{patient}-{admit_time:%F}",
                "patient": str(patient),
                "encounterclass": "inpatient",
            }
            | {"start_time": admit_time, "stop_time": admit_time}
            for patient, admit_time in admissions
        ]
        pq.write_table(
            awkward.to_arrow_table("encounters", encounters),
            landing_dir / f"{name}.parquet",
        )
        stream_df = read_parquet_stream(spark, str(landing_dir), schemas.ENCOUNTERS)
        return timelines.track_labels(stream_df, str(tmp_path / "output"))

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    process_batch(
        "history",
        [(patient, day) for patient in range(150) for day in range(0, 1000, 50)],
    )
    labels_df = process_batch("late-and-new", [(7, 110), (8, 2000)])
    assert list(
        index_by_key(
            labels_df.where("readmitted_30d = 1"), "encounter_id", "patient_id"
        )
    ) == ["7-2018-04-11"]
    history_files = list(
        (tmp_path / "output/history/_runs/through-1").rglob("*.parquet")
    )
    assert len(history_files) >= 60 and 0 < len(files_looked_up[-1]) <= 3


def test_lookup_reads_compacted_runs_instead_of_every_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("bounceback.streaming.lookup.FAN_IN", 3)
    table = LookupTable(spark, str(tmp_path), {"id": "bigint"}, "id")
    for batch_id in range(1, 14):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    matched_df = table.matching(spark.range(2, 100), through=13)
    assert sorted(matched_df.collect()) == [(batch_id,) for batch_id in range(2, 14)]
    assert len(matched_df.inputFiles()) == 3

    mark_uncommitted(tmp_path / "_runs/through-12/buckets-1")
    assert_same_rows(table.matching(spark.range(2, 100), through=13), matched_df)


def test_lookup_returns_exactly_the_requested_periods(spark, tmp_path, either_size):
    periods = (-(1 << 31), -65, -64, -1, 0, 31, 32, 63, 64, 700, None)
    rows = [(key, period) for key in ("a", "a", "b", None) for period in periods]
    lookup_keys = [("ab"[index % 2], period) for index, period in enumerate(periods)]
    table = LookupTable(
        spark, str(tmp_path), {"id": "string", "period": "bigint"}, "id", "period"
    )
    table.append(create_small_df(spark, rows, table.columns), 1)
    matched_df = table.matching(
        create_small_df(spark, [*lookup_keys, *lookup_keys, (None, 0)], table.columns)
    )
    assert sorted(matched_df.collect()) == sorted(
        row for row in rows if row in lookup_keys and None not in row
    )


def test_history_lookup_runs_once_without_per_period_fan_out(
    hospital, as_if_large, monkeypatch
):
    keys_per_patient, plans = [], []
    original_salted_join = lookup.salted_join
    original_look_back = timelines.look_back

    def spy_salted_join(history_df, keys_df, *args, **kwargs):
        keys_per_patient.append(
            keys_df.count() / keys_df.select("patient").distinct().count()
        )
        return original_salted_join(history_df, keys_df, *args, **kwargs)

    def spy_look_back(visits_df, *args, **kwargs):
        plans.append(visits_df._jdf.queryExecution().optimizedPlan().toString())
        return original_look_back(visits_df, *args, **kwargs)

    monkeypatch.setattr(lookup, "salted_join", spy_salted_join)
    monkeypatch.setattr(timelines, "look_back", spy_look_back)
    for _ in range(2):
        counts_df = timelines.track_prior_utilization(
            hospital.deliver("encounters"), hospital.output
        )
    assert_same_rows(
        counts_df, run_sql(hospital.data_dir, streams_sql.PRIOR_UTILIZATION)
    )
    assert max(keys_per_patient) < 5
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


def test_append_measures_batch_size_without_an_extra_job(spark, tmp_path):
    table = LookupTable(
        spark, str(tmp_path), {"id": "bigint", "period": "bigint"}, "id", "period"
    )
    sc, job_group = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(
            spark, SMALL_BUCKET_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
        ):
            table.append(spark.range(400).selectExpr("id", "id % 2 AS period"), 1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) == 2
    assert len(list((tmp_path / "_runs/through-1/buckets-4").glob("cell=*"))) == 8


def test_lookup_scans_keys_of_stored_periods_once_for_all_runs(
    spark, tmp_path, monkeypatch
):
    key_counts = []
    original_wanted_cells = LookupTable._wanted_cells

    def spy_wanted_cells(table, keys_df, buckets):
        key_counts.append(keys_df.count())
        return original_wanted_cells(table, keys_df, buckets)

    monkeypatch.setattr(LookupTable, "_wanted_cells", spy_wanted_cells)
    table = LookupTable(
        spark, str(tmp_path), {"id": "string", "period": "bigint"}, "id", "period"
    )
    keys_df = create_small_df(
        spark, [("a", period) for period in range(1000)], table.columns
    )
    with settings(spark, SMALL_BUCKET_SETTINGS):
        for batch_id in (1, 2, 3):
            table.append(
                create_small_df(spark, [("a", batch_id), ("a", -1)], table.columns),
                batch_id,
            )
        matched_df = table.matching(keys_df, through=3)
    assert sorted(matched_df.collect()) == [("a", 1), ("a", 2), ("a", 3)]
    assert sum("/_runs/" in file for file in matched_df.inputFiles()) == 3
    assert key_counts == [1]


def test_lookup_handles_empty_batches_null_keys_and_mixed_layouts(spark, tmp_path):
    large_batch = [(str(key), -70) for key in range(120)]
    batches = [
        [],
        [("a", None), (None, 1)],
        [("a", 1), ("a", 1), ("a", 2)],
        large_batch,
        [("a", 900)],
    ]
    lookup_keys = [("a", None), (None, 1), ("a", 1), ("7", -70), ("a", 900)]
    table = LookupTable(
        spark, str(tmp_path), {"id": "string", "period": "bigint"}, "id", "period"
    )
    expected = []
    for batch_id, rows in enumerate(batches, 1):
        # The last batch is treated as small, so its period has no partition directory.
        with settings(spark, SMALL_BUCKET_SETTINGS if batch_id < len(batches) else {}):
            table.append(create_small_df(spark, rows, table.columns), batch_id)
            matched_df = table.matching(
                create_small_df(spark, lookup_keys * 2, table.columns), batch_id
            )
        expected += [row for row in rows if row in lookup_keys and None not in row]
        assert sorted(matched_df.collect()) == sorted(expected)


def test_static_table_lookup_reads_only_matching_buckets(spark, files_looked_up):
    table = LookupTable.of(spark.range(1000).selectExpr("id", "-id AS detail"), "id")
    assert table.matching(spark.range(7, 8)).collect() == [(7, -7)]
    assert table.matching(spark.range(2000)).count() == 1000
    assert list(map(len, files_looked_up)) == [1, 20]


def test_stream_with_trigger_interval_runs_until_stopped(spark, hospital):
    def await_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(
            hospital.output, "checkpoint", "commits", str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    stream_df = hospital.deliver("encounters")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            timelines.track_labels, stream_df, hospital.output, "1 second"
        )
        try:
            await_batch(0)
            hospital.deliver("encounters")
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        future.result(), run_sql(hospital.data_dir, streams_sql.READMISSION_LABELS)
    )


def test_clinical_counts(hospital):
    def run_job():
        streams = map(
            hospital.deliver, ("conditions", "medications", "clinical_procedures")
        )
        encounters_df = hospital.table("encounters")
        return monitors.track_clinical_counts(*streams, encounters_df, hospital.output)

    hospital.assert_recovers(run_job, streams_sql.CLINICAL_COUNTS)


def test_scores_are_deduplicated_across_runs(hospital):
    def run_job():
        scores_df = hospital.deliver("risk_scores")
        return monitors.track_error_rates(
            scores_df, hospital.table("study_cohort"), hospital.output
        )

    hospital.assert_recovers(run_job, streams_sql.MONTHLY_ERROR_RATES)


def test_flagged_admissions_are_queued_exactly_once(spark, hospital):
    model = TreeModel.load(spark, hospital.data_dir)
    hospital.assert_recovers(
        lambda: score_admission_stream(
            hospital.deliver("study_cohort"), model, hospital.output
        ),
        streams_sql.ARRIVAL_SCORES,
    )
    scores_df = spark.read.parquet(f"{hospital.output}/scores")
    assert_same_rows(
        spark.read.parquet(f"{hospital.output}/follow_up"), scores_df.where("flagged")
    )


def test_cdc_stream_matches_batch_merge(hospital):
    encounters_df = hospital.table("encounters")

    def run_job():
        updates_df = hospital.deliver("encounter_updates")
        return ingest.apply_cdc_stream(updates_df, encounters_df, hospital.output)

    hospital.assert_recovers(run_job, streams_sql.UPDATE_OUTCOMES)
    expected = run_sql(hospital.data_dir, records_sql.CORRECTED_ENCOUNTERS)
    corrected_df = read_active_encounters(
        get_or_create_encounter_table(encounters_df, f"{hospital.output}/encounters")
    )
    assert_same_rows(corrected_df.select(*expected.column_names), expected)


def test_each_file_is_loaded_exactly_once_using_its_own_header(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    header = list(schemas.ENCOUNTER_HEADERS.values())
    # A synthetic encounter, followed in each file by a deliberately truncated line.
    encounter = [
        "e1",
        "2021-03-04T09:40:00Z",
        "",
        "p1",
        "inpatient",
        '"a, b"',
        "12.50",
        "",
    ]
    for name, step in (("a.csv", 1), ("reversed.csv", -1)):
        (landing_dir / name).write_text(
            f"{','.join(header[::step])}\n{','.join(encounter[::step])}\ne2,\n"
        )
        audit_log_df = ingest.ingest_file_stream(
            read_text_stream(spark, str(landing_dir)), output_dir
        )
        if step == 1:
            delete_first_commit(output_dir)

    def expected_per_file(*values):
        return dict.fromkeys(("a.csv", "reversed.csv"), values)

    assert index_by_key(
        audit_log_df, "file_name", "n_lines", "n_loaded", "n_bad_shape"
    ) == expected_per_file(2, 1, 1)
    loaded_df = spark.read.parquet(f"{output_dir}/encounters")
    assert index_by_key(
        loaded_df, "file_name", "id", "reasondescription"
    ) == expected_per_file("e1", "a, b")
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert index_by_key(
        quarantined_df, "file_name", "line_no", "line_text"
    ) == expected_per_file(3, "e2,")
