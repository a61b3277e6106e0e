"""Test that files round-trip and that interrupted or misdirected writes do not corrupt data."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from bounceback.sources import folders, keyed_table
from bounceback.sources.csv_files import (
    read_csv_inferred,
    preview_csv,
    read_csv,
    write_and_reload_csv,
    write_csv,
)
from bounceback.sources.keyed_table import KeyedTable
from bounceback.sources.lines import numbered_lines, read_text_files
from bounceback.sources.reports import read_metrics, write_metrics
from bounceback.sources.schemas import MODEL_METRICS
from bounceback.sources.scratch import (
    materialize_if_large,
    get_scratch_dir,
    staging_folder,
)
from bounceback.sources.sizing import (
    BROADCAST_BYTES,
    LONG_CSV_BYTES,
    fits_broadcast,
    repartition_for_parallelism,
)
from bounceback.sources.tables import (
    collect_bounded,
    read_existing_tables,
    create_small_df,
)
from tests.awkward import REASONS
from tests.support import assert_same_rows, at, index_by_key, mark_uncommitted, settings

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "400",
    "spark.sql.files.openCostInBytes": "0",
}
NOTES_SCHEMA = {"id": "int", "note": "string"}


def write_file(path, records, line_end="\n"):
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(records)
    return str(path)


def test_csv_round_trip_preserves_strings_timestamps_and_nulls(spark, tmp_path):
    edge_case_strings = [
        '""',
        '"',
        " ",
        "\r",
        "\n",
        "a\rb",
        "\t",
        "\0",
        "a\0b",
        "\ufeffa",
        '\\"',
        None,
    ]
    timestamps = [at("1800-01-01"), at("2021-03-14 05:30:00.000001"), None]
    rows = [
        (text, timestamps[i % 3], i / 7)
        for i, text in enumerate([*REASONS, *edge_case_strings])
    ]
    df = create_small_df(
        spark, rows, {"a.`b`": "string", "time": "timestamp", "cost": "double"}
    )
    assert_same_rows(write_and_reload_csv(df, str(tmp_path / "table")), df)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = write_file(tmp_path / "t.csv", [["Extra", "REMARK", "ID"], ["x", "", "7"]])
    assert index_by_key(
        read_csv(spark, path, NOTES_SCHEMA, {"note": "remark"}), "id", "note"
    ) == {7: None}
    with pytest.raises(ValueError, match="lacks the columns note"):
        read_csv(spark, path, NOTES_SCHEMA)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"), NOTES_SCHEMA)


def test_schema_inference_keeps_requested_columns_as_strings(spark, tmp_path):
    path = write_file(tmp_path / "t.csv", [["Group", "n", "rate"], ["007", "3", "0.5"]])
    assert read_csv_inferred(spark, path, keep_text=["group"]).first() == (
        "007",
        3,
        0.5,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "pieces", [["a", ",", '"'], ["a", ",", '"', "\n", "\r\n", "line\n" * 60]]
)
def test_large_csv_file_is_split_across_partitions(spark, tmp_path, pieces, line_end):
    rng = random.Random(5)
    notes = {note_id: "".join(rng.choices(pieces, k=4)) for note_id in range(25)}
    notes |= {note_id: "plain text" for note_id in range(25, 90)}
    path = write_file(
        tmp_path / "long.csv", [list(NOTES_SCHEMA), *notes.items()], line_end
    )
    coalesce_disabled = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark,
        SMALL_SPLIT_SETTINGS | coalesce_disabled | {LONG_CSV_BYTES.setting: "500"},
    ):
        df = read_csv(spark, path, NOTES_SCHEMA)
        assert index_by_key(df, "id", "note") == notes
        assert df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("spans_lines", [False, True])
def test_malformed_quotes_parse_identically_at_any_file_size(
    spark, tmp_path, line_end, spans_lines
):
    # Synthetic fields, some with deliberately malformed quoting.
    fields = ['5" wound', 'a ""b', '"a"b"c', '"a" "b', '"a""b, c"', '""', "", "plain"]
    if spans_lines:
        fields += [
            '"one\ntwo, three"',
            '"\r\n"',
            '"a,""\n\n"" b"',
            '"' + "line\n" * 200 + '"',
        ]
    rng = random.Random(3)
    records = [
        f"{note_id},{','.join(rng.choices(fields, k=2))}" for note_id in range(120)
    ]
    path = tmp_path / "notes.csv"
    path.write_bytes(
        line_end.join(["id,note,remark", *records[:9], "", *records[9:]]).encode()
    )
    unsplit_result = read_csv(spark, str(path)).toArrow()
    assert unsplit_result["id"].to_pylist() == list(map(str, range(120)))
    with settings(spark, SMALL_SPLIT_SETTINGS | {LONG_CSV_BYTES.setting: "500"}):
        split_result = (
            read_csv(spark, str(path))
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert_same_rows(split_result.drop("task"), unsplit_result)
    assert max(split_result["task"].value_counts().field("counts").to_pylist()) < 40


def test_integer_columns_accept_decimal_notation(spark, tmp_path):
    raw_values = ["63000.0", "-9.0", "7", "1e3", "", "9007199254740993"]
    path = write_file(tmp_path / "t.csv", [["id", "income"], *enumerate(raw_values)])
    incomes = index_by_key(
        read_csv(spark, path, {"id": "int", "income": "bigint"}), "id", "income"
    )
    assert incomes == dict(enumerate([63000, -9, 7, 1000, None, 9007199254740993]))


def test_timestamps_without_time_zone_are_parsed_as_utc(spark, tmp_path):
    raw_values = [
        "2021-03-14",
        "2021-03-14 00:00",
        "2021-03-14T00:00:00.0Z",
        "2021-03-14 01:00:00+01",
    ]
    path = write_file(tmp_path / "t.csv", [["id", "time"], *enumerate(raw_values)])
    timestamps = index_by_key(
        read_csv(spark, path, {"id": "int", "time": "timestamp"}), "id", "time"
    )
    assert set(timestamps.values()) == {at("2021-03-14")}


@pytest.mark.parametrize(
    ("kind", "text"),
    [("bigint", "1.5"), ("int", "3e9"), ("double", "n/a"), ("timestamp", "noon")],
)
def test_cast_error_reports_column_and_value(spark, tmp_path, kind, text):
    path = write_file(tmp_path / "t.csv", [["id", "amount"], [1, text]])
    with pytest.raises(
        SparkRuntimeException, match=f"column amount of .* holds '{text}'"
    ):
        read_csv(spark, path, {"id": "int", "amount": kind}).collect()


def test_preview_preserves_row_order_across_part_files(spark, tmp_path):
    write_file(tmp_path / "part-0.csv", [["n", "x"], [9, ""], [9, ""]])
    write_file(tmp_path / "part-1.csv", [["n", "x"], *[[i, 0.5] for i in range(50)]])
    expected = [(1, 9, None), (2, 9, None), (3, 0, 0.5), (4, 1, 0.5)]
    preview_df = preview_csv(spark, str(tmp_path), 4)
    assert sorted(preview_df.collect()) == expected
    assert preview_df.dtypes == [("row_no", "int"), ("n", "bigint"), ("x", "double")]


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000"])
def test_lines_are_numbered_across_file_splits(
    spark, tmp_path, as_if_large, broadcast_bytes
):
    line_counts = {"a b+c.csv": 300, "nested/d.csv": 2}
    (tmp_path / "nested").mkdir()
    for name, line_count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, line_count + 1))
        )
    with settings(
        spark, SMALL_SPLIT_SETTINGS | {BROADCAST_BYTES.setting: broadcast_bytes}
    ):
        with numbered_lines(read_text_files(spark, str(tmp_path))) as lines_df:
            actual = index_by_key(lines_df, "line_text", "file_name", "line_no")
    assert len(actual) == sum(line_counts.values())
    assert all(text == f"{name} {line_no}" for text, (name, line_no) in actual.items())


def test_write_csv_overwrites_only_previous_output(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path / "output"))
    assert write_and_reload_csv(spark.range(2), str(tmp_path / "output")).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    for wrong_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(wrong_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_metrics_supports_json_lines_and_json_array(spark, tmp_path):
    metrics_df = create_small_df(
        spark, [("a", 1 / 3, None), ("b", 0.5, 0.25)], MODEL_METRICS
    )
    write_metrics(metrics_df, str(tmp_path / "lines"))
    assert_same_rows(read_metrics(spark, str(tmp_path / "lines")), metrics_df)
    (tmp_path / "array.json").write_text(
        json.dumps(metrics_df.toArrow().to_pylist(), indent=2)
    )
    assert_same_rows(
        read_metrics(spark, str(tmp_path / "array.json"), one_array=True), metrics_df
    )


def test_missing_tables_are_skipped_unless_all_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the tables"):
        read_existing_tables(spark, str(tmp_path))
    write_file(tmp_path / "claims.csv", [["Id"], ["c1"]])
    assert list(read_existing_tables(spark, str(tmp_path))) == ["claims"]


def test_size_limits_are_checked_before_collect_or_broadcast(spark, as_if_large):
    with pytest.raises(ValueError, match="more than 9 things"):
        collect_bounded(spark.range(10), 9, "things")
    with settings(spark, {BROADCAST_BYTES.setting: "1000"}):
        assert fits_broadcast(spark.range(1000).where("id < 10"))
        assert not fits_broadcast(spark.range(1000))


def test_repartitions_only_tables_with_too_few_partitions(spark, tmp_path, as_if_large):
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in {1, cores}:
        path = str(tmp_path / str(num_partitions))
        spark.range(0, 200_000, 1, num_partitions).selectExpr(
            "xxhash64(id) AS noise"
        ).write.parquet(path)
        df = spark.read.parquet(path)
        assert (repartition_for_parallelism(df) is df) == (num_partitions == cores)


def test_intermediate_tables_are_written_to_scratch_dir(spark, as_if_large):
    scratch_dir_name = Path(get_scratch_dir(spark)).name
    assert spark.conf.get("spark.checkpoint.dir", "") in get_scratch_dir(spark)
    assert all(
        scratch_dir_name in file
        for file in materialize_if_large(spark.range(3)).inputFiles()
    )
    with staging_folder(spark) as staging_dir:
        spark.range(1).write.parquet(f"{staging_dir}/rows")
    assert scratch_dir_name in staging_dir and not folders.exists(spark, staging_dir)


def test_keyed_table_ignores_uncommitted_and_replayed_writes(
    spark, tmp_path, monkeypatch
):
    def make_notes_df(**notes_by_id):
        return create_small_df(spark, notes_by_id.items(), table.columns)

    def read_notes():
        return index_by_key(table.read(), "id", "note")

    monkeypatch.setattr(keyed_table, "MAX_PENDING_CHANGES", 3)
    table = KeyedTable(spark, str(tmp_path), {"id": "string", "note": "string"}, ["id"])
    assert (table.version(), read_notes()) == (None, {})
    table.create(make_notes_df(a="old", b="old"))
    table.create(make_notes_df(z="ignored"))
    table.merge(make_notes_df(a="new", b=None, c="new"), deleted=F.col("note").isNull())
    table.merge(make_notes_df(a="repeated"), version=1)
    table.merge(make_notes_df(a="stopped"))
    mark_uncommitted(tmp_path / "changes" / "version=2")
    assert (table.version(), read_notes()) == (1, {"a": "new", "c": "new"})

    table.merge(make_notes_df(b="back"))
    table.merge(make_notes_df(c="newer"))
    assert read_notes() == {"a": "new", "b": "back", "c": "newer"}
    assert all("snapshots/version=3" in file for file in table.read().inputFiles())
