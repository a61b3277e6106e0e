"""Ingest raw CSV exports into typed tables."""

from pyspark.sql import DataFrame

from bounceback.concurrency import run_concurrently
from bounceback.operators.ingest import (
    get_rejected_lines,
    validate_encounter_lines,
    get_valid_records,
    infer_schema,
    build_typed_table,
)
from bounceback.sources.scratch import cached
from bounceback.sources.tables import collect_bounded, overwrite_table, table_path

MAX_COLUMNS = 10_000


def load_encounters(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``encounters`` with the valid records and ``quarantine`` with the rejected lines.

    Returns every written line with either its rejection reason or its typed fields.
    """
    with cached(validate_encounter_lines(lines)) as validated_df:
        valid_df, quarantined_df = run_concurrently(
            lines.sparkSession,
            lambda: overwrite_table(
                get_valid_records(validated_df), table_path(output_dir, "encounters")
            ),
            lambda: overwrite_table(
                get_rejected_lines(validated_df), table_path(output_dir, "quarantine")
            ),
        )
    return quarantined_df.drop("line_text").unionByName(
        valid_df, allowMissingColumns=True
    )


def load_with_inferred_schema(lines: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with the lines as a typed table and return the inferred schema."""
    schema = collect_bounded(infer_schema(lines), MAX_COLUMNS, "columns").sort_by(
        "column_name"
    )
    column_types = {
        column["column_name"]: column["inferred_type"] for column in schema.to_pylist()
    }
    if column_types:
        overwrite_table(build_typed_table(lines, column_types), output_path)
    return lines.sparkSession.createDataFrame(schema)
