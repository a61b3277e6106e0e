"""Run a readmission job or a ready-made query on Spark."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from bounceback.models.boosting import DEFAULT_BOOSTING, Boosting
from bounceback.operators.ingest import summarize_files
from bounceback.operators.reshape import SUBGROUP_COLUMNS
from bounceback.plans.audits import audit_bias, report_fairness
from bounceback.plans.corrections import refresh_dataset, get_or_create_dataset_table
from bounceback.plans.dashboard import export_search
from bounceback.plans.dataset import build_dataset, import_dataset, publish_by_year
from bounceback.plans.explanation import explain_model, show_importance_table
from bounceback.plans.ingest import load_encounters, load_with_inferred_schema
from bounceback.plans.scoring import score_records
from bounceback.plans.study import STAGES, Study
from bounceback.plans.training import train_and_compare
from bounceback.queries import TOPICS
from bounceback.session import build_session
from bounceback.sources import schemas
from bounceback.sources.lines import numbered_lines, read_text_files
from bounceback.sources.records import load_records
from bounceback.sources.reports import log
from bounceback.sources.tables import (
    read_existing_tables,
    read_table_from_path,
    overwrite_table,
)
from bounceback.streaming import timelines
from bounceback.streaming.feeds import read_text_stream, read_parquet_stream
from bounceback.streaming.ingest import ingest_file_stream
from bounceback.streaming.monitors import track_daily_activity

_MAX_DISPLAY_ROWS = 40

# The tables that can be kept current from one stream of encounters.
_TRACKERS = {
    "labels": timelines.track_labels,
    "alerts": timelines.track_alerts,
    "utilization": timelines.track_prior_utilization,
    "activity": track_daily_activity,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(args.master, dict(args.conf)), args)
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        SparkRuntimeException,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the modules in ``bounceback.queries``."""
    modules = [import_module(f"bounceback.queries.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _dataset(spark: SparkSession, args: Namespace) -> None:
    """Build the admission dataset from five record tables and write it as CSV."""
    build_dataset(spark, args.records, args.output)


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the admission dataset as one Parquet folder per year."""
    totals = publish_by_year(spark, args.records, args.output, args.year, args.resume)
    return totals.orderBy("admit_year")


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a stored dataset up to date with encounter corrections, building it if it is new.

    The corrections of earlier runs are remembered, so each run needs only the new ones.
    """
    records = load_records(spark, args.records)
    updates = read_table_from_path(spark, args.updates, schemas.ENCOUNTER_UPDATES)
    changes = refresh_dataset(
        get_or_create_dataset_table(records, args.output), records, updates
    )
    return changes.groupBy("change").count()


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store an admission dataset that another tool wrote as CSV as a typed Parquet table."""
    return import_dataset(spark, args.dataset, args.output)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and compare both models, and save them with the holdout and its scores."""
    return train_and_compare(
        spark, args.dataset, args.output, _boosting_from_args(args)
    )


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit the holdout scores that training saved, by race, gender and age band."""
    return audit_bias(spark, args.folder).orderBy(*SUBGROUP_COLUMNS)


def _fairness(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rescore a holdout with saved trees and write their error rates by subgroup."""
    return report_fairness(spark, args.model, args.holdout, args.output)


def _explain(spark: SparkSession, args: Namespace) -> None:
    """Rank the features of saved trees by gain and by attribution over a holdout."""
    explain_model(spark, args.model, args.holdout, args.output)


def _importance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the leading features of a stored importance table, or else its first rows."""
    return show_importance_table(spark, args.table)


def _study(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the unfinished stages from raw records to explanations, or one stage afresh."""
    study = Study(spark, args.records, args.output, _boosting_from_args(args))
    study.run(args.stage)
    return None if args.stage else study.summary()


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the risk that saved trees give to every admission in raw records."""
    return score_records(spark, args.records, args.model, args.output)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of raw encounter CSV files, setting bad lines aside."""
    with numbered_lines(read_text_files(spark, args.files)) as lines:
        return summarize_files(load_encounters(lines, args.output))


def _infer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a folder of CSV files without a schema as one table of inferred types."""
    with numbered_lines(read_text_files(spark, args.files)) as lines:
        return load_with_inferred_schema(lines, args.output)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the first rows of a table that match a pattern in any column."""
    rows = read_existing_tables(spark, args.folder, [args.table])[args.table]
    return export_search(rows, args.table, args.pattern, args.output)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load raw encounter CSV files as they land in a folder, once each."""
    return ingest_file_stream(
        read_text_stream(spark, args.files), args.output, args.every
    )


def _track(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current as Parquet files of encounters land in a folder."""
    encounters = read_parquet_stream(spark, args.encounters, schemas.ENCOUNTERS)
    return _TRACKERS[args.table](encounters, args.output, args.every)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables."""
    rows = discover_queries()[args.name](spark, args.folder)
    return overwrite_table(rows, args.output) if args.output else rows


def _boosting_from_args(args: Namespace) -> Boosting:
    return Boosting(args.trees, args.depth, args.rate, max_rows=args.max_rows or None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bounceback", description=__doc__)
    parser.add_argument("--master", help="where to run, unless spark-submit says so")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.split("=", 1),
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for argument in arguments:
            added.add_argument(argument)
        return added

    command(_dataset, "records", "output")
    train = command(_train, "dataset", "output")
    study = command(_study, "records", "output")
    for fits in (train, study):
        fits.add_argument("--trees", type=int, default=DEFAULT_BOOSTING.n_trees)
        fits.add_argument("--depth", type=int, default=DEFAULT_BOOSTING.max_depth)
        fits.add_argument("--rate", type=float, default=DEFAULT_BOOSTING.learning_rate)
        fits.add_argument(
            "--max-rows",
            type=int,
            default=DEFAULT_BOOSTING.max_rows,
            help="the trees learn from a sample of about so many rows; 0 for all",
        )
    study.add_argument("--stage", choices=STAGES)
    command(_import, "dataset", "output")
    command(_audit, "folder")
    command(_fairness, "model", "holdout", "output")
    command(_explain, "model", "holdout", "output")
    command(_importance, "table")
    command(_score, "records", "model", "output")

    publish = command(_publish, "records", "output")
    publish.add_argument(
        "--year",
        action="append",
        type=lambda year: None if year == "none" else int(year),
        help="a year to rebuild, or 'none' for admissions without a time; all by default",
    )
    publish.add_argument(
        "--resume", action="store_true", help="keep the years that are finished"
    )
    command(_refresh, "records", "updates", "output")
    command(_load, "files", "output")
    command(_infer, "files", "output")
    command(_search, "folder", "table", "pattern", "output")

    track = command(_track, "encounters", "output")
    track.add_argument("--table", choices=list(_TRACKERS), default="labels")
    for stream in (track, command(_watch, "files", "output")):
        stream.add_argument(
            "--every", help="keep running at an interval, such as '1 minute'"
        )

    query = command(_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("folder")
    query.add_argument("--output", help="where to store the result as Parquet")
    return parser
