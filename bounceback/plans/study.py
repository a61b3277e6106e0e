"""End-to-end study pipeline, from raw records to trained, audited and explained models."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.models.boosting import DEFAULT_BOOSTING, Boosting
from bounceback.operators.dataset import cohort_summary
from bounceback.operators.reshape import SUBGROUP_COLUMNS
from bounceback.plans import layout
from bounceback.plans.audits import audit_bias, report_fairness
from bounceback.plans.dataset import build_dataset, read_dataset
from bounceback.plans.explanation import explain_model
from bounceback.plans.training import train_and_compare
from bounceback.sources import folders
from bounceback.sources.csv_files import write_csv
from bounceback.sources.reports import log
from bounceback.sources.tables import table_path

# Stages within a phase are independent, so they run concurrently.
_PHASES = (("dataset",), ("train",), ("audit", "fairness", "explain"))
STAGES = tuple(stage for phase in _PHASES for stage in phase)

_TRAINING_OUTPUTS = (
    table_path(layout.LOGISTIC_MODEL, "feature_slots"),
    table_path(layout.BOOSTED_MODEL, "feature_slots"),
    table_path(layout.BOOSTED_MODEL, "tree_nodes"),
    layout.HOLDOUT,
    layout.HOLDOUT_SCORES,
    layout.SPLIT_SUMMARY,
    layout.CLASS_REPORT,
    layout.COMPARISON,
    layout.METRICS,
)


class _Stage(NamedTuple):
    reads: tuple[str, ...]
    writes: tuple[str, ...]
    run: Callable[[], object]


@dataclass(frozen=True)
class Study:
    """A five-stage pipeline that reads ``records_dir`` and shares artifacts through ``folder``."""

    spark: SparkSession
    records_dir: str
    folder: str
    boosting: Boosting = DEFAULT_BOOSTING

    def run(self, stage: str | None = None) -> list[str]:
        """Force ``stage`` to run, or run all unfinished stages if omitted. Returns the stages run.

        A stage is finished if all its outputs are committed and none is older than any input.
        An interrupted study therefore resumes, and rerunning a stage invalidates downstream ones.
        """
        if stage not in (None, *STAGES):
            raise ValueError(
                f"Unknown stage {stage}: expected one of {', '.join(STAGES)}"
            )
        stages, executed = self._stages(), []
        for phase in _PHASES if stage is None else [[stage]]:
            pending = [
                name for name in phase if stage or not self._is_finished(stages[name])
            ]
            for name in pending:
                log.info("Running stage %s", name)
            run_concurrently(self.spark, *[stages[name].run for name in pending])
            executed += pending
        return executed

    def summary(self) -> DataFrame:
        """Return the cohort counts, split sizes and holdout metrics for each model."""
        cohort = cohort_summary(
            read_dataset(self.spark, self._path(layout.DATASET))
        ).first()
        n_admissions = F.lit(cohort.encounters).cast("bigint")
        return self.spark.read.parquet(self._path(layout.COMPARISON)).select(
            "model",
            n_admissions.alias("n_admissions"),
            F.lit(cohort.readmissions).cast("bigint").alias("n_readmitted"),
            (n_admissions - F.col("n_train") - F.col("n_test")).alias("n_set_aside"),
            "n_train",
            "n_test",
            "roc_auc",
            "pr_auc",
        )

    def _stages(self) -> dict[str, _Stage]:
        spark = self.spark
        folder = self.folder
        path = self._path
        dataset_path, trees_dir, holdout_path = map(
            path, (layout.DATASET, layout.BOOSTED_MODEL, layout.HOLDOUT)
        )

        def write_bias_audit() -> None:
            write_csv(
                audit_bias(spark, folder).orderBy(*SUBGROUP_COLUMNS),
                path(layout.BIAS_AUDIT),
            )

        return {
            "dataset": _Stage(
                (),
                (layout.DATASET,),
                lambda: build_dataset(spark, self.records_dir, dataset_path),
            ),
            "train": _Stage(
                (layout.DATASET,),
                _TRAINING_OUTPUTS,
                lambda: train_and_compare(spark, dataset_path, folder, self.boosting),
            ),
            "audit": _Stage(_TRAINING_OUTPUTS, (layout.BIAS_AUDIT,), write_bias_audit),
            "fairness": _Stage(
                _TRAINING_OUTPUTS,
                (layout.FAIRNESS,),
                lambda: report_fairness(
                    spark, trees_dir, holdout_path, path(layout.FAIRNESS)
                ),
            ),
            "explain": _Stage(
                _TRAINING_OUTPUTS,
                (layout.GAIN_RANKING, layout.SHAP_RANKING),
                lambda: explain_model(spark, trees_dir, holdout_path, folder),
            ),
        }

    def _is_finished(self, stage: _Stage) -> bool:
        input_times, output_times = (
            [folders.get_commit_time(self.spark, self._path(name)) for name in names]
            for names in (stage.reads, stage.writes)
        )
        return None not in input_times + output_times and min(output_times) >= max(
            input_times, default=0
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
