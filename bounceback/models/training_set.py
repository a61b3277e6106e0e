"""Training sets, each with an encoder and class counts computed from its own rows only."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.models.encoder import Encoder
from bounceback.operators.ranking import class_counts


class SingleClassError(ValueError):
    """Raised when the training data does not contain both the positive and negative class."""


@dataclass(frozen=True)
class TrainingSet:
    """A filtered subset of ``prepare_training_rows`` output, with its encoder and class counts."""

    usable: DataFrame
    condition: Column
    encoder: Encoder
    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> "TrainingSet":
        """Build a training set from all rows of ``df``, which must contain both classes."""
        training_sets = build_training_sets(df, {0: F.lit(True)})
        if not training_sets:
            raise SingleClassError(
                "Training needs both readmitted and other admissions"
            )
        return training_sets[0]

    @property
    def rows(self) -> DataFrame:
        """The training rows, filtered by ``condition``."""
        return self.usable.where(self.condition)

    @property
    def size(self) -> int:
        """The number of training rows."""
        return self.negatives + self.positives


def build_training_sets(
    df: DataFrame, conditions: Mapping[int, Column]
) -> dict[int, TrainingSet]:
    """Build one training set per condition, sharing scans of ``df``.

    Sets may overlap. Those that do not contain both classes are omitted.
    """
    set_ids = F.array(
        *[F.when(condition, set_id) for set_id, condition in conditions.items()]
    )
    exploded = df.withColumn("_set", F.explode(set_ids.cast("array<int>"))).dropna(
        subset="_set"
    )
    counts, encoders = run_concurrently(
        df.sparkSession,
        exploded.groupBy("_set").agg(*class_counts()).collect,
        lambda: Encoder.fit_each(exploded, "_set", list(conditions)),
    )
    return {
        set_id: TrainingSet(
            df, conditions[set_id], encoders[set_id], negatives, positives
        )
        for set_id, positives, negatives in sorted(counts)
        if positives and negatives
    }
