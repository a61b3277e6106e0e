"""Batch scoring of admissions with saved models, without refitting."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.concurrency import run_concurrently
from bounceback.definitions import KEY
from bounceback.functions.numbers import predict_above
from bounceback.models.logistic import LogisticModel
from bounceback.models.trees import TreeModel
from bounceback.models.validation import add_probabilities
from bounceback.operators.dataset import readmission_dataset
from bounceback.sources.records import load_records
from bounceback.sources.tables import overwrite_table


def score_with_both_models(
    admissions: DataFrame, logistic_dir: str, trees_dir: str, output_path: str
) -> DataFrame:
    """Write and return both models' probabilities and the boosted prediction per admission."""
    spark = admissions.sparkSession
    logistic, boosted = run_concurrently(
        spark,
        lambda: LogisticModel.load(spark, logistic_dir),
        lambda: TreeModel.load(spark, trees_dir),
    )
    scores = add_probabilities(
        admissions, {"logistic": logistic, "boosted": boosted}
    ).select(
        KEY,
        "logistic_proba",
        "boosted_proba",
        predict_above("boosted_proba").alias("predicted"),
    )
    return overwrite_table(scores, output_path)


def score_records(
    spark: SparkSession, records_dir: str, trees_dir: str, output_path: str
) -> DataFrame:
    """Write and return risk scores for all admissions in the raw records, even incomplete ones."""
    dataset, model = run_concurrently(
        spark,
        lambda: readmission_dataset(load_records(spark, records_dir)),
        lambda: TreeModel.load(spark, trees_dir),
    )
    scores = model.score(dataset).select(KEY, "patient_id", "proba", "predicted")
    return overwrite_table(scores, output_path)
