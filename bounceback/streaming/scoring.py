"""Streaming readmission risk scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY
from bounceback.models.trees import TreeModel
from bounceback.sources.batches import append_batch, read_batches
from bounceback.streaming.sinks import run_foreach_batch


def score_admission_stream(
    admissions: DataFrame, model: TreeModel, output_dir: str, every: str | None = None
) -> DataFrame:
    """Score admissions, appending all results to ``scores`` and flagged ones to ``follow_up``."""
    scored_stream = model.score(admissions).select(
        KEY,
        "patient_id",
        "admit_time",
        "proba",
        (F.col("predicted") == 1).alias("flagged"),
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        stored_df = append_batch(batch_df, f"{output_dir}/scores", batch_number)
        append_batch(
            stored_df.where("flagged"), f"{output_dir}/follow_up", batch_number
        )

    run_foreach_batch(scored_stream, process_batch, output_dir, every)
    scores_df = read_batches(
        admissions.sparkSession, f"{output_dir}/scores", dict(scored_stream.dtypes)
    )
    return scores_df.drop("batch")
