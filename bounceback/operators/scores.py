"""Joins between logged model scores and their admissions.

Most evaluation works on *cases*: rows with a label of 0 or 1 and a non-null ``proba``, usually
one per admission and ``model``. Score log rows with the same admission and model are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL


def deduplicate_scores(score_log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null scores in a log. Supports streaming."""
    scores_df = score_log.select(
        KEY, F.col("model_name").alias("model"), "proba", *keep
    )
    return scores_df.where(F.col("proba").isNotNull()).distinct()


def join_scores(admissions: DataFrame, scores: DataFrame) -> DataFrame:
    """Join labelled admissions to their scores by key, never by row position."""
    return scores.join(admissions.where(F.col(LABEL).isNotNull()), KEY)


def scored_admissions(admissions: DataFrame, score_log: DataFrame) -> DataFrame:
    """Return labelled admissions that were scored, with ``scores``: a (model, proba) per model."""
    return join_scores(
        admissions,
        _group_scores_by_admission(score_log.where(F.col("proba").isNotNull())),
    )


def logged_cases(admissions: DataFrame, score_log: DataFrame) -> DataFrame:
    """Return one row per labelled admission and model that scored it."""
    return (
        scored_admissions(admissions, score_log)
        .select("*", F.inline("scores"))
        .drop("scores")
    )


def score_coverage(admissions: DataFrame, score_log: DataFrame) -> DataFrame:
    """Count each model's duplicate, unmatched, null and valid scores, and unlogged admissions."""
    is_matched = F.col("known")
    has_score = F.col("proba").isNotNull()
    score_counts_df = (
        _group_scores_by_admission(score_log)
        .join(admissions.select(KEY, F.lit(True).alias("known")), KEY, "left")
        .select("known", F.inline("scores"))
        .groupBy("model")
        .agg(
            F.count_if(is_matched.isNull()).alias("n_unknown"),
            F.count_if(is_matched & ~has_score).alias("n_null"),
            F.count_if(is_matched & has_score).alias("n_scored"),
        )
    )
    row_counts_df = score_log.groupBy(F.col("model_name").alias("model")).agg(
        F.count("*").alias("n_rows")
    )
    n_matched = F.col("n_null") + F.col("n_scored")
    return row_counts_df.join(score_counts_df, "model").select(
        "model",
        "n_rows",
        (F.col("n_rows") - F.col("n_unknown") - n_matched).alias("n_repeats"),
        "n_unknown",
        "n_null",
        "n_scored",
        (admissions.select(F.count("*")).scalar() - n_matched).alias("n_missing"),
    )


def _group_scores_by_admission(score_log: DataFrame) -> DataFrame:
    """Collect each admission's distinct ``scores``, of which there is at most one per model.

    Partial aggregation deduplicates before the shuffle, and a later join on the key reuses the
    partitioning.
    """
    score = F.struct(F.col("model_name").alias("model"), "proba")
    return score_log.groupBy(KEY).agg(F.collect_set(score).alias("scores"))
