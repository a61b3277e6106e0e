"""Streaming aggregations that reuse the batch operators.

Daily totals are kept in Spark's state store. The other two jobs join against a static table whose
size scales with the data. They write its required columns once to a ``LookupTable``, so each
micro-batch reads only the buckets for its keys, and they keep no state for unmatched keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL
from bounceback.operators.admissions import select_index_admissions
from bounceback.operators.classification import confusion_metrics
from bounceback.operators.dataset import CLINICAL_COUNTS, clinical_rows, count_by_source
from bounceback.operators.fairness import GENDER_AND_RACE, monthly_error_rates
from bounceback.operators.rates import daily_activity
from bounceback.operators.reshape import SUBGROUP_COLUMNS
from bounceback.operators.scores import join_scores, deduplicate_scores
from bounceback.sources.keyed_table import KeyedTable
from bounceback.streaming.lookup import LookupTable
from bounceback.streaming.sinks import run_foreach_batch, upsert_stream


def track_daily_activity(
    encounters: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``daily_activity`` from a stream of encounters."""
    activity_df = daily_activity(select_index_admissions(encounters))
    return upsert_stream(
        activity_df, output_dir, "days", ["activity_date", "encounter_class"], every
    )


def track_clinical_counts(
    conditions: DataFrame,
    medications: DataFrame,
    procedures: DataFrame,
    encounters: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``clinical_counts`` for a static set of admissions from three streams.

    Rows are aggregated before the join to avoid skew from admissions with many records. Each
    batch's counts are stored as increments and summed to get the total per admission.
    """
    spark = encounters.sparkSession
    columns = {KEY: "string"} | dict.fromkeys(CLINICAL_COUNTS, "bigint")
    admission_keys = LookupTable.of(
        select_index_admissions(encounters).select(KEY), KEY
    )
    increments = LookupTable(spark, f"{output_dir}/increments", columns, KEY)
    table = KeyedTable(spark, f"{output_dir}/counts", columns, [KEY])

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_counts = count_by_source(batch_df).join(
            admission_keys.matching(batch_df), KEY, "semi"
        )
        new_counts = increments.append(batch_counts, batch_number)
        combined_counts = new_counts.unionByName(
            increments.matching(new_counts, batch_number - 1)
        )
        table.merge(
            _sum_counts(combined_counts, [KEY], CLINICAL_COUNTS), version=batch_number
        )

    run_foreach_batch(
        clinical_rows(conditions, medications, procedures),
        process_batch,
        output_dir,
        every,
    )
    return table.read()


def track_error_rates(
    score_log: DataFrame,
    admissions: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``monthly_error_rates`` from a stream of scores, ignoring duplicates.

    Deduplication state is limited to one row per labelled admission and model, regardless of the
    size of the score log.
    """
    spark = admissions.sparkSession
    group_cols = ["model", "score_month", *SUBGROUP_COLUMNS]
    labelled_df = admissions.select(KEY, LABEL, *GENDER_AND_RACE.values()).dropna(
        subset=LABEL
    )
    cohort = LookupTable.of(labelled_df, KEY)

    def join_labels(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        return join_scores(
            labels_df, deduplicate_scores(scores_df, keep=("scored_at",))
        )

    template_df = join_labels(score_log, labelled_df)
    seen_scores = LookupTable(
        spark, f"{output_dir}/cases", dict(template_df.dtypes), KEY
    )
    columns = dict(monthly_error_rates(template_df).dtypes)
    table = KeyedTable(spark, f"{output_dir}/error_rates", columns, group_cols)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_scores = join_labels(batch_df, cohort.matching(batch_df))
        new_scores = batch_scores.join(
            seen_scores.matching(batch_df, batch_number - 1), [KEY, "model"], "anti"
        )
        new_counts = monthly_error_rates(seen_scores.append(new_scores, batch_number))
        combined_counts = new_counts.unionByName(
            table.read().join(new_counts, group_cols, "semi")
        )
        totals = _sum_counts(combined_counts, group_cols, ["tp", "fp", "fn", "tn"])
        table.merge(
            totals.select("*", *confusion_metrics("fnr", "fpr")), version=batch_number
        )

    run_foreach_batch(score_log, process_batch, output_dir, every)
    return table.read()


def _sum_counts(
    df: DataFrame, group_cols: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
