"""Sensitivity analysis of tree model scores, perturbing one feature at a time."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.definitions import FEATURES, KEY, LABEL, NUMERIC_FEATURES, SEED
from bounceback.functions.numbers import predict_above, sigmoid, deterministic_uniform
from bounceback.models.trees import TreeModel
from bounceback.operators.quantiles import compute_deciles
from bounceback.operators.ranking import ranking_metrics
from bounceback.operators.sketches import binned_ranking_metrics
from bounceback.operators.splits import class_sizes, filter_labelled_rows
from bounceback.sources.sizing import get_shuffle_partitions
from bounceback.sources.tables import create_small_df

# Target number of rows per window partition when permuting feature values.
_SHUFFLE_BLOCK_ROWS = 500


def _score_perturbations(
    model: TreeModel,
    df: DataFrame,
    vector: Column,
    perturbations: Sequence[tuple[str, Sequence[Column]]],
) -> DataFrame:
    """Explode each row by perturbation index (``change``), with ``proba`` and ``proba_before``."""
    log_odds = F.col("log_odds")
    return (
        df.withColumn("log_odds", model.what_if(vector, perturbations))
        .withColumn("proba_before", sigmoid(log_odds[0]))
        .select(
            "*",
            F.posexplode(F.slice(log_odds, 2, len(perturbations))).alias(
                "change", "after"
            ),
        )
        .withColumn("proba", sigmoid("after"))
    )


def _score_with_overrides(
    model: TreeModel, df: DataFrame, overrides: Sequence[tuple[str, object]]
) -> DataFrame:
    perturbations = [
        (name, model.encoder.encode(name, F.lit(value))) for name, value in overrides
    ]
    return _score_perturbations(model, df, model.encoder.vector(), perturbations)


def _join_settings(
    results_df: DataFrame, settings: Sequence[tuple], schema: dict[str, str]
) -> DataFrame:
    """Left-join the settings to their results on the ``change`` index."""
    indexed_settings = [(index, *setting) for index, setting in enumerate(settings)]
    settings_df = create_small_df(
        results_df.sparkSession, indexed_settings, {"change": "int", **schema}
    )
    return settings_df.join(results_df, "change", "left").drop("change")


def partial_dependence(
    model: TreeModel, admissions: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the mean predicted risk with each feature fixed at each of its deciles."""
    grid = [
        (name, value)
        for name, deciles in compute_deciles(admissions, features).items()
        for value in deciles
    ]
    rescored_df = _score_with_overrides(model, admissions, grid)
    means_df = rescored_df.groupBy("change").agg(F.avg("proba").alias("mean_proba"))
    return _join_settings(means_df, grid, {"feature": "string", "grid_value": "double"})


def flip_test(
    model: TreeModel,
    admissions: DataFrame,
    features: Sequence[str] = ("gender", "race"),
) -> DataFrame:
    """Measure how scores and predictions change when rows outside a category are assigned to it."""
    slots = [slot for slot in model.encoder.slots if slot.source_column in features]
    flips = [(slot.source_column, slot.category) for slot in slots]
    lacks_category = F.array(
        *[~F.col(name).eqNullSafe(category) for name, category in flips]
    )
    was_flagged = predict_above("proba_before")
    is_flagged = predict_above("proba")
    effects_df = (
        _score_with_overrides(
            model,
            admissions.withColumn("lacks", lacks_category.cast("array<boolean>")),
            flips,
        )
        .where(F.get("lacks", "change"))
        .groupBy("change")
        .agg(
            F.count("*").alias("n"),
            F.avg("proba_before").alias("mean_proba_before"),
            F.avg("proba").alias("mean_proba_after"),
            F.count_if(is_flagged > was_flagged).alias("newly_flagged"),
            F.count_if(is_flagged < was_flagged).alias("newly_cleared"),
        )
    )
    report_df = _join_settings(
        effects_df, flips, {"source_column": "string", "category": "string"}
    )
    return report_df.fillna(0, ["n", "newly_flagged", "newly_cleared"])


def add_permuted_columns(
    df: DataFrame, column: str, n_rows: int, shuffles: int, seed: int
) -> DataFrame:
    """Add ``donor_0``, ``donor_1`` and so on, each a random permutation of a non-null column.

    Rows are randomly assigned to small blocks, regardless of their position in the table. Each
    permutation sorts a block in a new random order and gives every row the next row's value,
    wrapping around at the end. Any row can therefore receive any other row's value, and all
    permutations share a single Spark shuffle.
    """
    n_blocks = math.ceil(n_rows / _SHUFFLE_BLOCK_ROWS)
    permuted_columns = {}
    for index in range(shuffles):
        window = Window.partitionBy("_block").orderBy(
            deterministic_uniform(KEY, seed=seed + 1 + index), KEY
        )
        first_value = F.first(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        permuted_columns[f"donor_{index}"] = F.coalesce(
            F.lead(column).over(window), first_value
        )
    blocks_df = df.withColumn(
        "_block", F.floor(deterministic_uniform(KEY, seed=seed) * n_blocks)
    )
    n_partitions = min(get_shuffle_partitions(df.sparkSession), n_blocks)
    return (
        blocks_df.repartition(n_partitions, "_block")
        .withColumns(permuted_columns)
        .drop("_block")
    )


def permutation_importance(
    model: TreeModel, admissions: DataFrame, shuffles: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC-AUC when each feature is permuted across the labelled admissions.

    The baseline AUC is exact. The many permuted AUCs are approximated from histograms, with an
    error well below the permutation noise. All metrics are null if either class is missing.
    """
    spark = admissions.sparkSession
    labelled_df = filter_labelled_rows(admissions)
    n_negatives, n_positives = class_sizes(labelled_df)
    if not n_negatives or not n_positives:
        metric_schema = dict.fromkeys(
            ("baseline_auc", "permuted_auc", "auc_drop"), "double"
        )
        null_rows = [(feature, None, None, None) for feature in FEATURES]
        return create_small_df(spark, null_rows, {"feature": "string", **metric_schema})

    encoded_df = labelled_df.select(KEY, LABEL, model.encoder.vector().alias("vector"))
    perturbations = [
        (
            feature,
            [
                F.col(f"donor_{index}")[position]
                for position in model.encoder.positions(feature)
            ],
        )
        for feature in FEATURES
        for index in range(shuffles)
    ]
    permuted_df = add_permuted_columns(
        encoded_df, "vector", n_negatives + n_positives, shuffles, seed
    )
    rescored_df = _score_perturbations(
        model, permuted_df, F.col("vector"), perturbations
    )
    baseline_auc, metrics_df = run_concurrently(
        spark,
        lambda: ranking_metrics(model.score(labelled_df)).first().roc_auc,
        lambda: binned_ranking_metrics(
            rescored_df, ["change"], 0.1 / math.sqrt(n_positives), 1.0
        ),
    )
    return (
        _join_settings(
            metrics_df,
            [(feature,) for feature, _ in perturbations],
            {"feature": "string"},
        )
        .groupBy("feature")
        .agg(
            F.lit(baseline_auc).alias("baseline_auc"),
            F.avg("roc_auc").alias("permuted_auc"),
            (baseline_auc - F.avg("roc_auc")).alias("auc_drop"),
        )
    )
