"""Out-of-sample model evaluation: cross-validation, backtesting and hyperparameter tuning."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.concurrency import map_concurrently, run_concurrently
from bounceback.definitions import KEY, LABEL
from bounceback.functions.times import utc_year
from bounceback.models.boosting import DEFAULT_BOOSTING, Boosting, weighted_vectors
from bounceback.models.logistic import LogisticModel, score_by_group
from bounceback.models.training_set import TrainingSet, build_training_sets
from bounceback.models.trees import TreeModel
from bounceback.operators.ranking import ranking_metrics
from bounceback.operators.reshape import union_all
from bounceback.operators.splits import (
    assign_patient_folds,
    stratified_split,
    prepare_training_rows,
)
from bounceback.sources.scratch import materialize, materialize_if_large
from bounceback.sources.tables import create_small_df

MODELS = ("logistic", "boosted")

Model = LogisticModel | TreeModel

_TUNING_COLUMNS = {
    "max_depth": "int",
    "n_trees": "int",
    "n_train": "bigint",
    "n_validation": "bigint",
    "roc_auc": "double",
    "pr_auc": "double",
    "is_best": "boolean",
}


def fit_models(
    train_df: DataFrame, boosting: Boosting = DEFAULT_BOOSTING
) -> dict[str, Model]:
    """Fit the logistic and boosted models sequentially on the same encoded training set.

    Boosting caches each partition on the executor that first reads it. If run concurrently with
    another fit, its few partitions could all land on one executor, which would then be a straggler
    at every level of every tree.
    """
    training_set = TrainingSet.of(train_df)
    models = LogisticModel.fit(training_set), boosting.fit(training_set)
    return dict(zip(MODELS, models, strict=True))


def add_probabilities(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a ``<model>_proba`` column for each model."""
    return df.withColumns(
        {f"{name}_proba": models[name].probability() for name in models}
    )


def unpivot_scores(
    scored_df: DataFrame, model_names: Sequence[str] = MODELS
) -> DataFrame:
    """Unpivot ``add_probabilities`` output into ``model`` and ``proba``, dropping null scores."""
    score_structs = [
        F.struct(F.lit(name).alias("model"), F.col(f"{name}_proba").alias("proba"))
        for name in model_names
    ]
    return scored_df.select("*", F.inline(F.array(*score_structs))).where(
        F.col("proba").isNotNull()
    )


def out_of_fold_scores(
    admissions: DataFrame, n_folds: int = 3, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Score each eligible admission with both models, using cross-validation grouped by patient.

    Folds are fitted concurrently. A fold whose training set is missing a class gets null scores.
    """
    spark = admissions.sparkSession
    fold = F.col("fold")
    folds_df = assign_patient_folds(prepare_training_rows(admissions), n_folds)
    training_sets = build_training_sets(
        folds_df, {fold_id: fold != fold_id for fold_id in range(n_folds)}
    )
    logistic_models, *ensembles = run_concurrently(
        spark,
        lambda: LogisticModel.fit_each(training_sets),
        *[
            partial(boosting.fit, training_set)
            for training_set in training_sets.values()
        ],
    )
    boosted_models = dict(zip(training_sets, ensembles, strict=True))
    score_columns = [f"{name}_proba" for name in MODELS]

    def score_fold(fold_id: int) -> DataFrame:
        holdout_df = folds_df.where(fold == fold_id)
        if fold_id not in training_sets:
            return holdout_df.withColumns(
                dict.fromkeys(score_columns, F.lit(None).cast("double"))
            )
        models = {
            "logistic": logistic_models[fold_id],
            "boosted": boosted_models[fold_id],
        }
        return add_probabilities(holdout_df, models)

    scored_df = union_all(map(score_fold, range(n_folds)))
    return materialize(
        scored_df.select(KEY, "patient_id", LABEL, "fold", *score_columns)
    )


def backtest_scores(admissions: DataFrame) -> DataFrame:
    """Score each UTC year's eligible admissions with a logistic model fitted on all earlier years.

    All models share the same passes over the data. Years whose training set is missing a class
    have no model, and their admissions are omitted.
    """
    admit_year = F.col("admit_year")
    eligible_df = prepare_training_rows(admissions).where(
        F.col("admit_time").isNotNull()
    )
    df = eligible_df.withColumn("admit_year", utc_year("admit_time"))
    years = [row.admit_year for row in df.select(admit_year).distinct().collect()]
    training_sets = build_training_sets(
        df, {test_year: admit_year < test_year for test_year in years}
    )
    train_sizes_df = create_small_df(
        admissions.sparkSession,
        [
            (test_year, training_set.size)
            for test_year, training_set in training_sets.items()
        ],
        {"admit_year": "int", "n_train": "bigint"},
    )
    scored_df = score_by_group(df, "admit_year", LogisticModel.fit_each(training_sets))
    joined_df = scored_df.join(F.broadcast(train_sizes_df), "admit_year")
    return materialize_if_large(
        joined_df.select(KEY, LABEL, "admit_year", "n_train", "proba")
    )


class TuningResult(NamedTuple):
    """Validation metrics for each hyperparameter combination, and the best model and its scores."""

    results: DataFrame
    best_model: TreeModel
    best_scores: DataFrame


def tune_boosting(
    admissions: DataFrame,
    depths: Sequence[int] = (2, 4),
    tree_counts: Sequence[int] = (50, 100, 300),
    boosting: Boosting = DEFAULT_BOOSTING,
) -> TuningResult:
    """Grid-search depth and tree count by average precision on a stratified 25% validation split.

    Ties are broken by fewer trees, then by lower depth. A smaller ensemble is a prefix of a larger
    one, so each depth is fitted only once. All fits reuse the same materialized vectors.
    """
    spark = admissions.sparkSession
    split_df = stratified_split(prepare_training_rows(admissions))
    training_set = TrainingSet.of(split_df.where("split = 'train'"))
    validation_df = split_df.where("split = 'test'")
    vectors = weighted_vectors(training_set, boosting.max_rows)

    def fit_at_depth(depth: int) -> TreeModel:
        return replace(boosting, max_depth=depth, n_trees=max(tree_counts)).fit(
            training_set, vectors
        )

    full_models = dict(
        zip(depths, map_concurrently(spark, fit_at_depth, depths), strict=True)
    )
    grid = {
        f"d{depth}_n{n_trees}": (depth, n_trees)
        for depth in depths
        for n_trees in tree_counts
    }
    models = {
        name: full_models[depth].first_trees(n_trees)
        for name, (depth, n_trees) in grid.items()
    }
    scores_df = unpivot_scores(add_probabilities(validation_df, models), list(models))
    metrics = ranking_metrics(scores_df, ["model"]).collect()
    best_name = min(
        metrics, key=lambda row: (-(row.pr_auc or 0.0), grid[row.model][::-1])
    ).model
    results = [
        (
            *grid[row.model],
            training_set.size,
            row.n,
            row.roc_auc,
            row.pr_auc,
            row.model == best_name,
        )
        for row in metrics
    ]
    best_scores = models[best_name].score(validation_df).select(KEY, LABEL, "proba")
    return TuningResult(
        create_small_df(spark, sorted(results), _TUNING_COLUMNS),
        models[best_name],
        best_scores,
    )
