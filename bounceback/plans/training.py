"""Train both models and save the artifacts needed by the audit and explanation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.concurrency import map_concurrently, run_concurrently
from bounceback.definitions import KEY
from bounceback.models.boosting import DEFAULT_BOOSTING, Boosting
from bounceback.models.training_set import TrainingSet
from bounceback.models.trees import TreeModel
from bounceback.models.validation import (
    Model,
    unpivot_scores,
    fit_models,
    tune_boosting,
    add_probabilities,
)
from bounceback.operators.classification import class_report
from bounceback.operators.ranking import ranking_metrics
from bounceback.operators.splits import (
    split_summary,
    stratified_split,
    prepare_training_rows,
)
from bounceback.plans import layout
from bounceback.sources.csv_files import write_csv
from bounceback.sources.reports import write_metrics, write_summary
from bounceback.sources.schemas import MODEL_INPUT
from bounceback.sources.scratch import materialize
from bounceback.sources.tables import read_table_from_path, overwrite_table, table_path

_MODEL_FOLDERS = {"logistic": layout.LOGISTIC_MODEL, "boosted": layout.BOOSTED_MODEL}


def save_and_reload(spark: SparkSession, model: Model, model_dir: str) -> Model:
    """Save a model and return the reloaded copy, so results match what downstream jobs load."""
    model.save(spark, model_dir)
    return type(model).load(spark, model_dir)


def train_and_compare(
    spark: SparkSession,
    dataset_path: str,
    output_dir: str,
    boosting: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit both models on 75% of the eligible rows and evaluate them on the remaining holdout.

    Writes both models, the holdout, its boosted scores, the metrics and two summaries to the
    paths in ``layout``. Returns one row per model. The split is by admission, so a patient can
    appear in both sets and the metrics may be optimistic; ``out_of_fold_scores`` avoids this leak.
    """

    def output_path(name: str) -> str:
        return f"{output_dir}/{name}"

    split_df = stratified_split(
        materialize(
            prepare_training_rows(
                read_table_from_path(spark, dataset_path, MODEL_INPUT)
            )
        )
    )
    train_df = split_df.where("split = 'train'")
    fitted_models = fit_models(train_df, boosting)

    def save_model(name: str) -> tuple[str, Model]:
        return name, save_and_reload(
            spark, fitted_models[name], output_path(_MODEL_FOLDERS[name])
        )

    models = dict(map_concurrently(spark, save_model, fitted_models))
    holdout = materialize(add_probabilities(split_df.where("split = 'test'"), models))
    cases = unpivot_scores(holdout)
    scores = holdout.selectExpr(
        KEY, "'boosted' AS model_name", "boosted_proba AS proba"
    )

    def write_comparison() -> DataFrame:
        metrics = ranking_metrics(cases, ["model"]).select(
            "model",
            train_df.select(F.count("*")).scalar().alias("n_train"),
            F.col("n").alias("n_test"),
            F.col("positives").alias("test_positives"),
            "roc_auc",
            "pr_auc",
        )
        comparison = overwrite_table(metrics, output_path(layout.COMPARISON))
        write_metrics(comparison, output_path(layout.METRICS))
        return comparison

    comparison, *_ = run_concurrently(
        spark,
        write_comparison,
        lambda: write_csv(holdout.select(*MODEL_INPUT), output_path(layout.HOLDOUT)),
        lambda: overwrite_table(scores, output_path(layout.HOLDOUT_SCORES)),
        lambda: write_summary(
            split_summary(split_df), output_path(layout.SPLIT_SUMMARY)
        ),
        lambda: write_summary(
            class_report(cases, ["model"]), output_path(layout.CLASS_REPORT)
        ),
    )
    return comparison


def train_trees(
    admissions: DataFrame, model_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> tuple[TreeModel, DataFrame]:
    """Fit and save only the boosted model. Returns the reloaded model and the train/test split."""
    split_df = stratified_split(prepare_training_rows(admissions))
    model = boosting.fit(TrainingSet.of(split_df.where("split = 'train'")))
    return save_and_reload(admissions.sparkSession, model, model_dir), split_df


def tune_trees(admissions: DataFrame, model_dir: str, **grid) -> DataFrame:
    """Run ``tune_boosting`` and save the best model, its validation scores and all results."""
    tuning = tune_boosting(admissions, **grid)
    tuning.best_model.save(admissions.sparkSession, model_dir)
    overwrite_table(tuning.best_scores, table_path(model_dir, "validation_scores"))
    return overwrite_table(tuning.results, table_path(model_dir, "settings"))
