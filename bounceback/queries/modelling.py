"""Queries for cohort preprocessing, model training and validation, and batch scoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, NUMERIC_FEATURES
from bounceback.models.boosting import DEFAULT_BOOSTING, Boosting
from bounceback.models.encoder import Encoder
from bounceback.models.logistic import LogisticModel
from bounceback.models.training_set import SingleClassError, TrainingSet
from bounceback.models.trees import TreeModel
from bounceback.models.validation import (
    unpivot_scores,
    backtest_scores,
    out_of_fold_scores,
)
from bounceback.operators import splits
from bounceback.operators.correlations import pairwise_correlations
from bounceback.operators.dataset import readmission_dataset
from bounceback.operators.drift import population_stability
from bounceback.operators.ranking import ranking_metrics
from bounceback.operators.worklist import follow_up_worklist
from bounceback.plans import layout, scoring, training
from bounceback.plans.study import Study
from bounceback.queries import inputs
from bounceback.sources.csv_files import write_csv
from bounceback.sources.records import read_records
from bounceback.sources.reports import write_summary
from bounceback.sources.scratch import new_scratch_path, staging_folder
from bounceback.sources.tables import read_all_columns

FIRST_YEAR_AFTER_BASELINE = 2022


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled admissions into train and test deterministically, with exact class quotas."""
    split_df = splits.stratified_split(inputs.cohort(spark, data_dir))
    _write_report(splits.split_summary(split_df), "split", layout.SPLIT_SUMMARY)
    return split_df.select(KEY, LABEL, "split")


def patient_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 25% of the labelled admissions, keeping each patient in a single split."""
    split_df = splits.patient_split(inputs.cohort(spark, data_dir))
    return split_df.select(KEY, "patient_id", LABEL, "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that correct for class imbalance in the logistic and boosted models."""
    labelled_df = splits.filter_labelled_rows(inputs.cohort(spark, data_dir)).select(
        KEY, LABEL
    )
    return labelled_df.withColumns(
        splits.class_weights(*splits.class_sizes(labelled_df))
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the encoder, then reload it and return its scaling and category slots."""
    encoder_dir = new_scratch_path(spark, "encoder")
    Encoder.fit(inputs.cohort(spark, data_dir)).save(spark, encoder_dir)
    slots_df = (
        Encoder.load(spark, encoder_dir)
        .table(spark)
        .withColumnRenamed("position", "slot_index")
    )
    return slots_df.select("slot_index", "feature", "n_rows", "center", "spread")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each admission with the saved encoder and count its unmatched categories."""
    encoder = Encoder.load(spark, data_dir)
    return inputs.cohort(spark, data_dir).select(
        KEY,
        encoder.vector().alias("features"),
        encoder.unmatched().alias("n_unmatched"),
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's yearly population stability index against the pre-2022 baseline."""
    return population_stability(
        inputs.cohort(spark, data_dir), FIRST_YEAR_AFTER_BASELINE
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of the numeric features and the label."""
    training_df = splits.prepare_training_rows(inputs.cohort(spark, data_dir))
    return pairwise_correlations(training_df, [*NUMERIC_FEATURES, LABEL])


def score_with_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cohort with both saved models and write the probabilities by encounter key."""
    cohort_df = inputs.load_repartitioned_cohort(spark, data_dir)
    return scoring.score_with_both_models(
        cohort_df, data_dir, data_dir, new_scratch_path(spark, "scores")
    )


def score_raw_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write a readmission risk score for every admission in the raw health records."""
    return scoring.score_records(
        spark, data_dir, data_dir, new_scratch_path(spark, "scores")
    )


def high_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10% of patients by risk per hospital and discharge month, for follow-up care."""
    dataset_df = readmission_dataset(
        read_records(spark, data_dir), extra=["organization"]
    )
    return follow_up_worklist(TreeModel.load(spark, data_dir).score(dataset_df))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic baseline on all usable rows and return in-sample probabilities."""
    training_df = splits.prepare_training_rows(inputs.cohort(spark, data_dir))
    try:
        fitted_model = LogisticModel.fit(TrainingSet.of(training_df))
    except SingleClassError:
        return training_df.select(KEY, F.lit(None).cast("double").alias("proba")).where(
            F.lit(False)
        )
    model = training.save_and_reload(
        spark, fitted_model, new_scratch_path(spark, "logistic")
    )
    return training_df.select(KEY, model.probability().alias("proba"))


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline and return its coefficients as odds ratios.

    Numeric ratios are per standard deviation. Categorical ratios are relative to the feature's most
    frequent category (``compared_with``), whose own ratio is therefore 1.
    """
    training_set = TrainingSet.of(
        splits.prepare_training_rows(inputs.cohort(spark, data_dir))
    )
    frequency_window = Window.partitionBy("source_column").orderBy(
        F.desc("n_rows"), "category"
    )
    reference_category = F.first(F.struct("category", "coefficient")).over(
        frequency_window
    )
    slots_df = LogisticModel.fit(training_set).table(spark)
    return slots_df.withColumn(
        "base", F.when(~F.col("is_numeric"), reference_category)
    ).select(
        "feature",
        "n_rows",
        "spread",
        "coefficient",
        F.col("base.category").alias("compared_with"),
        F.exp(F.col("coefficient") - F.zeroifnull("base.coefficient")).alias(
            "odds_ratio"
        ),
    )


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Fit and save the boosted classifier, and score both its training rows and the holdout."""
    cohort_df = inputs.cohort(spark, data_dir)
    model, split_df = training.train_trees(
        cohort_df, new_scratch_path(spark, "boosted"), boosting
    )
    return model.score(split_df).select(KEY, LABEL, "split", "proba", "predicted")


def train_and_compare(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Stage the cohort as CSV, train both models on it and evaluate them on a holdout set."""
    output_dir = new_scratch_path(spark, "training")
    with staging_folder(spark) as dataset_path:
        write_csv(read_all_columns(spark, data_dir, "study_cohort"), dataset_path)
        return training.train_and_compare(spark, dataset_path, output_dir, boosting)


def cross_validate_models(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Return both models' out-of-fold scores from 3-fold cross-validation grouped by patient."""
    scores_df = out_of_fold_scores(inputs.cohort(spark, data_dir), boosting=boosting)
    fold_metrics_df = _summarize_ranking_metrics(
        unpivot_scores(scores_df), ["model", "fold"]
    )
    _write_report(fold_metrics_df, "cross-validation", layout.VALIDATION_METRICS)
    return scores_df


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and count on held-out average precision, and save the best model."""
    return training.tune_trees(
        inputs.cohort(spark, data_dir), new_scratch_path(spark, "tuned")
    )


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model by scoring each year with a model trained on earlier data."""
    scores_df = backtest_scores(inputs.cohort(spark, data_dir))
    _write_report(
        _summarize_ranking_metrics(scores_df, ["admit_year"]),
        "backtest",
        layout.VALIDATION_METRICS,
    )
    return scores_df.drop(LABEL)


def readmission_study_end_to_end(
    spark: SparkSession, data_dir: str, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Run the pipeline from raw records to audits and explanations; return one row per model."""
    study = Study(spark, data_dir, new_scratch_path(spark, "study"), boosting)
    study.run()
    return study.summary()


def _summarize_ranking_metrics(cases_df: DataFrame, group_cols: list[str]) -> DataFrame:
    return (
        ranking_metrics(cases_df, group_cols)
        .select(*group_cols, "n", "roc_auc", "pr_auc")
        .orderBy(*group_cols)
    )


def _write_report(summary_df: DataFrame, report_name: str, file_name: str) -> None:
    write_summary(
        summary_df,
        f"{new_scratch_path(summary_df.sparkSession, report_name)}/{file_name}",
    )
