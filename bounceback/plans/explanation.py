"""Feature importance rankings of saved tree models, for the explainability page."""

from pyspark.sql import DataFrame, SparkSession

from bounceback.concurrency import map_concurrently, run_concurrently
from bounceback.definitions import FEATURES
from bounceback.models.attribution import (
    feature_importance,
    feature_importance_from_shap,
    shap_values,
)
from bounceback.models.encoder import MAX_SLOTS
from bounceback.models.trees import TreeModel
from bounceback.operators.reshape import union_all
from bounceback.operators.roles import has_ranking_columns, top_features
from bounceback.plans import layout
from bounceback.sources.csv_files import (
    read_csv_inferred,
    read_csv_header,
    preview_csv,
    write_csv,
)
from bounceback.sources.reports import write_summary
from bounceback.sources.schemas import DATASET
from bounceback.sources.sizing import repartition_for_parallelism
from bounceback.sources.tables import (
    collect_bounded,
    read_table_from_path,
    overwrite_table,
)

TOP_FEATURES = 20
PREVIEW_ROWS = 100

# Maps each importance metric to its rank column and the output file sorted by that metric.
_RANKINGS = {
    "importance": ("gain_rank", layout.GAIN_RANKING),
    "mean_abs_shap": ("shap_rank", layout.SHAP_RANKING),
}


def explain_model(
    spark: SparkSession, model_dir: str, holdout_path: str, output_dir: str
) -> DataFrame:
    """Write a saved tree model's feature rankings by gain and by holdout SHAP, highest first.

    Returns one row per feature slot with both metrics and both ranks.
    """
    model = TreeModel.load(spark, model_dir)
    holdout = read_table_from_path(
        spark, holdout_path, {name: DATASET[name] for name in FEATURES}
    )
    return _write_rankings(
        feature_importance(model, repartition_for_parallelism(holdout)), output_dir
    )


def explain_admissions(
    model: TreeModel, admissions: DataFrame, output_dir: str
) -> DataFrame:
    """Write per-admission SHAP values and the feature rankings derived from them.

    Returns the SHAP values joined with each feature slot's importance metrics and ranks.
    """
    shap_df = overwrite_table(
        shap_values(model, admissions), f"{output_dir}/{layout.ATTRIBUTIONS}"
    )
    rankings = _write_rankings(feature_importance_from_shap(model, shap_df), output_dir)
    return shap_df.join(rankings, "feature").select(
        *shap_df.columns, *rankings.columns[1:]
    )


def leading_features(
    spark: SparkSession, rankings_dir: str, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return the ``top_features`` of the gain and SHAP rankings in ``rankings_dir``."""
    paths = [f"{rankings_dir}/{file_name}" for _, file_name in _RANKINGS.values()]
    return union_all(
        map_concurrently(
            spark,
            lambda path: top_features(read_csv_inferred(spark, path), top_n),
            paths,
        )
    )


def show_importance_table(spark: SparkSession, path: str) -> DataFrame:
    """Return an importance table's ``top_features``, or a preview if it has no ranking columns."""
    if has_ranking_columns(read_csv_header(spark, path)):
        return top_features(read_csv_inferred(spark, path), TOP_FEATURES)
    return preview_csv(spark, path, PREVIEW_ROWS)


def _write_rankings(importance: DataFrame, output_dir: str) -> DataFrame:
    spark = importance.sparkSession
    slots = collect_bounded(importance, MAX_SLOTS, "feature slots")
    for metric, (rank_col, _) in _RANKINGS.items():
        slots = slots.sort_by([(metric, "descending"), ("feature", "ascending")])
        slots = slots.append_column(rank_col, [range(1, slots.num_rows + 1)])
    ranked_df = spark.createDataFrame(slots).coalesce(1)

    def sort_by_rank(metric: str) -> DataFrame:
        return ranked_df.orderBy(_RANKINGS[metric][0]).select("feature", metric)

    def write_ranking(metric: str) -> None:
        write_csv(sort_by_rank(metric), f"{output_dir}/{_RANKINGS[metric][1]}")

    top_features_df = sort_by_rank("mean_abs_shap").limit(TOP_FEATURES)
    run_concurrently(
        spark,
        lambda: map_concurrently(spark, write_ranking, _RANKINGS),
        lambda: write_summary(
            top_features_df, f"{output_dir}/{layout.LEADING_FEATURES}"
        ),
    )
    return ranked_df
