"""Bias and fairness audits of saved scores and tree models by demographic group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL
from bounceback.functions.numbers import predict_above
from bounceback.models.trees import TreeModel
from bounceback.operators import roles
from bounceback.operators.fairness import bias_audit, fairness_metrics
from bounceback.operators.reshape import SUBGROUP_COLUMNS
from bounceback.operators.scores import logged_cases
from bounceback.plans import layout
from bounceback.sources.csv_files import read_csv_inferred, write_and_reload_csv
from bounceback.sources.schemas import DATASET, RISK_SCORES
from bounceback.sources.tables import read_table_from_path

_AUDIT_COLUMNS = {
    name: DATASET[name] for name in (KEY, LABEL, "gender", "race", "age_at_admit")
}
_SCORE_COLUMNS = {name: RISK_SCORES[name] for name in (KEY, "model_name", "proba")}


def audit_bias(
    spark: SparkSession,
    input_dir: str,
    model_name: str = "boosted",
    holdout: str = layout.HOLDOUT,
    scores: str = layout.HOLDOUT_SCORES,
) -> DataFrame:
    """Run ``bias_audit`` for one model on the holdout set and scores in ``input_dir``."""
    admissions = read_table_from_path(spark, f"{input_dir}/{holdout}", _AUDIT_COLUMNS)
    score_log = read_table_from_path(spark, f"{input_dir}/{scores}", _SCORE_COLUMNS)
    return bias_audit(
        logged_cases(admissions, score_log.where(F.col("model_name") == model_name))
    )


def report_fairness(
    spark: SparkSession, model_dir: str, holdout_path: str, output_path: str
) -> DataFrame:
    """Rescore a holdout set with a saved tree model; write and return its ``fairness_metrics``.

    The label and demographic columns may use any of the aliases in ``roles``. Rows with a
    non-numeric label are dropped, and dimensions with no matching column are skipped.
    """
    holdout = roles.filter_valid_labels(read_table_from_path(spark, holdout_path))
    dimensions = roles.demographic_dimensions(holdout)
    model = TreeModel.load(spark, model_dir)
    risk = model.probability(
        model.encoder.vector(roles.resolve_model_features(holdout))
    )
    report = fairness_metrics(
        holdout.withColumn("predicted", predict_above(risk)), dimensions
    )
    return write_and_reload_csv(report.orderBy(*SUBGROUP_COLUMNS), output_path)


def fairness_series(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a fairness report from this or another tool and unpivot it to one series per metric."""
    return roles.unpivot_metrics(
        read_csv_inferred(spark, report_path, keep_text=roles.GROUP_NAMES)
    )
