"""Paths of the artifacts shared between a study's jobs, relative to the study directory."""

DATASET = "readmission_dataset.csv"

LOGISTIC_MODEL = "logistic"
BOOSTED_MODEL = "boosted"
HOLDOUT = "holdout.csv"
HOLDOUT_SCORES = "holdout_scores.parquet"
SPLIT_SUMMARY = "split_summary.csv"
CLASS_REPORT = "class_report.csv"
COMPARISON = "comparison.parquet"
METRICS = "metrics.json"
VALIDATION_METRICS = "validation_metrics.csv"

BIAS_AUDIT = "bias_audit.csv"
FAIRNESS = "fairness_by_group.csv"

ATTRIBUTIONS = "attributions.parquet"
GAIN_RANKING = "features_by_gain.csv"
SHAP_RANKING = "features_by_shap.csv"
LEADING_FEATURES = "leading_features.csv"
