"""Column resolution by role (label, demographic, metric) for external holdouts and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from bounceback.definitions import FEATURES, LABEL, NUMERIC_FEATURES
from bounceback.functions.columns import quoted
from bounceback.functions.demographics import age_group
from bounceback.functions.numbers import finite_or_null, safe_numeric

# Accepted holdout column names for each role, in order of preference.
LABEL_NAMES = (
    "readmitted_30d",
    "readmitted",
    "readmission",
    "readmission_30d",
    "readmission_30_day",
    "target",
    "y",
)
GENDER_NAMES = ("gender", "Gender", "sex", "Sex")
RACE_NAMES = ("race", "Race")
AGE_NAMES = ("age_at_admit", "age", "Age", "age_years", "age_group")

# Accepted names for a report's label column, and keywords that identify its value columns.
FEATURE_NAMES = ("feature", "features", "name")
IMPORTANCE_KEYWORDS = ("importance", "shap")
GROUP_NAMES = ("group", "gender", "race", "age_group", "age")
METRIC_KEYWORDS = ("fnr", "tpr", "fpr", "precision", "recall", "rate")

# Maps each fairness report dimension to its source feature and that feature's accepted names.
_DIMENSIONS = {
    "Gender": ("gender", GENDER_NAMES),
    "Race": ("race", RACE_NAMES),
    "Age Group": ("age_at_admit", AGE_NAMES),
}


def find_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the first candidate that exactly matches a column name, or None."""
    return next((name for name in candidates if name in df.columns), None)


def _is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def _to_numeric(df: DataFrame, name: str | None) -> Column:
    """Convert a column of any type to finite numbers; return null if ``name`` is None."""
    if name and not _is_numeric(df, name):
        return safe_numeric(quoted(name))
    return finite_or_null((quoted(name) if name else F.lit(None)).cast("double"))


def filter_valid_labels(holdout: DataFrame) -> DataFrame:
    """Keep rows with a numeric label, cast to an integer in the standard ``LABEL`` column."""
    label_col = find_column(holdout, LABEL_NAMES)
    if label_col is None:
        raise ValueError(f"No label column: expected one of {', '.join(LABEL_NAMES)}")
    label = _to_numeric(holdout, label_col).try_cast("int")
    return holdout.withColumn(LABEL, label).where(F.col(LABEL).isNotNull())


def demographic_dimensions(holdout: DataFrame) -> dict[str, Column]:
    """Return a grouping expression for each demographic dimension present in the holdout.

    An age column with no numeric values is assumed to be bucketed already.
    """
    source_cols = {
        title: find_column(holdout, names) for title, (_, names) in _DIMENSIONS.items()
    }
    dimensions = {title: quoted(name) for title, name in source_cols.items() if name}
    if not dimensions:
        raise ValueError(
            f"No gender, race or age column among {', '.join(holdout.columns)}"
        )
    if "Age Group" in dimensions:
        age = _to_numeric(holdout, source_cols["Age Group"])
        if (
            _is_numeric(holdout, source_cols["Age Group"])
            or not holdout.where(age.isNotNull()).isEmpty()
        ):
            dimensions["Age Group"] = age_group(age)
    return dimensions


def resolve_model_features(holdout: DataFrame) -> dict[str, Column]:
    """Cast each feature from a holdout that may hold strings. Only demographics may be missing."""
    aliases = dict(_DIMENSIONS.values())

    def resolve_feature(feature: str) -> Column:
        name = find_column(holdout, aliases.get(feature, [feature]))
        if name is None and feature not in aliases:
            raise ValueError(f"The holdout lacks the feature {feature}")
        if feature in NUMERIC_FEATURES:
            return _to_numeric(holdout, name)
        return (quoted(name) if name else F.lit(None)).cast("string")

    return {feature: resolve_feature(feature) for feature in FEATURES}


def _match_by_name(columns: Sequence[str], names: Sequence[str]) -> list[str]:
    return [name for name in columns if name.lower() in names]


def _match_by_keyword(columns: Sequence[str], keywords: Sequence[str]) -> list[str]:
    return [
        name for name in columns if any(keyword in name.lower() for keyword in keywords)
    ]


def _find_label_and_value_columns(
    report: DataFrame, label_names: Sequence[str], value_keywords: Sequence[str]
) -> tuple[str, list[str]]:
    """Return a report's first label column and all its value columns, ignoring case."""
    label_cols = _match_by_name(report.columns, label_names)
    value_cols = _match_by_keyword(report.columns, value_keywords)
    if not label_cols or not value_cols:
        raise ValueError(
            f"Expected a column named {' or '.join(label_names)} and one that mentions "
            f"{' or '.join(value_keywords)}, among {', '.join(report.columns)}"
        )
    return label_cols[0], value_cols


def unpivot_metrics(report: DataFrame) -> DataFrame:
    """Unpivot a fairness report to one row per group and metric. Non-numeric values become null."""
    group_col, metric_cols = _find_label_and_value_columns(
        report, GROUP_NAMES, METRIC_KEYWORDS
    )
    has_dimension = "dimension" in map(str.lower, report.columns)
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"), _to_numeric(report, name).alias("metric_value")
        )
        for name in metric_cols
    ]
    return report.select(
        (
            F.col("dimension").cast("string") if has_dimension else F.lit(group_col)
        ).alias("dimension"),
        quoted(group_col).cast("string").alias("group"),
        F.inline(F.array(*metric_structs)),
    )


def has_ranking_columns(columns: Sequence[str]) -> bool:
    """Return whether ``columns`` has the feature and value columns that ``top_features`` needs."""
    return bool(
        _match_by_name(columns, FEATURE_NAMES)
        and _match_by_keyword(columns, IMPORTANCE_KEYWORDS)
    )


def top_features(importance_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top features, ordered by importance rounded to nine decimals and then by name.

    Rows without a name or a numeric value are dropped. ``measure`` is the value column's name.
    """
    feature_col, (value_col, *_) = _find_label_and_value_columns(
        importance_df, FEATURE_NAMES, IMPORTANCE_KEYWORDS
    )
    score = _to_numeric(importance_df, value_col)
    scores_df = importance_df.select(
        (-F.round(score, 9)).alias("falling"),
        quoted(feature_col).cast("string").alias("feature"),
        score.alias("score"),
    )
    top_df = scores_df.dropna().orderBy("falling", "feature").limit(top_n)
    sorted_df = top_df.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("leaders"))
    return sorted_df.select(F.posexplode("leaders").alias("position", "leader")).select(
        F.lit(value_col).alias("measure"),
        (F.col("position") + 1).alias("feature_rank"),
        "leader.feature",
        "leader.score",
    )
