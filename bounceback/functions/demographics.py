"""Column expressions for the two age bucketing schemes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName, column

# Bucket labels mapped to their exclusive upper bounds.
AGE_BANDS = {"0-17": 18, "18-39": 40, "40-64": 65}
OLDEST_BAND = "65+"
AGE_GROUPS = {"<18": 18, "18-34": 35, "35-49": 50, "50-64": 65, "65+": 200}


def _bucketize_age(age: Column, upper_bounds: dict[str, int]) -> Column:
    return F.coalesce(
        *[F.when(age < bound, label) for label, bound in upper_bounds.items()]
    )


def age_band(age: ColumnOrName) -> Column:
    """Bucket ages into four bands; negative ages map to the youngest and nulls to the oldest."""
    return F.coalesce(_bucketize_age(column(age), AGE_BANDS), F.lit(OLDEST_BAND))


def age_group(age: ColumnOrName) -> Column:
    """Bucket ages into five groups; null if the age is null or outside 0 to 199."""
    age = column(age)
    return F.when(age >= 0, _bucketize_age(age, AGE_GROUPS))
