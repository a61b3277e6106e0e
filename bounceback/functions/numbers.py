"""Column expressions for flags, ratios, currency, deterministic sampling and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bounceback.definitions import SEED, THRESHOLD
from bounceback.functions.columns import ColumnOrName, column

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0, e.g. for a count or sum with no matching rows."""
    return F.coalesce(value, F.lit(0))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    value, divisor = column(value), F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def ratio_or_null(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null if the denominator is zero or either input is null."""
    return F.try_divide(numerator, denominator)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def round3(value: ColumnOrName) -> Column:
    """Round to three decimal places by scaling the double by 1000 and rounding half to even."""
    return F.rint(column(value) * 1000) / 1000


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents (null to 0) so sums are exact and order-independent."""
    return zero_if_null(F.rint(column(amount) * 100).cast("bigint"))


def sum_cents_as_amount(cents: ColumnOrName) -> Column:
    """Sum integer cents and convert the total to a currency amount; 0 if there are no rows."""
    return zero_if_null(F.sum(cents)) / 100


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def safe_numeric(value: ColumnOrName) -> Column:
    """Parse a value as a finite double, ignoring surrounding spaces; null if invalid.

    A plain cast is too permissive: it accepts ``NaN``, ``Infinity``, ``7.5d`` and ``0x1p3``.
    """
    text = F.trim(column(value).cast("string"))
    return finite_or_null(F.when(text.rlike(_NUMBER_PATTERN), text).try_cast("double"))


def predict_at(score: ColumnOrName, threshold: float = THRESHOLD) -> Column:
    """Return 1 if ``score >= threshold``, else 0. Used to evaluate logged scores."""
    return as_flag(column(score) >= threshold)


def predict_above(score: ColumnOrName, threshold: float = THRESHOLD) -> Column:
    """Return 1 if ``score > threshold``, else 0. Matches the model's own decision rule."""
    return as_flag(column(score) > threshold)


def deterministic_uniform(*keys: ColumnOrName, seed: int = SEED) -> Column:
    """Hash the key values and the seed to a pseudorandom number in [0, 1).

    Unlike ``rand`` and ``randomSplit``, the result is stable across row order, partitioning and
    task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed)), 11) / 2.0**53


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-column(log_odds)))
