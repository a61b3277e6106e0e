"""Casts from strings to typed values for CSV files written by external tools."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def cast_or_fail(text: Column, data_type: str, source: str) -> Column:
    """Cast a string to ``data_type``. An invalid value fails the job, naming its ``source``.

    Integers may be written as ``63000.0`` or ``6.3e4``. Timestamps without a time zone are UTC.
    """
    if data_type == "string":
        return text
    error_message = F.concat(
        F.lit(f"{source} holds '"), text, F.lit(f"', which is no {data_type}")
    )
    return F.when(
        text.isNotNull(),
        F.coalesce(_try_cast_text(text, data_type), F.raise_error(error_message)),
    )


def _try_cast_text(text: Column, data_type: str) -> Column:
    if data_type in _INTEGER_TYPES:
        as_decimal = text.try_cast("decimal(38, 18)")
        as_integer = F.when(
            as_decimal == F.floor(as_decimal), as_decimal.try_cast(data_type)
        )
        return F.when(text.rlike("[.eE]"), as_integer).otherwise(
            text.try_cast(data_type)
        )
    if data_type == "timestamp":
        utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
        return (
            F.when(text.rlike(r":[\d:.]++\s*+\S"), text)
            .otherwise(utc_text)
            .try_cast(data_type)
        )
    return text.try_cast(data_type)
