"""String formatting for column values, and strict parsers for raw text exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from bounceback.functions.columns import ColumnOrName, column

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value for display and search. Timestamps use ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    if isinstance(data_type, TimestampType):
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        value = F.timestamp_add("MICROSECOND", F.unix_micros(value), epoch)
    return value.cast("string")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed.

    ``from_csv`` is unsuitable: it repairs unclosed quotes and needs the field count in advance.
    """
    line = column(line)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN),
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
        ),
    )


def unquote(field: ColumnOrName) -> Column:
    """Unquote and unescape a field returned by ``csv_fields``; null if it is empty."""
    field = column(field)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = column(text)
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional minus sign and 1 to 18 digits as a bigint; null if invalid."""
    return _cast_if_matches(text, r"-?[0-9]{1,18}", "bigint")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an optional minus sign, digits and optional fraction as a double; null if invalid."""
    return _cast_if_matches(text, r"-?[0-9]++(?:\.[0-9]++)?", "double")


def parse_day(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date such as ``2021-03-04``; null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_instant(text: ColumnOrName) -> Column:
    """A real time written like ``2021-03-04T09:40:00Z`` as a timestamp, else null."""
    return _cast_if_matches(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z", "timestamp")


# Parsers by data type, narrowest first.
PARSERS = {
    "bigint": parse_integer,
    "double": parse_amount,
    "date": parse_day,
    "timestamp": parse_instant,
}
