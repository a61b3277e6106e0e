"""Helpers for referencing columns and combining conditions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def backticked(name: str) -> str:
    """Return a column name as a backtick-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Reference a column by its literal name, such as a file header with dots or backticks."""
    return F.col(backticked(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))
