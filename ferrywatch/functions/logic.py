"""Null-safe predicates and helpers for reshaping rows."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it may contain dots, spaces or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def holds(condition: ColumnOrName) -> Column:
    """Return the condition with nulls coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, map(as_column, conditions))


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, map(as_column, conditions))


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(F.isnotnull(name) for name in names)


def explode_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each input row into one row per record. All records must have the same keys."""
    structs = [
        F.struct(*[as_column(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
