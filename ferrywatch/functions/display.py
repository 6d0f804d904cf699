"""Format numbers, dates and lists for the stakeholder report, in English regardless of locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrywatch.functions.logic import ColumnOrName, as_column

NOT_AVAILABLE = "n/a"


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute the values into the template's ``{}`` placeholders; null if any value is null."""
    prefix, *literals = map(F.lit, template.split("{}"))
    parts = [prefix]
    for value, literal in zip(values, literals, strict=True):
        parts += [value, literal]
    return F.concat(*parts)


def _or_not_available(text: Column) -> Column:
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def format_one_decimal(value: ColumnOrName, signed: bool = False) -> Column:
    """Format to one decimal using the double's exact value: 97.35 is stored slightly lower and prints as 97.3.

    ``format_string`` would round the shortest decimal representation half up instead, and print 97.4.
    """
    return F.call_function(
        "format_number", as_column(value), F.lit("+0.0;-0.0" if signed else "0.0")
    )


def format_percent(value: ColumnOrName, signed: bool = False) -> Column:
    """Format a percentage as ``98.9%``, or ``+2.5%`` if signed."""
    return _or_not_available(format_template("{}%", format_one_decimal(value, signed)))


def format_seconds(value: ColumnOrName) -> Column:
    """Format a duration as ``411s``, truncating toward zero to whole seconds."""
    return _or_not_available(format_template("{}s", as_column(value).cast("long")))


def format_count(value: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``1,234,567``."""
    return _or_not_available(F.format_number(value, 0))


def format_day(day: ColumnOrName) -> Column:
    """Format a date as ``Jan 3``."""
    return format_template("{} {}", F.monthname(day), F.dayofmonth(day))


def format_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Format a date range as ``Dec 30–Jan 2``."""
    return format_template("{}–{}", format_day(start), format_day(end))


def format_week(monday: ColumnOrName) -> Column:
    """``Dec 28–Jan 3, 2021``, with the year of the Sunday."""
    sunday = F.date_add(monday, 6)
    return format_template("{}, {}", format_date_range(monday, sunday), F.year(sunday))


def format_list(items: ColumnOrName) -> Column:
    """Format a string array as ``a``, ``a and b`` or ``a, b and c``."""
    all_but_last = F.array_join(F.slice(items, 1, F.size(items) - 1), ", ")
    joined_items = format_template("{} and {}", all_but_last, F.element_at(items, -1))
    return F.when(F.size(items) > 1, joined_items).otherwise(F.array_join(items, ""))
