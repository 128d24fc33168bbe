"""Locale-independent formatting of numbers and rows for reports and dashboards."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(count: Column) -> Column:
    """Format a count with spaces as thousands separators, e.g. ``1 234 567``."""
    return F.translate(F.format_number(count, 0), ",", " ")


def format_money(amount: Column) -> Column:
    """Format an amount with two decimals and space separators, e.g. ``1 234 567.89``."""
    return F.translate(F.format_number(amount, 2), ",", " ")


def baseline_label(amount: Column) -> Column:
    """Format an average amount as a baseline label, e.g. ``Moyenne : 1234.50 $``."""
    formatted_amount = F.translate(F.format_number(amount, 2), ",", "")
    return F.concat(F.lit("Moyenne : "), formatted_amount, F.lit(" $"))


def json_record(columns: Iterable[str]) -> Column:
    """Serialize ``columns`` as a JSON object, preserving column order and null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def json_page(records: Column) -> Column:
    """Wrap an array of serialized JSON objects in a ``{"data": [...]}`` document."""
    return F.concat(F.lit('{"data":['), F.array_join(records, ","), F.lit("]}"))
