"""Helpers for building expressions from column names, including names with special characters."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, inline, lit, named_struct

ColumnOrName = Column | str
Names = str | Sequence[str]
ColumnsOrNames = ColumnOrName | Sequence[ColumnOrName]


def quote(name: str) -> str:
    """Quote an identifier so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Return the column with this exact name. Column expressions are returned unchanged."""
    return expr(quote(value)) if isinstance(value, str) else value


def as_list(values: ColumnsOrNames) -> list:
    """Normalize one or more names or expressions to a list."""
    return [values] if isinstance(values, (str, Column)) else list(values)


def columns(values: ColumnsOrNames) -> list[Column]:
    """Apply ``column`` to one or more names."""
    return [column(value) for value in as_list(values)]


def quote_names(names: Names) -> list[str]:
    """Apply ``quote`` to one or more names, for use in SQL strings."""
    return [quote(name) for name in as_list(names)]


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that is sent to the JVM as a single value, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def alias_expressions(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def stack_rows(names: Sequence[str], rows: Iterable[Sequence[object]]) -> Column:
    """Build a generator that explodes each input row into ``rows``, whose values are expressions or literals."""
    field_names = [lit(name) for name in names]
    struct_args = [
        chain.from_iterable(zip(field_names, map(lit, row), strict=True))
        for row in rows
    ]
    return inline(array(*[named_struct(*row) for row in struct_args]))
