"""Domain validation of coded values against a code book. Nulls are treated as valid."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from tallystar.functions.names import (
    Names,
    columns,
    alias_expressions,
    quote,
    quote_names,
)


@dataclass(frozen=True)
class CodeRange:
    """The valid codes of a column: ``low`` to ``high`` inclusive, optionally excluding 0."""

    low: int
    high: int
    allow_zero: bool = True


CodeBook = Mapping[str, CodeRange]


def is_valid(code_book: CodeBook) -> Column:
    """Return a predicate that is true for rows with no code book violations.

    Columns that share a bound are checked together using ``least`` or ``greatest``. For a wide table, this
    keeps the generated code short enough for the JVM to compile.
    """
    violations = [
        f"{quote(name)} = 0"
        for name, code_range in code_book.items()
        if not code_range.allow_zero
    ]
    for sql_func, op, get_bound in (
        ("least", "<", attrgetter("low")),
        ("greatest", ">", attrgetter("high")),
    ):
        for bound in sorted(set(map(get_bound, code_book.values()))):
            column_list = ", ".join(
                quote(name)
                for name, code_range in code_book.items()
                if get_bound(code_range) == bound
            )
            violations.append(f"{sql_func}({bound:d}, {column_list}) {op} {bound:d}")
    return expr(f"({' OR '.join(violations)}) IS NOT TRUE")


def breaches(code_book: CodeBook) -> Column:
    """Return a row's violations as an array of ``struct<column_name, value, rule>``."""
    rules_json = json.dumps(
        [{"name": name, **asdict(code_range)} for name, code_range in code_book.items()]
    )
    rules = from_json(
        lit(rules_json),
        "array<struct<name: string, low: bigint, high: bigint, allow_zero: boolean>>",
    )

    def get_violation(value: Column, code_range: Column) -> Column:
        is_out_of_range = ~value.between(code_range["low"], code_range["high"])
        is_invalid_zero = (value == 0) & ~code_range["allow_zero"]
        rule = when(is_out_of_range, "range").otherwise("zero")
        return when(
            is_out_of_range | is_invalid_zero,
            struct(
                *alias_expressions(
                    column_name=code_range["name"], value=value, rule=rule
                )
            ),
        )

    return array_compact(
        zip_with(array(*quote_names(list(code_book))), rules, get_violation)
    )


def validate_domains(df: DataFrame, code_book: CodeBook, id_cols: Names) -> DataFrame:
    """Return one row per invalid value, with the ``id_cols``, ``column_name``, ``value`` and violated ``rule``."""
    return df.filter(~is_valid(code_book)).select(
        *columns(id_cols), inline(breaches(code_book))
    )


def drop_invalid_rows(df: DataFrame, code_book: CodeBook) -> DataFrame:
    """Drop rows that contain an invalid value."""
    return df.filter(is_valid(code_book))
