"""Data quality checks that validate whole tables against database-style constraints and report violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count_if,
    isnan,
    length,
    lit,
    when,
)

from tallystar.functions.names import (
    Names,
    column,
    columns,
    alias_expressions,
    stack_rows,
)


class ConstraintError(ValueError):
    """Raised when data violates a constraint that a job depends on."""


@dataclass(frozen=True)
class ColumnRule:
    """A named constraint on one column. ``broken`` is true for rows that violate it."""

    column_name: str
    rule: str
    broken: Column


def not_null(name: str) -> ColumnRule:
    """Require non-null values. Empty strings pass."""
    return ColumnRule(name, "not_null", column(name).isNull())


def max_length(name: str, limit: int) -> ColumnRule:
    """Require strings to have at most ``limit`` code points."""
    return ColumnRule(name, "max_length", length(column(name)) > limit)


def decimal_range(name: str, decimal_type: str) -> ColumnRule:
    """Require numbers to fit the decimal type after rounding. NaN is treated as missing and passes."""
    value = column(name)
    overflows = (
        value.isNotNull() & ~isnan(value) & value.try_cast(decimal_type).isNull()
    )
    return ColumnRule(name, "decimal_range", overflows)


def check_columns(df: DataFrame, rules: Sequence[ColumnRule], row_id: str) -> DataFrame:
    """Evaluate all rules in one scan. Report each rule's row count, violation count and lowest violating ``row_id``."""
    row_count = F.count("*")
    id_col = column(row_id)
    results = [
        (
            rule.column_name,
            rule.rule,
            row_count,
            count_if(rule.broken),
            F.min(when(rule.broken, id_col)),
        )
        for rule in rules
    ]
    return df.agg(
        stack_rows(
            ["column_name", "rule", "rows_checked", "violations", f"first_{row_id}"],
            results,
        )
    )


def check_unique(df: DataFrame, keys: Names, **extra_aggs: Column) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and any extra aggregates. Nulls compare as equal."""
    counts = df.groupBy(*columns(keys)).agg(
        F.count("*").alias("row_count"), *alias_expressions(**extra_aggs)
    )
    return counts.filter(col("row_count") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row of counts: ``child_rows``, ``null_rows``, ``orphan_rows`` and distinct ``orphan_keys``.

    Null keys do not count as orphans. The tables are unioned and aggregated by key rather than joined, so
    neither skewed keys nor duplicate parent keys affect the check.
    """
    all_keys = child.select(column(key), lit(True).alias("_is_child")).unionByName(
        parent.select(column(key), lit(False).alias("_is_child"))
    )
    key_stats = all_keys.groupBy(column(key)).agg(
        count_if("_is_child").alias("_children"),
        bool_and("_is_child").alias("_unknown"),
    )
    is_orphan = column(key).isNotNull() & col("_unknown")

    def count_child_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_children"))), lit(0))

    return key_stats.agg(
        *alias_expressions(
            child_rows=count_child_rows(lit(True)),
            null_rows=count_child_rows(column(key).isNull()),
            orphan_rows=count_child_rows(is_orphan),
            orphan_keys=count_if(is_orphan),
        )
    )


def check_shape(
    df: DataFrame, expectations: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compare ``(expected, actual)`` counts, given as aggregates or literals, and report which checks ``passed``."""
    counts = [
        (name, *[count.cast("bigint") for count in pair])
        for name, pair in expectations.items()
    ]
    checks = df.agg(stack_rows(["check_name", "expected", "actual"], counts))
    return checks.withColumn("passed", col("expected") == col("actual"))


def funnel_counts(steps: Mapping[str, Column]) -> dict[str, Column]:
    """Build count aggregates for all rows (``start``) and for the rows that pass each step and all earlier steps."""
    conditions = accumulate(steps.values(), lambda acc, condition: acc & condition)
    return {
        "start": F.count("*"),
        **{step: count_if(condition) for step, condition in zip(steps, conditions)},
    }


def join_funnel(
    df: DataFrame, steps: Mapping[str, Column], raw_count: Column | None = None
) -> DataFrame:
    """Count the rows remaining and the rows lost after each lookup of a left-joined fact table, in one scan.

    ``steps`` maps each lookup to its match condition; a row is lost at the first one it fails. The funnel
    begins with ``start``, preceded by ``raw`` if ``raw_count``, the row count before deduplication, is given.
    """
    remaining = funnel_counts(steps)
    if raw_count is not None:
        remaining = {"raw": raw_count, **remaining}
    lost = [
        lit(0).cast("bigint"),
        *[before - after for before, after in pairwise(remaining.values())],
    ]
    rows = zip(range(len(remaining)), remaining, remaining.values(), lost)
    return df.agg(stack_rows(["step_no", "step", "rows_left", "rows_lost"], rows))
