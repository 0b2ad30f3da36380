"""Column and DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    reverse,
    sequence,
    transform,
    when,
    xxhash64,
)

ROW_KEY_COLUMNS = ["id_hash", "text_hash"]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def build_row_key() -> list[Column]:
    """Build a 128-bit document key that tolerates null or reused ids. Only duplicate rows share a key."""
    return [
        xxhash64(source_col).alias(key_col)
        for source_col, key_col in zip(("doc_id", "text"), ROW_KEY_COLUMNS)
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns of the same name."""
    temp_name = f"_{uuid4().hex}"
    extended_df = df.withColumn(temp_name, struct_col)
    fields = extended_df.schema[temp_name].dataType.names
    return extended_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression referenced in a higher-order function's lambda for every array element. Moving
    it to a separate column does not prevent this, as the optimizer may inline it again.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _powers_of_two(size: Column) -> Column:
    """Return an array of the powers of two up to ``size``."""
    return transform(
        index_range(length(F.bin(size))), lambda bit: F.pow(2, bit).cast("int")
    )


def prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums in O(n log n), avoiding n array copies."""

    def add_shifted(sums: Column, step: Column) -> Column:
        return transform(
            sums, lambda total, idx: total + coalesce(get(sums, idx - step), lit(0))
        )

    return bind_once(
        values,
        lambda bound: aggregate(_powers_of_two(F.size(bound)), bound, add_shifted),
    )


def count_at_most(sorted_values: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array by binary search. Both arguments must be cheap to evaluate."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) <= value, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(F.size(sorted_values))), lit(0), advance)
