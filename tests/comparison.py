"""Helpers for comparing a job's output with the result of an equivalent DuckDB query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "double[]": "array<double>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so these optimizers would wrongly assume the data contains none.
    connection.execute(
        "SET disabled_optimizers = 'statistics_propagation,filter_pushdown'"
    )
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _row_sort_key(row: tuple) -> tuple:
    """Build a sort key with exact values first, so that floating-point error cannot reorder the rows."""
    exact_values = tuple(
        repr(value)
        for value in row
        if value is not None and not isinstance(value, (float, list))
    )
    return exact_values, tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's full physical plan as a formatted string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_max_shuffle_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest number of rows written by any one shuffle."""

    def get_max_shuffle_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return get_max_shuffle_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return get_max_shuffle_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return max(
            [
                rows_written,
                *(
                    get_max_shuffle_rows(node.children().apply(i))
                    for i in range(node.children().size())
                ),
            ]
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return get_max_shuffle_rows(fresh_df._jdf.queryExecution().executedPlan())


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (df.collect(), expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in (str(data_type).lower() for data_type in result.types)
        ]
        assert df.dtypes == list(zip(result.columns, types))
        assert_rows_equal(df, result.fetchall())
