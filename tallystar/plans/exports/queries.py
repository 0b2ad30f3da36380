"""Jobs that span multiple raw exports. Each takes a SparkSession and the raw data folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.cleaning import (
    blank_to_null,
    column_gaps,
    drop_empty_columns,
    drop_incomplete_columns,
)
from tallystar.operators.columns import rename_columns
from tallystar.operators.profile import infer_types
from tallystar.operators.reshape import union_labelled
from tallystar.plans.credit.applications import APPLICATIONS
from tallystar.plans.indicators.panel import PANEL
from tallystar.plans.recruits.scoring import ANSWERS
from tallystar.plans.reporting import report_summary
from tallystar.scratch import new_scratch_path
from tallystar.session import run_in_parallel
from tallystar.sources.parquet import publish


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type for each string column of the applications and the indicator export."""
    types_by_table = {
        source.name: infer_types(source.read(spark, folder))
        for source in (APPLICATIONS, PANEL)
    }
    return union_labelled("table_name", types_by_table)


def _write_pruned_tables(raw: DataFrame, output: str) -> DataFrame:
    """Write a table ``without_empty`` and ``without_incomplete`` columns, unless that leaves it none."""
    missing_counts_df = report_summary(
        column_gaps(blank_to_null(raw)), output, "column_gaps"
    )
    pruned_tables = {
        "without_empty": drop_empty_columns(raw, missing_counts_df),
        "without_incomplete": drop_incomplete_columns(raw, missing_counts_df),
    }
    write_tasks = [
        partial(publish, df, f"{output}/{name}")
        for name, df in pruned_tables.items()
        if df.columns
    ]
    run_in_parallel(raw.sparkSession, write_tasks)
    return rename_columns(
        missing_counts_df,
        {"is_empty": "dropped_as_empty", "is_incomplete": "dropped_as_incomplete"},
    )


def prune_sparse_columns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the indicator export and the questionnaires without sparse columns, and report why each was dropped."""
    output = output or new_scratch_path(spark, "pruned")
    tables = {source.name: source.read(spark, folder) for source in (PANEL, ANSWERS)}
    reports = run_in_parallel(
        spark,
        [
            partial(_write_pruned_tables, raw, f"{output}/{name}")
            for name, raw in tables.items()
        ],
    )
    return union_labelled("table_name", dict(zip(tables, reports)))
