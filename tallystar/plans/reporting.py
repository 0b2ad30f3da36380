"""Log and write the small summary tables that accompany a job's main result."""

import logging

from pyspark.sql import DataFrame

from tallystar.sources.literals import create_inline_table

log = logging.getLogger(__name__)


def report_summary(summary: DataFrame, output: str, name: str) -> DataFrame:
    """Collect a summary, log it, write it as the table ``name`` under ``output``, and return it as an inline table.

    Use only for summaries whose size is bounded by the schema, such as one row per column. Results that grow with
    the data should be published without logging.
    """
    rows = summary.collect()
    log.info("%s:\n%s", name, "\n".join(f"  {row.asDict()}" for row in rows))
    table = create_inline_table(summary.sparkSession, rows, dict(summary.dtypes))
    table.coalesce(1).write.parquet(f"{output}/{name}")
    return table
