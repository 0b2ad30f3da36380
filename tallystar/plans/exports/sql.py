"""DuckDB reference queries over views of the raw tables, used by tests to verify the export jobs."""

from tallystar.plans.credit.applications import APPLICATIONS
from tallystar.plans.indicators.panel import PANEL
from tallystar.plans.indicators.sql import is_missing
from tallystar.plans.recruits.scoring import ANSWERS

INFER_COLUMN_TYPES = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, '{name}' AS column_name, count(*) FILTER (kind = 1) AS n_missing,
        count(*) FILTER (kind = 2) AS n_integer, count(*) FILTER (kind = 3) AS n_decimal,
        count(*) FILTER (kind = 4) AS n_text,
        ['empty', 'bigint', 'double', 'string'][coalesce(max(kind), 1)] AS inferred_type
    FROM (
        SELECT trim({name}, ' ') AS cell,
            CASE WHEN {is_missing("cell")} OR cell = '?' THEN 1 WHEN regexp_full_match(cell, '-?[0-9]{{1,18}}') THEN 2
                 WHEN regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?') THEN 3 ELSE 4 END AS kind
        FROM {source.name})"""
    for source in (APPLICATIONS, PANEL)
    for name, data_type in source.schema.items()
    if data_type == "string"
)

PRUNE_SPARSE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{source.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({is_missing(name)}) AS missing, missing > 0 AND missing = row_count AS dropped_as_empty,
        missing > 0 AS dropped_as_incomplete
    FROM {source.name}"""
    for source in (PANEL, ANSWERS)
    for name in source.schema
)
