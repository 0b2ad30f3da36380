"""The final step of every loader: validate the changes, commit them in a single write and report load metrics."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tallystar.functions.names import Names, as_list
from tallystar.operators.dimensions import (
    CLOSED,
    OVERWRITTEN,
    assign_surrogate_keys,
    apply_upsert,
)
from tallystar.plans.warehouse.schema import Warehouse
from tallystar.sources.tables import ColumnMaxima, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one table load. ``notes`` holds diagnostic metrics, such as rows remaining after each lookup."""

    table_name: str
    inserted: int
    closed: int = 0
    overwritten: int = 0
    notes: Mapping[str, int] = field(default_factory=dict)

    @property
    def changed(self) -> int:
        """The number of rows written."""
        return self.inserted + self.closed + self.overwritten


def publish_changes(
    warehouse: Warehouse,
    spec: TableSpec,
    changes: DataFrame,
    report: LoadReport,
    max_values: ColumnMaxima | None = None,
) -> LoadReport:
    """Append or upsert the changes, validating the resulting table first if checks are enabled.

    The write is skipped when ``report`` records no changes.
    """
    table = warehouse[spec]
    insert_only = report.changed == report.inserted
    if report.changed and warehouse.checked:
        existing = table.read()
        incoming = spec.conform(changes)
        warehouse.require_valid(
            spec,
            (
                existing.union(incoming)
                if insert_only
                else apply_upsert(existing, incoming, spec.key)
            ),
        )
    if not insert_only:
        table.upsert(changes, max_values)
    elif report.inserted:
        table.append(changes, max_values)
    log.info("%s", report)
    return report


def publish_dimension_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    order_by: Names,
    notes: Mapping[str, Column] | None = None,
) -> LoadReport:
    """Assign surrogate keys to new dimension rows in ``order_by`` order and publish the changes.

    Rows are treated as inserts unless a ``change`` column specifies otherwise. ``notes`` maps report metric names
    to aggregate expressions over the table's columns.
    """
    (key,) = spec.key
    aggregations = dict(notes or {})
    if "change" in df.columns:
        aggregations |= {
            change_type: count_if(col("change") == change_type)
            for change_type in (CLOSED, OVERWRITTEN)
        }
    if "start_date" in spec.schema:
        aggregations["start_date"] = F.max("start_date")
    max_key = warehouse[spec].highest(key) or 0
    required_columns = [
        name
        for name in df.columns
        if name in (*spec.schema, *as_list(order_by), "change")
    ]
    keyed_df, stats = assign_surrogate_keys(
        df.select(*required_columns), key, max_key, order_by, totals=aggregations
    )

    metrics = {name: stats.get(name, 0) for name in notes or {}}
    report = LoadReport(
        spec.name,
        stats["assigned"],
        stats.get(CLOSED, 0),
        stats.get(OVERWRITTEN, 0),
        metrics,
    )
    max_values = {key: max_key + report.inserted}
    if "start_date" in stats:
        max_values["start_date"] = max(
            stats["start_date"], warehouse[spec].highest("start_date") or date.min
        )
    return publish_changes(warehouse, spec, keyed_df, report, max_values)
