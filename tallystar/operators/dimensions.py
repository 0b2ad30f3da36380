"""Dimension maintenance: surrogate keys, insert-only loads, and SCD Type 1 and Type 2 merges.

The merges return only the rows that change, ready to be upserted by surrogate key. A new row has a null
key until ``assign_surrogate_keys`` gives it one.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, xxhash64

from tallystar.functions.digests import digest
from tallystar.functions.names import (
    ColumnsOrNames,
    Names,
    any_of,
    as_list,
    column,
    columns,
    quote,
    quote_names,
)
from tallystar.operators.filters import filter_nulls
from tallystar.operators.ordering import dedup_keep_first
from tallystar.operators.sequence import add_row_numbers_with_totals
from tallystar.operators.skew import (
    get_broadcast_threshold,
    can_broadcast,
    lookup_join,
    prefilter_by_keys,
)
from tallystar.scratch import materialize

# Merge actions reported in the ``change`` column.
INSERTED = "inserted"
OVERWRITTEN = "overwritten"
CLOSED = "closed"
# Sample one in this many keys to estimate whether a batch is mostly loaded. Affects the plan, never the result.
_PROBE_INTERVAL = 64


def deduplicate_by_key(df: DataFrame, keys: Names, order_by: Names) -> DataFrame:
    """Drop rows with a null in their natural key and keep the first row for each remaining key."""
    return dedup_keep_first(filter_nulls(df, keys), keys, order_by)


def get_new_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Names,
    order_by: Names,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Return the rows for an insert-only load: the first incoming row for each key that is not stored yet.

    ``origin`` is an optional, cheaper source to scan for keys. It must contain every incoming key.
    """
    existing_keys = prefilter_by_keys(
        stored.selectExpr(*quote_names(keys)),
        incoming if origin is None else origin,
        keys,
        selective=True,
    )
    return deduplicate_by_key(incoming, keys, order_by).join(
        existing_keys, as_list(keys), "left_anti"
    )


def get_new_rows_by_hash(
    stored: DataFrame, incoming: DataFrame, keys: Names, order_by: Names
) -> DataFrame:
    """Return the same rows as ``get_new_rows``, optimized for a batch that is cheap to rescan.

    A row whose key hash is unique across both inputs is new and needs no deduplication. When few hashes are
    duplicated, only those hashes are broadcast and only their rows are shuffled.
    """
    if get_broadcast_threshold(stored.sparkSession) < 0 or can_broadcast(incoming):
        return get_new_rows(stored, incoming, keys, order_by)
    key_hash = xxhash64(*columns(keys)).alias("_key_hash")
    hashed_incoming = filter_nulls(incoming, keys).select("*", key_hash)
    cast_keys = [
        column(key).try_cast(incoming.schema[key].dataType).alias(key)
        for key in as_list(keys)
    ]
    hashed_stored = stored.select(*cast_keys).select("*", key_hash)
    hashes = hashed_incoming.select("_key_hash").union(
        prefilter_by_keys(hashed_stored, incoming, keys, selective=True).select(
            "_key_hash"
        )
    )
    duplicate_hashes = materialize(
        hashes.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    if not can_broadcast(duplicate_hashes):
        return get_new_rows(stored, incoming, keys, order_by)
    stored_matches, incoming_matches = (
        lookup_join(df, duplicate_hashes, "_key_hash", "left_semi")
        for df in (hashed_stored, hashed_incoming)
    )
    unique_rows = lookup_join(
        hashed_incoming, duplicate_hashes, "_key_hash", "left_anti"
    )
    return (
        get_new_rows(stored_matches, incoming_matches, keys, order_by)
        .unionByName(unique_rows)
        .drop("_key_hash")
    )


def get_change_candidates(
    stored: DataFrame, incoming: DataFrame, keys: Names, tracked: Names = ()
) -> DataFrame:
    """Return all incoming rows for keys that are new or have changed ``tracked`` values. May include other keys.

    Both sides are compared by digest, so full rows of unchanged keys are scanned but never shuffled.
    """
    row_digest = digest(*as_list(keys), *as_list(tracked)).alias("_content")
    hashed_incoming = incoming.withColumn("_key_hash", xxhash64(*columns(keys)))
    incoming_digests = (
        hashed_incoming.select("_key_hash", row_digest)
        .groupBy("_content")
        .agg(F.max("_key_hash").alias("_key_hash"))
    )
    changed_hashes = (
        incoming_digests.join(stored.select(row_digest), "_content", "left_anti")
        .select("_key_hash")
        .distinct()
    )
    return materialize(
        lookup_join(
            hashed_incoming, materialize(changed_hashes), "_key_hash", "left_semi"
        ).drop("_key_hash")
    )


def get_pending_rows(
    stored: DataFrame, incoming: DataFrame, keys: Names, tracked: Names = ()
) -> DataFrame:
    """Apply ``get_change_candidates`` to a large, mostly loaded batch (e.g. after a restart); return others as is."""
    if (
        get_broadcast_threshold(stored.sparkSession) < 0
        or can_broadcast(incoming)
        or can_broadcast(stored)
    ):
        return incoming
    key_hash = xxhash64(*columns(keys))
    incoming_sample, stored_sample = (
        df.filter(key_hash % _PROBE_INTERVAL == 0).select(key_hash.alias("key"))
        for df in (incoming, stored)
    )
    sampled_keys = incoming_sample.distinct().join(
        stored_sample.withColumn("found", lit(True)), "key", "left"
    )
    sample_count, match_count = sampled_keys.agg(count("*"), count("found")).first()
    if 2 * match_count <= sample_count:
        return incoming
    return get_change_candidates(
        prefilter_by_keys(stored, incoming, keys), incoming, keys, tracked
    )


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    max_key: int | None,
    order_by: ColumnsOrNames,
    where: Column | None = None,
    totals: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, dict[str, Any]]:
    """Assign consecutive surrogate keys in the given order, starting after ``max_key``, the highest stored key.

    Existing keys are preserved and rows that fail ``where`` are skipped. Neither consumes a key. Also returns
    a dict with the number of keys ``assigned`` and, for non-empty input, the ``totals`` aggregates.
    """
    existing_key = column(key) if key in df.columns else lit(None)
    is_skipped = (
        existing_key.isNotNull()
        if where is None
        else existing_key.isNotNull() | ~where.eqNullSafe(True)
    )
    numbered, metrics = add_row_numbers_with_totals(
        df.withColumn("_passed_over", is_skipped),
        ["_passed_over", *as_list(order_by)],
        "_number",
        (max_key or 0) + 1,
        {"assigned": expr("count_if(NOT _passed_over)"), **(totals or {})},
    )
    with_keys = numbered.withColumn(
        key, when(col("_passed_over"), existing_key).otherwise(col("_number"))
    )
    return with_keys.drop("_passed_over", "_number"), {"assigned": 0, **metrics}


def apply_upsert(stored: DataFrame, changes: DataFrame, keys: Names) -> DataFrame:
    """Return the result of upserting ``changes`` into ``stored`` by key."""
    unchanged = stored.join(
        changes.selectExpr(*quote_names(keys)), as_list(keys), "left_anti"
    )
    return changes.selectExpr(*quote_names(stored.columns)).unionByName(unchanged)


def _history_window(key: str, order_by: Names) -> str:
    """Build the SQL window over a key's history. Each window partition has at most one row per snapshot."""
    return (
        f"OVER (PARTITION BY {quote(key)} ORDER BY {', '.join(quote_names(order_by))})"
    )


def detect_changes(
    snapshots: DataFrame, key: str, tracked: Names, order_by: Names
) -> DataFrame:
    """Classify each row as ``new``, ``changed`` or ``unchanged`` relative to the key's previous row.

    Expects one row per key and snapshot. Adds ``change_type``, plus ``old_<column>`` for each tracked column.
    Comparisons are null-safe.
    """
    window = _history_window(key, order_by)
    is_unchanged = " AND ".join(
        f"{name} <=> lag({name}) {window}" for name in quote_names(tracked)
    )
    return snapshots.selectExpr(
        "*",
        f"CASE WHEN row_number() {window} = 1 THEN 'new' WHEN {is_unchanged} THEN 'unchanged' ELSE 'changed' END change_type",
        *[
            f"lag({quote(name)}) {window} AS {quote(f'old_{name}')}"
            for name in as_list(tracked)
        ],
    )


def version_history(
    snapshots: DataFrame, key: str, tracked: Names, order_by: Names = "start_date"
) -> DataFrame:
    """Build SCD Type 2 versions with ``end_date`` and ``is_current`` from one row per key and ``start_date``.

    A key's first row opens a version, and so does each row that changes a tracked column. A version ends
    on the day before the next one starts.
    """
    version_starts = detect_changes(snapshots, key, tracked, order_by).filter(
        "change_type <> 'unchanged'"
    )
    next_start = f"lead(start_date) {_history_window(key, order_by)}"
    return version_starts.selectExpr(
        *quote_names(snapshots.columns),
        f"date_sub({next_start}, 1) AS end_date",
        f"int({next_start} IS NULL) AS is_current",
    )


def scd2_merge(
    stored: DataFrame, incoming: DataFrame, key: str, surrogate: str, tracked: Names
) -> DataFrame:
    """Return the versions an SCD Type 2 load inserts, closes or overwrites, with the action in ``change``.

    ``incoming`` must have one row per key and ``start_date``, none dated before the stored history. It may
    span several days. A change on the current version's start date overwrites that version and keeps
    its surrogate key, so that no version ends before it starts.
    """
    attributes = quote_names(incoming.columns)
    order_by = ["start_date", "_is_incoming"]
    open_versions = prefilter_by_keys(
        stored.filter("is_current = 1"), incoming, key, selective=True
    )
    current = open_versions.selectExpr(
        *attributes, f"{quote(surrogate)} _key", "false _is_incoming"
    )
    versions = version_history(
        current.union(incoming.selectExpr("*", "NULL", "true")), key, tracked, order_by
    )
    inherited_key = f"lag(CASE WHEN end_date < start_date THEN _key END) {_history_window(key, order_by)} AS _inherited"
    change = f"if(_is_incoming, if(_inherited IS NULL, '{INSERTED}', '{OVERWRITTEN}'), '{CLOSED}') AS change"
    return (
        versions.selectExpr("*", inherited_key, "end_date >= start_date AS _is_closed")
        .filter("_is_incoming OR _is_closed")
        .selectExpr(
            f"coalesce(_key, _inherited) AS {quote(surrogate)}",
            *attributes,
            "end_date",
            "is_current",
            change,
        )
    )


def scd2_backfill(
    stored: DataFrame, incoming: DataFrame, key: str, surrogate: str, tracked: Names
) -> DataFrame:
    """Like ``scd2_merge``, but for late-arriving snapshots that may fall anywhere in the stored history.

    A version's start or end date may move earlier, but versions are never deleted and keep their surrogate keys,
    because facts reference them. Unchanged snapshots are not recorded in the history, so the result matches
    a chronological load only if ``incoming`` also replays every snapshot after its earliest one.
    """
    attributes = ", ".join(quote_names(incoming.columns))
    join_keys = [quote(key), "start_date"]
    stored_struct = f"struct({quote(surrogate)} AS key, struct({attributes}) AS row, end_date) AS _stored"
    stored_versions = prefilter_by_keys(stored, incoming, key).selectExpr(
        *join_keys, stored_struct
    )
    joined = stored_versions.join(
        incoming.selectExpr(*join_keys, f"struct({attributes}) AS _new"),
        [key, "start_date"],
        "full",
    )
    is_unchanged = " AND ".join(
        f"_new.{name} <=> _stored.row.{name}" for name in quote_names(tracked)
    )
    merged = joined.selectExpr(
        f"if(_new IS NULL OR {is_unchanged}, coalesce(_stored.row, _new), _new) AS _row",
        "_stored",
    )

    # Gaps and islands: ``_spell`` identifies a run of equal snapshots and ``_heir`` numbers the versions within it.
    # The first stored version in a run covers it from the start until the next stored version, if any.
    run_id = f"count_if(change_type <> 'unchanged') {_history_window(key, 'start_date')} AS _spell"
    version_number = f"greatest(count(_stored) OVER (PARTITION BY {quote(key)}, _spell ORDER BY start_date), 1) AS _heir"
    classified = detect_changes(
        merged.select("_row.*", "_stored"), key, tracked, "start_date"
    )
    runs = classified.selectExpr("*", run_id).selectExpr("*", version_number)
    versions = runs.groupBy(column(key), "_spell", "_heir").agg(
        expr("min(start_date) AS start_date"),
        expr(f"min_by(struct({attributes}), start_date) AS _row"),
        expr("max(_stored) AS _stored"),
    )
    change = f"""CASE WHEN _stored IS NULL THEN '{INSERTED}' WHEN _row <> _stored.row THEN '{OVERWRITTEN}'
        WHEN NOT end_date <=> _stored.end_date THEN '{CLOSED}' END AS change"""
    validity_cols = ["end_date", "int(end_date IS NULL) AS is_current"]
    return (
        versions.selectExpr(
            "*",
            f"date_sub(lead(start_date) {_history_window(key, 'start_date')}, 1) AS end_date",
        )
        .selectExpr(
            f"_stored.key AS {quote(surrogate)}", "_row.*", *validity_cols, change
        )
        .filter("change IS NOT NULL")
    )


def scd1_merge(
    stored: DataFrame, incoming: DataFrame, key: str, surrogate: str, keep: Names = ()
) -> DataFrame:
    """Return the rows an SCD Type 1 load inserts or overwrites, with the action in ``change``.

    ``incoming`` must have one row per key and overwrites all attributes, even with nulls. The surrogate key
    and the ``keep`` columns retain their original values.
    """
    attributes = [
        name for name in incoming.columns if name != key and name not in as_list(keep)
    ]
    stored_row = col("_before")
    existing = prefilter_by_keys(stored, incoming, key).select(
        column(key), struct("*").alias("_before")
    )
    joined = incoming.join(existing, key, "left")
    is_changed = any_of(
        ~column(name).eqNullSafe(stored_row[name]) for name in attributes
    )
    preserved_cols = {
        name: when(stored_row.isNull(), column(name)).otherwise(stored_row[name])
        for name in as_list(keep)
    }
    change = when(stored_row.isNull(), INSERTED).otherwise(OVERWRITTEN)
    return (
        joined.filter(stored_row.isNull() | is_changed)
        .withColumns(
            {"change": change, surrogate: stored_row[surrogate], **preserved_cols}
        )
        .drop("_before")
    )
