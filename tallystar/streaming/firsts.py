"""Streaming deduplication that keeps the first row per key, no matter how late a duplicate arrives.

Spark's state store tracks the keys seen so far, so the cost per batch does not grow as the stream runs. However,
``dropDuplicates`` keeps an arbitrary row per key, so it is only used to mark new keys. Each micro-batch then selects
the first row for those keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallystar.functions.names import Names, as_list, columns
from tallystar.operators.ordering import dedup_keep_first
from tallystar.scratch import materialize

_NEW_KEY_MARKER = "_announces"


def add_new_key_markers(stream: DataFrame, keys: Names) -> DataFrame:
    """Add one marker row per key, in the batch where the key first appears. Null is treated as a regular key value."""
    markers = (
        stream.select(*columns(keys))
        .dropDuplicates()
        .withColumn(_NEW_KEY_MARKER, lit(True))
    )
    return stream.withColumn(_NEW_KEY_MARKER, lit(False)).unionByName(
        markers, allowMissingColumns=True
    )


def get_first_rows_for_new_keys(
    batch: DataFrame, keys: Names, order_by: Names
) -> DataFrame:
    """Return the first row for each key marked as new.

    The result is materialized because a stateful batch must be consumed exactly once and in full.
    """
    first_rows = dedup_keep_first(
        batch,
        keys,
        [_NEW_KEY_MARKER, *as_list(order_by)],
        _is_new=F.max(_NEW_KEY_MARKER),
    )
    return materialize(first_rows.filter("_is_new").drop(_NEW_KEY_MARKER, "_is_new"))
