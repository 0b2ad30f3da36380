"""Joins that choose a strategy from estimated input sizes and salt hot keys to handle data skew."""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallystar.functions.names import Names, as_list, column, columns, quote

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_SALT = "_salt"
# Salts are hash-partitioned and can collide, so a key gets several for every partition it would fill.
_SALTS_PER_PARTITION = 8
# Hot key detection: input bytes to sample and minimum rows for a reliable sample, per shuffle partition.
_SAMPLE_BYTES_PER_PARTITION = 64 * 1024
_MIN_ROWS_PER_PARTITION = 30
# The Bloom filter is a table of 64-bit words. Each key sets this many bits in a single word.
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 16
# Building the filter takes an extra scan of the batch, so it must be this many times smaller than the table.
_MIN_FILTER_SIZE_RATIO = 4
# A batch with more input bytes than this per byte of the filter would set nearly all of the filter's bits.
_SATURATION = 100
# With more keys than this per word, the filter's false positive rate would exceed one third.
_KEYS_PER_WORD = 24

HotKeys = Mapping[int, float]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of ``spark.sql.shuffle.partitions`` and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. The estimate is very large if Spark does not know the size."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated input size is within the broadcast threshold."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def prefilter_by_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Names, *, selective: bool = False
) -> DataFrame:
    """Return a superset of the rows in ``table_df`` whose key occurs in ``batch_df``.

    When the table is much larger than the batch, a Bloom filter of the batch's keys is broadcast, so that the table
    is scanned without a shuffle. The filter never exceeds the broadcast threshold: at the default, it has a false
    positive rate of about 1 in 30 with five million keys, and supports batches of up to a gigabyte. Otherwise the
    table is returned unfiltered. A ``selective`` batch is expected to match few rows, so it need not be smaller than
    the table, and above the size limit its approximate distinct key count decides whether the filter is used.
    """
    threshold = get_broadcast_threshold(table_df.sparkSession)
    table_bytes = estimate_input_bytes(table_df)
    if threshold < _BYTES_PER_WORD or table_bytes <= threshold:
        return table_df
    key_hash = _key_hash(batch_df, keys)
    num_words = threshold // _BYTES_PER_WORD
    max_batch_bytes = min(
        math.inf if selective else max(threshold, table_bytes / _MIN_FILTER_SIZE_RATIO),
        _SATURATION * threshold,
    )
    if estimate_input_bytes(batch_df) > max_batch_bytes and not (
        selective
        and batch_df.agg(approx_count_distinct(key_hash)).first()[0]
        <= _KEYS_PER_WORD * num_words
    ):
        return table_df
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = batch_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return table_df.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        "semi",
    )


def hot_key_shares(df: DataFrame, *keys: Names) -> list[HotKeys]:
    """For each key, map the hash of every value that would fill half a shuffle partition to its fraction of rows.

    All keys are estimated from the same sample. A key has at most twice as many hot values as there are partitions.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hashes = posexplode(array(*[xxhash64(*columns(key)) for key in keys])).alias(
        "key", "hash"
    )

    def sample_top_values(fraction: float) -> tuple[int, list[Row]]:
        values = (
            df.sample(fraction, seed=0)
            .select(hashes)
            .select(struct("key", "hash").alias("value"))
        )
        frequent = (
            values.rollup("value")
            .count()
            .filter(2 * col("count") >= _MIN_ROWS_PER_PARTITION)
        )
        # The rollup's grand total has a null value and the highest count, so it sorts first.
        top_values = frequent.orderBy(desc("count"), "value").take(
            2 * num_partitions * len(keys) + 1
        )
        return top_values[0]["count"] // len(keys) if top_values else 0, top_values[1:]

    fraction = min(
        1.0,
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(estimate_input_bytes(df), 1),
    )
    sample_size, top_values = sample_top_values(fraction)
    if fraction < 1 and sample_size < num_partitions * _MIN_ROWS_PER_PARTITION:
        # The DataFrame is far smaller than estimated, either because it is filtered or because its size is unknown.
        sample_size, top_values = sample_top_values(1.0)
    shares = [{} for _ in keys]
    for (key_index, value_hash), count in top_values:
        if 2 * num_partitions * count >= sample_size:
            shares[key_index][value_hash] = count / sample_size
    return shares


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Names,
    how: str = "inner",
    *,
    where: Column | None = None,
    null_safe: bool = False,
    spread_by: Names | None = None,
    origin: DataFrame | None = None,
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per join key.

    A small lookup is broadcast, and one side may be prefiltered by the keys of a much smaller side. When both are
    large, the hot keys of ``df`` are salted across partitions and their lookup rows are replicated for each salt.
    The choice of hot keys affects only partition balance, never the result. They are detected by sampling unless
    ``find_hot`` is given. The lookup must not have many more rows than its sources; materialise it first if it might.

    ``where`` is an additional join condition and ``null_safe`` lets null keys match. ``spread_by`` names the
    columns that distinguish rows with the same key (all columns by default); the salt is their hash, so it is
    deterministic across task retries. ``origin`` replaces ``df`` for size and key estimates where that is cheaper.
    It must contain every key of ``df``, as the raw source table of ``df`` does.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, got {how!r}")
    keys = as_list(on)
    origin = df if origin is None else origin
    if can_broadcast(lookup):
        lookup = broadcast(lookup)
    else:
        if how == "left_semi":
            df = prefilter_by_keys(df, lookup, keys)
        lookup = prefilter_by_keys(lookup, origin, keys)
        if not can_broadcast(origin) and (
            hot_keys := find_hot() if find_hot else hot_key_shares(origin, keys)[0]
        ):
            df, lookup = _salt_hot_keys(
                df, lookup, keys, hot_keys, spread_by or df.columns
            )
            keys = [*keys, _SALT]

    lookup_aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(
            f"{quote(key)} {equality_op} {alias}"
            for key, alias in lookup_aliases.items()
        )
    )
    joined = df.join(
        lookup.withColumnsRenamed(lookup_aliases),
        condition if where is None else condition & where,
        how,
    )
    return joined.drop(_SALT, *lookup_aliases.values())


def _key_hash(df: DataFrame, keys: Names) -> Column:
    """Hash the keys cast to their types in ``df``. Hashes depend on type, so both join sides must use the same types."""
    return xxhash64(
        *[column(key).try_cast(df.schema[key].dataType) for key in as_list(keys)]
    )


def _salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    hot_keys: HotKeys,
    spread_by: Names,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key in proportion to its share of rows, to limit the replication of lookup rows."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Round salt counts up to a power of four so that each row is tested against only a few tiers.
    tiers = defaultdict(list)
    for key_hash, share in hot_keys.items():
        tiers[
            4 ** math.ceil(math.log(_SALTS_PER_PARTITION * num_partitions * share, 4))
        ].append(key_hash)
    hash_expr = _key_hash(df, keys)
    num_salts = coalesce(
        *[when(hash_expr.isin(hashes), count) for count, hashes in tiers.items()],
        lit(1),
    )
    salt = pmod(xxhash64(*columns(spread_by)), num_salts).cast("int")
    return df.withColumn(_SALT, salt), lookup.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
