"""Plain Parquet writers. They only write to new directories, so a job never overwrites existing data."""

from pyspark.sql import DataFrame

from tallystar.functions.names import Names, as_list, columns


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clustered(
    df: DataFrame, path: str, partition_by: Names, sort_by: Names
) -> DataFrame:
    """Write Parquet partitioned by ``partition_by``, with rows sorted within and across each partition's files.

    Rows are range-partitioned on the full sort key, so a large partition is written by multiple tasks.
    End ``sort_by`` with a unique key to split skewed values too. Returns the data read back from ``path``.
    """
    sort_cols = columns([*as_list(partition_by), *as_list(sort_by)])
    df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy(*as_list(partition_by)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
