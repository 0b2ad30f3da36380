"""Small DataFrames built from job parameters."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.functions.names import quote

# An ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in schema.items())


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from literal rows. Using Arrow gives Spark size statistics and avoids a Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def build_date_spine(
    spark: SparkSession, start: date, end: date, name: str = "full_date"
) -> DataFrame:
    """Return one row per day from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end {end}")
    offsets_df = spark.range((end - start).days + 1, numPartitions=1)
    return offsets_df.select(date_add(lit(start), col("id").cast("int")).alias(name))
