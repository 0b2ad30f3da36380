"""Raw data sources with a declared schema, stored as Parquet or CSV."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.files import FileSystem
from tallystar.sources.literals import Schema, to_ddl


@dataclass(frozen=True)
class Source:
    """A raw source table. ``read_csv(spark, path, schema)`` handles the CSV dialect of its exports."""

    name: str
    schema: Schema
    read_csv: Callable[[SparkSession, str, Schema], DataFrame]

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read ``<input_dir>/<name>.parquet``, falling back to ``<name>.csv``. Each may be a file or a directory."""
        fs = FileSystem(spark, input_dir)
        base_path = f"{input_dir}/{self.name}"
        if fs.exists(f"{base_path}.parquet"):
            return spark.read.schema(to_ddl(self.schema)).parquet(
                f"{base_path}.parquet"
            )
        if fs.exists(f"{base_path}.csv"):
            return self.read_csv(spark, f"{base_path}.csv", self.schema)
        raise FileNotFoundError(
            f"{input_dir} holds neither {self.name}.parquet nor {self.name}.csv"
        )
