"""Helpers for measuring shuffles and building a synthetic shop that exceeds a very low broadcast threshold."""

from collections.abc import Callable, Iterator
from datetime import date, datetime
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.warehouse.shop import INCREMENTAL_SOURCES, GEOLOCATION, Shop
from tests.made_up import write_table

JUNE, JULY = date(2019, 6, 1), date(2019, 7, 1)
ID_COLUMNS = ("customer_id", "seller_id", "product_id", "order_id", "review_id")


class ShuffleMetrics(NamedTuple):
    """Column names and number of rows written for a single shuffle exchange."""

    columns: set[str]
    rows: int


def _iter_shuffles(node) -> Iterator[ShuffleMetrics]:
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _iter_shuffles(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_shuffles(node.plan())
    elif node_type == "ShuffleExchangeExec":
        yield ShuffleMetrics(
            set(node.schema().fieldNames()),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
    for child_index in range(node.children().size()):
        yield from _iter_shuffles(node.children().apply(child_index))


def collect_shuffles(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the DataFrame and return metrics for each shuffle in its physical plan."""
    fresh_df = df.select("*")
    fresh_df.collect()
    return list(_iter_shuffles(fresh_df._jdf.queryExecution().executedPlan()))


def capture_job_shuffles(
    spark: SparkSession, job: Callable[[], object]
) -> tuple[object, list[ShuffleMetrics]]:
    """Run a job and return its result with shuffle metrics for every DataFrame it checkpointed or wrote."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: captured_dfs.append(df) or original_checkpoint(df),
        )
        patch.setattr(
            df_class,
            "write",
            property(lambda df: captured_dfs.append(df) or original_write(df)),
        )
        result = job()
    return result, [shuffle for df in captured_dfs for shuffle in collect_shuffles(df)]


def count_shuffled_rows(shuffles: list[ShuffleMetrics], *columns: str) -> int:
    """Return the total row count of the shuffles that include any of the given columns."""
    return sum(shuffle.rows for shuffle in shuffles if shuffle.columns & set(columns))


def create_low_broadcast_session(spark: SparkSession) -> SparkSession:
    """Create a session in which a few thousand IDs exceed the broadcast join threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    return session


def generate_id(seed: int) -> str:
    """Return a long, opaque synthetic ID: the SHA-256 hex digest of the seed."""
    return sha256(str(seed).encode()).hexdigest()


def build_synthetic_shop(
    spark: SparkSession, base_dir: Path, extract_dates: list[date]
) -> Shop:
    """Build a shop with one sale per entry in `extract_dates`, each with its own dimension members and review."""
    sale = {"order_item_id": 1, "order_purchase_timestamp": datetime(2019, 5, 5)}
    rows = [
        dict.fromkeys(ID_COLUMNS, generate_id(n))
        | sale
        | {"line_no": n, "extract_date": d}
        for n, d in enumerate(extract_dates)
    ]
    for source in INCREMENTAL_SOURCES:
        write_table(base_dir / "raw", source, rows)
    write_table(base_dir / "raw", GEOLOCATION, [])
    return Shop.open(spark, f"{base_dir}/raw")
