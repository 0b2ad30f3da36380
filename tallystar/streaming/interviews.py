"""Streaming validation of interviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, size
from pyspark.sql.streaming import StreamingQuery

from tallystar.operators.domains import drop_invalid_rows
from tallystar.operators.reshape import union_labelled
from tallystar.plans.access.codebook import CODE_BOOK, INTERVIEWS
from tallystar.plans.access.study import find_invalid_interviews
from tallystar.session import run_in_parallel
from tallystar.sources.tables import TableSpec
from tallystar.streaming.feed import StreamContext, StreamStore

ACCEPTED = TableSpec("accepted", INTERVIEWS.schema)
QUARANTINE = TableSpec(
    "quarantine",
    {
        **INTERVIEWS.schema,
        "invalid_answers": "array<struct<column_name:string,value:int,rule:string>>",
    },
)


def apply_interviews(store: StreamStore, batch: DataFrame) -> None:
    """Append the batch's valid interviews to ``ACCEPTED`` and its invalid ones to ``QUARANTINE``."""
    run_in_parallel(
        store.spark,
        [
            lambda: store.table(ACCEPTED).append(drop_invalid_rows(batch, CODE_BOOK)),
            lambda: store.table(QUARANTINE).append(find_invalid_interviews(batch)),
        ],
    )


def follow_interviews(feed: StreamContext) -> StreamingQuery:
    """Stream valid interviews to ``ACCEPTED`` and the rest, with their invalid answers, to ``QUARANTINE``."""
    return feed.start("interviews", feed.arriving(INTERVIEWS), apply_interviews)


def summarize_validation(store: StreamStore) -> DataFrame:
    """Count the stored interviews by ``destination`` table and number of rule violations (``breaches``)."""
    tables = {
        ACCEPTED.name: store.table(ACCEPTED).read().select(lit(0).alias("breaches")),
        QUARANTINE.name: store.table(QUARANTINE)
        .read()
        .select(size("invalid_answers").alias("breaches")),
    }
    interviews = union_labelled("destination", tables)
    return interviews.groupBy("destination", "breaches").agg(
        count("*").alias("interviews")
    )
