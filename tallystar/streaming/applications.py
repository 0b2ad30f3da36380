"""Score credit applications as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.plans.credit.applications import APPLICATIONS, clean_applications
from tallystar.plans.credit.model import ApprovalModel
from tallystar.sources.tables import TableSpec
from tallystar.streaming.feed import StreamContext, StreamStore

DECISIONS = TableSpec(
    "decisions",
    {"line_no": "bigint", "p_approved": "double", "predicted": "string"},
    ("line_no",),
)


def apply_applications(
    model: ApprovalModel, store: StreamStore, batch: DataFrame
) -> None:
    """Score every application in a micro-batch, labelled or not, and append the decisions."""
    store.table(DECISIONS).append(model.score(clean_applications(batch)))


def follow_applications(feed: StreamContext, model_folder: str) -> StreamingQuery:
    """Start a query that populates ``DECISIONS`` using a saved model, which is loaded once and never retrained."""
    model = ApprovalModel.load(feed.spark, model_folder)
    return feed.start(
        DECISIONS.name, feed.arriving(APPLICATIONS), partial(apply_applications, model)
    )
