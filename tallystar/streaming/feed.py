"""Shared streaming utilities for reading a landing directory and applying each micro-batch to tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystar.sources.files import FileSystem
from tallystar.sources.literals import to_ddl, create_inline_table
from tallystar.sources.raw import Source
from tallystar.sources.tables import ParquetTable, TableSpec


@dataclass(frozen=True)
class StreamStore:
    """A stream's tables. When ``batch`` is set, each table commits that batch's write only once."""

    spark: SparkSession
    root: str
    batch: str | None = None

    def table(self, spec: TableSpec) -> ParquetTable:
        """Return the table for ``spec``."""
        return ParquetTable(self.spark, self.root, spec, self.batch)


ApplyBatch = Callable[[StreamStore, DataFrame], None]


@dataclass(frozen=True)
class StreamContext:
    """The input, output and trigger configuration for a stream.

    Parquet files land under ``<inbox>/<source name>/``. Deliver extracts in date order, each by moving its whole
    directory into place. The tables and checkpoint are stored under ``root`` and must be kept together, as the
    checkpoint tracks which keys have been counted. Without a trigger ``interval``, such as ``"1 minute"``, the stream
    processes the available data and stops. ``files_per_batch`` splits a backlog into smaller micro-batches; it does
    not apply to extracts, which must not be split.
    """

    spark: SparkSession
    inbox: str
    root: str
    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def store(self) -> StreamStore:
        """The stream's tables, for reading."""
        return StreamStore(self.spark, self.root)

    def arriving(self, source: Source) -> DataFrame:
        """Read a source as a streaming DataFrame."""
        source_dir = f"{self.inbox}/{source.name}"
        FileSystem(self.spark, source_dir).make_folder(source_dir)
        # Moved files keep their modification time, and by default Spark ignores files more than a week old.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch and "extract_date" not in source.schema:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.schema(to_ddl(source.schema)).parquet(source_dir)

    def start(
        self, name: str, stream_df: DataFrame, apply_batch: ApplyBatch
    ) -> StreamingQuery:
        """Start a query that runs ``apply_batch`` on each micro-batch, resuming from the checkpoint if one exists."""
        checkpoint_dir = f"{self.root}/_checkpoints/{name}"
        stream_id = self._stream_id(checkpoint_dir)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark passes each micro-batch in a cloned session that may have adaptive query execution disabled.
            # The union rebinds it to the original session, so that its joins are planned as usual.
            rebound_df = create_inline_table(
                self.spark, [], dict(batch_df.dtypes)
            ).union(batch_df)
            apply_batch(
                StreamStore(self.spark, self.root, f"{stream_id}/{batch_id}"),
                rebound_df,
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def _stream_id(self, checkpoint_dir: str) -> str:
        """Get or create a stream ID scoped to the checkpoint, because a new checkpoint restarts batch IDs at 0."""
        fs = FileSystem(self.spark, checkpoint_dir)
        path = f"{checkpoint_dir}/stream_id"
        if not fs.exists(path):
            fs.write_text(path, uuid4().hex)
        return fs.read_text(path)
