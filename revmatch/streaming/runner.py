"""Apply each micro-batch of a stream to a store exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from revmatch.operators.joins import union_with_label
from revmatch.sources.scratch import scratch_scope
from revmatch.sources.store import TableStore, Transaction

# The rows of one micro-batch, keyed by feed name.
Batch = Mapping[str, DataFrame]


class LoadOrderError(RuntimeError):
    """Raised when a feed's loads arrive out of order in an order-dependent job."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: its required columns per feed and its micro-batch handler.

    `prepare` optionally adds columns to each feed before projection, and `replay_rows` limits the
    batch size during a backfill.
    """

    name: str
    columns: Mapping[str, Sequence[str]]
    apply: Callable[[Transaction, Batch], None]
    needs_load_order: bool = True
    prepare: Callable[[DataFrame], DataFrame] | None = None
    replay_rows: int = 500_000_000

    def input_of(self, feeds: Mapping[str, DataFrame]) -> DataFrame:
        """Union the feeds' required columns into one table or stream, labeled by a `feed` column."""
        projected = {}
        for feed, column_names in self.columns.items():
            df = self.prepare(feeds[feed]) if self.prepare else feeds[feed]
            projected[feed] = df.select(*column_names, "load_id")
        return union_with_label("feed", projected)


def start(
    job: StreamJob,
    streams: Mapping[str, DataFrame],
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Start a job on the feeds' streams.

    `every` is a trigger interval such as "1 minute". Without it, the query processes all available
    data and stops.
    """
    return start_stream_job(job, job.input_of(streams), store, every)


def start_stream_job(
    job: StreamJob, stream: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Start a job on a single stream with the schema produced by `StreamJob.input_of`.

    A batch's writes and its id are committed atomically. When Spark retries a batch after a
    restart, it is skipped if already committed; otherwise it has no visible writes and is applied.
    """
    progress_key = f"{job.name}.batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.snapshot().progress.get(progress_key, -1):
            with scratch_scope(), store.transaction() as transaction:
                job.apply(transaction, _split_batch_by_feed(transaction, job, batch_df))
                transaction.progress[progress_key] = batch_id

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.root}/_checkpoints/{job.name}"
    ).start()


def _split_batch_by_feed(
    transaction: Transaction, job: StreamJob, batch_df: DataFrame
) -> Batch:
    """Split a micro-batch by feed, first validating load order if the job requires it."""
    if job.needs_load_order:
        load_ranges = batch_df.groupBy("feed").agg(F.min("load_id"), F.max("load_id"))
        for feed, first_load, last_load in load_ranges.collect():
            progress_key = f"{job.name}.{feed}.load"
            if first_load < (
                previous_load := transaction.progress.get(progress_key, first_load)
            ):
                raise LoadOrderError(
                    f"{feed}: load {first_load} arrived after load {previous_load}"
                )
            transaction.progress[progress_key] = last_load
    return {
        feed: batch_df.filter(col("feed") == feed).select(*column_names, "load_id")
        for feed, column_names in job.columns.items()
    }
