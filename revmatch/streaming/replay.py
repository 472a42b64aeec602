"""Backfill a streaming job from stored history, in load order.

Stored tables do not preserve arrival order, so the history is written once as batches ordered by
load id. These are then fed one at a time to a single running query.
"""

import secrets
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from revmatch.sources.files import SharedPath
from revmatch.sources.store import TableStore
from revmatch.sources.tables import small_table
from revmatch.streaming.runner import StreamJob, start_stream_job

REPLAY_BATCHES = 3


def replay(
    job: StreamJob,
    history: Mapping[str, DataFrame],
    store: TableStore,
    num_batches: int = REPLAY_BATCHES,
    batch_rows: int = 0,
) -> None:
    """Stream the history in `num_batches` batches, or more if they would exceed about `batch_rows`.

    `batch_rows` defaults to the job's `replay_rows`. A replay can be rerun to resume after an
    interruption or to pick up later loads.
    """
    spark = store.spark
    input_df = job.input_of(history)
    inbox = SharedPath(spark, f"{store.root}/_inbox/{job.name}")
    inbox.make_folder()
    reader = spark.readStream.schema(input_df.schema).options(maxFileAge="36500d")
    stream = reader.parquet(str(inbox), recursiveFileLookup=True)

    _add_to_backlog(job, input_df, store, num_batches, batch_rows or job.replay_rows)
    query = start_stream_job(job, stream, store, every="0 seconds")
    try:
        for progress_key, backlog_id in store.snapshot().progress.items():
            if progress_key.startswith(f"{job.name}.backlog."):
                _move_backlog_to_inbox(
                    _backlog_path(store, backlog_id),
                    f"{inbox}/{backlog_id}",
                    query,
                    store,
                )
        _drain(query)
    finally:
        query.stop()


def _add_to_backlog(
    job: StreamJob, df: DataFrame, store: TableStore, num_batches: int, batch_rows: int
) -> None:
    """Write loads above the high-water mark to the backlog. Only one count per load is collected."""
    progress_key = f"{job.name}.replayed_load"
    high_water_mark = store.snapshot().progress.get(progress_key)
    df = df if high_water_mark is None else df.filter(col("load_id") > high_water_mark)
    load_counts = sorted(df.groupBy("load_id").count().collect())
    if high_water_mark is not None and not load_counts:
        return

    with store.transaction() as transaction:
        backlog_id = secrets.randbits(62)
        transaction.progress[f"{job.name}.backlog.{transaction.version}"] = backlog_id
        if load_counts:
            transaction.progress[progress_key] = load_counts[-1].load_id
            batched = _with_batch_number(df, load_counts, num_batches, batch_rows)
            batched.write.partitionBy("batch").parquet(_backlog_path(store, backlog_id))
        else:
            # Write one empty batch so that the job still creates its tables.
            df.write.parquet(f"{_backlog_path(store, backlog_id)}/batch=0")


def _with_batch_number(
    df: DataFrame, load_counts: list[tuple[int, int]], num_batches: int, batch_rows: int
) -> DataFrame:
    """Assign rows to roughly equal batches in load order, hashing each to a position within its load."""
    offsets = list(accumulate((count for _, count in load_counts), initial=0))
    batch_size = min(-(-offsets[-1] // num_batches), batch_rows)
    load_ranges = [(*load, offset) for load, offset in zip(load_counts, offsets)]
    load_ranges = small_table(
        df.sparkSession, load_ranges, "load_id long, _rows long, _start long"
    )
    position = col("_start") + pmod(xxhash64(*df.columns), "_rows")
    batch_number = call_function("div", position, lit(batch_size)).alias("batch")
    return df.join(load_ranges, "load_id").select(*df.columns, batch_number)


def _move_backlog_to_inbox(
    backlog: str, inbox: str, query: StreamingQuery, store: TableStore
) -> None:
    partition_dirs = SharedPath(store.spark, backlog).names()
    for batch_number in sorted(
        int(name.removeprefix("batch=")) for name in partition_dirs
    ):
        batch_path = SharedPath(store.spark, f"{backlog}/batch={batch_number}")
        batch_path.move_to(SharedPath(store.spark, f"{inbox}-{batch_number}"))
        _drain(query)


def _drain(query: StreamingQuery) -> None:
    """Process all inbox files. Waits twice, as the first wait may return on a stale file listing."""
    query.processAllAvailable()
    query.processAllAvailable()


def _backlog_path(store: TableStore, backlog_id: int) -> str:
    return f"{store.root}/_backlog/{backlog_id}"
