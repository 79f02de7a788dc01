"""Utilities for reading file streams, starting streaming jobs and replaying tables as streams."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from firstcart.operators.frames import split_by_time
from firstcart.settings import AS_OF
from firstcart.sources.tables import SCHEMAS
from firstcart.storage.folders import create_scratch_folder

# A replay processes historical data first, then the last 30 days after a restart.
REPLAY_CUTOFFS = (AS_OF - timedelta(days=30),)

STATE_STORE_CONFIG = {
    # State grows with the data, so use RocksDB to keep it on executor disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming Parquet files, with one subdirectory named after each table.

    Attributes:
        max_batch_bytes: Micro-batch size limit. A backlog is processed oldest files first.
    """

    spark: SparkSession
    folder: str
    max_batch_bytes: int | None = None

    def feed(self, table: str) -> DataFrame:
        """Read the table's incoming files as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if self.max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_batch_bytes)
        return reader.parquet(f"{self.folder}/{table}")

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table's landing directory."""
        df.write.mode("append").parquet(f"{self.folder}/{table}")


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    Restarting on the same folder resumes after the last completed micro-batch. An interrupted
    batch is retried, and writes are idempotent, so no table applies it twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writer(self, inbox: Inbox) -> DataStreamWriter:
        """Build the streaming query from its sources to its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, inbox: Inbox, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at interval ``every``, e.g. '1 minute'."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(inbox).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _use_default_config(self.spark, STATE_STORE_CONFIG):
            return writer.trigger(**trigger).start()


def first_sightings(stream: DataFrame) -> DataFrame:
    """Deduplicate ``stream``, emitting the first occurrence of each row.

    Streaming deduplication has no partial aggregation step and would shuffle all duplicates of a
    row to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def replay(
    job: StreamJob,
    arrival: str = "loaded_at",
    cutoffs: Sequence[date] = REPLAY_CUTOFFS,
    **tables: DataFrame,
) -> DataFrame:
    """Replay ``tables`` through ``job`` in order of the ``arrival`` column and return its result.

    The job stops at each of the ``cutoffs`` and resumes from its checkpoint for the next split.
    """
    inbox = Inbox(job.spark, create_scratch_folder(job.spark, "inbox"))
    for splits in zip(*[split_by_time(df, arrival, cutoffs) for df in tables.values()]):
        for table, df in zip(tables, splits):
            inbox.deliver(table, df)
        job.start(inbox).awaitTermination()
    return job.result()


@contextmanager
def _use_default_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` unset in the session, for queries started in the block."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
