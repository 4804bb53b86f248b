"""Base class and helpers for streaming jobs: output and checkpoint locations, triggers and deduplication."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.storage import Folder

# Default to RocksDB with changelog checkpointing, which keeps state on disk and uploads only changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key. To accept arbitrarily late data, there is no watermark and state never expires.

    Streaming deduplication has no map-side step before its shuffle. Deduplicating within each Arrow batch
    first stops a row delivered millions of times from skewing one task. Only the key column is sent to Python.
    """

    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[
            np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]
        ] = True
        return pa.array(is_first)

    return stream_df.filter(
        F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(key)
    ).dropDuplicates([key])


class StreamJob(ABC):
    """A streaming job over the source table `reads`. Restarting with the same folder resumes from its checkpoint."""

    reads: ClassVar[str]

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the stream's transformations and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute" or, by default, the `availableNow` trigger."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(stream_df)
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(**trigger)
        )
        with _query_start_lock, _use_state_store_defaults(stream_df.sparkSession):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store options. They can be temporary because a query copies them at startup."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
