"""Base class and helpers for streaming jobs: file source, checkpointing and micro-batch handling.

Statements can arrive months late and must still be processed, so no job uses a watermark. State
therefore grows with the number of keys, and is stored in RocksDB regardless of the session config.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskpanel.layout import CARD_STATEMENTS, Layout
from riskpanel.session import SHUFFLE_PARTITIONS, overridden
from riskpanel.sources.plain import OverwriteTable
from riskpanel.sources.scratch import scratch_scope

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in one directory.

    On restart, Spark replays the last uncommitted micro-batch. Every job either upserts by key
    or commits the batch ID with its rows, so no data is lost or double-counted.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, layout: Layout = CARD_STATEMENTS
    ):
        self.spark = spark
        self.folder = folder
        self.layout = layout

    @abstractmethod
    def schema(self) -> str:
        """Return the schema of the input files."""

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the latest completed micro-batch."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files recursively from ``input_dir``, resuming from the checkpoint.

        With a trigger ``interval`` such as "1 minute" the query runs until stopped. Otherwise it
        processes the available files and terminates. The number of state ``partitions`` is fixed
        on the first start and defaults to the session's number of shuffle partitions.
        """
        reader = self.spark.readStream.schema(self.schema()).option(
            "recursiveFileLookup", True
        )
        # By default Spark skips files over a week older than the newest, which copied files can be.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts.
        partition_config = {SHUFFLE_PARTITIONS: partitions} if partitions else {}
        with overridden(self.spark, _ROCKSDB_STATE_STORE_CONFIG | partition_config):
            return writer.start()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.store(batch, batch_id)


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep only the first row per key in a stream, however late a duplicate arrives.

    On a stream, ``dropDuplicates`` shuffles all rows for a key to one task. Deduplicating map-side
    first avoids skew from pooled accounts. This adds a round trip through Python, so it suits
    narrow rows with hot keys; otherwise prefer plain ``dropDuplicates``.
    """
    key_cols = list(key_cols)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "_at", [np.arange(len(batch))]
            )
            first_indices = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def has_batch(table: OverwriteTable, batch_id: int) -> bool:
    """Return whether this batch is already committed, based on the table's ``batch`` metadata."""
    return table.note("batch", -1) >= batch_id
