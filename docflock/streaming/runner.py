"""Trigger configuration, query startup and idempotent appends for the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from docflock.settings import temporarily
from docflock.storage import files

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerOptions:
    """The trigger interval and maximum number of files per micro-batch for a stream.

    If ``every`` (such as "1 minute") is unset, the stream processes the available files and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot be changed after
    the first run.
    """

    every: str | None = None
    max_files: int = 10_000
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark would skip a file that is over a week older than the newest one.
        return spark.readStream.options(
            maxFilesPerTrigger=self.max_files, maxFileAge="36500d"
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output_path: str
    ) -> StreamingQuery:
        """Start a streaming query with its checkpoint under ``output_path``.

        The feed has no lateness bound, so a watermark cannot be used to expire state. State is kept
        on disk in RocksDB unless the session configures another state store provider.
        """
        trigger_kwargs = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{output_path}/checkpoint"
        ).trigger(**trigger_kwargs)
        settings = {
            _STATE_STORE_SETTING: spark.conf.get(
                _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
            )
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session's settings when it starts.
        with temporarily(spark, settings):
            return writer.start()


def append_once(rows: DataFrame, batch_id: int, table: str) -> bool:
    """Append a batch as a partition committed by rename. Return False if it already exists."""
    partition_path = f"{table}/batch={batch_id}"
    if files.exists(rows.sparkSession, partition_path):
        return False
    with files.publish(rows.sparkSession, partition_path) as staging_path:
        rows.write.parquet(staging_path)
    return True
