"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spindlebook.sinks.parquet import BatchLog
from spindlebook.storage import short_lived_steps


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and compaction settings for a streaming query.

    Without `interval`, the query processes the available data and stops. With an interval such as '1 minute', it
    keeps polling for new data. `files_per_batch` splits a backlog into micro-batches. Every `compact_every`
    micro-batches, daily partitions of the stream's tables that hold at least that many batches are compacted.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    compact_every: int = 200

    def is_compaction_due(self, batch_id: int) -> bool:
        return batch_id % self.compact_every == 0

    def prepare(self, batch_id: int, *logs: BatchLog) -> None:
        """Prepare tables for a micro-batch: recover any interrupted compaction, then compact if due."""
        for log in logs:
            log.recover()
            if self.is_compaction_due(batch_id):
                log.compact(batch_id, at_least=self.compact_every)


AVAILABLE_NOW = TriggerConfig()


def run_streams(
    out_dir: str, trigger_config: TriggerConfig, **writers: DataStreamWriter
) -> None:
    """Run streaming queries concurrently, each checkpointed under its name, until all terminate or one fails."""
    trigger_kwargs = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{out_dir}/_checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(**trigger_kwargs).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` with each micro-batch's new or updated rows and its batch ID."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_steps():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_with_cleanup)
