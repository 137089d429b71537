"""Exactly-once streaming sink backed by a versioned store.

Each micro-batch atomically commits its results, state and batch ID as one version of the store.
A committed micro-batch that Spark replays after a restart is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millwright.sources.scratch import scratch_scope
from millwright.sources.store import Draft, Store


@dataclass(frozen=True)
class Sink:
    """Output, checkpoint, trigger and compaction settings for a streaming query.

    Attributes:
        output_folder: Path of the store that the stream's tables are written to.
        checkpoint_folder: Spark checkpoint location. Defaults to a folder inside the store.
        every: A trigger interval such as ``"1 minute"``. If unset, the stream processes all
            available data and stops.
        merge_every: Number of micro-batches between small-file compactions. Compaction is tiered:
            after this many compactions, their outputs are compacted in turn, so the number of
            small files grows logarithmically with the number of micro-batches.
    """

    output_folder: str
    checkpoint_folder: str | None = None
    every: str | None = None
    merge_every: int = 16

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, Draft], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the query; ``process_batch`` writes one micro-batch to the store's next version."""
        spark = stream_df.sparkSession
        store = Store(spark, self.output_folder)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if store.notes.get("query", query_id) != query_id:
                raise RuntimeError(
                    f"{self.output_folder} was written under another checkpoint"
                )
            if batch_id <= store.notes.get("batch", -1):
                # Spark commits the state of a micro-batch only if its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(), store.update() as draft:
                process_batch(batch_df, draft)
                self._merge(draft)
                draft.notes |= {"query": query_id, "batch": batch_id}

        checkpoint = self.checkpoint_folder or f"{self.output_folder}/checkpoint"
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(commit_batch).start()

    def _merge(self, draft: Draft) -> None:
        num_versions = 1
        while draft.version % (num_versions * self.merge_every) == 0:
            num_versions *= self.merge_every
        if num_versions > 1:
            for table in draft.tables:
                draft.merge_small_writes(table, after=draft.version - num_versions)
