"""Runs a streaming query that writes each micro-batch to a store exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhour.sources.scratch import materialize, scratch_scope
from tallyhour.sources.store import Store


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Attributes:
        max_files_per_batch: Maximum number of files per micro-batch. By default, the backlog is one batch.
        poll_every: Interval at which to poll for new files until the query is stopped. By default, the
            query terminates after processing the files that were available when it started.
    """

    max_files_per_batch: int | None = None
    poll_every: timedelta | None = None


CATCH_UP_TRIGGER = TriggerConfig()


def run_stream(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame], None],
    pace: TriggerConfig,
    output_mode: str = "append",
    on_poll: Callable[[], None] | None = None,
) -> None:
    """Call ``apply_batch`` on each micro-batch and publish its writes to ``store`` with the batch ID.

    Spark replays the last batch if the query stopped before committing it. The batch ID in the store
    indicates whether its writes were already published. The checkpoint is located inside the store so
    that the two cannot be mismatched. In polling mode, ``on_poll`` is called between batches, even if no
    new data arrives. Files written and then replaced by this run are removed when the next batch starts
    or the query terminates, which gives in-flight readers time to finish.
    """
    write_lock = threading.Lock()

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A stateful batch saves its state during evaluation, so it must be evaluated fully and exactly once.
        if output_mode != "append":
            batch_df = materialize(batch_df, into=store.spark)
        if batch_id != store.progress.get("batch_id"):
            with write_lock:
                store.remove_own_replaced()
                apply_batch(batch_df)
                store.publish(batch_id=batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/_stream"
    )
    if pace.poll_every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{pace.poll_every.total_seconds()} seconds"
        )
    query = writer.foreachBatch(process_batch).start()
    try:
        while (
            on_poll
            and pace.poll_every
            and not query.awaitTermination(pace.poll_every.total_seconds())
        ):
            # A failed batch may have left partial writes, which must not be published.
            with write_lock, scratch_scope():
                if not store.has_unpublished_writes:
                    on_poll()
        query.awaitTermination()
        with write_lock:
            store.remove_own_replaced()
    finally:
        query.stop()
