"""Helpers for starting streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epiloom.runtime import materialise

BatchWriter = Callable[[DataFrame, int], None]


def start_foreach_batch(
    df: DataFrame, write_batch: BatchWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_id)`` for each micro-batch. The last batch may be replayed after a restart.

    ``every`` is a trigger interval such as ``"1 minute"``, or ``None`` to process all available files and stop.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_stateful_foreach_batch(
    df: DataFrame, write_batch: BatchWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Run ``start_foreach_batch`` on a stream that aggregates in Spark's state store.

    State is only updated when a batch is consumed, so each batch is materialised exactly once to the shared
    directory, whether ``write_batch`` then reads it several times or not at all.
    """
    return start_foreach_batch(
        df,
        lambda batch_df, batch_id: write_batch(materialise(batch_df), batch_id),
        folder,
        every,
    )
