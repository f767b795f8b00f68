"""Run streaming queries that persist their results in a table store.

A count file may arrive days late and must still be included, so for most streams no watermark
could bound the state without dropping records. Instead, each micro-batch is aggregated separately
and merged into the few partitions it affects. The tables and the batch id are committed
atomically, so a batch that Spark replays after a restart is detected and skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.sources.store import TableStore, Transaction

Update = Callable[[Transaction, DataFrame], None]


def start(
    stream: DataFrame, update: Update, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Apply `update` to every micro-batch of `stream` exactly once.

    With a trigger `interval` such as "1 minute", the query keeps running. Without one, it processes
    the available data and stops. The checkpoint is kept in the store, so a restart resumes from it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # Spark saves the state of a windowed stream only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with store.transaction(batch_id) as transaction:
            update(transaction, batch)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", store.root / "_progress").start()
