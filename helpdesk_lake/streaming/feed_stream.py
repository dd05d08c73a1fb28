"""Keep bronze current from the nested ticket feed read as a stream.

Feed records arrive by receive time, and about 1% arrive days late, after
records of later runs; arrival order is (sync_id, page, pos), not receive
time. A late record can also make its run fail validation. Each micro-batch
is landed idempotently; then only the runs that got records are synced, from
all records landed for them, so the final state equals the batch feed upsert
however the input was split and wherever the job was restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.plans.feed import sync_feed
from helpdesk_lake.plans.loads import BRONZE_TABLE
from helpdesk_lake.session import Inputs, new_store
from helpdesk_lake.sources.tables import TableStore
from helpdesk_lake.streaming.landing import LandedBatches, file_stream, run_stream


class FeedStreamSync:
    """foreachBatch handler: land feed rows, then sync the runs that they belong to."""

    def __init__(self, store: TableStore, feed_schema, base_path: str):
        self.store = store
        self.landed = LandedBatches(store, "landed_feed", feed_schema)
        store.adopt(BRONZE_TABLE, base_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.landed.land(batch, batch_id)
        if runs := self.landed.runs(batch_id):
            sync_feed(self.store, self.landed.read(runs))


def stream_feed(spark: SparkSession, store: TableStore, folder: str, file_glob: str,
                base_path: str, max_files: int | None = None) -> None:
    """Stream the files of `folder` matching `file_glob`, oldest first, into bronze."""
    source = file_stream(spark, folder, file_glob, max_files)
    handler = FeedStreamSync(store, source.schema, base_path)
    run_stream(spark, source, handler, f"{store.root}/_stream_checkpoint/feed")


def feed_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder's feed into bronze; return the final table."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "feed-stream")
    stream_feed(spark, store, folder, "ticket_feed.parquet", inputs.path("bronze_tickets"))
    return store.read(BRONZE_TABLE)
