"""Keep bronze current from landed pages read as a stream.

Pages arrive in landing order, which is not run order: a few pages land
days after pages of later runs. Each micro-batch is landed idempotently
(a replayed batch overwrites its own folder). Then the runs that got new pages
are synced from all pages landed for them; other runs are neither read nor
changed. As bronze follows from the loaded runs alone, the result after the
last page equals the batch sync, however the input was split or wherever the
job was restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.plans.bronze import SyncOptions, sync_pages
from helpdesk_lake.plans.loads import BRONZE_TABLE
from helpdesk_lake.session import Inputs, new_store
from helpdesk_lake.sources.tables import TableStore
from helpdesk_lake.streaming.landing import LandedBatches, file_stream, run_stream


class PageStreamSync:
    """foreachBatch handler: land pages, then sync the runs that they belong to."""

    def __init__(self, store: TableStore, pages_schema, base_path: str):
        self.store = store
        self.landed = LandedBatches(store, "landed_pages", pages_schema)
        store.adopt(BRONZE_TABLE, base_path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.landed.land(batch, batch_id)
        if runs := self.landed.runs(batch_id):
            sync_pages(self.store, self.landed.read(runs), SyncOptions(materialize=True))


def stream_pages(spark: SparkSession, store: TableStore, folder: str, file_glob: str, base_path: str,
                 max_files: int | None = None) -> None:
    """Stream the files of `folder` matching `file_glob`, oldest first, into bronze."""
    source = file_stream(spark, folder, file_glob, max_files)
    handler = PageStreamSync(store, source.schema, base_path)
    run_stream(spark, source, handler, f"{store.root}/_stream_checkpoint/pages")


def bronze_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed pages of a folder into bronze; return the final table."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "bronze-stream")
    stream_pages(spark, store, folder, "ticket_pages.parquet", inputs.path("bronze_tickets"))
    return store.read(BRONZE_TABLE)
