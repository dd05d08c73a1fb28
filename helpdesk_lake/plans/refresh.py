"""Both layers refreshed in order: bronze first, then the silver fact from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.plans import feed as feed_plan
from helpdesk_lake.plans.bronze import BRONZE_TABLE, SyncOptions, sync_pages
from helpdesk_lake.plans.silver import SilverOptions, rebuild
from helpdesk_lake.session import Inputs, new_store
from helpdesk_lake.sources.tables import TableStore


def refresh_from_pages(store: TableStore, pages: DataFrame, directory: DataFrame,
                       options: SilverOptions = SilverOptions()):
    """Sync landed pages into stored bronze, then rebuild silver from the stored bronze.

    Silver is computed only after the bronze version is committed, from that
    version as read back; a bronze failure raises before silver is touched.
    """
    report = sync_pages(store, pages, SyncOptions(materialize=True))
    return report, rebuild(store, store.read(BRONZE_TABLE), directory, options)


def refresh_from_feed(store: TableStore, feed: DataFrame, directory: DataFrame,
                      options: SilverOptions = SilverOptions()):
    """Upsert the feed into stored bronze, then rebuild silver from it."""
    feed_plan.sync_feed(store, feed)
    return rebuild(store, store.read(BRONZE_TABLE), directory, options)


# Query functions: (spark, folder holding the input tables) -> DataFrame.

def pages_to_fact_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    store = new_store(spark, "pages-to-fact")
    store.adopt(BRONZE_TABLE, inputs.path("bronze_tickets"))
    _, result = refresh_from_pages(store, inputs.pages, inputs.directory)
    return spark.read.parquet(result.staged_path)


def feed_to_fact_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    store = new_store(spark, "feed-to-fact")
    store.adopt(BRONZE_TABLE, inputs.path("bronze_tickets"))
    result = refresh_from_feed(store, inputs.feed, inputs.directory)
    return spark.read.parquet(result.staged_path)
