import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpdesk_lake.plans import bronze, feed
from helpdesk_lake.schemas import BRONZE_SCHEMA
from helpdesk_lake.session import Inputs, new_store
from helpdesk_lake.streaming.bronze_stream import bronze_stream_query, stream_pages
from helpdesk_lake.streaming.feed_stream import feed_stream_query, stream_feed


def _split(spark, df, order, parts, prefix):
    """Write `df` as `parts` files in landing order, one micro-batch each."""
    folder = tempfile.mkdtemp(prefix="landing-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{i}")
        src = [f for f in os.listdir(f"{folder}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/tmp{i}/{src}", f"{folder}/{prefix}-{i:03d}.parquet")
    return folder


def test_page_stream_equals_batch_sync_with_restart(spark, data_root):
    tables = f"{data_root}/sf0.001"
    inputs = Inputs(spark, tables)
    folder = _split(spark, inputs.pages, ["landed_at", "fetch_id"], 4, "pages")
    store = new_store(spark, "test-page-stream")
    # First run sees two landed files and stops; the restart picks up the rest.
    stream_pages(spark, store, folder, "pages-00[12].parquet", inputs.path("bronze_tickets"), max_files=1)
    stream_pages(spark, store, folder, "pages-*.parquet", inputs.path("bronze_tickets"), max_files=1)
    got = {tuple(r) for r in store.read(bronze.BRONZE_TABLE).collect()}
    want = {tuple(r) for r in bronze.bronze_sync_query(spark, tables).collect()}
    assert got == want


def test_feed_stream_equals_batch_upsert(spark, data_root):
    tables = f"{data_root}/sf0.001"
    inputs = Inputs(spark, tables)
    folder = _split(spark, inputs.feed, ["received_at", "record_id"], 3, "feed")
    store = new_store(spark, "test-feed-stream")
    stream_feed(spark, store, folder, "feed-*.parquet", inputs.path("bronze_tickets"), max_files=1)
    got = {tuple(r) for r in store.read(bronze.BRONZE_TABLE).collect()}
    want = {tuple(r) for r in feed.bronze_sync_from_feed_query(spark, tables).collect()}
    assert got == want


def _tables(spark, **tables):
    """A folder with the given tables, each kept as a folder of three files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _titles(table):
    return {r["id_chamado"]: r["titulo"] for r in table.collect()}


def test_page_stream_reads_a_table_of_several_files(spark):
    # Made-up tickets.
    pages = [(run * 10 + page, run, page, json.dumps({"data": [{"id": i, "titulo": f"run {run}"} for i in tickets]}))
             for run, page, tickets in [(1, 0, [1, 2]), (1, 1, [3]), (1, 2, []), (2, 0, [2]), (2, 1, []), (3, 0, [1])]]
    pages = spark.createDataFrame(pages, "fetch_id bigint, sync_id bigint, page int, body string").selectExpr(
        "*", "'' AS request_query", "200 AS http_status", "timestamp'2024-01-01' AS landed_at")
    folder = _tables(spark, ticket_pages=pages, bronze_tickets=spark.createDataFrame([], BRONZE_SCHEMA))
    assert _titles(bronze_stream_query(spark, folder)) == {1: "run 1", 2: "run 2", 3: "run 1"}


def test_feed_stream_reads_a_table_of_several_files(spark, data_root):
    # Made-up tickets, in the layout of the feed.
    layout = Inputs(spark, f"{data_root}/sf0.001").feed.schema
    records = [{"record_id": n, "sync_id": run, "page": 0, "pos": n, "received_at": dt.datetime(2024, 1, n),
                "ticket": {"id": ticket, "titulo": f"record {n}"}}
               for n, run, ticket in [(1, 1, "1"), (2, 1, "2"), (3, 2, "2"), (4, 3, "no number"), (5, 3, "1")]]
    folder = _tables(spark, ticket_feed=spark.createDataFrame(records, layout),
                     bronze_tickets=spark.createDataFrame([], BRONZE_SCHEMA))
    assert _titles(feed_stream_query(spark, folder)) == {1: "record 1", 2: "record 3"}
