"""Pages that land after their run was applied, and the reports of a sync."""

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.functions.numbers import coerce_integer
from helpdesk_lake.plans import bronze, reports
from helpdesk_lake.session import Inputs, new_store


@pytest.fixture
def synced(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")

    def sync(*batches, **options):
        store = new_store(spark, "late-pages")
        store.adopt(bronze.BRONZE_TABLE, inputs.path("bronze_tickets"))
        for pages in batches:
            report = bronze.sync_pages(store, pages, bronze.SyncOptions(materialize=True, **options))
        return {tuple(r) for r in store.read(bronze.BRONZE_TABLE).collect()}, report, store
    return inputs, sync


def test_late_pages_of_a_partial_run_are_loaded(synced):
    inputs, sync = synced
    pages = inputs.pages
    early = pages.where("page < 1")
    whole, _, _ = sync(pages, partial=True)
    late, report, _ = sync(early, pages, partial=True)
    assert late == whole and report.changed


def test_newer_fetch_of_an_applied_page_counts(synced):
    inputs, sync = synced
    pages = inputs.pages.cache()
    run = bronze.BronzeSync(pages).outcomes().where("outcome = 'loaded'").agg(F.max("sync_id")).first()[0]
    top = pages.agg(F.max("fetch_id")).first()[0]
    # The titles are changed for the test.
    newer = (pages.where((F.col("sync_id") == run) & (F.col("page") == 0)).limit(1)
             .withColumn("fetch_id", F.lit(top + 1).cast("bigint"))
             .withColumn("fetched_at", F.expr("fetched_at + interval 40 days"))
             .withColumn("landed_at", F.expr("landed_at + interval 40 days"))
             .withColumn("body", F.regexp_replace("body", '"titulo": ?"', '"titulo": "new ')))
    both = pages.union(newer)
    once, _, _ = sync(both)
    twice, report, _ = sync(pages, both)
    again, unchanged, _ = sync(both, both)
    assert twice == once == again and report.changed and not unchanged.changed


def test_stored_report_counts_changes(spark, synced, data_root):
    inputs, sync = synced
    rows, report, store = sync(inputs.pages)
    counts = [r.asDict() for r in bronze.run_change_counts_query(spark, inputs.folder).orderBy("sync_id").collect()]
    assert report.changes == counts == store.current(bronze.BRONZE_TABLE).info["report"]["changes"]
    assert sum(c["inserted"] for c in counts) == len(rows) - inputs.bronze.count()
    assert all(c["affected"] == c["inserted"] + 2 * c["updated"] for c in counts)


def test_whole_numbers_with_exponents(spark):
    cases = {"1e2": 100, "12.50e1": 125, "1e-20": None, "1.0000000000000000000001e0": None, "100e-2": 1, "0e9": 0,
             "-3.0E1": -30, "1e30": None, "e5": None, ".5e1": 5}
    frame = spark.createDataFrame([(k,) for k in cases], "v string").select("v", coerce_integer(F.col("v")).alias("n"))
    assert {r["v"]: r["n"] for r in frame.collect()} == cases


def test_reconciliation_lists_ids_of_one_side(spark, synced):
    inputs, _ = synced
    found = reports.reconcile(inputs.bronze, inputs.pages).collect()
    stored = {r[0] for r in inputs.bronze.select("id_chamado").collect()}
    assert all((r["id_chamado"] in stored) == (r["side"] == "bronze") for r in found)
    assert reports.reconcile(inputs.bronze, inputs.pages.limit(0)).count() == 0
