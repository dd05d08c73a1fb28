import pytest
from pyspark.sql import functions as F

from helpdesk_lake.operators import merge
from helpdesk_lake.plans import bronze, feed
from helpdesk_lake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA

import reference


def _compare(got_rows, want):
    got = {r["id_chamado"]: r.asDict() for r in got_rows}
    assert set(got) == set(want)
    bad = [(k, c, got[k][c], want[k][c]) for k in want for c in BRONZE_COLUMNS
           if not reference.same_value(got[k][c], want[k][c])]
    assert bad == []


@pytest.mark.parametrize("options", [{}, {"partial": True}, {"drop_unknown": True}])
def test_bronze_sync_matches_sequential_fold(spark, tables, options):
    from helpdesk_lake.session import Inputs, new_store
    inputs = Inputs(spark, tables)
    store = new_store(spark, "test-sync")
    store.adopt(bronze.BRONZE_TABLE, inputs.path("bronze_tickets"))
    bronze.sync_pages(store, inputs.pages, bronze.SyncOptions(**options))
    _compare(store.read(bronze.BRONZE_TABLE).collect(), reference.bronze_sync(tables, BRONZE_COLUMNS, **options))


def test_restart_and_rerun_equal_one_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    once = {tuple(r) for r in bronze.bronze_sync_query(spark, folder).collect()}
    again = {tuple(r) for r in bronze.bronze_sync_restart_query(spark, folder).collect()}
    assert once == again


def test_outcomes_match_reference(spark, tables):
    got = {r["sync_id"]: r["outcome"] for r in bronze.sync_run_outcomes_query(spark, tables).collect()}
    runs = reference.page_runs(tables)
    for sync, (complete, stop, recs) in runs.items():
        if not complete:
            assert got[sync] == "paging_failed"
        elif not recs:
            assert got[sync] == "empty"
        else:
            staged = [reference.stage(e) for _, _, e in recs]
            loadable = not any(reference.unknown(e) for _, _, e in recs) and not any(
                s["id_chamado"] is None or reference.misfit(s) for s in staged)
            assert (got[sync] == "loaded") == loadable


def test_latest_state_and_last_wins(spark, tables):
    want = reference.latest_state(tables)
    _compare(feed.latest_ticket_state_query(spark, tables).collect(), want)
    stored = {r["id_chamado"]: r for r in reference.rows(tables, "bronze_tickets")}
    merged = {**stored, **want}
    _compare(feed.upsert_last_wins_query(spark, tables).collect(), merged)


def test_change_counts_match_reference(spark, tables):
    stored = {r["id_chamado"]: r for r in reference.rows(tables, "bronze_tickets")}
    want = {"inserted": 0, "updated": 0, "unchanged": 0}
    for k, row in reference.latest_state(tables).items():
        if k not in stored:
            want["inserted"] += 1
        elif any(not reference.same_value(row[c], stored[k][c]) or (row[c] is None) != (stored[k][c] is None)
                 for c in BRONZE_COLUMNS if c != "id_chamado"):
            want["updated"] += 1
        else:
            want["unchanged"] += 1
    got = feed.upsert_change_counts_query(spark, tables).first().asDict()
    assert {k: got[k] for k in want} == want
    assert got["affected"] == want["inserted"] + 2 * want["updated"]


def test_golden_upsert(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 1)], "id bigint, titulo string, situacao int")
    batch = spark.createDataFrame([(2, "b", 0), (3, "x", 1), (3, None, 2), (4, "d", 3)], "id bigint, titulo string, o int")
    out = merge.upsert(target, batch, "id", ["o"], columns=["titulo"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1), (2, "b", 1), (3, None, 1), (4, "d", None)]
    winners = merge.latest_per_key(batch, "id", ["o"], ["titulo"])
    counts = merge.change_counts(merge.classify_against(target, winners, "id", ["titulo"])).first()
    assert (counts["inserted"], counts["updated"], counts["unchanged"], counts["affected"]) == (1, 1, 1, 3)
    seq = merge.sequential_counts(target, batch, "id", ["o"], ["titulo"]).first()
    assert seq["affected"] == 5


def test_empty_batch_changes_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {tuple(r) for r in feed.upsert_empty_batch_query(spark, folder).collect()}
    stored = {tuple(r) for r in spark.read.parquet(f"{folder}/bronze_tickets.parquet").collect()}
    assert got == stored
