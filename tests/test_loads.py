"""Loading runs, taking them back, and what follows from the changed tickets, on made-up tickets."""

import json
import uuid

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.plans import bronze, silver, silver_changes
from helpdesk_lake.plans.loads import BRONZE_TABLE, Loads, run_report
from helpdesk_lake.schemas import BRONZE_SCHEMA
from helpdesk_lake.session import new_store

PAGES = "fetch_id bigint, sync_id bigint, page int, request_query string, http_status int, landed_at timestamp, body string"
PEOPLE = "id_pessoa int, nome_oficial string, departamento_nome string"


def ticket(number, title, **fields):
    return {"id": number, "titulo": title, "solicitante": {"id": 5, "nome": "Ana"}, "responsavel": {"id": 6, "nome": "Rui"},
            "apoio": [{"pessoa": {"id": 7, "nome": "Eva"}}], **fields}


def fetch(number, run, *tickets, page=0, status=200):
    return (number, run, page, "", status, None, json.dumps({"data": tickets}))


@pytest.fixture
def landed(spark):
    def make(*fetches):
        """The given fetches, and an empty page that ends each of their runs."""
        ends = [fetch(1000 + run, run, page=1) for run in sorted({f[1] for f in fetches})]
        return spark.createDataFrame([*fetches, *ends], PAGES)
    return make


@pytest.fixture
def store(spark):
    made = new_store(spark, "loads")
    base = spark.createDataFrame([(1, "stored"), (2_000_001, "far")], "id_chamado bigint, titulo string")
    names = [f.name for f in BRONZE_SCHEMA.fields]
    whole = spark.createDataFrame([], BRONZE_SCHEMA).unionByName(base, allowMissingColumns=True).select(*names)
    made.replace(BRONZE_TABLE, whole)
    return made


def titles(store):
    return {r["id_chamado"]: r["titulo"] for r in store.read(BRONZE_TABLE).collect()}


STORED = {1: "stored", 2_000_001: "far"}
FIRST = fetch(1, 1, ticket(1, "a", tipo=3), ticket(2, "b"))
SECOND = fetch(2, 2, ticket(1, "c"), ticket(3, "d"))


def test_a_newer_fetch_replaces_what_its_page_brought(store, landed):
    bronze.sync_pages(store, landed(FIRST, SECOND))
    assert titles(store) == {1: "c", 2: "b", 3: "d", 2_000_001: "far"}
    parts = store.current(BRONZE_TABLE).info["parts"]
    # The first run lists one ticket less, then its page turns into an error.
    shorter = fetch(5, 1, ticket(1, "a", tipo=3))
    report = bronze.sync_pages(store, landed(FIRST, SECOND, shorter))
    assert titles(store) == {1: "c", 3: "d", 2_000_001: "far"}
    assert [(c["inserted"], c["updated"], c["unchanged"]) for c in report.changes] == [(0, 1, 0), (1, 1, 0)]
    now = store.current(BRONZE_TABLE).info["parts"]
    assert now["2"] == parts["2"] and now["0"] != parts["0"]
    report = bronze.sync_pages(store, landed(FIRST, SECOND, shorter, fetch(6, 1, status=500)))
    assert report.applied_runs == [2] and report.outcomes[0]["outcome"] == "paging_failed"
    assert titles(store) == {1: "c", 3: "d", 2_000_001: "far"}


def test_an_earlier_run_that_lands_late_corrects_the_counts(store, landed):
    bronze.sync_pages(store, landed(SECOND))
    report = bronze.sync_pages(store, landed(fetch(3, 1, ticket(3, "early"))))
    assert titles(store)[3] == "d"
    assert [(c["sync_id"], c["inserted"], c["updated"]) for c in report.changes] == [(1, 1, 0), (2, 0, 2)]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_withdrawn_runs_leave_no_trace(store, landed, order):
    pages = landed(FIRST, SECOND)
    whole = bronze.sync_pages(store, pages)
    Loads(store, "pages").withdraw(order[0])
    kept = {1: {1: "c", 3: "d"}, 2: {1: "a", 2: "b"}}[order[0]]
    assert titles(store) == {**STORED, **kept}
    Loads(store, "pages").withdraw(order[1])
    assert titles(store) == STORED
    assert bronze.sync_pages(store, pages).changes == whole.changes


def test_the_report_names_what_rejects_a_run(store, landed):
    bronze.sync_pages(store, landed(fetch(1, 1, ticket("x1", "no number")), fetch(2, 2, ticket(5, "big", tipo=3_000_000_000)),
                                    fetch(3, 3, ticket(6, "extra", prioridade=1)), fetch(4, 4, status=502)))
    rows = {r["sync_id"]: r for r in run_report(store).collect()}
    assert [rows[k]["outcome"] for k in range(1, 5)] == ["null_key", "does_not_fit", "unknown_field", "paging_failed"]
    assert [[(p["name"], p["example"]) for p in rows[k]["problems"]] for k in range(1, 5)] == [
        [("id", "page 0, position 0")], [("tipo", "3000000000")], [("prioridade", "page 0, position 0")], []]
    assert rows[4]["first_bad_page"] == 0 and titles(store) == STORED


def test_a_sync_reads_every_page_once(store, landed, tmp_path):
    @F.udf("string")
    def noted(body):
        (tmp_path / uuid.uuid4().hex).touch()
        return body

    pages = landed(FIRST, SECOND)
    bronze.sync_pages(store, pages.withColumn("body", noted("body")))
    assert titles(store) == {1: "c", 2: "b", 3: "d", 2_000_001: "far"}
    assert len(list(tmp_path.iterdir())) == pages.count()


def test_changed_tickets_bring_the_fact_to_a_full_rebuild(spark, store, landed):
    people = spark.createDataFrame([(5, "Ana Reis", "TI"), (7, "Eva Luz", None)], PEOPLE)
    bronze.sync_pages(store, landed(FIRST))
    silver.rebuild(store, store.read(BRONZE_TABLE), people)
    for step in (SECOND, fetch(7, 3, ticket(2, "b", apoio=[])), fetch(8, 2, ticket(3, "d"))):
        before, old = store.current(BRONZE_TABLE), set(store.read(silver.SILVER_TABLE).collect())
        bronze.sync_pages(store, landed(step))
        changes = silver_changes.TicketChanges(store, before, store.current(BRONZE_TABLE))
        assert silver_changes.refresh_changed(store, changes, people).refreshed
        new = set(silver.silver_fact(store.read(BRONZE_TABLE), people).collect())
        assert set(store.read(silver.SILVER_TABLE).collect()) == new
        found = {(r["change"], tuple(r)[1:]) for r in silver_changes.fact_changes(changes, people).collect()}
        assert found == {("removed", tuple(r)) for r in old - new} | {("added", tuple(r)) for r in new - old}


def test_unreadable_supporter_lists_are_stored_with_the_fact(spark, store, landed):
    # Broken list texts, made up for the test.
    people = spark.createDataFrame([(5, "Ana Reis", "TI")], PEOPLE)
    bronze.sync_pages(store, landed(fetch(1, 1, ticket(1, "a", apoio="[{'pessoa'"), ticket(2, "b", apoio="no list"))))
    silver.rebuild(store, store.read(BRONZE_TABLE), people)

    def unreadable():
        return {tuple(r) for r in store.read(silver.UNREADABLE_TABLE).collect()}

    assert unreadable() == {(1, "[{'pessoa'"), (2, "no list")}
    before = store.current(BRONZE_TABLE)
    bronze.sync_pages(store, landed(fetch(2, 2, ticket(2, "b", apoio=[]), ticket(3, "c", apoio="]"))))
    changes = silver_changes.TicketChanges(store, before, store.current(BRONZE_TABLE))
    assert silver_changes.refresh_changed(store, changes, people).refreshed
    assert unreadable() == {(1, "[{'pessoa'"), (3, "]")}
