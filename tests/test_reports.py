from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from helpdesk_lake.plans import duplicates, history, reports, silver
from helpdesk_lake.plans.feed import bronze_from_feed
from helpdesk_lake.plans.silver_steps import explode_outer
from helpdesk_lake.session import Inputs

LISTS = ("apoio", "etiqueta")


def test_department_workload_counts_each_ticket_once(spark, tables):
    inputs = Inputs(spark, tables)
    fact = silver.silver_fact(inputs.bronze, inputs.directory)
    want = defaultdict(lambda: (set(), set()))
    for r in fact.collect():
        for role, person, department in (("solicitante", r["solicitante_id"], r["departamento_solicitante_nome"]),
                                         ("responsavel", r["responsavel_id"], r["departamento_responsavel_nome"]),
                                         ("apoio", r["id_pessoa_apoio"], r["departamento_apoio_nome"])):
            if role != "apoio" or person is not None:
                tickets, people = want[r["data_referencia"].replace(day=1), department, role]
                tickets.add(r["id_chamado"])
                people.add(person)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.department_workload(fact.union(fact)).collect()}
    assert got == {key: (len(tickets), len(people - {None})) for key, (tickets, people) in want.items()}


def test_hours_ignore_the_clock_changes_of_the_session(spark):
    row = spark.sql("""SELECT timestamp_ntz'2024-03-10 02:30:00' AS aberto, timestamp_ntz'2024-03-10 05:30:00' AS resolvido,
                       timestamp_ntz'2024-03-10 05:30:00' AS resolverEstipulado, 1 AS unidade_id""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = reports.service_levels(row).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (found["median_hours"], found["resolved"], found["late"]) == (3.0, 1, 0)


def test_history_holds_the_table_as_of_any_run(spark, tables):
    inputs = Inputs(spark, tables)
    states = history.ticket_history(inputs.bronze, inputs.feed).cache()
    runs = sorted(r[0] for r in inputs.feed.select("sync_id").distinct().collect())
    for run in (runs[len(runs) // 2], runs[-1]):
        then = states.where((F.col("from_sync").isNull() | (F.col("from_sync") <= run))
                            & (F.col("to_sync").isNull() | (F.col("to_sync") > run)))
        table = bronze_from_feed(inputs.bronze, inputs.feed.where(F.col("sync_id") <= run)).drop(*LISTS)
        got, want = (sorted(map(repr, frame.collect())) for frame in (then.select(*table.columns), table))
        assert got == want
    assert states.where("to_sync <= from_sync").count() == 0
    states.unpersist()


def originals(rows):
    """Compares every ticket with every other."""
    found = {}
    rows = [r for r in rows if r["aberto"] and r["solicitante_id"] is not None and (r["titulo"] or "").strip()]
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["aberto"], r["id_chamado"])):
        earlier = groups[r["solicitante_id"], r["titulo"].strip().casefold()]
        still_open = [o["id_chamado"] for o in earlier if o["resolvido"] is None or o["resolvido"] > r["aberto"]]
        if still_open:
            found[r["id_chamado"]] = still_open[0]
        earlier.append(r)
    return found


def test_duplicates_match_a_comparison_of_all_pairs(spark, tables):
    tickets = Inputs(spark, tables).bronze
    # Few requesters and titles, so that many tickets repeat others.
    crowded = tickets.withColumns({"solicitante_id": F.col("solicitante_id") % 3,
                                   "titulo": F.when(F.col("id_chamado") % 4 > 0, F.concat(
                                       F.lit(" Stra"), F.when(F.col("id_chamado") % 2 == 0, "ß").otherwise("SS"),
                                       F.lit("e "))).otherwise(F.col("titulo"))})
    for rows in (tickets, crowded):
        got = [tuple(r) for r in duplicates.duplicate_tickets(rows).collect()]
        assert len(got) == len(dict(got))
        assert dict(got) == originals(rows.collect())
    assert got


def test_a_ticket_opened_when_another_is_resolved_is_no_duplicate(spark):
    rows = spark.sql("""SELECT id AS id_chamado, 5 AS solicitante_id, 'Printer' AS titulo, CAST(o AS TIMESTAMP_NTZ) AS aberto,
        CAST(r AS TIMESTAMP_NTZ) AS resolvido FROM VALUES (1L, '2024-01-01 08:00', '2024-01-03 09:00'),
        (2L, '2024-01-03 09:00', '2024-01-03 10:00'), (3L, '2024-01-03 08:59', NULL), (4L, '2024-01-03 08:59', NULL),
        (5L, '2024-02-01 08:00', '2024-01-01 07:00') t(id, o, r)""")
    assert dict(map(tuple, duplicates.duplicate_tickets(rows).collect())) == {2: 3, 3: 1, 4: 1, 5: 3}
    assert duplicates.duplicate_tickets(rows.limit(0)).count() == 0


def test_scorecard_matches_plain_python(spark, tables):
    tickets = Inputs(spark, tables).bronze
    groups = defaultdict(list)
    for r in tickets.collect():
        groups[r["aberto"] and r["aberto"].date().replace(day=1), r["responsavel_id"]].append(r)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.assignee_scorecard(tickets).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        hours = [(r["primeiraInteracao"] - r["aberto"]).total_seconds() / 3600 for r in rows
                 if r["primeiraInteracao"] and r["aberto"]]
        notes = [float(r["avaliacaoNota"]) for r in rows if (r["avaliacaoNota"] or "").strip().replace(".", "").isdigit()]
        notes = [n for n in notes if n == int(n)]
        assert got[key] == (len(rows), pytest.approx(median(hours)) if hours else None, len(notes),
                            pytest.approx(mean(notes)) if notes else None)


def test_missing_people_match_plain_python_and_vanish_once_entered(spark, tables):
    inputs = Inputs(spark, tables)
    # Leave half of the directory out, so that many people are missing.
    directory = inputs.directory.where("id_pessoa % 2 = 0")
    known = {r[0] for r in directory.select("id_pessoa").collect()} | {None, 1, 41}
    named = {(r["id_chamado"], r[f"{role}_id"], r[f"{role}_nome"]) for r in inputs.bronze.collect()
             for role in ("solicitante", "responsavel")}
    named |= {(r[0], r[2], r[3]) for r in explode_outer(inputs.bronze).collect()}
    tickets, names = defaultdict(set), defaultdict(Counter)
    for ticket, person, name in named:
        if person not in known:
            tickets[person].add(ticket)
            names[person][name] += bool(name and name.strip())
    want = {(p, min(((-n, name.encode(), name) for name, n in names[p].items() if n), default=[None])[-1], len(tickets[p]))
            for p in tickets}
    found = reports.missing_people(inputs.bronze, directory)
    assert {tuple(r) for r in found.collect()} == want and want
    assert reports.missing_people(inputs.bronze, directory.select("id_pessoa").union(found.select("id_pessoa"))).count() == 0


def test_status_flow_follows_each_ticket(spark):
    states = spark.createDataFrame(
        [(1, None, 1), (1, 10, 3), (1, 11, 1), (1, 12, 3), (1, 13, 3), (2, 10, None), (2, 12, 3), (3, 12, 2), (4, None, 1),
         (4, 11, 3)], "id_chamado bigint, from_sync bigint, situacao int")
    assert {tuple(r) for r in history.status_flow(states).collect()} == {(1, 3, 3, 2), (3, 1, 1, 1), (None, 3, 1, 1)}
