"""Reports over tickets: service levels, backlog, scorecards, workload, and what the API or the directory lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.functions.numbers import coerce_integer
from helpdesk_lake.operators.supporters import supporter_list, typed_supporters
from helpdesk_lake.plans.scans import request_filters
from helpdesk_lake.plans.silver import silver_fact
from helpdesk_lake.schemas import EXCLUDED_PERSON_IDS
from helpdesk_lake.session import Inputs
from helpdesk_lake.sources import pages as pg

# Reference SQL (DuckDB), by query name.
REFERENCE_SQL = {"service_levels": """
SELECT CAST(date_trunc('month', aberto) AS DATE) AS month, unidade_id, count(*) AS tickets,
       count(resolvido) AS resolved, count(*) FILTER (WHERE resolvido > resolverEstipulado) AS late,
       median(epoch(resolvido - aberto) / 3600.0) AS median_hours
FROM bronze_tickets GROUP BY ALL
""", "ticket_backlog": """
WITH days AS (
  SELECT unidade_id, CAST(aberto AS DATE) AS day, 1 AS opened, 0 AS resolved FROM bronze_tickets WHERE aberto IS NOT NULL
  UNION ALL
  SELECT unidade_id, CAST(resolvido AS DATE), 0, 1 FROM bronze_tickets WHERE aberto IS NOT NULL AND resolvido IS NOT NULL)
SELECT unidade_id, day, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(resolved) AS BIGINT) AS resolved,
       CAST(sum(sum(opened) - sum(resolved)) OVER (PARTITION BY unidade_id ORDER BY day) AS BIGINT) AS backlog
FROM days GROUP BY unidade_id, day
"""}


def service_levels(tickets: DataFrame) -> DataFrame:
    """Per opening month and unit: tickets, those resolved, those resolved late, and median hours taken.

    Times are clock times and are subtracted as written. A ticket without an agreed time is never late.
    """
    # Subtracting the times themselves involves no time zone.
    seconds = F.expr("CAST(resolvido - aberto AS DECIMAL(30, 6))").cast("double")
    return tickets.groupBy(F.trunc("aberto", "month").alias("month"), "unidade_id").agg(
        F.count("*").alias("tickets"), F.count("resolvido").alias("resolved"),
        F.count_if(F.col("resolvido") > F.col("resolverEstipulado")).alias("late"),
        F.median(seconds / 3600).alias("median_hours"))


def ticket_backlog(tickets: DataFrame) -> DataFrame:
    """Per unit and day with any change: tickets opened, resolved, and open at the end of the day.

    A ticket is open from `aberto` until `resolvido`; without `aberto` it doesn't count. A resolution
    dated before its opening counts on its own day, so a backlog can be negative for a while.
    """
    changes = F.array(F.struct(F.to_date("aberto").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("resolved")),
                      F.struct(F.to_date("resolvido").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("resolved")))
    days = (tickets.where("aberto is not null").select("unidade_id", F.inline(changes)).where("day is not null")
            .groupBy("unidade_id", "day").agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved")))
    so_far = Window.partitionBy("unidade_id").orderBy("day")
    return days.withColumn("backlog", F.sum(F.col("opened") - F.col("resolved")).over(so_far))


def assignee_scorecard(tickets: DataFrame) -> DataFrame:
    """Per opening month and assignee: tickets, median hours to the first response, and ratings.

    Times are clock times and are subtracted as written. Only whole numbers are ratings.
    """
    seconds = F.expr("CAST(primeiraInteracao - aberto AS DECIMAL(30, 6))").cast("double")
    rated = tickets.withColumn("rating", coerce_integer("avaliacaoNota"))
    return rated.groupBy(F.trunc("aberto", "month").alias("month"), "responsavel_id").agg(
        F.count("*").alias("tickets"), F.median(seconds / 3600).alias("median_response_hours"),
        F.count("rating").alias("rated"), F.avg("rating").alias("mean_rating"))


def missing_people(tickets: DataFrame, directory: DataFrame) -> DataFrame:
    """People whom tickets name as requester, assignee or supporter but whom the directory lacks.

    `nome_oficial` is the name that most tickets give them, the first by bytes if several are as
    frequent, and NULL if no ticket has one. System accounts are left out.
    """
    def person(id_: Column, name: Column) -> Column:
        return F.struct(id_.cast("int").alias("id_pessoa"), F.when(name.rlike(r"(?U)\S"), name).alias("name"))

    supporters = F.transform(typed_supporters(supporter_list(F.col("apoio"))), lambda s: person(s["id"], s["nome"]))
    named = F.concat(F.array(person(F.col("solicitante_id"), F.col("solicitante_nome")),
                             person(F.col("responsavel_id"), F.col("responsavel_nome"))),
                     F.coalesce(supporters, F.array().cast("array<struct<id_pessoa:int,name:string>>")))
    # Besides each name, every person gets one entry without a name, which counts the ticket itself.
    without = F.transform("named", lambda p: person(p["id_pessoa"], F.lit(None).cast("string")))
    counts = (tickets.select(named.alias("named")).select(F.inline(F.array_distinct(F.concat("named", without))))
              .where(F.col("id_pessoa").isNotNull() & ~F.col("id_pessoa").isin(*EXCLUDED_PERSON_IDS))
              .groupBy("id_pessoa", "name").agg(F.count("*").alias("n")))
    people = counts.groupBy("id_pessoa").agg(
        F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), "name")))["name"].alias("nome_oficial"),
        F.max(F.when(F.col("name").isNull(), F.col("n"))).alias("tickets"))
    return people.join(directory.select("id_pessoa"), "id_pessoa", "left_anti")


def department_workload(fact: DataFrame) -> DataFrame:
    """Per month, department and role: distinct tickets of the silver fact and distinct people.

    A ticket counts for its requester's, its assignee's and each supporter's department. The month
    is that of the reference date. Repeated fact rows change nothing.
    """
    def part(role: str, person: str, department: str) -> Column:
        return F.struct(F.lit(role).alias("role"), F.col(person).alias("person"), F.col(department).alias("departamento"))

    parts = F.array(part("solicitante", "solicitante_id", "departamento_solicitante_nome"),
                    part("responsavel", "responsavel_id", "departamento_responsavel_nome"),
                    part("apoio", "id_pessoa_apoio", "departamento_apoio_nome"))
    rows = fact.select(F.trunc("data_referencia", "month").alias("month"), "id_chamado", F.inline(parts))
    return (rows.where("role <> 'apoio' or person is not null").groupBy("month", "departamento", "role")
            .agg(F.count_distinct("id_chamado").alias("tickets"), F.count_distinct("person").alias("people")))


def reconcile(tickets: DataFrame, pages: DataFrame) -> DataFrame:
    """Ticket ids found only in the store or only in the latest complete unfiltered listing.

    Without such a listing there are no rows, so a failed extract never makes tickets look gone.
    """
    scan = pg.PageScan(pages)
    runs = request_filters(scan.runs_with_request()).where(F.size("filters") == 0).select("sync_id")
    listed = (pg.scan_rows(scan.records()).where("run_complete").join(runs, "sync_id")
              .select("sync_id", "id_chamado"))
    latest = listed.agg(F.max("sync_id")).first()[0]
    ids = (listed.where(F.col("sync_id") == latest).where("id_chamado is not null").select("id_chamado").distinct())
    stored = tickets.select("id_chamado").where(F.lit(latest is not None))
    return (stored.join(ids, "id_chamado", "left_anti").select("id_chamado", F.lit("bronze").alias("side"))
            .union(ids.join(tickets, "id_chamado", "left_anti").select("id_chamado", F.lit("api"))))


def service_levels_query(spark: SparkSession, folder: str) -> DataFrame:
    return service_levels(Inputs(spark, folder).bronze)


def ticket_backlog_query(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_backlog(Inputs(spark, folder).bronze)


def assignee_scorecard_query(spark: SparkSession, folder: str) -> DataFrame:
    return assignee_scorecard(Inputs(spark, folder).bronze)


def missing_people_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return missing_people(inputs.bronze, inputs.directory)


def department_workload_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return department_workload(silver_fact(inputs.bronze, inputs.directory))


def bronze_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return reconcile(inputs.bronze, inputs.pages)
