"""History of tickets across feed runs, which the bronze table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.plans.bronze import plain_lists
from helpdesk_lake.plans.feed import feed_run_checks, staged_feed
from helpdesk_lake.schemas import BRONZE_KEY, BRONZE_SCHEMA, BRONZE_VALUE_COLUMNS
from helpdesk_lake.session import Inputs


def ticket_history(bronze: DataFrame, feed: DataFrame) -> DataFrame:
    """Every state that a ticket held between runs, with the runs that began and ended it.

    `from_sync` is NULL for the state that `bronze` holds, `to_sync` for the latest one. Of a run,
    a ticket's last record counts; runs that bronze would reject leave no trace. A record that
    changes nothing begins no state; list texts are compared as the lists they hold.
    """
    runs = feed_run_checks(feed).where("loadable").select("sync_id")
    brought = staged_feed(feed).join(runs, "sync_id").groupBy(BRONZE_KEY, "sync_id").agg(
        F.max_by(F.struct(*BRONZE_VALUE_COLUMNS), F.struct("page", "pos", "record_id")).alias("last"))
    columns = [F.col(f.name if f.name == BRONZE_KEY else f"last.{f.name}").cast(f.dataType).alias(f.name)
               for f in BRONZE_SCHEMA.fields]
    states = (bronze.select(*BRONZE_SCHEMA.names, F.lit(None).cast("bigint").alias("from_sync"))
              .unionByName(brought.select(*columns, F.col("sync_id").alias("from_sync"))))
    compared = plain_lists(states.withColumns({"_apoio": F.col("apoio"), "_etiqueta": F.col("etiqueta")}))
    ticket = Window.partitionBy(BRONZE_KEY).orderBy(F.col("from_sync").asc_nulls_first())
    before = F.lag(F.struct(*BRONZE_VALUE_COLUMNS)).over(ticket)
    changed = (compared.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.struct(*BRONZE_VALUE_COLUMNS)))
               .where("_new").withColumn("to_sync", F.lead("from_sync").over(ticket)))
    return changed.withColumns({"apoio": F.col("_apoio"), "etiqueta": F.col("_etiqueta")}).select(
        *BRONZE_SCHEMA.names, "from_sync", "to_sync")


def status_flow(states: DataFrame) -> DataFrame:
    """How often tickets moved from one status to another, and how many tickets did, from `ticket_history`.

    Statuses are compared from one known state to the next; no status is a status of its own.
    """
    ticket = Window.partitionBy(BRONZE_KEY).orderBy(F.col("from_sync").asc_nulls_first())
    moves = (states.select(BRONZE_KEY, F.lag(F.struct("situacao")).over(ticket).alias("before"), "situacao")
             .where("before IS NOT NULL AND NOT before.situacao <=> situacao")
             .select(BRONZE_KEY, F.col("before.situacao").alias("from_situacao"), F.col("situacao").alias("to_situacao")))
    return (moves.groupBy(BRONZE_KEY, "from_situacao", "to_situacao").agg(F.count("*").alias("moves"))
            .groupBy("from_situacao", "to_situacao").agg(F.sum("moves").alias("moves"), F.count("*").alias("tickets")))


def ticket_history_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return ticket_history(inputs.bronze, inputs.feed)


def status_flow_query(spark: SparkSession, folder: str) -> DataFrame:
    return status_flow(ticket_history_query(spark, folder))
