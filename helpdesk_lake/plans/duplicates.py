"""Tickets that repeat one still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.functions.text import folded_title
from helpdesk_lake.session import Inputs

SUBJECT = ["solicitante_id", "title"]


def duplicate_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets opened while an earlier one of the same requester and title was unresolved.

    `id_original` is the first-opened of the tickets that one repeats. Titles are compared without
    case and outer white space; tickets without requester, title or opening time take no part.

    Of all tickets resolved after a given moment, the first-opened one is the original if it was opened
    before the ticket in question; otherwise there is none. So a running minimum over the resolution
    times, latest first, finds it without pairing tickets. It runs within single days, and
    one row per day carries on what later days hold, so that no task gets all tickets of a frequent title.
    """
    title = folded_title("titulo")
    known = (tickets.where("solicitante_id is not null and aberto is not null")
             .select("solicitante_id", title.alias("title"), F.struct("aberto", "id_chamado").alias("ticket"), "resolvido")
             .where("title <> ''").withColumn("title", F.sha2("title", 256)))
    none = F.lit(None)
    events = known.select(*SUBJECT, F.inline(F.array(
        F.struct(F.col("resolvido").alias("at"), F.col("ticket").alias("resolved"), none.alias("opened")),
        F.struct(F.col("ticket.aberto").alias("at"), none.alias("resolved"), F.col("ticket").alias("opened")),
    ))).withColumn("day", F.to_date("at"))
    # A ticket resolved at the very moment of an opening is no longer open then, so openings come first.
    within = (Window.partitionBy(*SUBJECT, "day").orderBy(F.desc("at"), F.col("opened").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (events.where("day is not null").withColumn("resolved", F.min("resolved").over(within))
                .where("opened is not null"))
    # Days without a resolution need a row too; unresolved tickets (no day) come before all days.
    days = events.groupBy(*SUBJECT, "day").agg(F.min("resolved").alias("of_day"))
    after = (Window.partitionBy(*SUBJECT).orderBy(F.col("day").desc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, -1))
    later = days.withColumn("later", F.min("of_day").over(after)).drop("of_day")
    return (same_day.join(later, [*SUBJECT, "day"]).withColumn("original", F.least("resolved", "later"))
            .where("original < opened")
            .select(F.col("opened.id_chamado").alias("id_chamado"), F.col("original.id_chamado").alias("id_original")))


def duplicate_tickets_query(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_tickets(Inputs(spark, folder).bronze)
