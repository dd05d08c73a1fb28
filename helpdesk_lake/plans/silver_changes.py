"""Refresh the silver fact after a bronze sync from the tickets that the sync changed.

A fact row depends on its ticket and on the people directory only, and its key begins with the ticket
id. So the rows of unchanged tickets stay, with the checks they passed, as long as the directory does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.operators.supporters import unreadable_lists
from helpdesk_lake.plans.bronze import SyncOptions, sync_pages
from helpdesk_lake.plans.loads import BRONZE_TABLE, TICKETS_PER_PART, changed_parts
from helpdesk_lake.plans.silver import (
    SILVER_TABLE,
    UNREADABLE_TABLE,
    RefreshResult,
    SilverOptions,
    check_fact,
    rebuild,
    silver_fact_wide,
)
from helpdesk_lake.schemas import BRONZE_KEY, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from helpdesk_lake.session import Inputs, ensure_checkpoint_dir, new_store
from helpdesk_lake.sources.tables import TableStore, Version


class TicketChanges:
    """The tickets in which two versions of bronze differ, as they were and as they are."""

    def __init__(self, store: TableStore, before: Version, after: Version):
        ensure_checkpoint_dir(store.spark)
        old, new = changed_parts(store, before, after)
        sides = [rows.select(BRONZE_KEY, F.struct(*BRONZE_SCHEMA.names).alias(side))
                 for rows, side in ((old, "old"), (new, "new"))]
        self.tickets = (sides[0].join(sides[1], BRONZE_KEY, "full_outer")
                        .where(~F.col("old").eqNullSafe(F.col("new"))).checkpoint())

    def rows(self, side: str) -> DataFrame:
        """The changed tickets as they were (`old`) or are (`new`)."""
        return self.tickets.where(F.col(side).isNotNull()).select(f"{side}.*")


def fact_changes(changes: TicketChanges, directory: DataFrame, options: SilverOptions = SilverOptions()) -> DataFrame:
    """Distinct fact rows that the changes removed or added, with `change` saying which."""
    sides = [silver_fact_wide(changes.rows(side), directory, options).select(F.lit(change).alias("change"), *SILVER_COLUMNS)
             for side, change in (("old", "removed"), ("new", "added"))]
    return (sides[0].union(sides[1]).groupBy(*SILVER_COLUMNS)
            .agg(F.min("change").alias("change"), F.max("change").alias("_other"))
            .where("change = _other").select("change", *SILVER_COLUMNS))


def refresh_changed(store: TableStore, changes: TicketChanges, directory: DataFrame,
                    options: SilverOptions = SilverOptions()) -> RefreshResult:
    """Bring the stored fact in line with the changed tickets; it then equals a full rebuild.

    Only the parts of the table that hold changed tickets are written. If a new row breaks a rule of the
    fact, the stored table stays as it is. Without a stored fact, or a stored list of
    tickets with unreadable supporters, `silver.rebuild` builds both.
    """
    stored = store.current(SILVER_TABLE)
    if stored is None or not store.exists(UNREADABLE_TABLE):
        return rebuild(store, store.read(BRONZE_TABLE), directory, options)
    unreadable = store.read(UNREADABLE_TABLE).join(changes.tickets.select(BRONZE_KEY), BRONZE_KEY, "left_anti")
    store.replace(UNREADABLE_TABLE, unreadable.unionByName(unreadable_lists(changes.rows("new"), options.repair)))
    fresh = silver_fact_wide(changes.rows("new"), directory, options).checkpoint()
    if problems := check_fact(fresh):
        return RefreshResult(False, problems)
    part = F.expr(f"{BRONZE_KEY} div {TICKETS_PER_PART}")
    parts = stored.info.get("parts")
    if parts is None:
        touched, rows = set(), store.read_version(stored)
    else:
        touched = {str(r[0]) for r in changes.tickets.select(part).distinct().collect()}
        rows = store.read_parts({p: f for p, f in parts.items() if p in touched}, SILVER_SCHEMA)
    rows = rows.join(changes.tickets.select(BRONZE_KEY), BRONZE_KEY, "left_anti").select(*SILVER_COLUMNS)
    written = store.write_parts(SILVER_TABLE, rows.unionByName(fresh.select(*SILVER_COLUMNS)), part)
    store.commit(SILVER_TABLE, stored.path, {
        "parts": {**{p: f for p, f in (parts or {}).items() if p not in touched}, **written},
        "schema": SILVER_SCHEMA.jsonValue()})
    return RefreshResult(True)


def silver_incremental_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that a sync of all landed pages removes and adds; the stored fact is refreshed with them."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "silver-incremental")
    before = store.adopt(BRONZE_TABLE, inputs.path("bronze_tickets"))
    rebuild(store, inputs.bronze, inputs.directory)
    sync_pages(store, inputs.pages, SyncOptions(materialize=True))
    changes = TicketChanges(store, before, store.current(BRONZE_TABLE))
    refresh_changed(store, changes, inputs.directory)
    return fact_changes(changes, inputs.directory)
