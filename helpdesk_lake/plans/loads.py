"""Load runs into the stored bronze table, and take them back.

Next to bronze, a history keeps the state that every ticket had after each run that held it, with
the columns that the run brought. Bronze is the latest state of each ticket. So a run whose pages
changed, or that turned out wrong, can be taken back: without its rows, the later states follow from
the rest. Both tables are kept in parts by ranges of ticket ids, and a load rewrites only the parts
with tickets of the runs concerned. As new tickets get the highest ids, older parts rarely change.

One commit record makes the new bronze, its history and the report on its runs visible together.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpdesk_lake.functions.literals import python_literal_to_json
from helpdesk_lake.operators import merge
from helpdesk_lake.operators.conform import bronze_misfit_checks
from helpdesk_lake.schemas import BRONZE_KEY, BRONZE_SCHEMA, BRONZE_VALUE_COLUMNS, LIST_FIELDS, bronze_source_key
from helpdesk_lake.sources.tables import TableStore, Version

BRONZE_TABLE = "bronze_tickets"
LOADED = "loaded"
#: Ticket ids in one part of the stored tables.
TICKETS_PER_PART = 1_000_000
#: Top-level ticket keys that bronze columns are loaded from.
SOURCE_KEYS = sorted({bronze_source_key(c) for c in BRONZE_VALUE_COLUMNS} - {None})

RUN_FIELDS = [T.StructField("source", T.StringType()), T.StructField("sync_id", T.LongType()),
              T.StructField("omitted", T.ArrayType(T.StringType()))]
HISTORY_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, *RUN_FIELDS, T.StructField("action", T.StringType()),
                               T.StructField("latest", T.BooleanType())])
COUNTS = {"inserted": merge.INSERT, "updated": merge.UPDATE, "unchanged": merge.UNCHANGED}


NULL_KEY = "null_key"
DOES_NOT_FIT = "does_not_fit"


def problem(reason: str, name: Column, example: Column) -> Column:
    """One reason why a record's run is rejected: the field concerned and its value or place."""
    return F.struct(F.lit(reason).alias("reason"), name.alias("name"), example.alias("example"))


def record_problems() -> Column:
    """Why a staged record can't be loaded: its id is no integer, or values don't fit bronze."""
    place = F.format_string("page %d, position %d", "page", "pos")
    return F.concat(
        F.array_compact(F.array(F.when(F.col(BRONZE_KEY).isNull(), problem(NULL_KEY, F.lit("id"), place)))),
        F.transform(F.array_compact(F.array(*bronze_misfit_checks())),
                    lambda v: problem(DOES_NOT_FIT, v["column_name"], v["value"])))


def problems_by_run(staged: DataFrame, found: Column) -> dict[int, list[dict]]:
    """Per run, each kind of problem with an example and the number of records; few rows, for the report."""
    rows = staged.select("sync_id", "page", "pos", F.inline(found)).groupBy("sync_id", "reason", "name").agg(
        F.min("example").alias("example"), F.count_distinct("page", "pos").alias("records"))
    result: dict[int, list[dict]] = {}
    for row in rows.orderBy("sync_id", "reason", "name").collect():
        values = row.asDict()
        result.setdefault(values.pop("sync_id"), []).append(values)
    return result


class SyncStopped(RuntimeError):
    """Raised when a sync is stopped on purpose at a named stage."""


@dataclass
class SyncReport:
    """What a sync found and did. `outcomes` and `changes` cover all runs of its source so far.

    The same is stored with the table version.
    """

    outcomes: list[dict] = field(default_factory=list)
    changes: list[dict] = field(default_factory=list)
    changed: bool = False
    created: bool = False
    version: int | None = None
    applied_runs: list[int] = field(default_factory=list)


def plain_list(text: Column) -> Column:
    """A readable list text in one notation, so that quoting, spacing and key order don't count."""
    return F.coalesce(F.to_json(F.try_parse_json(python_literal_to_json(text))), text)


def states(rows: DataFrame, partial: Iterable[str]) -> DataFrame:
    """The state of every ticket after each run, from what each run brought.

    `rows` holds one row per record in HISTORY_SCHEMA's run and value columns, and `page`, `pos` and
    `record_id` for their order. Of a run, a ticket's last record counts. A column that the run doesn't have (its key is among
    `omitted`) keeps its value; `partial` names the keys that any run omits. Rows without a run are
    what was stored before.
    """
    run = F.struct("sync_id", "source")
    ticket = Window.partitionBy(BRONZE_KEY).orderBy(F.col("sync_id").asc_nulls_first(), "source", "page", "pos", "record_id")
    following = F.lead(run).over(ticket)
    rows = rows.withColumn("_next", following).where(F.col("_next").isNull() | ~F.col("_next").eqNullSafe(run))
    so_far = ticket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = {}
    for name in BRONZE_VALUE_COLUMNS:
        if (key := bronze_source_key(name)) in partial:
            brought = F.when(~F.coalesce(F.array_contains("omitted", key), F.lit(False)), F.struct(F.col(name).alias("v")))
            kept[name] = F.last(brought, ignorenulls=True).over(so_far)["v"]
    rows = rows.withColumns(kept)
    before = F.lag(F.struct(*BRONZE_VALUE_COLUMNS)).over(ticket)
    rows = rows.withColumns({"_before": before, "latest": F.lead(F.lit(1)).over(ticket).isNull()})
    plain = [c for c in BRONZE_VALUE_COLUMNS if c not in LIST_FIELDS]
    same = F.struct(*plain).eqNullSafe(F.struct(*[F.col(f"_before.{c}").alias(c) for c in plain]))
    for name in LIST_FIELDS:
        old, new = F.col(f"_before.{name}"), F.col(name)
        same = same & (old.eqNullSafe(new) | plain_list(old).eqNullSafe(plain_list(new)))
    action = (F.when(F.col("sync_id").isNull(), None).when(F.col("_before").isNull(), merge.INSERT)
              .when(same, merge.UNCHANGED).otherwise(merge.UPDATE))
    return rows.withColumn("action", action).select(*HISTORY_SCHEMA.names)


class Loads:
    """The bronze table of a store with its history, and what is known of the runs of one source."""

    def __init__(self, store: TableStore, source: str, table: str = BRONZE_TABLE,
                 tickets_per_part: int = TICKETS_PER_PART):
        self.store, self.source, self.table = store, source, table
        self.created = store.ensure(table, BRONZE_SCHEMA)
        self.version: Version = store.current(table)
        info = self.version.info
        self.width = info.get("tickets_per_part", tickets_per_part)
        self.history: dict[str, str] = info.get("history", {})
        self.all_runs: dict[str, dict[str, dict]] = info.get("runs", {})
        self.runs = self.all_runs.get(source, {})

    def part(self) -> Column:
        """The part that a row's ticket belongs to."""
        return F.expr(f"{BRONZE_KEY} div {self.width}")

    def unknown(self, marks: dict[int, str]) -> list[int]:
        """Runs that are new or whose mark, which tells what landed for them, has changed."""
        return sorted(run for run, mark in marks.items() if self.runs.get(str(run), {}).get("mark") != mark)

    def load(self, found: list[dict], records: DataFrame | None, stop_at: str | None = None) -> SyncReport:
        """Replace what the given runs brought so far by `records`, and store the report on them.

        `found` has one report per run with at least `sync_id`, `outcome`, `mark` and `omitted`;
        `records` the bronze columns, `sync_id`, `page`, `pos` and maybe `record_id` of their records.
        """
        before = [r["sync_id"] for r in found if self.runs.get(str(r["sync_id"]), {}).get("outcome") == LOADED]
        loaded = [r for r in found if r["outcome"] == LOADED]
        self.runs = {**self.runs, **{str(r["sync_id"]): r for r in found}}
        return self._replace(before, records if loaded else None, stop_at)

    def withdraw(self, run: int) -> SyncReport:
        """Take a loaded run back; it counts as never landed, so a later sync of its pages loads it again."""
        known = self.runs.get(str(run), {})
        self.runs = {k: v for k, v in self.runs.items() if k != str(run)}
        return self._replace([run] if known.get("outcome") == LOADED else [], None, None)

    def _replace(self, withdrawn: list[int], records: DataFrame | None, stop_at: str | None) -> SyncReport:
        self.all_runs = {**self.all_runs, self.source: self.runs}
        parts = self.version.info.get("parts")
        changed = records is not None or bool(withdrawn)
        if changed:
            parts = self._rewrite(withdrawn, records, parts, stop_at)
            self._count()
        if stop_at == "write":
            raise SyncStopped("stopped after writing, before the commit")
        info = {"history": self.history, "runs": self.all_runs, "tickets_per_part": self.width}
        if parts is not None:
            info |= {"parts": parts, "schema": BRONZE_SCHEMA.jsonValue()}
        self.version = self.store.commit(self.table, self.version.path, {**info, "report": self._tables()})
        return self.report(changed)

    def _rewrite(self, withdrawn: list[int], records: DataFrame | None, parts: dict[str, str] | None,
                 stop_at: str | None) -> dict[str, str]:
        """Write the parts that hold tickets of the runs concerned; return the folders of all parts."""
        store, brought = self.store, {}
        if records is not None:
            omitted = store.spark.createDataFrame(
                [(int(run), r["omitted"]) for run, r in self.runs.items() if r["outcome"] == LOADED],
                "sync_id bigint, omitted array<string>")
            rows = records.join(omitted, "sync_id").withColumn("source", F.lit(self.source))
            if "record_id" not in rows.columns:
                rows = rows.withColumn("record_id", F.lit(None))
            fields = T.StructType([*BRONZE_SCHEMA.fields, *RUN_FIELDS, T.StructField("page", T.IntegerType()),
                                   T.StructField("pos", T.IntegerType()), T.StructField("record_id", T.LongType())])
            rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
            # Stored first, so that records are parsed once and their parts are known.
            brought = store.write_parts(f"{self.table}_brought", rows, self.part())
        if stop_at == "typing":
            raise SyncStopped("stopped while typing records")
        touched = set(brought)
        gone = (F.col("source") == self.source) & F.col("sync_id").isin(withdrawn)
        if withdrawn:
            rows = store.read_parts(self.history, HISTORY_SCHEMA).where(gone)
            touched |= {str(r[0]) for r in rows.select(self.part()).distinct().collect()}

        def chosen(folders: dict[str, str], inside: set[str]) -> dict[str, str]:
            return {part: folder for part, folder in folders.items() if part in inside}

        fresh = touched - set(self.history)
        if parts is None:
            stored, here = store.read_version(self.version), self.part().cast("string").isin(*touched)
            first, rest = stored.where(here), stored.where(~here)
        else:
            first, rest = store.read_parts(chosen(parts, fresh), BRONZE_SCHEMA), None
        rows = store.read_parts(chosen(self.history, touched), HISTORY_SCHEMA).where(~F.coalesce(gone, F.lit(False)))
        rows = rows.drop("action", "latest").unionByName(first, allowMissingColumns=True)
        if brought:
            rows = rows.unionByName(store.read_parts(brought, fields), allowMissingColumns=True)
        else:
            rows = rows.withColumns({name: F.lit(None).cast("int") for name in ("page", "pos", "record_id")})
        partial = {key for runs in self.all_runs.values() for r in runs.values() if r["outcome"] == LOADED for key in r["omitted"]}
        # Neighbouring ids stay together, so each task writes few parts.
        written = store.write_parts(f"{self.table}_history", states(rows.repartitionByRange(BRONZE_KEY), partial), self.part())
        latest = store.read_parts(written, HISTORY_SCHEMA).where("latest").select(*BRONZE_SCHEMA.names)
        if rest is not None:
            latest = latest.unionByName(rest)
        self.history = {**{p: f for p, f in self.history.items() if p not in touched}, **written}
        return {**{p: f for p, f in (parts or {}).items() if p not in touched},
                **store.write_parts(self.table, latest, self.part())}

    def _count(self) -> None:
        """Tickets that each run inserted, updated or left as they were, from the history."""
        rows = self.store.read_parts(self.history, HISTORY_SCHEMA).where("sync_id is not null").groupBy(
            "source", "sync_id").agg(*[F.count_if(F.col("action") == a).alias(name) for name, a in COUNTS.items()])
        counts = {(r["source"], str(r["sync_id"])): r for r in rows.collect()}
        self.all_runs = {source: {run: {**known, **{name: counts[source, run][name] if (source, run) in counts else 0
                                                     for name in COUNTS}} for run, known in runs.items()}
                         for source, runs in self.all_runs.items()}
        self.runs = self.all_runs[self.source]

    def _tables(self) -> dict[str, list[dict]]:
        """Outcomes of all runs of the source and change counts of the loaded ones, in run order."""
        runs = [self.runs[run] for run in sorted(self.runs, key=int)]
        return {
            "outcomes": [{k: v for k, v in r.items() if k not in ("mark", "omitted", *COUNTS)} for r in runs],
            "changes": [{"sync_id": r["sync_id"], **{name: r[name] for name in COUNTS},
                         "affected": r["inserted"] + 2 * r["updated"]} for r in runs if r["outcome"] == LOADED]}

    def report(self, changed: bool = False) -> SyncReport:
        applied = sorted(int(run) for run, r in self.runs.items() if r["outcome"] == LOADED)
        return SyncReport(**self._tables(), changed=changed, created=self.created, version=self.version.number,
                          applied_runs=applied)


REPORT_SCHEMA = ("source string, sync_id bigint, outcome string, records bigint, inserted bigint, updated bigint, "
                 "unchanged bigint, affected bigint, first_bad_page int, "
                 "problems array<struct<reason:string,name:string,example:string,records:bigint>>")


def run_report(store: TableStore, table: str = BRONZE_TABLE) -> DataFrame:
    """The stored report on every run that a bronze table was offered, loaded or not.

    `problems` names what got a run rejected, and fields that were dropped.
    """
    rows = []
    for source, runs in sorted(store.current(table).info.get("runs", {}).items()):
        for known in runs.values():
            counts = [known.get(name) or 0 for name in COUNTS]
            problems = [tuple(p[k] for k in ("reason", "name", "example", "records")) for p in known.get("problems") or []]
            rows.append((source, known["sync_id"], known["outcome"], known["records"], *counts, counts[0] + 2 * counts[1],
                         known.get("first_bad_page"), problems))
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


def changed_parts(store: TableStore, before: Version, after: Version) -> tuple[DataFrame, DataFrame]:
    """The tickets of both versions in the parts in which they differ."""
    old, new = before.info.get("parts"), after.info.get("parts")
    if old is None or new is None:
        return store.read_version(before), store.read_version(after)
    differing = {part for part in old.keys() | new.keys() if old.get(part) != new.get(part)}
    old, new = ({p: f for p, f in parts.items() if p in differing} for parts in (old, new))
    return store.read_parts(old, BRONZE_SCHEMA), store.read_parts(new, BRONZE_SCHEMA)
