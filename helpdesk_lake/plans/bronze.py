"""Bronze sync: landed page runs folded into the stored bronze ticket table.

Runs are applied in increasing sync_id. A run is loaded only when its paging
completed (or, in partial mode, kept some pages) and none of its records has
an unknown field, an id that is not an integer, or a value that does not fit
the bronze types; otherwise it changes nothing and is reported.

Applying runs one after another with partial columns has a closed form: the
final value of column c for ticket k comes from the last loaded run that
carries c and holds k (its last record in (page, pos) order), else from the
stored row. So all runs are folded in one keyed aggregation, whatever their
number, and the result is idempotent: applying the same pages again changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helpdesk_lake.operators import merge
from helpdesk_lake.operators.conform import bronze_misfits, has_bronze_misfit, narrow_to_bronze
from helpdesk_lake.operators.staging import normalize_record, stage_columns
from helpdesk_lake.plans.loads import (
    BRONZE_TABLE,
    DOES_NOT_FIT,
    LOADED,
    NULL_KEY,
    SOURCE_KEYS,
    Loads,
    SyncReport,
    SyncStopped,
    plain_list,
    problem,
    problems_by_run,
    record_problems,
)
from helpdesk_lake.schemas import (
    BRONZE_KEY,
    BRONZE_SCHEMA,
    BRONZE_VALUE_COLUMNS,
    KNOWN_TICKET_KEYS,
    LIST_FIELDS,
    OBJECT_FIELDS,
    OBJECT_KEYS,
    bronze_source_key,
)
from helpdesk_lake.session import Inputs, new_store
from helpdesk_lake.sources import pages as pg
from helpdesk_lake.sources.tables import TableStore

RUN_ORDER = ["sync_id", "page", "pos"]

PAGING_FAILED = "paging_failed"
UNKNOWN_FIELD = "unknown_field"
EMPTY_RUN = "empty"

# Reference SQL (DuckDB) for the stored-table reads, by query name.
REFERENCE_SQL: dict[str, str] = {
    "table_scan": "SELECT * FROM bronze_tickets",
}


def unknown_keys(record: Column) -> Column:
    """Keys of a record the bronze table has no column for (`parent_key` when nested)."""
    top = F.filter(F.coalesce(pg.record_keys(record), F.array().cast("array<string>")),
                   lambda k: ~k.isin(*KNOWN_TICKET_KEYS))
    nested = [_prefixed_unknown(record, parent) for parent in OBJECT_FIELDS]
    return F.concat(top, *nested)


def _prefixed_unknown(record: Column, parent: str) -> Column:
    keys = F.filter(F.coalesce(pg.object_keys(record, parent), F.array().cast("array<string>")),
                    lambda k: ~k.isin(*OBJECT_KEYS))
    return F.transform(keys, lambda k: F.concat(F.lit(parent + "_"), k))


def page_records_flat(records: DataFrame) -> DataFrame:
    """Scanned page records as raw text columns, with their keys and unknown keys."""
    r = F.col("record")
    return records.select(
        "fetch_id", "sync_id", "page", "pos", "run_complete",
        *normalize_record("record"),
        pg.record_keys(r).alias("_keys"),
        unknown_keys(r).alias("_unknown"),
    )


@dataclass(frozen=True)
class SyncOptions:
    partial: bool = False
    drop_unknown: bool = False
    materialize: bool = False


class BronzeSync:
    """Scan, validation and fold of landed page runs; all outputs are lazy DataFrames."""

    def __init__(self, pages: DataFrame, options: SyncOptions = SyncOptions()):
        self.options = options
        self.scan = pg.PageScan(pages, options.partial)
        self._persisted: list[DataFrame] = []
        if options.materialize:
            # Parsed once, reused by the paging decisions and the records.
            self.scan.classified = self._keep(self.scan.classified.drop("body"))
            self.scan.refresh()
        self.flat = page_records_flat(self.scan.records())
        self.staged = stage_columns(
            self.flat, keep=["fetch_id", "sync_id", "page", "pos", "run_complete", "_keys", "_unknown"]
        )
        if options.materialize:
            self.staged = self._keep(self.staged)

    def _keep(self, df: DataFrame) -> DataFrame:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    def release(self) -> None:
        """Drop the data kept for reuse within one job."""
        for df in self._persisted:
            df.unpersist()
        self._persisted = []

    def staged_rows(self) -> DataFrame:
        """One typed staging row per scanned record (fetch copies removed)."""
        return self.staged.drop("fetch_id", "run_complete", "_keys", "_unknown").dropDuplicates(
            ["sync_id", "page", "pos"]
        )

    def unknown_fields(self) -> DataFrame:
        """Per run and unknown field, how many records carry it."""
        rows = self.staged.select("sync_id", "page", "pos", F.explode("_unknown").alias("field"))
        return (
            rows.dropDuplicates(["sync_id", "page", "pos", "field"])
            .groupBy("sync_id", "field").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
        )

    def misfits(self) -> DataFrame:
        return bronze_misfits(self.staged, ["sync_id", "page", "pos"]).dropDuplicates(
            ["sync_id", "page", "pos", "column_name"]
        )

    def run_checks(self) -> DataFrame:
        return self.staged.groupBy("sync_id").agg(
            F.bool_or(F.size("_unknown") > 0).alias("has_unknown"),
            F.bool_or(F.col("id_chamado").isNull()).alias("has_null_key"),
            F.bool_or(has_bronze_misfit()).alias("has_misfit"),
        )

    def run_columns(self) -> DataFrame:
        """Per run, the set of top-level keys its records carry (even as null)."""
        keys = self.staged.select("sync_id", F.explode("_keys").alias("k")).distinct()
        return keys.groupBy("sync_id").agg(F.collect_set("k").alias("_run_keys"))

    def outcomes(self) -> DataFrame:
        """Per run: the outcome, the first page where paging broke, and counts."""
        paging = self.scan.paging
        j = paging.join(self.run_checks(), "sync_id", "left")
        kept = F.col("records") > 0
        paging_ok = F.col("complete") | (F.lit(self.options.partial) & kept)
        unknown_blocks = F.lit(not self.options.drop_unknown) & F.coalesce(F.col("has_unknown"), F.lit(False))
        outcome = (
            F.when(~paging_ok, F.lit(PAGING_FAILED))
            .when(unknown_blocks, F.lit(UNKNOWN_FIELD))
            .when(F.coalesce(F.col("has_null_key"), F.lit(False)), F.lit(NULL_KEY))
            .when(F.coalesce(F.col("has_misfit"), F.lit(False)), F.lit(DOES_NOT_FIT))
            .when(~kept, F.lit(EMPTY_RUN))
            .otherwise(F.lit(LOADED))
        )
        return j.select(
            "sync_id",
            outcome.alias("outcome"),
            F.when(~F.col("complete"), F.col("stop_page")).alias("first_bad_page"),
            "complete", "pages_read", "records",
            F.coalesce(F.col("has_unknown") | F.col("has_null_key") | F.col("has_misfit"), F.lit(False)).alias("has_problems"),
        )

    def run_reports(self) -> list[dict]:
        """Outcomes of all runs with their problems and the ticket keys that their records lack."""
        rows = [r.asDict() for r in self.outcomes_with_columns().orderBy("sync_id").collect()]
        problems = {}
        if any([r.pop("has_problems") for r in rows]):
            place = F.format_string("page %d, position %d", "page", "pos")
            unknown = F.transform("_unknown", lambda k: problem(UNKNOWN_FIELD, k, place))
            problems = problems_by_run(self.staged, F.concat(unknown, record_problems()))
        for r in rows:
            r["omitted"] = sorted(set(SOURCE_KEYS) - set(r.pop("_run_keys") or ()))
            r["problems"] = problems.get(r["sync_id"], [])
        return rows

    def outcomes_with_columns(self) -> DataFrame:
        """Outcomes plus, per run, the top-level keys its records carry."""
        return self.outcomes().join(self.run_columns(), "sync_id", "left")

    def batch(self, loaded: DataFrame) -> DataFrame:
        """Staged records of the loaded runs with the columns each run writes.

        `loaded` holds `sync_id` and, optionally, the run's keys `_run_keys`
        (one row per run, so it is small and joined by broadcast).
        """
        runs = loaded if "_run_keys" in loaded.columns else loaded.select("sync_id").join(
            self.run_columns(), "sync_id"
        )
        return self.staged.join(F.broadcast(runs.select("sync_id", "_run_keys")), "sync_id")

    def apply(self, target: DataFrame, loaded: DataFrame | None = None,
              carried_by_all: set[str] | frozenset = frozenset()) -> DataFrame:
        """The bronze table after applying every loaded run, in bronze order and types.

        `carried_by_all` names source keys every loaded run carries; their
        columns are written by every row, which saves per-column conditions.
        """
        if loaded is None:
            loaded = self.outcomes().where(F.col("outcome") == LOADED)
        batch = self.batch(loaded)
        writes = {}
        for name in BRONZE_VALUE_COLUMNS:
            source = bronze_source_key(name)
            if source is not None and source not in carried_by_all:
                writes[name] = F.array_contains(F.col("_run_keys"), source)
        return merge.upsert(target, batch, BRONZE_KEY, RUN_ORDER, writes, BRONZE_VALUE_COLUMNS)

    def run_changes(self, target: DataFrame, loaded: DataFrame) -> DataFrame:
        """Inserted, updated and unchanged ticket counts per loaded run, in run order.

        Each run's last record per ticket is compared, on the columns the run
        writes, with the state before the run: the latest earlier run writing
        that column, else the stored row.
        """
        batch, target = plain_lists(self.batch(loaded)), plain_lists(target)
        per_run = batch.groupBy(BRONZE_KEY, "sync_id").agg(
            F.max_by(F.struct(*BRONZE_VALUE_COLUMNS), F.struct("page", "pos")).alias("w"),
            F.first("_run_keys").alias("_run_keys"),
        )
        w = Window.partitionBy(BRONZE_KEY).orderBy("sync_id").rowsBetween(Window.unboundedPreceding, -1)
        stored = target.select(BRONZE_KEY, F.lit(True).alias("_present"),
                               F.struct(*BRONZE_VALUE_COLUMNS).alias("_old"))
        rows = per_run.join(stored, BRONZE_KEY, "left")
        prior_run = F.max(F.lit(1)).over(w).isNotNull()
        differs = []
        for name in BRONZE_VALUE_COLUMNS:
            source = bronze_source_key(name)
            written = F.lit(True) if source is None else F.array_contains(F.col("_run_keys"), source)
            earlier = F.last(F.when(written, F.struct(F.col(f"w.{name}").alias("v"))), ignorenulls=True).over(w)
            before = F.when(earlier.isNotNull(), earlier["v"]).otherwise(F.col(f"_old.{name}"))
            after = F.col(f"w.{name}").cast(BRONZE_SCHEMA[name].dataType)
            differs.append(written & ~after.eqNullSafe(before))
        changed = differs[0]
        for d in differs[1:]:
            changed = changed | d
        action = (
            F.when(~prior_run & F.col("_present").isNull(), F.lit(merge.INSERT))
            .when(changed, F.lit(merge.UPDATE))
            .otherwise(F.lit(merge.UNCHANGED))
        )
        return rows.select("sync_id", action.alias("action")).groupBy("sync_id").agg(
            F.count(F.when(F.col("action") == merge.INSERT, 1)).cast("bigint").alias("inserted"),
            F.count(F.when(F.col("action") == merge.UPDATE, 1)).cast("bigint").alias("updated"),
            F.count(F.when(F.col("action") == merge.UNCHANGED, 1)).cast("bigint").alias("unchanged"),
        ).withColumn("affected", F.col("inserted") + 2 * F.col("updated"))


def plain_lists(frame: DataFrame) -> DataFrame:
    """The frame with readable list texts in one notation, so that quoting and spacing don't count as changes."""
    return frame.withColumns({name: plain_list(F.col(name)) for name in LIST_FIELDS})


def fetch_marks(pages: DataFrame) -> DataFrame:
    """Per run, a mark of its set of landed fetches; it changes when another fetch of the run lands."""
    return (pages.select("sync_id", "fetch_id").distinct().groupBy("sync_id")
            .agg(F.expr("bit_xor(xxhash64(fetch_id))").alias("mark")))


def sync_pages(store: TableStore, pages: DataFrame, options: SyncOptions = SyncOptions(materialize=True),
               table: str = BRONZE_TABLE, stop_at: str | None = None) -> SyncReport:
    """Bring the stored bronze table in line with the landed pages of the given runs.

    Only runs for which something landed since the last sync are read. What such a run brought before
    is taken back first, so any sequence of syncs ends like one sync over all pages: a ticket that a
    newer fetch no longer lists goes, and so does a run whose page turned into an error. A failure or
    a stop at any stage leaves the previous version readable, and a rerun changes nothing.
    """
    loads = Loads(store, "pages", table)
    marks = {r["sync_id"]: f"{r['mark']} {options.partial} {options.drop_unknown}" for r in fetch_marks(pages).collect()}
    pending = loads.unknown(marks)
    if not pending:
        return loads.report()
    sync = BronzeSync(pages.where(F.col("sync_id").isin(pending)), options)
    try:
        if stop_at == "scan":
            raise SyncStopped("stopped while reading pages")
        found = [{**r, "mark": marks[r["sync_id"]]} for r in sync.run_reports()]
        return loads.load(found, sync.staged, stop_at)
    finally:
        sync.release()


def _store_with_bronze(spark: SparkSession, folder: str, label: str) -> tuple[Inputs, TableStore]:
    inputs = Inputs(spark, folder)
    store = new_store(spark, label)
    store.adopt(BRONZE_TABLE, inputs.path("bronze_tickets"))
    return inputs, store


# Query functions: (spark, folder holding the input tables) -> DataFrame.

def bronze_sync_query(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every landed run to bronze; return the stored table."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-sync")
    sync_pages(store, inputs.pages, SyncOptions(materialize=True))
    return store.read(BRONZE_TABLE)


def bronze_sync_partial_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sync keeping the pages a broken run read before it broke."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-partial")
    sync_pages(store, inputs.pages, SyncOptions(partial=True, materialize=True))
    return store.read(BRONZE_TABLE)


def bronze_sync_drop_unknown_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sync ignoring fields the bronze table has no column for."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-drop-unknown")
    sync_pages(store, inputs.pages, SyncOptions(drop_unknown=True, materialize=True))
    return store.read(BRONZE_TABLE)


def bronze_sync_restart_query(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze sync stopped at each stage and started again until it completes."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-restart")
    for stage in ("scan", "typing", "write"):
        try:
            sync_pages(store, inputs.pages, SyncOptions(materialize=True), stop_at=stage)
        except SyncStopped:
            pass
    sync_pages(store, inputs.pages, SyncOptions(materialize=True))
    sync_pages(store, inputs.pages, SyncOptions(materialize=True))
    return store.read(BRONZE_TABLE)


def withdraw_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed run, then take the first one back."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-withdraw")
    applied = sync_pages(store, inputs.pages, SyncOptions(materialize=True)).applied_runs
    if applied:
        Loads(store, "pages").withdraw(applied[0])
    return store.read(BRONZE_TABLE)


def first_loadable_run(spark: SparkSession, folder: str) -> int | None:
    """The lowest sync_id that bronze sync would load (None if there is none)."""
    sync = BronzeSync(Inputs(spark, folder).pages)
    row = sync.outcomes().where(F.col("outcome") == LOADED).agg(F.min("sync_id")).first()
    return None if row is None else row[0]


def sync_one_run(store: TableStore, pages: DataFrame, sync_id: int) -> SyncReport:
    """The single-run entry point: load one run or fail with its reason."""
    one = pages.where(F.col("sync_id") == sync_id)
    sync = BronzeSync(one)
    outcome = sync.outcomes().first()
    if outcome is None:
        raise ValueError(f"run {sync_id} has no landed pages")
    if outcome["outcome"] not in (LOADED, EMPTY_RUN):
        raise RuntimeError(f"run {sync_id} is not loadable: {outcome['outcome']}")
    return sync_pages(store, one)


def bronze_sync_one_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first loadable run alone, as the single-run entry point does."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-one-run")
    run = first_loadable_run(spark, folder)
    if run is not None:
        sync_one_run(store, inputs.pages, run)
    return store.read(BRONZE_TABLE)


def ensure_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Create bronze if absent (it exists here); describe its declared columns."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-ensure")
    store.ensure(BRONZE_TABLE, BRONZE_SCHEMA)
    stored = store.read(BRONZE_TABLE)
    declared = {f.name: f for f in BRONZE_SCHEMA.fields}
    rows = []
    for position, f in enumerate(stored.schema.fields, start=1):
        nullable = declared[f.name].nullable if f.name in declared else f.nullable
        rows.append((position, f.name, f.dataType.simpleString().upper(), nullable))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def table_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bronze table in full, with its declared column types."""
    inputs, store = _store_with_bronze(spark, folder, "bronze-scan")
    stored = store.read(BRONZE_TABLE)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in BRONZE_SCHEMA.fields])


def sync_run_outcomes_query(spark: SparkSession, folder: str) -> DataFrame:
    return BronzeSync(Inputs(spark, folder).pages).outcomes().select("sync_id", "outcome", "first_bad_page")


def batch_row_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    out = BronzeSync(Inputs(spark, folder).pages).outcomes()
    return out.select(
        "sync_id", "pages_read", "records",
        F.when(F.col("outcome") == LOADED, F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows_sent"),
    )


def run_change_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """What each loaded run changes in the bronze state left by the runs before it."""
    inputs = Inputs(spark, folder)
    sync = BronzeSync(inputs.pages)
    loaded = sync.outcomes_with_columns().where(F.col("outcome") == LOADED).select("sync_id", "_run_keys")
    return sync.run_changes(inputs.bronze, loaded)


def unknown_fields_query(spark: SparkSession, folder: str) -> DataFrame:
    return BronzeSync(Inputs(spark, folder).pages).unknown_fields()


def conform_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    return BronzeSync(Inputs(spark, folder).pages).misfits()


def stage_tickets_query(spark: SparkSession, folder: str) -> DataFrame:
    return BronzeSync(Inputs(spark, folder).pages).staged_rows()


def upsert_partial_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one complete landed run that carries only some fields."""
    inputs = Inputs(spark, folder)
    sync = BronzeSync(inputs.pages)
    run = partial_run(sync)
    loaded = spark.createDataFrame([(run,)], "sync_id bigint")
    return narrow_to_bronze(sync.apply(inputs.bronze, loaded))


def partial_run(sync: BronzeSync) -> int:
    """The complete, loadable run carrying the fewest bronze fields (lowest id on ties)."""
    sources = sorted({bronze_source_key(c) for c in BRONZE_VALUE_COLUMNS} - {None})
    cols = sync.run_columns().join(sync.outcomes().where(F.col("complete") & (F.col("outcome") == LOADED)), "sync_id")
    scored = cols.select(
        "sync_id",
        F.size(F.array_intersect("_run_keys", F.array(*[F.lit(s) for s in sources]))).alias("n"),
    )
    row = scored.orderBy("n", "sync_id").first()
    if row is None:
        raise ValueError("no complete run can be loaded")
    return row["sync_id"]
