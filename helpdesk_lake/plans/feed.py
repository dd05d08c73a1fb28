"""The nested ticket feed: flattening, typing and keyed upserts into bronze.

Feed rows carry a whole ticket object with every leaf as raw text; a record
delivered twice repeats its row (same record_id). Arrival order is
(sync_id, page, pos), ties broken by record_id, never a time in the data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.functions.numbers import coerce_integer
from helpdesk_lake.functions.times import parse_clock_time, utc_offset_minutes
from helpdesk_lake.operators import merge
from helpdesk_lake.operators.conform import has_bronze_misfit, narrow_to_bronze
from helpdesk_lake.operators.staging import flatten_ticket, list_as_json, stage_columns
from helpdesk_lake.plans.bronze import sync_pages
from helpdesk_lake.plans.loads import (
    BRONZE_TABLE,
    DOES_NOT_FIT,
    LOADED,
    NULL_KEY,
    Loads,
    SyncReport,
    problems_by_run,
    record_problems,
    run_report,
)
from helpdesk_lake.schemas import (
    BRONZE_KEY,
    BRONZE_SCHEMA,
    BRONZE_VALUE_COLUMNS,
    INTEGER_FIELDS,
    ORIGIN_TAG,
    TIME_FIELDS,
)
from helpdesk_lake.session import Inputs, new_store
from helpdesk_lake.sources.tables import TableStore

FEED_ORDER = ["sync_id", "page", "pos", "record_id"]

# Reference SQL (DuckDB) for the feed queries plain SQL can state, by query name.
REFERENCE_SQL: dict[str, str] = {
    "tag_origin": """
        SELECT record_id, ticket.tipo AS tipo, 'HELPDESK_API' AS tipo_origem FROM ticket_feed""",
    "flatten_structs": """
        SELECT record_id, sync_id, page, pos,
               ticket.id AS id, ticket.titulo AS titulo, ticket.tipo AS tipo, ticket.situacao AS situacao,
               ticket.avaliacaoNota AS avaliacaoNota, ticket.avaliacaoObservacao AS avaliacaoObservacao,
               ticket.countInteracaoPublico AS countInteracaoPublico,
               ticket.countInteracaoInterno AS countInteracaoInterno,
               ticket.aberto AS aberto, ticket.resolvido AS resolvido, ticket.concluido AS concluido,
               ticket.resolverPlanejado AS resolverPlanejado, ticket.resolverEstipulado AS resolverEstipulado,
               ticket.primeiraInteracao AS primeiraInteracao, ticket.ultimaAlteracao AS ultimaAlteracao,
               ticket.solicitante.id AS solicitante_id, ticket.solicitante.nome AS solicitante_nome,
               ticket.responsavel.id AS responsavel_id, ticket.responsavel.nome AS responsavel_nome,
               ticket.unidade.id AS unidade_id, ticket.unidade.nome AS unidade_nome,
               ticket.departamento.id AS departamento_id, ticket.departamento.nome AS departamento_nome,
               ticket.assunto.id AS assunto_id, ticket.assunto.nome AS assunto_nome,
               ticket.apoio AS apoio, ticket.etiqueta AS etiqueta
        FROM ticket_feed""",
}
_FEED_KEYS = ["record_id", "sync_id", "page", "pos"]


def flatten_feed(feed: DataFrame) -> DataFrame:
    """One row per feed row: ids, then the ticket flattened to `parent_child` text columns."""
    return feed.select(*_FEED_KEYS, *flatten_ticket("ticket"))


def rename_if_present(df: DataFrame, old: str = "id", new: str = "id_chamado") -> DataFrame:
    """Rename `old` to `new` when the frame has a column named exactly `old`."""
    return df.withColumnsRenamed({old: new}) if old in df.columns else df


def tag_origin(df: DataFrame, tag: str = ORIGIN_TAG) -> DataFrame:
    """Add the constant origin tag; the API's own `tipo` is left as delivered."""
    return df.withColumn("tipo_origem", F.lit(tag))


def distinct_records(feed: DataFrame) -> DataFrame:
    """Feed rows with repeated deliveries (same record_id) counted once."""
    return feed.dropDuplicates(["record_id"])


def staged_feed(feed: DataFrame) -> DataFrame:
    """Feed rows typed to the 28 bronze columns (integers not yet narrowed)."""
    return stage_columns(flatten_feed(feed), keep=_FEED_KEYS, lists_are_text=False)


def loadable_records(staged: DataFrame) -> DataFrame:
    """Staged records with an integer id and every value fitting bronze."""
    return staged.where(F.col(BRONZE_KEY).isNotNull() & ~has_bronze_misfit())


def latest_state(feed: DataFrame) -> DataFrame:
    """The last-arriving loadable record of every ticket, typed to bronze."""
    batch = loadable_records(staged_feed(feed))
    return narrow_to_bronze(merge.latest_per_key(batch, BRONZE_KEY, FEED_ORDER, BRONZE_VALUE_COLUMNS))


def upsert_feed(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Fold every loadable feed record into the target, last arrival winning."""
    batch = loadable_records(staged_feed(feed))
    return narrow_to_bronze(merge.upsert(target, batch, BRONZE_KEY, FEED_ORDER, columns=BRONZE_VALUE_COLUMNS))


def feed_run_checks(feed: DataFrame) -> DataFrame:
    """Per run: whether it may be loaded (every id coerces, every value fits)."""
    staged = staged_feed(feed)
    return staged.groupBy("sync_id").agg(
        (~F.bool_or(F.col(BRONZE_KEY).isNull() | has_bronze_misfit())).alias("loadable"),
        F.count(F.lit(1)).alias("rows"),
    )


def bronze_from_feed(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply feed runs in order; a run with a bad id or a misfit changes nothing."""
    runs = feed_run_checks(feed).where("loadable").select("sync_id")
    batch = staged_feed(feed).join(runs, "sync_id")
    return narrow_to_bronze(merge.upsert(target, batch, BRONZE_KEY, FEED_ORDER, columns=BRONZE_VALUE_COLUMNS))


def sync_feed(store: TableStore, feed: DataFrame) -> SyncReport:
    """Bring the stored bronze table in line with the delivered records of the given runs.

    Only runs with new records are read; what they brought before is replaced. A run with an id that
    is no integer, or a value that doesn't fit, brings nothing and is reported.
    """
    loads = Loads(store, "feed")
    marks = {r["sync_id"]: str(r["mark"]) for r in feed.select("sync_id", "record_id").distinct().groupBy("sync_id").agg(
        F.expr("bit_xor(xxhash64(record_id))").alias("mark")).collect()}
    pending = loads.unknown(marks)
    if not pending:
        return loads.report()
    staged = staged_feed(feed.where(F.col("sync_id").isin(pending))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = staged.groupBy("sync_id").agg(F.count_distinct("record_id").alias("records")).collect()
        problems = problems_by_run(staged, record_problems())
        found = []
        for run, records in sorted(counts):
            wrong = problems.get(run, [])
            reasons = {p["reason"] for p in wrong}
            outcome = next((reason for reason in (NULL_KEY, DOES_NOT_FIT) if reason in reasons), LOADED)
            found.append({"sync_id": run, "outcome": outcome, "records": records, "problems": wrong,
                          "omitted": [], "mark": marks[run]})
        return loads.load(found, staged)
    finally:
        staged.unpersist()


def feed_actions(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Per distinct batch ticket: insert, update or unchanged against the target."""
    return merge.classify_against(target, latest_state(feed), BRONZE_KEY, BRONZE_VALUE_COLUMNS)


# Query functions: (spark, folder holding the input tables) -> DataFrame.

def flatten_structs_query(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_feed(Inputs(spark, folder).feed)


def rename_if_present_query(spark: SparkSession, folder: str) -> DataFrame:
    return rename_if_present(flatten_feed(Inputs(spark, folder).feed))


def tag_origin_query(spark: SparkSession, folder: str) -> DataFrame:
    return tag_origin(flatten_feed(Inputs(spark, folder).feed)).select("record_id", "tipo", "tipo_origem")


def coerce_timestamps_query(spark: SparkSession, folder: str) -> DataFrame:
    flat = flatten_feed(distinct_records(Inputs(spark, folder).feed))
    return flat.select("record_id", *[parse_clock_time(c).alias(c) for c in TIME_FIELDS])


def drop_utc_offset_query(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs(spark, folder).feed.select(F.col("ticket.aberto").alias("raw")).where(
        F.col("raw").isNotNull()
    ).distinct()
    return raw.select(
        "raw", parse_clock_time("raw").alias("clock_time"),
        utc_offset_minutes(F.col("raw")).alias("offset_minutes"),
    )


def coerce_integers_query(spark: SparkSession, folder: str) -> DataFrame:
    flat = rename_if_present(flatten_feed(distinct_records(Inputs(spark, folder).feed)))
    return flat.select("record_id", *[coerce_integer(c).alias(c) for c in INTEGER_FIELDS])


def list_to_text_query(spark: SparkSession, folder: str) -> DataFrame:
    feed = distinct_records(Inputs(spark, folder).feed)
    return feed.select(
        "record_id",
        list_as_json(F.col("ticket.apoio")).alias("apoio_text"),
        list_as_json(F.col("ticket.etiqueta")).alias("etiqueta_text"),
    )


def latest_ticket_state_query(spark: SparkSession, folder: str) -> DataFrame:
    return latest_state(Inputs(spark, folder).feed)


def upsert_last_wins_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return upsert_feed(inputs.bronze, inputs.feed)


def upsert_actions_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return feed_actions(inputs.bronze, inputs.feed)


def upsert_change_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return merge.change_counts(feed_actions(inputs.bronze, inputs.feed))


def upsert_affected_rows_sequential_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    batch = narrow_to_bronze_keep(loadable_records(staged_feed(distinct_records(inputs.feed))))
    return merge.sequential_counts(inputs.bronze, batch, BRONZE_KEY, FEED_ORDER, BRONZE_VALUE_COLUMNS)


def narrow_to_bronze_keep(staged: DataFrame) -> DataFrame:
    """Bronze-typed batch rows that keep their arrival-order columns."""
    return staged.select(
        *FEED_ORDER,
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields],
    )


def empty_run_id(feed: DataFrame) -> int:
    """A sync_id with no feed rows: the first gap in the run ids, else one past the last."""
    runs = feed.select("sync_id").distinct()
    following = runs.select((F.col("sync_id") + 1).alias("sync_id"))
    gaps = following.join(runs, "sync_id", "left_anti").agg(F.min("sync_id")).first()[0]
    return int(gaps) if gaps is not None else 0


def upsert_empty_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the batch of a run that delivered nothing: the table stays as stored."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "feed-empty")
    store.adopt(BRONZE_TABLE, inputs.path("bronze_tickets"))
    sync_feed(store, inputs.feed.where(F.col("sync_id") == empty_run_id(inputs.feed)))
    return store.read(BRONZE_TABLE)


def bronze_sync_from_feed_query(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every run of the feed to bronze; return the stored table."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "feed-sync")
    store.adopt(BRONZE_TABLE, inputs.path("bronze_tickets"))
    sync_feed(store, inputs.feed)
    return store.read(BRONZE_TABLE)


def sync_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reports of a sync of all landed pages and of one of the whole feed."""
    inputs = Inputs(spark, folder)
    reports = []
    for label, sync, rows in (("report-pages", sync_pages, inputs.pages), ("report-feed", sync_feed, inputs.feed)):
        store = new_store(spark, label)
        store.adopt(BRONZE_TABLE, inputs.path("bronze_tickets"))
        sync(store, rows)
        reports.append(run_report(store))
    return reports[0].unionByName(reports[1])


def approx_distinct_tickets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tickets per feed run (HyperLogLog++, 1% standard error)."""
    feed = Inputs(spark, folder).feed
    ids = feed.select("sync_id", coerce_integer(F.col("ticket.id")).alias("id"))
    return ids.groupBy("sync_id").agg(
        F.approx_count_distinct("id", rsd=0.01).cast("double").alias("approx_tickets")
    )
