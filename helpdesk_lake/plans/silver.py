"""Silver fact: one row per ticket and supporting person, enriched from the directory.

Plan over stored bronze and the people directory:

1. ticket filter (requester and assignee present and not system accounts),
   pushed into the bronze scan together with column pruning;
2. supporter list read per ticket, typed, repeated (id, name) pairs removed
   inside the array, then expanded (a ticket without supporters keeps one
   row); no shuffle up to here;
3. supporter filter per expanded row (an excluded supporter drops only its
   own row, so a ticket whose only supporter is excluded leaves no row);
4. three left lookups into the directory (requester, supporter, assignee);
5. projection of the 18 columns with the fallbacks and derived values.

The refresh validates before it replaces anything: value fit is measured
while the new snapshot is written, key uniqueness on the written snapshot;
the stored table changes only when both pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.functions.labels import composite_key, decode_status, reference_date
from helpdesk_lake.functions.numbers import coerce_integer, to_int32
from helpdesk_lake.operators import enrich, supporters
from helpdesk_lake.operators.conform import silver_misfits
from helpdesk_lake.operators.quality import key_violations
from helpdesk_lake.schemas import (
    EXCLUDED_PERSON_IDS,
    SILVER_COLUMNS,
    SILVER_KEY,
    SILVER_MAX_CHARS,
    SILVER_SCHEMA,
    SUPPORTER_PERSON_KEY,
)
from helpdesk_lake.session import Inputs, new_store
from helpdesk_lake.sources.tables import TableStore

SILVER_TABLE = "silver_tickets"
UNREADABLE_TABLE = "unreadable_supporters"
BYTES = "bytes"
COLLATED = "collated"

_TICKET_COLUMNS = [
    "id_chamado", "titulo", "apoio", "aberto", "resolvido", "assunto_id", "assunto_nome",
    "situacao", "solicitante_id", "solicitante_nome", "responsavel_id", "responsavel_nome",
    "tipo_origem",
]


@dataclass(frozen=True)
class SilverOptions:
    excluded: tuple[int, ...] = EXCLUDED_PERSON_IDS
    person_key: str = SUPPORTER_PERSON_KEY
    repair: str = supporters.QUOTE_AWARE
    dedupe: str = BYTES


def supporter_fact_rows(bronze: DataFrame, options: SilverOptions) -> DataFrame:
    """Filtered tickets expanded to distinct supporter rows (before lookups)."""
    tickets = enrich.keep_known_people(
        bronze.select(*_TICKET_COLUMNS), ["solicitante_id", "responsavel_id"], options.excluded
    )
    if options.dedupe == COLLATED:
        rows = supporters.collated_distinct(supporters.supporter_rows(
            tickets, options.person_key, options.repair, distinct=False
        )).drop("variants")
    else:
        rows = supporters.supporter_rows(tickets, options.person_key, options.repair, distinct=True)
    return enrich.drop_excluded(rows, "id_pessoa_apoio", options.excluded)


def silver_fact_wide(bronze: DataFrame, directory: DataFrame,
                     options: SilverOptions = SilverOptions()) -> DataFrame:
    """The 18 fact columns plus the two source values the fit check needs."""
    rows = supporter_fact_rows(bronze, options)
    rows = enrich.lookup_person(rows, directory, "solicitante_id", "_req_nome", "_req_dep")
    rows = enrich.lookup_person(rows, directory, "id_pessoa_apoio", "_sup_nome", "_sup_dep")
    rows = enrich.lookup_person(rows, directory, "responsavel_id", "_asg_nome", "_asg_dep")
    sup = F.col("id_pessoa_apoio")
    subject = coerce_integer("assunto_id")
    return rows.select(
        composite_key(F.col("id_chamado"), sup).alias("id_fato_chamado"),
        to_int32(F.col("id_chamado")).alias("id_chamado"),
        "titulo",
        reference_date(F.col("resolvido"), F.col("aberto")).alias("data_referencia"),
        to_int32(subject).alias("assunto_id"),
        "assunto_nome",
        "situacao",
        decode_status(F.col("situacao")).alias("situacao_nome"),
        "solicitante_id",
        enrich.name_or_own(F.col("_req_nome"), F.col("solicitante_nome")).alias("solicitante_nome"),
        enrich.department_or_default(F.col("_req_dep")).alias("departamento_solicitante_nome"),
        "responsavel_id",
        enrich.name_or_own(F.col("_asg_nome"), F.col("responsavel_nome")).alias("responsavel_nome"),
        enrich.department_or_default(F.col("_asg_dep")).alias("departamento_responsavel_nome"),
        sup.alias("id_pessoa_apoio"),
        enrich.supporter_name(sup, F.col("_sup_nome"), F.col("nome_pessoa_apoio")).alias("nome_apoio"),
        enrich.supporter_department(sup, F.col("_sup_dep")).alias("departamento_apoio_nome"),
        "tipo_origem",
        F.col("assunto_id").alias("_assunto_id_text"),
        F.col("id_chamado").cast("bigint").alias("_id_chamado_long"),
    )


def silver_fact(bronze: DataFrame, directory: DataFrame,
                options: SilverOptions = SilverOptions()) -> DataFrame:
    """The silver fact rows, 18 columns in silver order."""
    return silver_fact_wide(bronze, directory, options).select(*SILVER_COLUMNS)


def fact_key_collisions(fact: DataFrame) -> DataFrame:
    """Fact keys occurring on two or more rows (NULL keys included)."""
    return key_violations(fact.select(SILVER_KEY), SILVER_KEY)


@dataclass
class RefreshResult:
    refreshed: bool
    problems: list[str] = field(default_factory=list)
    staged_path: str | None = None


def _fits_condition():
    checks = [F.length(name) > limit for name, limit in SILVER_MAX_CHARS.items()]
    subject = coerce_integer("_assunto_id_text")
    checks.append(F.col("_assunto_id_text").isNotNull()
                  & (to_int32(subject).isNull()))
    checks.append(F.col("_id_chamado_long").isNotNull() & F.col("id_chamado").isNull())
    bad = None
    for c in checks:
        c = F.coalesce(c, F.lit(False))
        bad = c if bad is None else bad | c
    return bad


def check_fact(wide: DataFrame) -> list[str]:
    """What keeps rows of `silver_fact_wide` from being stored: values that don't fit, NULL or repeated keys."""
    counts = wide.agg(F.count_if(_fits_condition()).alias("misfit"), F.count_if(F.col(SILVER_KEY).isNull()).alias("null")).first()
    problems = [f"{counts['misfit']} rows hold values that do not fit"] if counts["misfit"] else []
    problems += [f"{counts['null']} rows have a NULL key"] if counts["null"] else []
    if not fact_key_collisions(wide).where(F.col(SILVER_KEY).isNotNull()).isEmpty():
        problems.append("repeated fact keys")
    return problems


def refresh(store: TableStore, wide: DataFrame, table: str = SILVER_TABLE) -> RefreshResult:
    """Validate a freshly computed fact and swap it in whole, or keep the old table.

    The input's i-th column is stored as the i-th silver column. Checks:
    18 columns, no NULL or repeated key, every value fits its declaration.
    """
    problems: list[str] = []
    plain = [c for c in wide.columns if not c.startswith("_")]
    if len(plain) != len(SILVER_COLUMNS):
        return RefreshResult(False, [f"expected {len(SILVER_COLUMNS)} columns, got {len(plain)}"])
    bound = wide.select(
        *[F.col(src).cast(f.dataType).alias(f.name) for src, f in zip(plain, SILVER_SCHEMA.fields)],
        *[c for c in wide.columns if c.startswith("_")],
    )
    if "_assunto_id_text" not in bound.columns:
        bound = bound.withColumn("_assunto_id_text", F.col("assunto_id").cast("string"))
    if "_id_chamado_long" not in bound.columns:
        bound = bound.withColumn("_id_chamado_long", F.col("id_chamado").cast("bigint"))
    checks = Observation("silver_checks")
    observed = bound.observe(
        checks,
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_fits_condition(), 1)).alias("misfit_rows"),
        F.count(F.when(F.col(SILVER_KEY).isNull(), 1)).alias("null_keys"),
    )
    path = store.stage(table, observed.select(*SILVER_COLUMNS))
    metrics = checks.get
    if metrics.get("misfit_rows", 0):
        problems.append(f"{metrics['misfit_rows']} rows hold values that do not fit")
    if metrics.get("null_keys", 0):
        problems.append(f"{metrics['null_keys']} rows have a NULL key")
    staged = store.spark.read.parquet(path)
    repeated = fact_key_collisions(staged).where(F.col(SILVER_KEY).isNotNull()).limit(1).count()
    if repeated:
        problems.append("repeated fact keys")
    if problems:
        return RefreshResult(False, problems, path)
    store.commit(table, path, {"rows": metrics.get("rows", 0)})
    return RefreshResult(True, [], path)


def rebuild(store: TableStore, bronze: DataFrame, directory: DataFrame,
            options: SilverOptions = SilverOptions()) -> RefreshResult:
    """Compute the fact from all tickets and refresh the stored one with it.

    Tickets whose supporter list can't be read have no fact rows. The table `unreadable_supporters`
    names them, with the text concerned, also when the fact itself is refused.
    """
    store.replace(UNREADABLE_TABLE, supporters.unreadable_lists(bronze, options.repair))
    return refresh(store, silver_fact_wide(bronze, directory, options))


def build_and_refresh(spark: SparkSession, folder: str, options: SilverOptions,
                      label: str) -> tuple[DataFrame, RefreshResult]:
    """Compute the fact from a folder's tables, run the refresh, return the rows."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, label)
    result = rebuild(store, inputs.bronze, inputs.directory, options)
    return spark.read.parquet(result.staged_path), result


# Query functions: (spark, folder holding the input tables) -> DataFrame.

def silver_fact_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the silver fact (quote-aware repair, person key `pessoa`)."""
    rows, _ = build_and_refresh(spark, folder, SilverOptions(), "silver")
    return rows


def silver_fact_literal_path_query(spark: SparkSession, folder: str) -> DataFrame:
    """Silver fact reading supporters under the key `pessapoiooa`."""
    rows, _ = build_and_refresh(spark, folder, SilverOptions(person_key="pessapoiooa"), "silver")
    return rows


def silver_fact_legacy_repair_query(spark: SparkSession, folder: str) -> DataFrame:
    """Silver fact with the blind quote-swap repair of supporter lists."""
    rows, _ = build_and_refresh(spark, folder, SilverOptions(repair=supporters.LEGACY), "silver")
    return rows


def silver_fact_collated_query(spark: SparkSession, folder: str) -> DataFrame:
    """Silver fact de-duplicating supporter names by case/accent-insensitive class."""
    rows, _ = build_and_refresh(spark, folder, SilverOptions(dedupe=COLLATED), "silver")
    return rows


def full_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored silver table; return what it holds afterwards."""
    inputs = Inputs(spark, folder)
    store = new_store(spark, "silver-refresh")
    rebuild(store, inputs.bronze, inputs.directory)
    if store.exists(SILVER_TABLE):
        return store.read(SILVER_TABLE)
    return spark.createDataFrame([], SILVER_SCHEMA)


def fact_key_collisions_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return fact_key_collisions(silver_fact(inputs.bronze, inputs.directory)).select(
        SILVER_KEY, F.col("rows").cast("bigint")
    )


def conform_fact_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return silver_misfits(silver_fact_wide(inputs.bronze, inputs.directory))
