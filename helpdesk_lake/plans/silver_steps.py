"""The silver fact's steps as separate queries over bronze and the directory.

Each function shows one step of `plans.silver` on its own, with the columns
needed to inspect it; the composed fact uses the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.functions.labels import composite_key, decode_status, reference_date
from helpdesk_lake.functions.literals import (
    legacy_literal_repair,
    parse_json_list,
    python_literal_to_json,
)
from helpdesk_lake.operators import enrich, supporters
from helpdesk_lake.operators.quality import key_violations
from helpdesk_lake.session import Inputs

_JSON_SPACE = " \t\r\n"

# Reference SQL (DuckDB) for the steps plain SQL can state, by query name.
REFERENCE_SQL: dict[str, str] = {
    "reference_date": """
        SELECT id_chamado,
               CAST(COALESCE(CAST(resolvido AS DATE), CAST(aberto AS DATE), DATE '1900-01-01') AS DATE)
                   AS data_referencia
        FROM bronze_tickets""",
    "decode_status": """
        SELECT id_chamado, situacao,
               CASE situacao WHEN 1 THEN 'NOVO CHAMADO' WHEN 2 THEN 'CONCLUÍDO' WHEN 3 THEN 'RESOLVIDO'
                    WHEN 4 THEN 'EM ANDAMENTO' WHEN 5 THEN 'AGUARDANDO SOLICITANTE'
                    WHEN 6 THEN 'AGUARDANDO RESPONSÁVEL' ELSE 'SITUAÇÃO DESCONHECIDA' END AS situacao_nome
        FROM bronze_tickets""",
    "exclude_ids_strict": """
        SELECT id_chamado, solicitante_id, responsavel_id FROM bronze_tickets
        WHERE solicitante_id NOT IN (1, 41) AND responsavel_id NOT IN (1, 41)""",
    "lookup_requester": """
        SELECT b.id_chamado, b.solicitante_id, d.nome_oficial, d.departamento_nome
        FROM bronze_tickets b LEFT JOIN people_directory d ON b.solicitante_id = d.id_pessoa""",
    "lookup_assignee": """
        SELECT b.id_chamado, b.responsavel_id, d.nome_oficial, d.departamento_nome
        FROM bronze_tickets b LEFT JOIN people_directory d ON b.responsavel_id = d.id_pessoa""",
    "fallback_attributes": """
        SELECT b.id_chamado, b.solicitante_id,
               COALESCE(r.nome_oficial, b.solicitante_nome) AS solicitante_nome,
               COALESCE(r.departamento_nome, 'Não Informado') AS departamento_solicitante_nome,
               b.responsavel_id,
               COALESCE(a.nome_oficial, b.responsavel_nome) AS responsavel_nome,
               COALESCE(a.departamento_nome, 'Não Informado') AS departamento_responsavel_nome
        FROM bronze_tickets b
        LEFT JOIN people_directory r ON b.solicitante_id = r.id_pessoa
        LEFT JOIN people_directory a ON b.responsavel_id = a.id_pessoa""",
    "directory_key_violations": """
        SELECT id_pessoa, COUNT(*) AS rows FROM people_directory
        GROUP BY id_pessoa HAVING id_pessoa IS NULL OR COUNT(*) > 1""",
}


def repair_literal_json(bronze: DataFrame) -> DataFrame:
    """Per stored list text: whether it reads as one list, and that list as JSON."""
    rows = bronze.where(F.col("apoio").isNotNull()).select(
        "id_chamado", python_literal_to_json(F.btrim("apoio", F.lit(_JSON_SPACE))).alias("_json")
    )
    ok = parse_json_list(F.col("_json")).isNotNull()
    return rows.select("id_chamado", ok.alias("readable"), F.when(ok, F.col("_json")).alias("apoio_json"))


def repair_literal_json_legacy(bronze: DataFrame) -> DataFrame:
    """The blind quote-swap repair and whether its result is one strict JSON array."""
    rows = bronze.where(F.col("apoio").isNotNull()).select(
        "id_chamado", legacy_literal_repair(F.col("apoio")).alias("apoio_repaired")
    )
    ok = parse_json_list(F.btrim("apoio_repaired", F.lit(_JSON_SPACE))).isNotNull()
    return rows.select("id_chamado", "apoio_repaired", ok.alias("readable"))


def json_path_typed(bronze: DataFrame, person_key: str = "pessoa") -> DataFrame:
    """One row per element of every readable supporter list, typed."""
    lst = supporters.supporter_list(F.col("apoio"))
    return bronze.select(
        "id_chamado", F.explode(supporters.typed_supporters(lst, person_key)).alias("s")
    ).select(
        "id_chamado", F.col("s.position").alias("position"),
        F.col("s.id").alias("id_pessoa_apoio"), F.col("s.nome").alias("nome_pessoa_apoio"),
    )


def explode_outer(bronze: DataFrame) -> DataFrame:
    return supporters.supporter_rows(bronze.select("id_chamado", "apoio")).select(
        "id_chamado", "position", "id_pessoa_apoio", "nome_pessoa_apoio"
    )


def distinct_supporters(bronze: DataFrame) -> DataFrame:
    return supporters.supporter_rows(bronze.select("id_chamado", "apoio"), distinct=True).select(
        "id_chamado", "id_pessoa_apoio", "nome_pessoa_apoio"
    )


# Query functions: (spark, folder holding the input tables) -> DataFrame.

def repair_literal_json_query(spark: SparkSession, folder: str) -> DataFrame:
    return repair_literal_json(Inputs(spark, folder).bronze)


def repair_literal_json_legacy_query(spark: SparkSession, folder: str) -> DataFrame:
    return repair_literal_json_legacy(Inputs(spark, folder).bronze)


def malformed_supporter_lists_query(spark: SparkSession, folder: str) -> DataFrame:
    return supporters.unreadable_lists(Inputs(spark, folder).bronze)


def json_path_typed_query(spark: SparkSession, folder: str) -> DataFrame:
    return json_path_typed(Inputs(spark, folder).bronze)


def explode_json_outer_query(spark: SparkSession, folder: str) -> DataFrame:
    return explode_outer(Inputs(spark, folder).bronze)


def distinct_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_supporters(Inputs(spark, folder).bronze)


def distinct_rows_collated_query(spark: SparkSession, folder: str) -> DataFrame:
    rows = supporters.supporter_rows(Inputs(spark, folder).bronze.select("id_chamado", "apoio"))
    return supporters.collated_distinct(rows)


def composite_key_query(spark: SparkSession, folder: str) -> DataFrame:
    rows = distinct_supporters(Inputs(spark, folder).bronze)
    return rows.withColumn(
        "id_fato_chamado", composite_key(F.col("id_chamado"), F.col("id_pessoa_apoio"))
    )


def exclude_ids_strict_query(spark: SparkSession, folder: str) -> DataFrame:
    bronze = Inputs(spark, folder).bronze.select("id_chamado", "solicitante_id", "responsavel_id")
    return enrich.keep_known_people(bronze, ["solicitante_id", "responsavel_id"])


def exclude_ids_nullable_query(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.drop_excluded(explode_outer(Inputs(spark, folder).bronze), "id_pessoa_apoio")


def lookup_requester_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return enrich.lookup_person(
        inputs.bronze.select("id_chamado", "solicitante_id"), inputs.directory, "solicitante_id"
    )


def lookup_assignee_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return enrich.lookup_person(
        inputs.bronze.select("id_chamado", "responsavel_id"), inputs.directory, "responsavel_id"
    )


def lookup_supporter_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    rows = explode_outer(inputs.bronze).drop("nome_pessoa_apoio")
    return enrich.lookup_person(rows, inputs.directory, "id_pessoa_apoio")


def reference_date_query(spark: SparkSession, folder: str) -> DataFrame:
    bronze = Inputs(spark, folder).bronze
    return bronze.select("id_chamado", reference_date(F.col("resolvido"), F.col("aberto")).alias("data_referencia"))


def decode_status_query(spark: SparkSession, folder: str) -> DataFrame:
    bronze = Inputs(spark, folder).bronze
    return bronze.select("id_chamado", "situacao", decode_status(F.col("situacao")).alias("situacao_nome"))


def fallback_attributes_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    rows = inputs.bronze.select(
        "id_chamado", "solicitante_id", "solicitante_nome", "responsavel_id", "responsavel_nome"
    )
    rows = enrich.lookup_person(rows, inputs.directory, "solicitante_id", "_req_nome", "_req_dep")
    rows = enrich.lookup_person(rows, inputs.directory, "responsavel_id", "_asg_nome", "_asg_dep")
    return rows.select(
        "id_chamado", "solicitante_id",
        enrich.name_or_own(F.col("_req_nome"), F.col("solicitante_nome")).alias("solicitante_nome"),
        enrich.department_or_default(F.col("_req_dep")).alias("departamento_solicitante_nome"),
        "responsavel_id",
        enrich.name_or_own(F.col("_asg_nome"), F.col("responsavel_nome")).alias("responsavel_nome"),
        enrich.department_or_default(F.col("_asg_dep")).alias("departamento_responsavel_nome"),
    )


def guarded_fallback_query(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    rows = enrich.lookup_person(explode_outer(inputs.bronze), inputs.directory, "id_pessoa_apoio",
                                "_sup_nome", "_sup_dep")
    sup = F.col("id_pessoa_apoio")
    return rows.select(
        "id_chamado", "position", "id_pessoa_apoio",
        enrich.supporter_name(sup, F.col("_sup_nome"), F.col("nome_pessoa_apoio")).alias("nome_apoio"),
        enrich.supporter_department(sup, F.col("_sup_dep")).alias("departamento_apoio_nome"),
    )


def directory_key_violations_query(spark: SparkSession, folder: str) -> DataFrame:
    directory = Inputs(spark, folder).directory
    return key_violations(directory.select("id_pessoa"), "id_pessoa").select(
        "id_pessoa", F.col("rows").cast("bigint")
    )
