"""Table layouts and fixed values of the help-desk ticket pipeline.

The column names are the data contract of the stored tables, so they keep the
Portuguese names of the source API (chamado = ticket, apoio = supporter,
solicitante = requester, responsavel = assignee, situacao = status,
assunto = subject, etiqueta = label, unidade = business unit).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Scalar fields of a ticket object, in the order the nested feed stores them.
SCALAR_FIELDS = [
    "id", "titulo", "tipo", "situacao", "avaliacaoNota", "avaliacaoObservacao",
    "countInteracaoPublico", "countInteracaoInterno", "aberto", "resolvido",
    "concluido", "resolverPlanejado", "resolverEstipulado", "primeiraInteracao",
    "ultimaAlteracao",
]
# Nested {id, nome} objects of a ticket.
OBJECT_FIELDS = ["solicitante", "responsavel", "unidade", "departamento", "assunto"]
OBJECT_KEYS = ["id", "nome"]
# Array fields of a ticket, stored as text in bronze.
LIST_FIELDS = ["apoio", "etiqueta"]
# Every top-level ticket key the bronze table has a column for.
KNOWN_TICKET_KEYS = SCALAR_FIELDS + OBJECT_FIELDS + LIST_FIELDS

# Lifecycle timestamps: parsed to zone-free clock times.
TIME_FIELDS = [
    "aberto", "resolvido", "concluido", "resolverPlanejado", "resolverEstipulado",
    "primeiraInteracao", "ultimaAlteracao",
]
# Id, code and count fields: parsed to nullable integers (flattened names).
INTEGER_FIELDS = [
    "id_chamado", "tipo", "situacao", "solicitante_id", "responsavel_id",
    "unidade_id", "departamento_id", "assunto_id",
    "countInteracaoPublico", "countInteracaoInterno",
]
# Integer fields that bronze stores as text.
INTEGER_TEXT_FIELDS = ["departamento_id", "assunto_id"]
# Integer fields that bronze stores as 32-bit INT (id_chamado is BIGINT in
# storage but must still fit 32 bits, as in the original database key).
INT32_FIELDS = [
    "id_chamado", "tipo", "situacao", "countInteracaoPublico",
    "countInteracaoInterno", "solicitante_id", "responsavel_id", "unidade_id",
]

ORIGIN_TAG = "HELPDESK_API"
ORIGIN_MAX_CHARS = 100

BRONZE_SCHEMA = T.StructType([
    T.StructField("id_chamado", T.LongType(), False),
    T.StructField("titulo", T.StringType()),
    T.StructField("apoio", T.StringType()),
    T.StructField("etiqueta", T.StringType()),
    T.StructField("tipo", T.IntegerType()),
    T.StructField("aberto", T.TimestampNTZType()),
    T.StructField("resolvido", T.TimestampNTZType()),
    T.StructField("concluido", T.TimestampNTZType()),
    T.StructField("resolverPlanejado", T.TimestampNTZType()),
    T.StructField("resolverEstipulado", T.TimestampNTZType()),
    T.StructField("avaliacaoNota", T.StringType()),
    T.StructField("avaliacaoObservacao", T.StringType()),
    T.StructField("situacao", T.IntegerType()),
    T.StructField("primeiraInteracao", T.TimestampNTZType()),
    T.StructField("ultimaAlteracao", T.TimestampNTZType()),
    T.StructField("countInteracaoPublico", T.IntegerType()),
    T.StructField("countInteracaoInterno", T.IntegerType()),
    T.StructField("solicitante_id", T.IntegerType()),
    T.StructField("solicitante_nome", T.StringType()),
    T.StructField("responsavel_id", T.IntegerType()),
    T.StructField("responsavel_nome", T.StringType()),
    T.StructField("unidade_id", T.IntegerType()),
    T.StructField("unidade_nome", T.StringType()),
    T.StructField("departamento_id", T.StringType()),
    T.StructField("departamento_nome", T.StringType()),
    T.StructField("assunto_id", T.StringType()),
    T.StructField("assunto_nome", T.StringType()),
    T.StructField("tipo_origem", T.StringType()),
])
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()
BRONZE_KEY = "id_chamado"
BRONZE_VALUE_COLUMNS = [c for c in BRONZE_COLUMNS if c != BRONZE_KEY]


def bronze_source_key(column: str) -> str | None:
    """Top-level ticket key a bronze column is loaded from (None: always written)."""
    if column == "id_chamado":
        return "id"
    if column == "tipo_origem":
        return None
    for parent in OBJECT_FIELDS:
        if column.startswith(parent + "_"):
            return parent
    return column


SILVER_SCHEMA = T.StructType([
    T.StructField("id_fato_chamado", T.StringType()),
    T.StructField("id_chamado", T.IntegerType()),
    T.StructField("titulo", T.StringType()),
    T.StructField("data_referencia", T.DateType()),
    T.StructField("assunto_id", T.IntegerType()),
    T.StructField("assunto_nome", T.StringType()),
    T.StructField("situacao", T.IntegerType()),
    T.StructField("situacao_nome", T.StringType()),
    T.StructField("solicitante_id", T.IntegerType()),
    T.StructField("solicitante_nome", T.StringType()),
    T.StructField("departamento_solicitante_nome", T.StringType()),
    T.StructField("responsavel_id", T.IntegerType()),
    T.StructField("responsavel_nome", T.StringType()),
    T.StructField("departamento_responsavel_nome", T.StringType()),
    T.StructField("id_pessoa_apoio", T.IntegerType()),
    T.StructField("nome_apoio", T.StringType()),
    T.StructField("departamento_apoio_nome", T.StringType()),
    T.StructField("tipo_origem", T.StringType()),
])
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
SILVER_KEY = "id_fato_chamado"
# Declared VARCHAR lengths of the silver table (code points).
SILVER_MAX_CHARS = {
    "id_fato_chamado": 255, "assunto_nome": 255, "situacao_nome": 255,
    "solicitante_nome": 255, "departamento_solicitante_nome": 255,
    "responsavel_nome": 255, "departamento_responsavel_nome": 255,
    "nome_apoio": 255, "departamento_apoio_nome": 255, "tipo_origem": 100,
}

# Ticket status codes and their labels, as the help desk shows them.
STATUS_LABELS = {
    1: "NOVO CHAMADO",
    2: "CONCLUÍDO",
    3: "RESOLVIDO",
    4: "EM ANDAMENTO",
    5: "AGUARDANDO SOLICITANTE",
    6: "AGUARDANDO RESPONSÁVEL",
}
UNKNOWN_STATUS_LABEL = "SITUAÇÃO DESCONHECIDA"

# Defaults used when the people directory has no value.
NO_DEPARTMENT = "Não Informado"
NO_SUPPORTER_NAME = "Nome não informado"
NO_SUPPORTER_DEPARTMENT = "Departamento não informado"
# Date used when a ticket has neither a resolution nor an opening time.
SENTINEL_DATE = "1900-01-01"

# System accounts that never appear in the silver fact.
EXCLUDED_PERSON_IDS = (1, 41)
# Key of the person object inside each supporter element.
SUPPORTER_PERSON_KEY = "pessoa"

# Element type of the supporter list as the nested feed stores it.
SUPPORTER_ELEMENT = T.StructType([
    T.StructField("pessoa", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("nome", T.StringType()),
    ])),
    T.StructField("principal", T.BooleanType()),
])
