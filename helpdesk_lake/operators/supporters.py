"""Supporter lists: repair, typed extraction, expansion and de-duplication.

Bronze stores each ticket's supporters (`apoio`) as list text, mostly Python
literals. The silver fact needs one row per ticket and supporter, so the text
is read into an array of typed (id, name) structs and expanded; a ticket
without supporters keeps one row with NULLs. All steps are column
expressions on the ticket row, so no shuffle is needed: repeated supporters
are removed inside each ticket's array before the expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.functions.literals import (
    legacy_literal_repair,
    literal_list,
    parse_json_list,
    variant_text,
)
from helpdesk_lake.functions.numbers import coerce_integer, to_int32
from helpdesk_lake.functions.text import name_class
from helpdesk_lake.schemas import SUPPORTER_PERSON_KEY

QUOTE_AWARE = "quote_aware"
LEGACY = "legacy"


def supporter_list(apoio: Column, repair: str = QUOTE_AWARE) -> Column:
    """ARRAY<VARIANT> of the list text; NULL when the text is NULL or unreadable."""
    if repair == LEGACY:
        return parse_json_list(legacy_literal_repair(apoio))
    return literal_list(apoio)


def readable(apoio: Column, repair: str = QUOTE_AWARE) -> Column:
    """True when the list text is NULL or reads as exactly one list."""
    return apoio.isNull() | supporter_list(apoio, repair).isNotNull()


def _person_id(e: Column, key: str) -> Column:
    return to_int32(coerce_integer(variant_text(e, f"$.{key}.id")))


def _person_name(e: Column, key: str) -> Column:
    name = F.try_variant_get(e, f"$.{key}.nome", "variant")
    other = F.schema_of_variant(name).rlike("^(BOOLEAN|VOID|OBJECT|ARRAY)")
    return F.when(~other, variant_text(e, f"$.{key}.nome"))


def typed_supporters(lst: Column, person_key: str = SUPPORTER_PERSON_KEY) -> Column:
    """ARRAY<STRUCT<position, id, nome>> of a supporter list.

    For element e and p = e[person_key]: id is p.id as INT (an integer, an
    integral decimal or text holding one, within 32 bits), nome is p.nome when
    it is a string or number; both NULL when e or p is not an object.
    """
    return F.transform(lst, lambda e, i: F.struct(
        i.cast("int").alias("position"),
        _person_id(e, person_key).alias("id"),
        _person_name(e, person_key).alias("nome"),
    ))


def supporter_rows(bronze: DataFrame, person_key: str = SUPPORTER_PERSON_KEY,
                   repair: str = QUOTE_AWARE, distinct: bool = False) -> DataFrame:
    """Tickets with readable or NULL lists expanded to supporter rows.

    `distinct` drops repeated (id, name) pairs per ticket and the position.
    Tickets whose list text is unreadable yield no rows (see `unreadable_lists`).
    """
    people = typed_supporters(supporter_list(F.col("apoio"), repair), person_key)
    fields = ["id", "nome"] if distinct else ["position", "id", "nome"]
    people = F.transform(people, lambda p: F.struct(*[p[name].alias(name) for name in fields], F.lit(True).alias("readable")))
    if distinct:
        people = F.array_distinct(people)
    # An unreadable list becomes one marked element, which goes after the expansion: so each list is read once.
    types = {"position": "int", "id": "int", "nome": "string"}
    marked = F.struct(*[F.lit(None).cast(types[name]).alias(name) for name in fields], F.lit(False).alias("readable"))
    people = F.coalesce(people, F.when(F.col("apoio").isNotNull(), F.array(marked)))
    names = {"position": "position", "id": "id_pessoa_apoio", "nome": "nome_pessoa_apoio"}
    return (bronze.select("*", F.explode_outer(people).alias("_s")).where(F.coalesce("_s.readable", F.lit(True)))
            .select(*bronze.columns, *[F.col(f"_s.{name}").alias(names[name]) for name in fields]))


def unreadable_lists(bronze: DataFrame, repair: str = QUOTE_AWARE) -> DataFrame:
    """Tickets whose list text is not NULL and cannot be read as one list."""
    return bronze.where(F.col("apoio").isNotNull() & ~readable(F.col("apoio"), repair)).select(
        "id_chamado", "apoio"
    )


def collated_distinct(rows: DataFrame, ticket_key: str = "id_chamado") -> DataFrame:
    """Collapse supporter rows whose names differ only in case, accents or trailing spaces.

    Groups by ticket, supporter id (NULLs equal) and name class; keeps one
    spelling and counts the distinct spellings as `variants`. Other columns
    depend on the ticket only and are carried through.
    """
    carried = [c for c in rows.columns if c not in (ticket_key, "id_pessoa_apoio", "nome_pessoa_apoio", "position")]
    keyed = rows.withColumn("_class", name_class(F.col("nome_pessoa_apoio")))
    aggs = [F.min("nome_pessoa_apoio").alias("nome_pessoa_apoio"),
            F.count_distinct("nome_pessoa_apoio").alias("variants")]
    if carried:
        aggs.append(F.any_value(F.struct(*carried)).alias("_t"))
    grouped = keyed.groupBy(ticket_key, "id_pessoa_apoio", "_class").agg(*aggs)
    cols = [ticket_key, "id_pessoa_apoio", "nome_pessoa_apoio", F.col("variants").cast("bigint")]
    if carried:
        cols += [F.col(f"_t.{c}").alias(c) for c in carried]
    return grouped.select(*cols)
