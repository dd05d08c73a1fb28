"""Filters and people-directory lookups of the silver fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.schemas import (
    EXCLUDED_PERSON_IDS,
    NO_DEPARTMENT,
    NO_SUPPORTER_DEPARTMENT,
    NO_SUPPORTER_NAME,
)


def keep_known_people(df: DataFrame, columns: list[str],
                      excluded: tuple[int, ...] = EXCLUDED_PERSON_IDS) -> DataFrame:
    """Keep rows whose people are all present and none is an excluded account.

    A NULL id is dropped too: it is never known to lie outside the list.
    """
    cond = None
    for name in columns:
        ok = F.col(name).isNotNull() & ~F.col(name).isin(*excluded)
        cond = ok if cond is None else cond & ok
    return df.where(cond)


def drop_excluded(df: DataFrame, column: str,
                  excluded: tuple[int, ...] = EXCLUDED_PERSON_IDS) -> DataFrame:
    """Drop rows whose person is excluded; a NULL person (read as 0) stays."""
    return df.where(~F.coalesce(F.col(column), F.lit(0)).isin(*excluded))


def lookup_person(df: DataFrame, directory: DataFrame, id_column: str,
                  name_as: str = "nome_oficial", department_as: str = "departamento_nome") -> DataFrame:
    """Left equi-join to the directory on its person id; every match is a row.

    No match, or a NULL id, gives NULL directory values. The join strategy is
    left to the planner: a directory whose measured size is under the
    broadcast threshold is broadcast, a larger one is shuffled (and skewed
    ids are split by adaptive execution).
    """
    people = directory.select(
        F.col("id_pessoa").alias("_pid"),
        F.col("nome_oficial").alias(name_as),
        F.col("departamento_nome").alias(department_as),
    )
    return df.join(people, F.col(id_column) == F.col("_pid"), "left").drop("_pid")


def name_or_own(directory_name: Column, own_name: Column) -> Column:
    """Directory name first, then the ticket's own name."""
    return F.coalesce(directory_name, own_name)


def department_or_default(directory_department: Column, default: str = NO_DEPARTMENT) -> Column:
    """Directory department, else the fixed default label."""
    return F.coalesce(directory_department, F.lit(default))


def supporter_name(person_id: Column, directory_name: Column, own_name: Column) -> Column:
    """NULL without a supporter id; else directory name, element name, default label."""
    return F.when(
        person_id.isNotNull(),
        F.coalesce(directory_name, own_name, F.lit(NO_SUPPORTER_NAME)),
    )


def supporter_department(person_id: Column, directory_department: Column) -> Column:
    """NULL without a supporter id; else directory department or the default label."""
    return F.when(
        person_id.isNotNull(),
        F.coalesce(directory_department, F.lit(NO_SUPPORTER_DEPARTMENT)),
    )
