"""Keyed upserts: last arrival wins, optionally per written column.

A batch of rows is folded into a target table by key. Per key, the row that
arrived last wins (arrival is an ordering of columns, never a timestamp in
the data); for a batch that writes only some columns, each column takes its
value from the last row that wrote it, and keeps the target's value if no
row did. Values are replaced as they are, NULLs included, never merged.

The fold is one aggregation by key (`max_by` on the arrival order, with
map-side partial aggregation, so a key repeated many times or a hot key is
reduced before the shuffle), followed by one full outer join with the target
on the key. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def latest_per_key(batch: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Per key, the values of the last-arriving row."""
    winner = F.max_by(F.struct(*columns), F.struct(*order))
    return batch.groupBy(key).agg(winner.alias("w")).select(key, *[F.col(f"w.{c}").alias(c) for c in columns])


def column_updates(batch: DataFrame, key: str, order: list[str], columns: list[str],
                   writes: dict[str, Column] | None = None) -> DataFrame:
    """Per key and column, `struct(v)` of the last row writing it (NULL: not written).

    `writes[c]` tells whether a row writes column `c`; absent means always.
    Columns written under the same condition share one `max_by`, so a batch
    where every row writes every column needs a single aggregate.
    """
    writes = writes or {}
    ordering = F.struct(*order)
    groups: dict[str, tuple[Column | None, list[str]]] = {}
    for c in columns:
        written = writes.get(c)
        label = "always" if written is None else str(written)
        groups.setdefault(label, (written, []))[1].append(c)
    aggs, outputs = [], []
    for i, (written, cols) in enumerate(groups.values()):
        rank = ordering if written is None else F.when(written, ordering)
        name = f"_g{i}"
        aggs.append(F.max_by(F.struct(*cols), rank).alias(name))
        for c in cols:
            outputs.append(F.when(F.col(name).isNotNull(), F.struct(F.col(name)[c].alias("v"))).alias(c))
    return batch.groupBy(key).agg(*aggs).select(key, *outputs)


def apply_updates(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Full outer join of per-column updates onto the target, in target column order."""
    marked = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in updates.columns if c != key])
    joined = target.join(marked, key, "full_outer")
    out = []
    for field in target.schema.fields:
        name = field.name
        if name == key:
            out.append(F.col(key).cast(field.dataType).alias(key))
        elif f"_u_{name}" in marked.columns:
            upd = F.col(f"_u_{name}")
            out.append(
                F.when(upd.isNotNull(), upd["v"].cast(field.dataType))
                .otherwise(F.col(name)).alias(name)
            )
        else:
            out.append(F.col(name))
    return joined.select(*out)


def upsert(target: DataFrame, batch: DataFrame, key: str, order: list[str],
           writes: dict[str, Column] | None = None,
           columns: list[str] | None = None) -> DataFrame:
    """Fold `batch` into `target` by `key`, last arrival in `order` winning per column."""
    if columns is None:
        columns = [c for c in target.columns if c != key and c in batch.columns]
    updates = column_updates(batch, key, order, columns, writes)
    return apply_updates(target, updates, key)


def classify_against(target: DataFrame, winners: DataFrame, key: str,
                     columns: list[str]) -> DataFrame:
    """Per winner key: insert (absent), update (a column differs, NULL-safe) or unchanged."""
    stored = target.select(
        key, F.lit(True).alias("_present"), F.struct(*columns).alias("_old")
    )
    fresh = winners.select(key, F.struct(*columns).alias("_new"))
    joined = fresh.join(stored, key, "left")
    action = (
        F.when(F.col("_present").isNull(), F.lit(INSERT))
        .when(~F.col("_new").eqNullSafe(F.col("_old")), F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    return joined.select(key, action.alias("action"))


def change_counts(actions: DataFrame) -> DataFrame:
    """One row: inserted, updated, unchanged and affected = inserted + 2 x updated."""
    counts = actions.agg(
        F.count(F.when(F.col("action") == INSERT, 1)).alias("inserted"),
        F.count(F.when(F.col("action") == UPDATE, 1)).alias("updated"),
        F.count(F.when(F.col("action") == UNCHANGED, 1)).alias("unchanged"),
    )
    return counts.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged")],
        (F.col("inserted") + 2 * F.col("updated")).cast("bigint").alias("affected"),
    )


def sequential_counts(target: DataFrame, batch: DataFrame, key: str, order: list[str],
                      columns: list[str]) -> DataFrame:
    """Affected rows when batch rows are applied one at a time in arrival order.

    Each row is compared with the state left by the rows before it: the
    previous row of its key, or for the first row the stored one. An absent
    key counts 1, a change 2 and no change 0, as a database counts an
    `INSERT ... ON DUPLICATE KEY UPDATE` batch.
    """
    w = Window.partitionBy(key).orderBy(*order)
    rows = batch.select(key, *order, F.struct(*columns).alias("_new")).withColumn(
        "_prev", F.lag("_new").over(w)
    )
    stored = target.select(key, F.lit(True).alias("_present"), F.struct(*columns).alias("_old"))
    joined = rows.join(stored, key, "left")
    first = F.col("_prev").isNull()
    before = F.when(first, F.col("_old")).otherwise(F.col("_prev"))
    kind = (
        F.when(first & F.col("_present").isNull(), F.lit(INSERT))
        .when(~F.col("_new").eqNullSafe(before), F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    counted = joined.select(kind.alias("kind")).agg(
        F.count(F.when(F.col("kind") == INSERT, 1)).alias("inserted_rows"),
        F.count(F.when(F.col("kind") == UPDATE, 1)).alias("changed_rows"),
        F.count(F.when(F.col("kind") == UNCHANGED, 1)).alias("unchanged_rows"),
    )
    return counted.select(
        *[F.col(c).cast("bigint").alias(c) for c in ("inserted_rows", "changed_rows", "unchanged_rows")],
        (F.col("inserted_rows") + 2 * F.col("changed_rows")).cast("bigint").alias("affected"),
    )
