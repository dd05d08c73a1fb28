"""Mix document sources to target weights by pivotal dependent rounding.

Each source gets a target in words; each of its documents starts with the same fractional number
of copies. Pairs of documents then pass words to each other at random until one of them is at a
whole number of copies, which keeps the source's total. Groups of documents are settled in
parallel and leave one open document each; those meet in the next level of the tree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from helpdesk_lake.session import Inputs, ensure_checkpoint_dir

#: Words stand between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents settled together in one group of the tree.
GROUP = 128


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    `sizes` has one row per source: `source`, `source_size`. Sources in code point order (null
    last) take the weights in turn and share `share` times all words by weight. No target
    exceeds `most` times its source's size; what is cut off goes to the others by weight.
    """
    ranked = sizes.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    by_room = Window.orderBy("_room", "_rank")
    total = F.sum("source_size").over(Window.partitionBy())
    # Filled in order of room per weight, each source is full until the level shared by the rest is lower.
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = ((share * total - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0)))
             / F.sum("_weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("_weight", weight)
            .withColumn("_room", most * F.col("source_size") / F.col("_weight"))
            .withColumn("_level", level)
            .withColumn("_first", F.min(F.when(F.col("_level") < F.col("_room"), F.struct("_room", "_rank", "_level")))
                        .over(Window.partitionBy()))
            .select("source", "source_size", F.coalesce(
                F.least(most * F.col("source_size"), F.col("_first._level") * F.col("_weight")),
                most * F.col("source_size")).alias("target")))


def _chance(*parts: Column | str) -> Column:
    """A repeatable number from 0 to 1 for each combination of values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _settle(state: Column, unit: Column, seed: int) -> Column:
    """Pass words between the open document and the next until one of them is whole."""
    held = state["held"]
    room_held, room_unit = held["size"] - held["words"], unit["size"] - unit["words"]
    up, down = F.least(room_held, unit["words"]), F.least(held["words"], room_unit)
    gain = _chance(held["doc_id"], unit["doc_id"], F.lit(seed)) * (up + down) <= down

    def result(done: Column, copy: int, left: Column, words: Column) -> Column:
        return F.struct(
            F.struct(left["doc_id"].alias("doc_id"), left["size"].alias("size"), words.alias("words")).alias("held"),
            F.concat(state["done"], F.array(F.struct(done["doc_id"].alias("doc_id"), F.lit(copy).alias("extra")))).alias("done"))

    return (F.when(held["size"].isNull(), F.struct(unit.alias("held"), state["done"].alias("done")))
            .when(gain & (room_held <= unit["words"]), result(held, 1, unit, unit["words"] - room_held))
            .when(gain, result(unit, 0, held, held["words"] + unit["words"]))
            .when(held["words"] <= room_unit, result(held, 0, unit, unit["words"] + held["words"]))
            .otherwise(result(unit, 1, held, held["words"] - room_unit)))


def round_fractions(units: DataFrame, most_units: int, seed: int) -> DataFrame:
    """Decide for each unit whether its fraction becomes 0 or 1.

    `units`: `source`, `units` (their number in the source), `doc_id`, `size`, `words` (fraction
    times size). Returns `source`, `doc_id`, `extra` (0 or 1). A source's sum of extra times size
    differs from its sum of words by less than the size of one unit.
    """
    levels = max(1, math.ceil(math.log(max(most_units, 2), GROUP)))
    unit_type = "struct<doc_id:bigint,size:double,words:double>"
    empty = F.struct(F.lit(None).cast(unit_type).alias("held"),
                     F.array().cast("array<struct<doc_id:bigint,extra:int>>").alias("done"))
    open_units, settled = units, []
    for level in range(1, levels + 1):
        groups = F.ceil(F.col("units") / float(GROUP) ** level)
        rank = F.xxhash64("doc_id", F.lit(seed + level))
        grouped = (open_units.withColumn("_group", F.pmod(rank, groups))
                   .groupBy("source", "units", "_group")
                   .agg(F.array_sort(F.collect_list(F.struct(rank.alias("rank"), F.struct(
                       "doc_id", F.col("size").cast("double").alias("size"), "words").alias("unit")))).alias("all"))
                   .select("source", "units", F.aggregate(
                       F.col("all.unit"), empty, lambda s, u: _settle(s, u, seed)).alias("s")).checkpoint())
        settled.append(grouped.select("source", F.inline("s.done")))
        open_units = grouped.select("source", "units", "s.held.*")
    last = open_units.select("source", "doc_id", (
        _chance("doc_id", F.lit(seed)) * F.col("size") < F.col("words")).cast("int").alias("extra"))
    for part in settled:
        last = last.union(part)
    return last


def copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
           seed: int = 7) -> DataFrame:
    """How often a mix to target weights takes each document.

    Needs `doc_id`, `text` and `source`. Returns one row per doc_id: `doc_id`, `source`, `size`
    (words), `source_size`, `target` (words to take from the source) and `copies` (whole, at most
    `most` rounded up). Documents above their source's mean size are settled first and what they
    miss or exceed is made up by the smaller ones, so a source ends within about one small
    document of its target. Null text has size 0 and is never taken; null sources are a source of
    their own; rows that share doc_id and source count as one document; an empty table gives no
    rows. Equal input gives equal output.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
             .groupBy("doc_id", "source").agg(F.sum("size").alias("size")).checkpoint())
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean"),
                                        F.count("*").alias("units"))
    targets = (source_targets(sizes.select("source", "source_size"), weights, share, most)
               .join(sizes.select(F.col("source").alias("_s"), "mean", "units"), F.col("source").eqNullSafe(F.col("_s")))
               .drop("_s").checkpoint())
    most_units = targets.agg(F.max("units")).first()[0] or 0
    plan = (sized.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .withColumn("large", F.col("size") > F.col("mean")))
    first = _taken(plan.where("large"), most_units, seed).checkpoint()
    missed = first.groupBy("source").agg(F.sum(F.col("rate") * F.col("size") - F.col("copies") * F.col("size")).alias("missed"))
    room = plan.where("not large").groupBy("source").agg(F.sum("size").alias("room"))
    shift = (room.join(missed.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
             .select("_s", F.when(F.col("room") > 0, F.col("missed") / F.col("room")).alias("shift")))
    small = (plan.where("not large").join(shift, F.col("source").eqNullSafe(F.col("_s")), "left")
             .withColumn("rate", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.col("rate") + F.coalesce("shift", F.lit(0.0)))))
             .drop("_s", "shift"))
    return (first.union(_taken(small, most_units, seed + 1))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def _taken(plan: DataFrame, most_units: int, seed: int) -> DataFrame:
    """The plan's documents with whole copies in place of their fractional rate."""
    whole = F.floor("rate")
    units = plan.where("size > 0").select(
        "source", "units", "doc_id", "size", ((F.col("rate") - whole) * F.col("size")).alias("words"))
    extra = round_fractions(units, most_units, seed).select(F.col("source").alias("_s"), F.col("doc_id").alias("_d"), "extra")
    same = F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s"))
    return (plan.join(extra, same, "left")
            .withColumn("copies", (F.when(F.col("size") > 0, whole).otherwise(0) + F.coalesce("extra", F.lit(0))).cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "rate", "copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document taken at least once, with its number of `copies`."""
    taken = copies(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_d"), F.col("source").alias("_s"), F.col("copies").alias("_copies"))
    same = F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s"))
    return docs.drop("copies").join(taken, same).drop("_d", "_s").withColumnRenamed("_copies", "copies")


def mixture_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document."""
    return copies(Inputs(spark, folder).table("documents")).select(
        "doc_id", F.col("size").cast("long").alias("size"), F.col("source_size").cast("long").alias("source_size"),
        "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"))
