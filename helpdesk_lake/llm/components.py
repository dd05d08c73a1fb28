"""Connected components of link tables, found by rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.session import ensure_checkpoint_dir


def roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of `count` nodes (links within one task)."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[left], label[right])
        joined = label.copy()
        np.minimum.at(joined, label[left], low)
        np.minimum.at(joined, label[right], low)
        joined = joined[joined]
        while not np.array_equal(joined, joined[joined]):
            joined = joined[joined]
        if np.array_equal(joined, label):
            return label
        label = joined


def components(links: DataFrame) -> DataFrame:
    """Component of every node of a link table.

    `links` has bigint columns `a` and `b`; null ends and self-links are ignored. Returns `node`
    and `component`, the smallest node reachable from it. Each round points every neighbour of a
    node at that node's smallest neighbour, first among larger and then among smaller nodes,
    until each component is a star. A round aggregates before it shuffles, so a node with very
    many links costs no task more than its share; rounds are cut by checkpoints.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b")).distinct())


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    return tuple(row)
