"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Vectors of a label are dealt to shards, each of which becomes one graph: every level holds a part
of the level below, and links lead to near but mutually distant neighbours. Blocks of queries then
walk the graph of every shard of their label from the top level down. A sample of each block is
compared with the whole shard, and the walk widens its beam until it finds what is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.components import components, roots
from helpdesk_lake.session import Inputs, ensure_checkpoint_dir

#: Vectors of a graph, queries of a block, links of a vector, and nearest vectors considered for them.
SHARD, BLOCK, LINKS, NEAREST = 8192, 2048, 24, 64
#: Share of a level's vectors that the next level keeps, and size below which there is none.
THINNING, SMALLEST = 16, 64
#: Queries that walk side by side, which bounds the memory of a step.
TOGETHER = 128
#: Beam at first, share of sampled queries, and recall that the sample must reach.
BEAM, AUDITED, RECALL = 8, 50, 0.98


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_level(vectors: np.ndarray) -> np.ndarray:
    """Links of each vector: its nearest ones, preferring those that are closer to it than to each other."""
    count = len(vectors)
    links = np.full((count, LINKS), -1, np.int32)
    for low in range(0, count, 512):
        near = vectors[low:low + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -2
        few = min(NEAREST, count - 1)
        top = np.argpartition(-near, few - 1, axis=1)[:, :few] if few else np.zeros((len(near), 0), int)
        for i, candidates in enumerate(top):
            sims = near[i, candidates]
            order = np.argsort(-sims)
            candidates, sims = candidates[order], sims[order]
            among = vectors[candidates] @ vectors[candidates].T
            chosen, closest = [], np.full(len(candidates), -2.0)
            for c in range(len(candidates)):
                if sims[c] > closest[c]:
                    chosen.append(c)
                    np.maximum(closest, among[c], out=closest)
                    if len(chosen) == LINKS:
                        break
            rest = np.setdiff1d(np.arange(len(candidates)), chosen)
            picked = candidates[np.concatenate([np.array(chosen, np.int64), rest])[:LINKS].astype(np.int64)]
            links[low + i, :len(picked)] = picked
    return both_ways(links)


def both_ways(links: np.ndarray) -> np.ndarray:
    """Links and as many links back, so that a walk also gets into groups that only link outwards."""
    source, rank = np.nonzero(links >= 0)
    target = links[source, rank]
    order = np.lexsort((rank, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back, fits = np.full_like(links, -1), place < links.shape[1]
    back[target[fits], place[fits]] = source[fits]
    return np.concatenate([links, back], axis=1)


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from all vectors up: their places among the vectors, and links as places in the level."""
    members, levels = np.arange(len(ids)), []
    while True:
        levels.append((members, build_level(vectors[members])))
        if len(members) <= SMALLEST:
            return levels
        members = members[np.argsort((ids[members] * 2654435761 + len(levels)) % 4294967291, kind="stable")
                          [:max(SMALLEST // 2, len(members) // THINNING)]]
        members = np.sort(members)


def walk(levels: list[tuple[np.ndarray, np.ndarray]], vectors: np.ndarray, queries: np.ndarray, least: float,
         beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector of all pairs with cosine `least` or more that a walk with this beam meets."""
    top = levels[-1][0]
    query, node = np.divmod(np.arange(len(queries) * len(top)), len(top))
    for depth in range(len(levels) - 1, -1, -1):
        members, links = levels[depth]
        seen = np.zeros((len(queries), len(members)), bool)
        seen[query, node] = True
        cosine = np.einsum("ij,ij->i", queries[query], vectors[members[node]])
        best = np.full((len(queries), beam), -2.0)
        kept = [(query, node, cosine)]
        while len(query):
            order = np.lexsort((-cosine, query))
            query, node, cosine = query[order], node[order], cosine[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            inside = rank < beam
            fresh = np.full((len(queries), beam), -2.0)
            fresh[query[inside], rank[inside]] = cosine[inside]
            best = -np.sort(-np.concatenate([best, fresh], axis=1), axis=1)[:, :beam]
            # Go on from the beam, and from every vector near enough to be wanted itself.
            go = (cosine >= best[query, -1]) | (cosine >= least)
            nearby = links[node[go]]
            query, node = np.repeat(query[go], nearby.shape[1]), nearby.ravel()
            real = node >= 0
            pairs = np.unique(query[real] * len(members) + node[real])
            query, node = np.divmod(pairs, len(members))
            new = ~seen[query, node]
            query, node = query[new], node[new]
            seen[query, node] = True
            cosine = np.einsum("ij,ij->i", queries[query], vectors[members[node]])
            kept.append((query, node, cosine))
        query, node, cosine = (np.concatenate(part) for part in zip(*kept, strict=True))
        if depth:
            near = cosine >= best[query, -1]
            query, node = query[near], np.searchsorted(levels[depth - 1][0], members[node[near]])
    found = cosine >= least
    return query[found], node[found]


def search(levels: list[tuple[np.ndarray, np.ndarray]], vectors: np.ndarray, queries: np.ndarray,
           least: float) -> tuple[np.ndarray, np.ndarray]:
    """`walk` with a beam wide enough for the audited queries to find `RECALL` of their pairs."""
    sample = np.arange(0, len(queries), AUDITED)
    there = np.count_nonzero(queries[sample] @ vectors.T >= least)
    beam = BEAM
    while beam < len(vectors) and len(walk(levels, vectors, queries[sample], least, beam)[0]) < RECALL * there:
        beam *= 2
    found = [walk(levels, vectors, queries[low:low + TOGETHER], least, min(beam, len(vectors)))
             for low in range(0, len(queries), TOGETHER)]
    return (np.concatenate([query + TOGETHER * k for k, (query, _) in enumerate(found)]),
            np.concatenate([node for _, node in found]))


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links and components of vectors of equal label with a cosine of `least` or more.

    Needs `vec_id` (bigint), `embedding` (array of numbers, equally long within a label) and
    `label`. Returns `vec_id`, `n_links` (other vectors linked directly), `component_id` (smallest
    vec_id reachable) and `kept` (whether that is its own). Vectors without a label, null or zero
    vectors and those with null or non-finite components have no links. Equal vectors are compared
    once. An empty table gives no rows.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    usable = (F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("embedding", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding"))).checkpoint()
    distinct = (rows.where("embedding is not null and vec_id is not null").groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    sizes = distinct.groupBy("label").agg(F.count("*").alias("n"))
    dealt = distinct.join(sizes, "label")
    packed = F.collect_list(F.struct("id", "copies", "embedding")).alias("members")

    def graph(table: pa.Table) -> pa.Table:
        ids, copies, matrix = _members(table.column("members").combine_chunks()[0])
        levels = build_graph(ids, unit(matrix))
        nested = pa.list_(pa.list_(pa.int32()))
        return pa.table({
            "label": table["label"], "graph": pa.array([[m.astype(np.int32) for m, _ in levels]], nested),
            "links": pa.array([[k.ravel() for _, k in levels]], nested), "ids": pa.array([ids], pa.list_(pa.int64())),
            "copies": pa.array([copies], pa.list_(pa.int64())), "vectors": pa.array([matrix.ravel()], pa.list_(pa.float64()))})

    shard, block = (F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / size)).alias(name)
                    for name, size in (("shard", SHARD), ("block", BLOCK)))
    shards = (dealt.groupBy("label", shard).agg(packed).groupBy("label", "shard").applyInArrow(
        graph, f"label {dict(distinct.dtypes)['label']}, graph array<array<int>>, links array<array<int>>, "
               "ids array<bigint>, copies array<bigint>, vectors array<double>"))
    blocks = dealt.groupBy("label", block).agg(packed).withColumnRenamed("members", "queries")
    pairs = (shards.join(blocks, "label").select("graph", "links", "ids", "copies", "vectors", "queries")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, matrix = (batch.column(c)[row].values.to_numpy() for c in ("ids", "copies", "vectors"))
                matrix = matrix.reshape(len(ids), -1)
                asking, own, questions = _members(batch.column("queries")[row])
                levels = [(np.array(m), np.array(k, np.int32).reshape(len(m), -1)) for m, k in zip(
                    batch.column("graph")[row].as_py(), batch.column("links")[row].as_py(), strict=True)]
                query, node = search(levels, unit(matrix), unit(questions), least)
                yield _result(ids, copies, asking, query, node)

    found = spark.createDataFrame([], "id bigint, links bigint, root bigint") if not distinct.take(1) else \
        pairs.mapInArrow(match, "id bigint, links bigint, root bigint").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    summary = (distinct.join(links, "id").join(reached, F.col("id") == F.col("node"), "left")
               .select("label", "embedding", "links", F.coalesce("component", "id").alias("component")))
    joined = rows.join(summary, ["label", "embedding"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.greatest(F.coalesce(F.col("links") - 1, F.lit(0)), F.lit(0)).alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _members(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = members.values
    ids, copies, vectors = values.flatten()
    return ids.to_numpy(), copies.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)


def _result(ids: np.ndarray, copies: np.ndarray, asking: np.ndarray, query: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
    """Per query the vectors it is linked to, itself included; per vector the smallest one connected here."""
    links = np.bincount(query, copies[node], len(asking)).astype(np.int64)
    names, place = np.unique(np.concatenate([asking, ids]), return_inverse=True)
    root = roots(len(names), place[query], place[len(asking) + node])
    moved = np.flatnonzero(root != np.arange(len(names)))
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([asking, names[moved]])), pa.array(np.concatenate([links, np.zeros(len(moved), np.int64)])),
        pa.array(np.concatenate([asking, names[root[moved]]]))], ["id", "links", "root"])


def near_vector_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_duplicates(Inputs(spark, folder).table("embeddings"))
