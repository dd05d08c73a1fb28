"""Join documents by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse 0/1 matrix whose product with itself counts shared n-grams.
It is computed in blocks. Blocks of n-grams first find which n-grams are shared at all; a document
with too few of those has no partner. The others are ordered from rare to frequent n-grams, and
only documents that share one of their rarest can reach the bound that their sizes imply. Groups
linked that way are multiplied together; large ones are split into pairs of row blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.blocks import block_count, pack, partition_count, runs, schema, unpack
from helpdesk_lake.llm.components import components, roots
from helpdesk_lake.llm.rows import append
from helpdesk_lake.llm.spans import LOWER, SPACED, Slice, SpanHasher, mix, slices, words
from helpdesk_lake.session import Inputs, ensure_checkpoint_dir

WORDS = 5
#: Documents of one product block.
ROW_BLOCK = 2000
INCIDENCE = schema(gram="int64", set="int64", size="int32")
SHARED = schema(gram="int64", set="int64", size="int32", holders="int32")


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct word n-grams of each text, sorted; short texts have one."""
    row, starts, ends = words(part, SPACED)
    hashes = SpanHasher(LOWER[part.data]).hashes(starts, ends)
    counts = np.bincount(row, minlength=part.rows)
    first = np.cumsum(counts) - counts
    rows, grams = [], []
    for length in range(1, WORDS + 1):
        at = first[counts == length] if length < WORDS else np.flatnonzero(row[:1 - WORDS or None] == row[WORDS - 1:]) \
            if len(row) >= WORDS else np.zeros(0, np.int64)
        total = np.full(len(at), length, np.uint64)
        for k in range(length):
            total = mix(total) + hashes[at + k]
        rows.append(row[at])
        grams.append(mix(total))
    rows, grams = np.concatenate(rows), np.concatenate(grams)
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    first = runs(rows, grams)
    return rows[first], grams[first]


def set_ids(rows: np.ndarray, grams: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and id of the n-gram set of each row; equal sets have equal ids."""
    sizes = np.bincount(rows, minlength=count)
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams + np.uint64(1)), out=sums[1:])
    stop = np.cumsum(sizes)
    return sizes, mix(sums[stop] - sums[stop - sizes] + sizes.astype(np.uint64)).view(np.int64)


def with_sets(docs: DataFrame) -> DataFrame:
    """`docs` with `n_shingles` and `shingle_set`, an id that documents with equal sets share (null if empty)."""
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [set_ids(*shingles(part), part.rows) for part in slices(batch.column("text"))]
        sizes = np.concatenate([s for s, _ in found])
        return [pa.array(sizes), pa.array(np.concatenate([i for _, i in found]), mask=sizes == 0)]

    return append(docs, run, "n_shingles bigint, shingle_set bigint")


def _bound(sizes: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that a set must share with any partner."""
    return -(-percent * sizes.astype(np.int64) // 100)


def _survivors(texts: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough of their n-grams with others, those n-grams ordered from rare to frequent."""
    spark = texts.sparkSession
    blocks, meets = block_count(spark), partition_count(spark)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 4 << 20):
                rows, grams = shingles(part)
                sizes, ids = set_ids(rows, grams, part.rows)
                _, once = np.unique(ids, return_index=True)
                keep = np.isin(rows, once)
                rows, grams = rows[keep], grams[keep]
                yield pack((grams % np.uint64(blocks)).astype(np.int64), {
                    "gram": grams.view(np.int64), "set": ids[rows], "size": sizes[rows].astype(np.int32)})

    def share(table: pa.Table) -> pa.Table:
        gram, owner, size = unpack(table, "gram", "set", "size")
        order = np.lexsort((owner, gram))
        order = order[runs(gram[order], owner[order])]
        gram, owner, size = gram[order], owner[order], size[order]
        first = runs(gram)
        counts = np.diff(np.append(first, len(gram)))
        holders = np.repeat(counts, counts).astype(np.int32)
        keep = holders > 1
        return pa.Table.from_batches([pack((owner[keep] % meets), {
            "gram": gram[keep], "set": owner[keep], "size": size[keep], "holders": holders[keep]})])

    def select(table: pa.Table) -> pa.Table:
        gram, owner, size, holders = unpack(table, "gram", "set", "size", "holders")
        order = np.lexsort((gram, holders, owner))
        gram, owner, size = gram[order], owner[order], size[order]
        first = runs(owner)
        counts = np.diff(np.append(first, len(owner)))
        least = _bound(size[first], percent)
        keep = counts >= least
        grams = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[keep])).astype(np.int32)),
                                         pa.array(gram[np.repeat(keep, counts)]))
        return pa.table({"set": owner[first][keep], "size": size[first][keep].astype(np.int32),
                         "lead": (counts - least + 1)[keep].astype(np.int32), "grams": grams})

    return (texts.mapInArrow(deal, INCIDENCE).groupBy("block").applyInArrow(share, SHARED)
            .groupBy("block").applyInArrow(select, "set bigint, size int, lead int, grams array<bigint>"))


def _groups(survivors: DataFrame) -> DataFrame:
    """Sets linked by their leading n-grams, as `node` and `component`."""
    blocks = block_count(survivors.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists, lead = batch.column("grams"), batch.column("lead").to_numpy()
                starts, grams = lists.offsets.to_numpy()[:-1], lists.values.to_numpy()
                at = np.repeat(starts - np.cumsum(lead) + lead, lead) + np.arange(lead.sum())
                yield pack((grams[at].view(np.uint64) % np.uint64(blocks)).astype(np.int64), {
                    "gram": grams[at], "set": np.repeat(batch.column("set").to_numpy(), lead)})

    def link(table: pa.Table) -> pa.Table:
        gram, owner = unpack(table, "gram", "set")
        order = np.lexsort((owner, gram))
        gram, owner = gram[order], owner[order]
        names, node = np.unique(owner, return_inverse=True)
        near = np.flatnonzero(gram[1:] == gram[:-1])
        root = roots(len(names), node[near], node[near + 1])
        moved = root != np.arange(len(names))
        return pa.table({"a": names[moved], "b": names[root[moved]]})

    return components(survivors.mapInArrow(deal, schema(gram="int64", set="int64"))
                      .groupBy("block").applyInArrow(link, "a bigint, b bigint"))


def product_links(size: np.ndarray, lead: np.ndarray, starts: np.ndarray, grams: np.ndarray,
                  percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets which others of the block reach in similar steps.

    Row i has grams[starts[i]:starts[i + 1]]. Rows are multiplied with the earlier, smaller ones that
    share a leading n-gram. A partner already connected to the row needs no count.
    """
    _, grams = np.unique(grams, return_inverse=True)
    order = np.argsort(size, kind="stable")
    row_of = np.empty(len(order), np.int64)
    row_of[order] = np.arange(len(order))
    leading = np.repeat(starts[:-1] - np.cumsum(lead) + lead, lead) + np.arange(lead.sum())
    holder = row_of[np.repeat(np.arange(len(size)), lead)]
    by_gram = np.lexsort((holder, grams[leading]))
    posted, holder = grams[leading][by_gram], holder[by_gram]
    edge = np.searchsorted(posted, np.arange(len(grams) and grams.max() + 2))
    size, label, own = size[order].astype(np.int64), np.arange(len(size)), np.zeros(len(edge), bool)
    left, right = [], []
    for i, at in enumerate(order):
        mine = grams[starts[at]:starts[at + 1]]
        shared = np.bincount(np.concatenate([holder[edge[g]:edge[g + 1]] for g in mine[:lead[at]]]), minlength=i)[:i]
        rest = np.flatnonzero((shared > 0) & (100 * size[:i] >= percent * size[i]))
        rest = rest[np.argsort(-shared[rest], kind="stable")]
        own[mine] = True
        step = 1
        while len(rest):
            few, rest = rest[:step], rest[step:]
            for j in few:
                other = grams[starts[order[j]]:starts[order[j] + 1]]
                common = np.count_nonzero(own[other])
                if label[j] != label[i] and 100 * common >= percent * (size[i] + size[j] - common):
                    left.append(at)
                    right.append(order[j])
                    label[label == label[i]] = label[j]
            rest = rest[label[rest] != label[i]]
            step *= 4
        own[mine] = False
    return np.array(left, np.int64), np.array(right, np.int64)


def _links(survivors: DataFrame, percent: int) -> DataFrame:
    """Pairs of similar sets that connect each class, as `a` and `b`."""
    groups = _groups(survivors)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / ROW_BLOCK).cast("int").alias("parts"))
    tasks = F.lit(max(partition_count(survivors.sparkSession), 1 + survivors.count() // ROW_BLOCK))
    part = F.pmod(F.xxhash64("set"), "parts").cast("int")
    # Small groups share a task; each pair of row blocks of a large one has its own.
    tiles = F.when(F.col("parts") == 1, F.array(F.struct(F.pmod(F.xxhash64("component"), tasks).alias("task"), F.lit(0).alias("tile")))) \
        .otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
            F.col("component").alias("task"), (F.least(part, k) * F.col("parts") + F.greatest(part, k)).alias("tile"))))
    dealt = (survivors.join(groups.join(sizes, "component"), F.col("set") == F.col("node"))
             .select("set", "size", "lead", "grams", F.inline(tiles)))

    def multiply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lists = table["grams"].combine_chunks()
        names = table["set"].to_numpy()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        left, right = product_links(table["size"].to_numpy(), table["lead"].to_numpy(), offsets, lists.values.to_numpy(), percent)
        return pa.table({"a": names[left], "b": names[right]})

    return dealt.groupBy("task", "tile").applyInArrow(multiply, "a bigint, b bigint")


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Classes of documents whose sets of five-word shingles are similar, directly or in steps.

    Needs `doc_id` (bigint) and `text`. Two documents are linked if their shingles' intersection
    is at least `percent` of the union. Words stand between ASCII white space, without regard to
    the case of A-Z; a text of fewer words is one shingle. Returns `doc_id`, `n_shingles` and
    `component_id`, the smallest doc_id of the class. Null and blank texts and rows with a null id
    are classes of their own. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    sets = with_sets(texts).select("doc_id", "n_shingles", "shingle_set").checkpoint()
    survivors = _survivors(texts.where("length(text) > 0"), percent).checkpoint()
    classes = components(_links(survivors, percent)).select(F.col("node").alias("shingle_set"), "component")
    labelled = (sets.join(classes, "shingle_set", "left")
                .withColumn("component", F.coalesce("component", "shingle_set")))
    least = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """`docs` with only the first document, by doc_id, of each class of `similar_documents`."""
    later = similar_documents(docs, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def similarity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Shingles and class of near copies of every document."""
    return similar_documents(Inputs(spark, folder).table("documents"))
