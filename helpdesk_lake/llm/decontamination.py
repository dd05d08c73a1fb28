"""Find benchmark passages in documents by multi-pattern search over words.

Patterns are the benchmark's windows of consecutive words. A table over pairs of words tells how
far the search may jump: most pairs occur in no pattern, so it looks at about one word in nine.
Where a pair ends a pattern, the patterns that end in it are compared word by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.rows import append, string_id
from helpdesk_lake.llm.spans import ALPHANUMERIC, LOWER, Slice, SpanHasher, mix, slices, words
from helpdesk_lake.session import Inputs

#: Words searched side by side; longer documents are searched in overlapping stretches.
STRETCH = 256
#: Text of the benchmark that one pass over the documents may hold in every task.
PASS_BYTES = 16 << 20
HITS = "hits array<struct<item_id:string,start:int,end:int>>"


def word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each lower-cased word of a slice."""
    rows, starts, ends = words(part, ALPHANUMERIC)
    return rows, SpanHasher(LOWER[part.data]).hashes(starts, ends)


@dataclass
class Patterns:
    """Search tables of all patterns of one length, in words."""

    length: int
    words: np.ndarray       # one row per distinct pattern, sorted by the pair of words it ends in
    owners: list[list]      # item ids of each pattern
    shift: np.ndarray       # jump for each pair of words
    last: np.ndarray        # the pair that each pattern ends in

    @classmethod
    def build(cls, length: int, windows: np.ndarray, items: list) -> Patterns:
        found, which = np.unique(windows, axis=0, return_inverse=True)
        owners = [set() for _ in found]
        for pattern, item in zip(which.ravel(), items, strict=True):
            owners[pattern].add(item)
        width = min(2, length)
        bits = max(12, int(len(found) * length * 8).bit_length())
        shift = np.full(1 << bits, length - width + 1, np.int32)
        for end in range(width - 1, length):
            np.minimum.at(shift, pair(found[:, end - 1] if width > 1 else None, found[:, end], bits), length - 1 - end)
        last = pair(found[:, -2] if width > 1 else None, found[:, -1], bits)
        order = np.argsort(last, kind="stable")
        return cls(length, found[order], [sorted(owners[i], key=str) for i in order], shift, last[order])

    def search(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and pattern of every occurrence; bounds[i]:bounds[i+1] are the words of row i."""
        bits, width = int(len(self.shift)).bit_length() - 1, min(2, self.length)
        size = np.diff(bounds)
        count = np.where(size >= self.length, -(-size // STRETCH), 0)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(bounds[:-1], count) + step * STRETCH
        stop = np.minimum(at + STRETCH + self.length - 1, np.repeat(bounds[1:], count))
        at = at + self.length - 1
        ends = []
        while len(at):
            going = at < stop
            at, stop = at[going], stop[going]
            jump = self.shift[pair(hashes[at - 1] if width > 1 else None, hashes[at], bits)]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        pairs = pair(hashes[ends - 1] if width > 1 else None, hashes[ends], bits)
        low, high = np.searchsorted(self.last, pairs), np.searchsorted(self.last, pairs, "right")
        ends = np.repeat(ends, high - low)
        pattern = np.arange(len(ends)) - np.repeat(np.cumsum(high - low) - high, high - low)
        same = np.ones(len(ends), bool)
        for k in range(self.length):
            same &= hashes[ends - self.length + 1 + k] == self.words[pattern, k]
        return ends[same] - self.length + 1, pattern[same]


def pair(before: np.ndarray | None, word: np.ndarray, bits: int) -> np.ndarray:
    """Table position of a pair of words (of a single word if patterns have only one)."""
    both = word if before is None else before * np.uint64(3) + word
    return (mix(both) >> np.uint64(64 - bits)).astype(np.int64)


def shared_tables(items: list[tuple], window: int) -> list[dict]:
    """The tables as plain arrays and lists, which executors can read without this package installed."""
    return [vars(table) for table in build_patterns(items, window)]


def build_patterns(items: list[tuple], window: int) -> list[Patterns]:
    """Tables for (item id, text) pairs: one for full windows, one for each shorter item length."""
    by_length: dict[int, tuple[list, list]] = {}
    for part in slices(pa.array([text for _, text in items], pa.string())):
        rows, hashes = word_hashes(part)
        bounds = np.searchsorted(rows, np.arange(part.rows + 1))
        for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if length := min(window, high - low):
                views = np.lib.stride_tricks.sliding_window_view(hashes[low:high], length)
                found, owners = by_length.setdefault(int(length), ([], []))
                found.append(views)
                owners += [items[part.first + i][0]] * len(views)
    return [Patterns.build(n, np.concatenate(found), owners) for n, (found, owners) in sorted(by_length.items())]


def find_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """`docs` with `n_words` and `hits`, the places where benchmark items occur.

    Needs `text` in both tables and `item_id` in `items`. A hit is a run of `window` consecutive
    words of an item (the whole item if it has fewer), given as word positions start:end of the
    document; words are runs of letters, digits and characters beyond ASCII, without regard to
    the case of A-Z. Null and empty texts have no words and no hits; repeated items are reported
    under each of their ids; items without an id are found too. Other columns stay, but a
    column named like a result is replaced. Large benchmarks are searched in several passes.
    """
    items = items.select(string_id("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / PASS_BYTES))
    found = docs.drop("n_words", "hits")
    for k in range(passes):
        chosen = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()]
        tables = docs.sparkSession.sparkContext.broadcast(shared_tables(chosen, window))

        def search(batch: pa.RecordBatch, tables=tables) -> list[pa.Array]:
            return _search(batch.column("text"), [Patterns(**table) for table in tables.value])

        found = append(found, search, f"n_words bigint, {HITS.replace('hits', f'_hits{k}', 1)}")
    parts = [f"_hits{k}" for k in range(passes)]
    return found.withColumn("hits", F.concat(*parts)).drop(*parts)


def _search(texts: pa.Array, tables: list[Patterns]) -> list[pa.Array]:
    counts = np.zeros(len(texts), np.int64)
    row, start, end, item = [], [], [], []
    for part in slices(texts):
        rows, hashes = word_hashes(part)
        bounds = np.searchsorted(rows, np.arange(part.rows + 1))
        counts[part.first:part.first + part.rows] = np.diff(bounds)
        for table in tables:
            for first, pattern in zip(*table.search(hashes, bounds), strict=True):
                for owner in table.owners[pattern]:
                    row.append(part.first + rows[first])
                    start.append(first - bounds[rows[first]])
                    end.append(start[-1] + table.length)
                    item.append(owner)
    order = np.lexsort((start, row))
    offsets = np.searchsorted(np.array(row, np.int64)[order], np.arange(len(texts) + 1))
    hits = pa.StructArray.from_arrays(
        [pa.array(item, pa.string()).take(pa.array(order)), pa.array(np.array(start, np.int32)[order]),
         pa.array(np.array(end, np.int32)[order])], ["item_id", "start", "end"])
    return [pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), hits)]


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents in which no benchmark item occurs (see `find_items`), with their own columns."""
    inner = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return find_items(inner, items, window).where(F.size("hits") == 0).select("row.*")


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages and which items they are from."""
    tables = Inputs(spark, folder)
    found = find_items(tables.table("documents").select("doc_id", "text"), tables.table("benchmark"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["end"] - 1))))
    ids = F.array_sort(F.array_distinct(F.array_compact(F.col("hits.item_id"))))
    return found.select(
        "doc_id", "n_words", F.size(covered).cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
