"""Remove lines that occur earlier in the corpus, also with one character changed.

Two lines lie within one edit if leaving out one character of one or of both gives the same string.
All such deletion variants of a line are joined by their hash; the place of the deleted character
tells one edit from two. A line is expanded only if it agrees with another one outside one of its
four quarters, which any pair within one edit does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.blocks import block_count, pack, partition_count, runs, schema, unpack
from helpdesk_lake.llm.chunks import repeated_pieces
from helpdesk_lake.llm.removal import SPANS, by_document, cut, merged_spans
from helpdesk_lake.llm.spans import SPACED, Slice, SpanHasher, mix, slices
from helpdesk_lake.session import Inputs

#: Bits of the filter that tells which lines to expand (8 MB); collisions only expand more lines.
FILTER_BITS = 1 << 26
QUARTERS = 4
SHARED = schema(key="int64", line="int64")
VARIANTS = schema(variant="int64", place="int32", char="int32", doc="int64", start="int32", size="int32")
NEWLINE = 10


class Lines:
    """The lines of a slice with at least `least` characters and any but white space, without their line ends."""

    def __init__(self, part: Slice, least: int = 1):
        breaks = np.flatnonzero(part.data == NEWLINE)
        starts = np.unique(np.concatenate([breaks + 1, part.offsets]))
        ends = np.append(starts[1:], len(part.data))[:len(starts)]
        ends = ends - ((ends > starts) & (part.data[np.maximum(ends - 1, 0)] == NEWLINE)) if len(part.data) else ends
        # Characters start at every byte that continues none; `first` and `last` index them.
        self.chars = np.append(np.flatnonzero((part.data & 0xC0) != 0x80), len(part.data))
        first, last = np.searchsorted(self.chars, starts), np.searchsorted(self.chars, ends)
        visible = np.append(0, np.cumsum(SPACED[part.data]))
        keep = (last - first >= least) & (visible[ends] > visible[starts])
        self.starts, self.ends, self.first, self.last = starts[keep], ends[keep], first[keep], last[keep]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        return self.starts, self.ends


def quarter_keys(lines: Lines, hasher: SpanHasher) -> np.ndarray:
    """Hashes of each line without one quarter, for its own length and the next shorter one."""
    keys = []
    for shorter in (0, 1):
        length = lines.last - lines.first - shorter
        for quarter in range(QUARTERS):
            head = lines.chars[lines.first + quarter * length // QUARTERS]
            tail = lines.chars[lines.last - (length - (quarter + 1) * length // QUARTERS)]
            rest = hasher.joined(lines.starts, head, tail, lines.ends)
            keys.append(mix(rest + length.astype(np.uint64) * np.uint64(QUARTERS) + np.uint64(quarter)))
    return np.stack(keys, axis=1)


def _candidates(docs: DataFrame, least: int, blocks: int) -> np.ndarray:
    """Filter over the hashes of all lines that agree with a different line outside one quarter."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), 4 << 20):
                lines, hasher = Lines(part, least), SpanHasher(part.data)
                line = hasher.hashes(*lines.spans())
                _, once = np.unique(line, return_index=True)
                keys = quarter_keys(lines, hasher)[once].ravel()
                yield pack((keys % np.uint64(blocks)).astype(np.int64), {
                    "key": keys.view(np.int64), "line": np.repeat(line[once], 2 * QUARTERS).view(np.int64)})

    def meet(table: pa.Table) -> pa.Table:
        key, line = unpack(table, "key", "line")
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        first = runs(key)
        last = np.append(first[1:], len(key)) - 1
        mixed = np.repeat(line[first] != line[last], last - first + 1)
        return pa.table({"line": np.unique(line[mixed])})

    place = F.pmod("line", F.lit(FILTER_BITS)) + 1
    rows = (docs.mapInArrow(deal, SHARED).groupBy("block").applyInArrow(meet, "line bigint")
            .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows:  # buckets and places count from 1; a bucket has 4096 bytes
        low = (row["bucket"] - 1) * 4096
        found[low:low + 4096] |= np.frombuffer(row["bits"], np.uint8)
    return found


def near_lines(docs: DataFrame, least: int, blocks: int) -> DataFrame:
    """Packed spans of lines that lie within one edit of a line further up."""
    meets = partition_count(docs.sparkSession)
    wanted = docs.sparkSession.sparkContext.broadcast(_candidates(docs, least, blocks))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for part in slices(batch.column("text")):
                lines, hasher = Lines(part, least), SpanHasher(part.data)
                at = (hasher.hashes(*lines.spans()) % np.uint64(FILTER_BITS)).astype(np.int64)
                chosen = np.flatnonzero(wanted.value[at >> 3] >> (at & 7).astype(np.uint8) & 1)
                row = np.searchsorted(part.offsets, lines.starts, "right") - 1
                for few in np.array_split(chosen, max(1, len(chosen) // 500)):
                    if len(few):
                        yield _variants(lines, hasher, few, ids[part.first + row], lines.starts - part.offsets[row], blocks)

    def earlier(table: pa.Table) -> pa.Table:
        variant, place, char, doc, start, size = unpack(table, "variant", "place", "char", "doc", "start", "size")
        order = np.lexsort((start, doc))
        rank = np.empty(len(order), np.int64)  # equal places share a rank
        fresh = np.zeros(len(order), np.int64)
        fresh[runs(doc[order], start[order])] = 1
        rank[order] = np.cumsum(fresh)
        by = np.lexsort((rank, place, variant))
        variant, place, char, rank, doc, start, size = (a[by] for a in (variant, place, char, rank, doc, start, size))
        never = np.iinfo(np.int64).max

        def least(which: np.ndarray, groups: np.ndarray) -> np.ndarray:
            """Smallest rank of the entries `which` in each entry's group."""
            found = np.minimum.reduceat(np.where(which, rank, never), groups)
            return np.repeat(found, np.diff(np.append(groups, len(rank))))

        if not len(rank):
            return pa.Table.from_batches([by_document(doc, start, start, meets)])
        at_place, same = runs(variant, place), runs(variant)
        lead = np.repeat(char[at_place], np.diff(np.append(at_place, len(rank))))
        # Entries that agree in the deleted character too are the same line, which is no near line.
        changed = np.where(char == lead, least(char != lead, at_place), least(char == lead, at_place))
        late = np.where(place == -1, least(place >= 0, same), np.minimum(changed, least(place == -1, same))) < rank
        found = np.unique(np.stack([doc[late], start[late], start[late] + size[late]], axis=1), axis=0)
        return pa.Table.from_batches([by_document(*found.T, meets)])

    return docs.mapInArrow(deal, VARIANTS).groupBy("block").applyInArrow(earlier, SPANS)


def _variants(lines: Lines, hasher: SpanHasher, few: np.ndarray, doc: np.ndarray, start: np.ndarray,
              blocks: int) -> pa.RecordBatch:
    """The chosen lines, whole and with each character left out, packed by hash."""
    length = lines.last[few] - lines.first[few]
    line = np.repeat(few, length + 1)
    place = np.arange(len(line)) - np.repeat(np.cumsum(length + 1) - length - 1, length + 1) - 1
    head = np.where(place < 0, lines.ends[line], lines.chars[lines.first[line] + np.maximum(place, 0)])
    tail = np.where(place < 0, lines.ends[line], lines.chars[np.minimum(
        lines.first[line] + np.maximum(place, 0) + 1, len(lines.chars) - 1)])
    variant = mix(hasher.joined(lines.starts[line], head, tail, lines.ends[line]))
    return pack((variant % np.uint64(blocks)).astype(np.int64), {
        "variant": variant.view(np.int64), "place": place.astype(np.int32),
        "char": hasher.hashes(head, tail).astype(np.int32), "doc": doc[line],
        "start": start[line].astype(np.int32), "size": (lines.ends - lines.starts)[line].astype(np.int32)})


def repeated_lines(docs: DataFrame, least: int = 16) -> DataFrame:
    """Lines that equal an earlier line or differ from it in one character (changed, added or missing).

    Needs `doc_id` (bigint) and `text`. Earlier means a smaller doc_id or further up in the same
    document, whether or not that line stays itself. Returns `doc_id` and `spans`, byte ranges
    start:stop of such lines; documents without any have no row. In lines of fewer than `least`
    characters one character can make another word, so these count only if they equal an earlier
    line. Blank lines separate paragraphs and are left alone, like rows with a null id, null or
    empty text.
    """
    blocks = block_count(docs.sparkSession)
    texts = docs.select("doc_id", "text").where("doc_id is not null and length(text) > 0")
    same = repeated_pieces(texts, lambda part: Lines(part).spans(), blocks)
    return merged_spans(same.union(near_lines(texts, least, blocks)))


def remove_repeated_lines(docs: DataFrame, least: int = 16) -> DataFrame:
    """`docs` without repeated lines (see `repeated_lines`); documents that keep no text are left out.

    Documents without repeated lines, null and empty ones included, stay as they are.
    """
    changed = cut(docs.withColumn("_had", F.length("text") > 0), repeated_lines(docs, least), after=b"\n")
    return changed.where("not coalesce(_had, false) or trim(text) <> ''").drop("_had")


def repeated_line_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with repeated lines and their places."""
    found = repeated_lines(Inputs(spark, folder).table("documents"))
    return found.select("doc_id", F.size("spans").alias("n_lines"), "spans")
