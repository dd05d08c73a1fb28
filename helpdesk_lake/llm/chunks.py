"""Remove passages that repeat across documents, found by content-defined chunking.

A gear rolling hash sets borders by the bytes just before them, so text that was inserted earlier
moves no border. A chunk reaches over several borders and a new one begins at each, so that a
repeated passage is covered but for little text at its ends. Chunks with equal digests are the same
text; all but the first occurrence count as repeated, and long enough runs of repeated chunks are
passages to remove.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.blocks import block_count, pack, partition_count, runs, schema, unpack
from helpdesk_lake.llm.removal import SPANS, by_document, cut, merged_spans
from helpdesk_lake.llm.spans import Slice, SpanHasher, byte_codes, slices
from helpdesk_lake.session import Inputs

#: Bytes that decide about a border, mean bytes between borders, and borders from a chunk's start to its end.
REACH, MEAN_GAP, GAPS = 16, 16, 3
#: Bytes after which a border is set anyway, as text that repeats one word may have none.
LONGEST_GAP = 240
ENTRIES = schema(digest="int64", check="int32", doc="int64", start="int32", size="int32", known="int8")


def borders(part: Slice) -> np.ndarray:
    """Chunk borders of a slice, the ends of its texts included."""
    gear = byte_codes(seed=3)[part.data]
    width = 1
    while width < REACH:  # the hash over 2w bytes is that over the last w plus the shifted one before
        gear[width:] = gear[width:] + (gear[:-width] << np.uint64(width))
        width *= 2
    cuts = np.flatnonzero((gear >> np.uint64(REACH - 1)) % np.uint64(MEAN_GAP) == 0) + 1
    edges = np.unique(np.concatenate([cuts, part.offsets]))
    more = (np.diff(edges) - 1) // LONGEST_GAP
    step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    return np.sort(np.concatenate([edges, np.repeat(edges[:-1], more) + step * LONGEST_GAP]))


def chunk_spans(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every chunk of a slice; a text with fewer borders is one chunk."""
    edges = borders(part)
    starts = edges[:-1]
    row = np.searchsorted(part.offsets, starts, "right") - 1
    ends = edges[np.minimum(np.arange(len(starts)) + GAPS, len(starts))]
    whole = (ends <= part.offsets[row + 1]) & (np.arange(len(starts)) + GAPS <= len(starts))
    kept = whole | (starts == part.offsets[row])
    return starts[kept], np.minimum(ends, part.offsets[row + 1])[kept]


def repeated_pieces(docs: DataFrame, pieces: Callable[[Slice], tuple[np.ndarray, np.ndarray]], blocks: int) -> DataFrame:
    """Packed spans of all pieces of text that occur earlier, where `pieces` cuts a slice into them."""
    meets = partition_count(docs.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _digests(batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text"), pieces)
            # Only one occurrence per batch meets the others of its digest; known repeats go anywhere.
            key = np.where(entries["known"] == 1, entries["doc"], entries["digest"]).view(np.uint64)
            yield pack((key % np.uint64(blocks)).astype(np.int64), entries)

    def later(table: pa.Table) -> pa.Table:
        digest, check, doc, start, size, known = unpack(table, "digest", "check", "doc", "start", "size", "known")
        repeated = known == 1
        fresh = np.flatnonzero(~repeated)
        order = fresh[np.lexsort((start[fresh], doc[fresh], check[fresh], digest[fresh]))]
        first = runs(digest[order], check[order])
        lead = np.repeat(order[first], np.diff(np.append(first, len(order))))
        repeated[order] = (doc[order] != doc[lead]) | (start[order] != start[lead])
        return pa.Table.from_batches([by_document(doc[repeated], start[repeated], (start + size)[repeated], meets)])

    return docs.mapInArrow(deal, ENTRIES).groupBy("block").applyInArrow(later, SPANS)


def _digests(docs: np.ndarray, texts: pa.Array, pieces) -> dict[str, np.ndarray]:
    """Digest and place of every piece of a batch; `known` marks those repeated within the batch."""
    found = {name: [np.zeros(0, kind)] for name, kind in
             (("digest", np.int64), ("check", np.int32), ("doc", np.int64), ("start", np.int32), ("size", np.int32))}
    for part in slices(texts):
        starts, ends = pieces(part)
        row = np.searchsorted(part.offsets, starts, "right") - 1
        for name, values in (("digest", SpanHasher(part.data, 5).hashes(starts, ends).view(np.int64)),
                             ("check", SpanHasher(part.data, 6).hashes(starts, ends).astype(np.int32)),
                             ("doc", docs[part.first + row]), ("start", (starts - part.offsets[row]).astype(np.int32)),
                             ("size", (ends - starts).astype(np.int32))):
            found[name].append(values)
    entries = {name: np.concatenate(values) for name, values in found.items()}
    order = np.lexsort((entries["start"], entries["doc"], entries["check"], entries["digest"]))
    entries = {name: values[order] for name, values in entries.items()}
    known = np.ones(len(order), np.int8)
    known[runs(entries["digest"], entries["check"])] = 0
    return {**entries, "known": known}


def repeated_passages(docs: DataFrame, least: int = 120) -> DataFrame:
    """Passages of each document that occur earlier, in a smaller doc_id or further up.

    Needs `doc_id` (bigint) and `text`. Returns `doc_id` and `spans`, byte ranges start:stop of at
    least `least` bytes made of whole repeated chunks; documents without any have no row. Rows
    with a null id, null or empty text are left out. Rows that share an id count as one place.
    """
    blocks = block_count(docs.sparkSession)

    texts = docs.select("doc_id", "text").where("doc_id is not null and length(text) > 0")
    return merged_spans(repeated_pieces(texts, chunk_spans, blocks), least)


def remove_repeats(docs: DataFrame, least: int = 120) -> DataFrame:
    """`docs` without their repeated passages (see `repeated_passages`); every row and column stays."""
    return cut(docs, repeated_passages(docs, least))


def repeated_passage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats earlier text, with the places and the number of repeated bytes."""
    found = repeated_passages(Inputs(spark, folder).table("documents"))
    length = F.aggregate("spans", F.lit(0), lambda total, s: total + s["stop"] - s["start"])
    return found.select("doc_id", length.alias("repeated_bytes"), "spans")
