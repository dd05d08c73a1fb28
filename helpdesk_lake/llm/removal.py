"""Cut byte spans out of texts, given as a table of spans per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helpdesk_lake.llm.blocks import pack, runs, schema, unpack


def merged_spans(rows: DataFrame, least: int = 0) -> DataFrame:
    """Spans per document from packed entries `doc`, `start`, `stop`: touching ones joined, short ones left out.

    Returns `doc_id` and `spans`, sorted and without overlaps, for the documents that have any of
    at least `least` bytes.
    """
    def merge(table: pa.Table) -> pa.Table:
        doc, start, stop = unpack(table, "doc", "start", "stop")
        order = np.lexsort((start, doc))
        doc, start, stop = doc[order], start[order], stop[order]
        fresh = np.ones(len(doc), bool)
        fresh[1:] = (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1])
        first = np.flatnonzero(fresh)
        stop = np.maximum.reduceat(stop, first) if len(first) else stop
        doc, start = doc[first], start[first]
        keep = stop - start >= least
        doc, start, stop = doc[keep], start[keep], stop[keep]
        first = runs(doc)
        spans = pa.ListArray.from_arrays(
            pa.array(np.append(first, len(doc)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["start", "stop"]))
        return pa.table({"doc_id": doc[first], "spans": spans})

    return rows.groupBy("block").applyInArrow(merge, "doc_id bigint, spans array<struct<start:int,stop:int>>")


def by_document(doc: np.ndarray, start: np.ndarray, stop: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Pack spans so that those of one document meet in one block."""
    return pack(doc % blocks, {"doc": doc, "start": start.astype(np.int32), "stop": stop.astype(np.int32)})


SPANS = schema(doc="int64", start="int32", stop="int32")


def cut(docs: DataFrame, spans: DataFrame, after: bytes | None = None) -> DataFrame:
    """`docs` with the spans removed from `text`, each with the byte `after` if that follows it.

    `n_chars`, if there, is counted anew for changed texts.
    """
    columns = docs.columns
    at = columns.index("text")
    joined = docs.withColumnRenamed("doc_id", "_id").join(
        spans.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans")), F.col("_id") == F.col("_doc"), "left")
    joined = joined.select(*(F.col("_id" if c == "doc_id" else c).alias(c) for c in columns), "_spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], batch.column("n_chars").to_pylist() if "n_chars" in columns else None
            for row, (value, found) in enumerate(zip(batch.column("text"), batch.column("_spans"), strict=True)):
                if not found.is_valid or not value.is_valid:
                    texts.append(value.as_py())
                    continue
                raw, kept, last = value.as_buffer().to_pybytes(), [], 0
                for span in found.as_py():
                    kept.append(raw[last:span["start"]])
                    last = span["stop"] + (raw[span["stop"]:span["stop"] + 1] == after)
                texts.append(b"".join([*kept, raw[last:]]).decode("utf-8", "ignore"))
                if counts:
                    counts[row] = len(texts[-1])
            arrays = batch.columns[:-1]
            arrays[at] = pa.array(texts, pa.string())
            if counts:
                place = columns.index("n_chars")
                arrays[place] = pa.array(counts, arrays[place].type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return joined.mapInArrow(run, docs.schema)
