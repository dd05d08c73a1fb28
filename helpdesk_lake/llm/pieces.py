"""SentencePiece ids of texts and back, with every distinct word segmented once.

No piece of a usable model holds a white-space mark behind another character. So a text falls into
chunks, each one or more marks with the word behind them, that can be segmented on their own. A task
keeps a table of the distinct chunks it met and joins their ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from helpdesk_lake.llm.rows import append
from helpdesk_lake.session import Inputs

#: What SentencePiece puts in place of a blank, and before every text.
MARK = "▁"
CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
#: Chunks or ids handled at a time and chunks kept in a table, which only bound memory.
PART, REMEMBERED = 1 << 18, 1 << 19


class ChunkTable:
    """The ids of distinct chunks, end to end, and where those of each chunk lie."""

    def __init__(self, model: bytes, end: bool):
        self.model = SentencePieceProcessor(model_proto=model)
        self.end = [self.model.eos_id()] if end else []
        self.forget()

    def forget(self) -> None:
        """Start over with the two entries that the model can't segment as a text."""
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.add(["", MARK], [self.end, [self.model.piece_to_id(MARK)]])

    def add(self, chunks: list[str], ids: list[list[int]]) -> None:
        self.place.update(zip(chunks, range(len(self.place), len(self.place) + len(chunks)), strict=True))
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32, size.sum())])

    def look_up(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each chunk has, and the ids of all of them in order; new chunks are segmented."""
        if len(self.place) > REMEMBERED:
            self.forget()
        if fresh := list(set(chunks) - self.place.keys()):
            # The model sets a mark before each text, so the chunk's own first mark is left out.
            self.add(fresh, self.model.encode([chunk[1:] for chunk in fresh], num_threads=1))
        at = np.fromiter(map(self.place.__getitem__, chunks), np.int64, len(chunks))
        size = self.size[at]
        behind = np.cumsum(size) - size
        return size, self.ids[np.repeat(self.first[at] - behind, size) + np.arange(size.sum())]


def read_model(path: str | None) -> bytes:
    """The bytes of a model file whose words can be segmented on their own."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    pieces = SentencePieceProcessor(model_proto=model)
    crossing = any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(pieces.get_piece_size()))
    if crossing or pieces.encode("Ａ  b", out_type=str) != [
            p for part in ("Ａ", " b") for p in pieces.encode(part, out_type=str)]:
        raise ValueError("this model changes texts first, or has pieces that reach across white space")
    return model


def encode(docs: DataFrame, model: str | None = None, end: bool = True) -> DataFrame:
    """`docs` with `ids`, the SentencePiece ids of their `text`, as the library gives them.

    `model` is a model file on the driver, by default piece_bpe_32k.model in the folder that the
    environment variable TOKENIZER_DIR names. With `end`, the end id closes every text. Null counts
    as empty and has no other ids. Other columns stay; a column named `ids` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))
    tables: list[ChunkTable] = []

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        if not tables:
            tables.append(ChunkTable(shared.value, end))
        counts, found = np.zeros(batch.num_rows, np.int64), []
        for rows, chunks in _parts(batch.column("text")):
            size, ids = tables[0].look_up(chunks)
            np.add.at(counts, rows, size)
            found.append(ids)
        offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))]

    return append(docs, run, "ids array<int>")


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Chunks of all texts in order with the row of each, about PART at a time; "" closes a text."""
    rows, sizes, held = [], [], []
    for row, value in enumerate(texts):
        text = value.as_py()
        marked = MARK + text.replace(" ", MARK) if text else ""
        found = chain((match[0] for match in CHUNK.finditer(marked)) if len(marked) > PART else CHUNK.findall(marked),
                      [""])
        while part := list(islice(found, PART)):
            rows.append(row)
            sizes.append(len(part))
            held += part
            if len(held) >= PART:
                yield np.repeat(rows, sizes), held
                rows, sizes, held = [], [], []
    yield np.repeat(np.array(rows, np.int64), sizes), held


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """`encoded` with `decoded`, the text of its `ids` as the library gives it (null: null).

    Other columns stay; a column named `decoded` is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(model))
    models: list[SentencePieceProcessor] = []

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        if not models:
            models.append(SentencePieceProcessor(model_proto=shared.value))
        ids = batch.column("ids")
        sizes = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        texts: list[str | None] = []
        while len(texts) < len(ids):
            low = len(texts)
            before = sizes[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(sizes, before + PART)))
            texts += [None if row is None else models[0].decode(row) for row in ids.slice(low, high - low).to_pylist()]
        return [pa.array(texts, pa.string())]

    return append(encoded, run, "decoded string")


def piece_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of its ids, and digests of the ids and of the text they give back."""
    docs = Inputs(spark, folder).table("documents").select("doc_id", "text")
    found = decode(encode(docs).drop("text"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
