"""Score texts for toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A text is cut into
short windows; each is compressed with both dictionaries, and the bytes that the toxic one saves
say how toxic the window reads. Thresholds on those savings, calibrated on labelled texts, turn
them into one probability per text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.rows import append
from helpdesk_lake.session import Inputs, ensure_checkpoint_dir

#: Characters of the segments that dictionaries are made of.
SEGMENT = 5
#: Every window starts with a line that both dictionaries hold. It pays the format's fixed cost of
#: a first match, so that each further match counts in full.
OPENING = b"\x01 a window of text begins here: "
#: Bytes saved in a window from which it counts towards each of the thresholds.
THRESHOLDS = (2, 4, 6)
_WINDOW = re.compile(rb"\S.{0,57}(?=\s)|\S{1,58}", re.S)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Dictionary contents of both classes, and weights of the window statistics (none: all score 0)."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None


def segments(text: str) -> set[str]:
    """Distinct segments of the words of a text, each word between spaces."""
    return {word[i:i + SEGMENT] for word in (f" {w} " for w in set(_WORD.findall(text.lower())))
            for i in range(len(word) - SEGMENT + 1)}


def typical_segments(texts: DataFrame, most: int) -> tuple[list[str], list[str]]:
    """Segments that occur in far more texts of one class than chance allows, strongest first.

    Ordinary trainers pick what is frequent in a class, which both classes mostly share; here the
    excess over the other class ranks the segments.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
                found[toxic.as_py()].update(segments(text.as_py()))
        names = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()),
                                          *(pa.array([c[n] for n in names], pa.int64()) for c in found)],
                                         ["segment", "in_ordinary", "in_toxic"])

    n = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    sums = (texts.mapInArrow(count, "segment string, in_ordinary bigint, in_toxic bigint")
            .groupBy("segment").agg(F.sum("in_ordinary").alias("o"), F.sum("in_toxic").alias("t")))
    share = (F.col("o") + F.col("t")) / float(n[0] + n[1])
    expected = share * n[1]
    excess = (F.col("t") - expected) / F.sqrt(expected * (1 - share) * n[0] / float(n[0] + n[1]) + 1e-9)
    scored = sums.where("o + t >= 3").select("segment", excess.alias("excess"))
    chosen = []
    for order, sign in ((F.desc("excess"), 1), (F.asc("excess"), -1)):
        top = [(sign * r["excess"], r["segment"]) for r in scored.orderBy(order, "segment").limit(most).collect()]
        chosen.append([s for x, s in top if x >= max(4.0, 0.3 * top[0][0])])
    return chosen[0], chosen[1]


def least_phrases(batch: pa.RecordBatch) -> list[pa.Array]:
    """The smallest of two hashes over three words in a row: mostly equal for near copies, seldom for others."""
    found = []
    for text in batch.column("text"):
        words = text.as_py().split()
        phrases = [" ".join(words[i:i + 3]).encode() for i in range(max(1, len(words) - 2))]
        found.append((min(map(zlib.crc32, phrases)), min(zlib.crc32(p, 1) for p in phrases)))
    return [pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)]


def dictionary(parts: list[str]) -> bytes:
    """Dictionary content: overlapping segments joined to words, the strongest last (cheapest to cite)."""
    left, joined = dict.fromkeys(parts), []
    while left:
        text = next(iter(left))
        del left[text]
        while near := next((s for s in left if s[:-1] == text[1 - SEGMENT:] or s[1:] == text[:SEGMENT - 1]), None):
            del left[near]
            text = text + near[-1] if near[:-1] == text[1 - SEGMENT:] else near[0] + text
        joined.append(text)
    return "".join(reversed(joined)).encode() + OPENING


class Windows:
    """Compresses windows with both dictionaries and sums up what the toxic one saves."""

    def __init__(self, model: ToxicityModel):
        options = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, min_match=5, hash_log=12, chain_log=6, window_log=11,
            write_content_size=False)
        self._toxic, self._ordinary = (self._compressor(c, options) for c in (model.toxic, model.ordinary))

    @staticmethod
    def _compressor(content: bytes, options: zstandard.ZstdCompressionParameters) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=options)
        return zstandard.ZstdCompressor(dict_data=known, compression_params=options)

    def statistics(self, text: str) -> list[float]:
        """Mean and highest saving of a text's windows, and the share at or above each threshold."""
        toxic, ordinary = self._toxic.compress, self._ordinary.compress
        saved = Counter(len(ordinary(window)) - len(toxic(window))
                        for window in (OPENING + part[0] for part in _WINDOW.finditer(text.lower().encode())))
        count = max(1, saved.total())
        return [sum(s * n for s, n in saved.items()) / count, max(saved, default=0),
                *(sum(n for s, n in saved.items() if s >= least) / count for least in THRESHOLDS)]


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight pull to zero; features are scaled inside."""
    scale = features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(features)), features / scale])
    weights = np.zeros(x.shape[1])
    pull = np.diag([1e-6] + [0.05] * features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + pull, x.T @ (toxic - p) - pull @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights / np.append(1.0, scale)


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, most_segments: int = 400) -> ToxicityModel:
    """Fit a model on labelled documents.

    `labels` has `doc_id` and `toxic` (0 or 1; other rows are ignored). At most `sample` toxic and
    twice as many ordinary documents are used, chosen by a hash of their id. A text with both labels is
    toxic. Without labelled
    texts of both classes the model scores everything 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for k, n in ((1, sample), (0, 2 * sample))]
    texts = (docs.select("doc_id", "text").where("length(text) > 0")
             .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")))
    texts = append(texts, least_phrases, "first bigint, second bigint")
    for least in ("first", "second"):  # near copies would pass one text's own words off as typical of its class
        texts = texts.dropDuplicates([least, "toxic"])
    texts = texts.checkpoint()
    if texts.select("toxic").distinct().count() < 2:
        return ToxicityModel(OPENING, OPENING, None)
    toxic, ordinary = map(dictionary, typical_segments(texts, most_segments))
    model = ToxicityModel(toxic, ordinary, None)

    def measure(batch: pa.RecordBatch) -> list[pa.Array]:
        windows = Windows(model)
        return [pa.array([windows.statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))]

    rows = append(texts, measure, "features array<double>").select("features", "toxic").collect()
    model.weights = fit_weights(np.array([r["features"] for r in rows]), np.array([r["toxic"] for r in rows], float))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `score`, the probability from 0 to 1 that the whole `text` is toxic.

    Null and empty texts score like a text without any toxic window. Other columns stay; an
    earlier `score` is replaced.
    """
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        if model.weights is None:
            return [pa.array(np.zeros(batch.num_rows))]
        windows = Windows(model)
        found = np.array([windows.statistics(t.as_py() or "") for t in batch.column("text")])
        margin = model.weights[0] + found @ model.weights[1:]
        return [pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))]

    return append(docs, run, "score double")


def held_out(doc_id: str = "doc_id"):
    """Every fifth document by checksum of its id, kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled documents that are not held out."""
    tables = Inputs(spark, folder)
    docs = tables.table("documents").select("doc_id", "text")
    model = train(docs, tables.table("labels").where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
