"""Count tokens under a unigram model, sharing work between words with equal beginnings.

Texts are cut into pre-tokens. The distinct ones are visited in the order of a trie, so the best
segmentation of a shared prefix is computed once and reused by every word that continues it.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.llm.rows import append
from helpdesk_lake.session import Inputs

#: How texts are cut before tokens are looked up: contractions, words, numbers, signs, white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens held at a time and counts remembered at a time, which only bound memory.
PART, REMEMBERED = 1 << 18, 400_000


def unigram_scores(path: str) -> dict[bytes, float]:
    """Log-probability of each token of a rank file, by Zipf's law over the ranks.

    Single bytes, the fallback for everything else, count as the rarest tokens.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    total = math.log(sum(1 / (r + 1) for r in range(len(ranks))))
    return {token: -math.log((rank if len(token) > 1 else len(ranks)) + 1) - total for token, rank in ranks.items()}


def segment_counts(words: Iterable[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """Number of tokens in the most probable segmentation of each word (the fewest on ties)."""
    longest = max(map(len, scores))
    best, before, counts = [(0.0, 0)], b"", {}
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top = None
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    value, tokens = best[start]
                    here = (value + score, tokens - 1)
                    if top is None or here > top:
                        top = here
            best.append(top)
        counts[word] = -best[len(word)][1]
        before = word
    return counts


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`docs` with `n_tokens` and `n_pretokens` of their `text`.

    `vocabulary` is a token rank file; the default is the file byte_bpe_50k.tiktoken in the folder
    that the environment variable TOKENIZER_DIR names. It must hold every single byte. Null and
    empty texts have no tokens. Other columns stay; columns named like a result are replaced.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    scores = docs.sparkSession.sparkContext.broadcast(unigram_scores(path))
    known: dict[str, int] = {}

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        totals = [[0, 0] for _ in range(batch.num_rows)]
        held: list[tuple[int, list[str]]] = []
        size = 0
        for row, value in enumerate(batch.column("text")):
            for found in _cut(value.as_py() or ""):
                held.append((row, found))
                size += len(found)
                if size >= PART:
                    _settle(held, totals, known, scores.value)
                    size = 0
        _settle(held, totals, known, scores.value)
        return [pa.array([t[k] for t in totals], pa.int64()) for k in (0, 1)]

    return append(docs, run, "n_tokens bigint, n_pretokens bigint")


def _cut(text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text, at most PART at a time."""
    found = (match[0] for match in regex.finditer(PRE_TOKEN, text)) if len(text) > PART else iter(
        regex.findall(PRE_TOKEN, text))
    while part := list(islice(found, PART)):
        yield part


def _settle(held: list[tuple[int, list[str]]], totals: list[list[int]], known: dict[str, int],
            scores: dict[bytes, float]) -> None:
    """Add the token counts of the held pre-tokens to their rows; new ones go through the trie together."""
    if len(known) > REMEMBERED:
        known.clear()
    if fresh := set().union(*(found for _, found in held)) - known.keys():
        known.update((word.decode(), n) for word, n in segment_counts([f.encode() for f in fresh], scores).items())
    for row, found in held:
        totals[row][0] += sum(map(known.__getitem__, found))
        totals[row][1] += len(found)
    held.clear()


def token_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and pre-tokens of every document."""
    return count_tokens(Inputs(spark, folder).table("documents").select("doc_id", "text"))
