"""Vector codes and whitening on small made-up vectors, compared with plain numpy."""

import numpy as np
import pytest

from helpdesk_lake.llm import codes, whitening

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string, n string"


@pytest.fixture(scope="module")
def vectors(spark):
    make = np.random.default_rng(8)
    centres = make.normal(size=(12, 16))
    values = [(centres[k % 12] * (k % 3 > 0) + 0.1 * make.normal(size=16)).tolist() for k in range(700)]
    values[50:150] = [values[3]] * 100
    rows = [(1000 - k, v, k % 4 or None, "x", "y") for k, v in enumerate(values)]
    odd = [None, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 8, [1e9] * 16]
    frame = spark.createDataFrame(rows + [(k, v, 1, "x", "y") for k, v in enumerate(odd)], SCHEMA)
    return frame.repartition(5), rows


def test_codes_match_all_distances(vectors):
    frame, rows = vectors
    rows = sorted(rows)
    points = np.floor(4096 * np.array([r[1] for r in rows])).astype(np.int64).reshape(len(rows), 8, 2)
    books = points[:16].swapaxes(0, 1).copy()
    for _ in range(7):
        distance = ((points[:, :, None] - books) ** 2).sum(-1)
        chosen, final = distance.argmin(2), books.copy()
        for part, entry in np.ndindex(8, 16):
            if (mine := chosen[:, part] == entry).any():
                books[part, entry] = points[mine, part].sum(0) // mine.sum()
    found, entries = codes.compress(frame)
    assert (entries == final).all()
    got = {r["vec_id"]: (r["code"], r["error"], r["label"], r["n"]) for r in found.collect()}
    assert got == {r[0]: (bytes(c.tolist()).hex(), int(e), r[2], "y")
                   for r, c, e in zip(rows, chosen, distance.min(2).sum(1), strict=True)}


def test_codes_of_few_or_no_vectors(vectors):
    frame, _ = vectors
    found, entries = codes.compress(frame.where("vec_id in (600, 601)"))
    assert entries.shape == (8, 2, 2) and [r["error"] for r in found.collect()] == [0, 0]
    assert codes.compress(frame.limit(0))[0].count() == 0


def test_whitening_matches_numpy(vectors):
    frame, rows = vectors
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = {r["vec_id"]: r for r in whitening.whiten(frame, 5).collect()}
    assert len(got) == n
    signs = np.sign(np.array(got[rows[0][0]]["whitened"]) * expected[0])
    for row, components, distance in zip(rows, expected, ((n * x - sums) ** 2).sum(1).tolist(), strict=True):
        found = got[row[0]]
        assert np.allclose(np.array(found["whitened"]) * signs, components, atol=1e-9)
        assert found["deviation"] == distance and found["n"] == n and found["code"] == "x"
    assert np.allclose(found["explained"], values[::-1][:5] / values.sum(), rtol=1e-9)
    assert found["identity_error"] < 1e-9


def test_whitening_without_variance(vectors):
    frame, rows = vectors
    same = whitening.whiten(frame.where("vec_id between 851 and 950")).collect()
    assert len(same) == 100 and all(r["whitened"] == [] and r["deviation"] == 0 for r in same)
    assert whitening.whiten(frame.limit(0)).count() == 0
