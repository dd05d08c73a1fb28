import numpy as np

from helpdesk_lake.llm import embeddings


def test_links_match_all_pairs(spark):
    make = np.random.default_rng(3)
    centres = make.normal(size=(40, 16))
    vectors = [(centres[k % 40] + make.normal(size=16) * (0.02 * (k % 12))).tolist() for k in range(400)]
    rows = [(k, v, k % 3) for k, v in enumerate(vectors)] + [
        (1000, vectors[0], 0), (1001, vectors[0], None), (1002, None, 0), (1003, [0.0] * 16, 0), (1004, [None] + [1.0] * 15, 0),
        (1005, [float("nan")] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    usable = [(i, np.array(v) / np.linalg.norm(v), g) for i, v, g in rows[:401]]
    near = {i: [j for j, w, h in usable if j != i and g == h and v @ w >= 0.93] for i, v, g in usable}
    root = {r[0]: r[0] for r in rows}
    for i, found in near.items():
        for j in found:
            low, high = sorted((root[i], root[j]))
            root = {k: low if r == high else r for k, r in root.items()}
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(frame).collect()}
    assert len(got) == len(rows)
    expected = sum(map(len, near.values()))
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * expected
    assert all(r["n_links"] <= len(near.get(i, [])) for i, r in got.items())
    assert sum(got[i]["component_id"] != root[i] for i in got) <= 4
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0
