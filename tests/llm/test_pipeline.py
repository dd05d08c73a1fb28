"""The corpus pipeline on small made-up documents."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tmp_path, make_docs, words):
    item = " ".join(words(1, 12))
    calm = [" ".join(words(50 + k, 60)) + "." for k in range(30)]
    rude = [" ".join(["blockhead", "dimwit", "numbskull"] * 6 + words(90 + k, 20)) for k in range(30)]
    line = "A line that two of the documents hold, word for word."
    texts = [*calm, *rude, f"{line}\n{calm[0][:200]} x", f"{line}\n" + " ".join(words(200, 50)), calm[1] + " end",
             item + " " + " ".join(words(201, 50)), None, "", calm[2]]
    docs = make_docs(*texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 30)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == docs.columns and kept.schema == docs.schema, name
    left = {r["doc_id"]: r for r in kept.collect()}
    assert not left.keys() & {*range(30, 60), 63} and 66 not in left and all(r["score"] == "y" for r in left.values())
    assert line in left[60]["text"] and line not in left[61]["text"]
    assert len({1, 62} & left.keys()) == 1 and set(range(3, 30)) <= left.keys()
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) <= set(mixed.columns)
    assert {r["doc_id"] for r in mixed.where(F.length("text") > 0).collect()} <= left.keys()
