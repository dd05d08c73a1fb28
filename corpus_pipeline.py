"""Clean a text corpus and mix it for training, stage by stage.

Each stage takes all documents that the one before kept, as they were written to Parquet, and
returns documents with the same columns; the last adds how often the mix takes each of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.llm import decontamination, lines, mixing, similar, toxicity
from helpdesk_lake.session import Inputs, shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones doesn't call toxic."""
    model = toxicity.train(docs, Inputs(spark, sf_dir).table("labels").where(~toxicity.held_out()))
    scored = toxicity.score(docs.withColumnRenamed("score", "own_score"), model).where("score < 0.5")
    return scored.drop("score").withColumnRenamed("own_score", "score").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that occur earlier, exactly or with one character changed."""
    return lines.remove_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return similar.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, Inputs(spark, sf_dir).table("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with their number of copies."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`; results stay in the shared folder."""
    docs = Inputs(spark, sf_dir).table("documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
