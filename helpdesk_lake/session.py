"""Session helpers: the shared work folder and the input tables of a job."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from helpdesk_lake.sources.tables import TableStore

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    Read from `spark.checkpoint.dir`. Only a local-mode session without that
    setting gets a fresh temporary folder of its own; a cluster must name one.
    """
    folder = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="helpdesk-lake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() writes to the shared folder."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh table store for one job run, inside the shared folder."""
    ensure_checkpoint_dir(spark)
    return TableStore(spark, f"{shared_folder(spark)}/helpdesk_lake/{label}-{uuid.uuid4().hex}")


@dataclass
class Inputs:
    """The ticket tables of one folder, read lazily (Parquet, pruned on use)."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def pages(self) -> DataFrame:
        return self.table("ticket_pages")

    @property
    def feed(self) -> DataFrame:
        return self.table("ticket_feed")

    @property
    def bronze(self) -> DataFrame:
        return self.table("bronze_tickets")

    @property
    def directory(self) -> DataFrame:
        return self.table("people_directory")
