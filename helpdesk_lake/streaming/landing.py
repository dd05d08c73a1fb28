"""Idempotent landing of micro-batches and the shared stream driver."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpdesk_lake.sources.tables import TableStore

#: Files that a micro-batch takes at least, so that bronze is updated while input is left.
MIN_FILES = 16
#: Micro-batches that waiting files are dealt to at most, unless a caller sets their size. Each one syncs its runs
#: from all that landed for them, so a long run would be read ever more often if there were more with more files.
MAX_BATCHES = 4


class LandedBatches:
    """Micro-batches written under `<root>/<name>/batch=<id>`; a replayed batch overwrites itself."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType):
        self.store = store
        self.path = f"{store.root}/{name}"
        self.schema = schema

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch, one folder per run, so that a run is read without the others."""
        batch.write.mode("overwrite").partitionBy("sync_id").parquet(self._folder(batch_id))

    def runs(self, batch_id: int) -> list[int]:
        """The runs that a landed batch holds rows of."""
        files = self.store.spark.read.schema(self.schema).parquet(self._folder(batch_id)).inputFiles()
        return sorted({int(re.search("/sync_id=([^/]+)/", file)[1]) for file in files})

    def read(self, runs: list[int]) -> DataFrame:
        """All rows landed for the given runs."""
        landed = self.store.spark.read.schema(self.schema).parquet(self.path)
        return landed.where(F.col("sync_id").isin(runs)).select(*self.schema.names)


def file_stream(spark: SparkSession, folder: str, file_glob: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of `folder` matching `file_glob`, oldest first; a match may be a folder of files too."""
    # In braces, a plain name is a pattern as well, which a stream takes for files and folders alike.
    path = f"{folder.rstrip('/')}/{{{file_glob}}}"
    waiting = spark.read.parquet(path)
    max_files = max_files or max(MIN_FILES, -(-len(waiting.inputFiles()) // MAX_BATCHES))
    return spark.readStream.schema(waiting.schema).option("maxFilesPerTrigger", max_files).parquet(path)


def run_stream(spark: SparkSession, source: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str, max_files: int | None = None) -> None:
    """Drive `handler` over all available input, then stop (restartable from `checkpoint`)."""
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
