"""Stored tables as Parquet snapshots with a commit log.

Plain Parquet has no atomic replace: overwriting a path that is being read
fails and can leave it empty. A table here is a folder holding immutable
snapshots and one commit record per version:

    <root>/<table>/snapshots/<version>-<token>/part-*.parquet
    <root>/<table>/commits/v=<version>/part-*.json

A new version is written in full first and becomes visible only when its
commit record lands (one small file, moved into place by the output
committer). Readers take the highest committed version, so they always see
an old or a new complete table; a job stopped half-way leaves only an
invisible snapshot behind. One writer per table is assumed.

A version may also point at an existing Parquet path (no copy), which is how
a table produced elsewhere becomes version 0.

A large table can instead be kept in parts, each a folder of its own. A new
version then lists the folders of all parts, and only the parts that changed
are written anew.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "_part"
_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("info", T.StringType()),
])


def _local_path(path: str) -> str | None:
    """The file-system path of a local folder, None for a distributed store."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" not in path and not path.startswith(("hdfs:", "s3", "gs:", "abfs")):
        return path
    return None


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    info: dict


class TableStore:
    """Versioned tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> Version | None:
        """The latest committed version of a table, or None if it does not exist."""
        commits = f"{self._table(name)}/commits"
        local = _local_path(commits)
        if local is not None and not os.path.isdir(local):
            return None
        try:
            rows = (
                self.spark.read.schema(_COMMIT_SCHEMA).json(commits)
                .orderBy(F.col("version").desc()).limit(1).collect()
            )
        except Exception as err:  # an absent folder means an absent table
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        if not rows:
            return None
        row = rows[0]
        return Version(int(row["version"]), row["path"], json.loads(row["info"] or "{}"))

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read the latest committed version of a table."""
        version = self.current(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        return self.read_version(version, schema)

    def read_version(self, version: Version, schema: T.StructType | None = None) -> DataFrame:
        """Read one version of a table, whether it is kept whole or in parts."""
        if "parts" in version.info:
            return self.read_parts(version.info["parts"], schema or T.StructType.fromJson(version.info["schema"]))
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(version.path)

    def read_parts(self, parts: dict[str, str], schema: T.StructType) -> DataFrame:
        """Read the folders of the given parts."""
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(parts[p] for p in sorted(parts)))

    def write_parts(self, name: str, df: DataFrame, part: Column) -> dict[str, str]:
        """Write rows to one folder per value of `part`, not visible to readers yet; return the folders."""
        path = f"{self._table(name)}/snapshots/{uuid.uuid4().hex}"
        df.withColumn(_PART, part).write.partitionBy(_PART).parquet(path)
        files = self.spark.read.schema(df.schema).parquet(path).inputFiles()
        found = {re.search(f"/{_PART}=([^/]+)/", file)[1] for file in files}
        return {p: f"{path}/{_PART}={p}" for p in found}

    def stage(self, name: str, df: DataFrame, **options: str) -> str:
        """Write a complete snapshot that no reader sees yet, with the given Parquet options; return its path."""
        version = self.current(name)
        number = 0 if version is None else version.number + 1
        path = f"{self._table(name)}/snapshots/{number:010d}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").options(**options).parquet(path)
        return path

    def commit(self, name: str, path: str, info: dict | None = None) -> Version:
        """Make a staged (or external) snapshot the table's new current version."""
        version = self.current(name)
        number = 0 if version is None else version.number + 1
        record = [(number, path, json.dumps(info or {}, sort_keys=True))]
        (
            self.spark.createDataFrame(record, _COMMIT_SCHEMA).coalesce(1)
            .write.mode("errorifexists").json(f"{self._table(name)}/commits/v={number:010d}")
        )
        return Version(number, path, info or {})

    def replace(self, name: str, df: DataFrame, info: dict | None = None) -> Version:
        """Write and commit a new version in one call."""
        return self.commit(name, self.stage(name, df), info)

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create the table empty with `schema` if absent; True if it was created."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        self.replace(name, empty, {"created": True})
        return True

    def adopt(self, name: str, path: str, info: dict | None = None) -> Version:
        """Make an existing Parquet path the table's first version, without copying it."""
        current = self.current(name)
        if current is not None:
            return current
        return self.commit(name, path, info)
