"""Stored tables that change by whole committed versions.

A store is a folder with one sub-folder per table, which holds a folder for every write, and a
commit log (``_commits``): one small JSON file per committed version, appended by a Spark
write, that names the folder of each table. A version counts only once its record exists, so a
job that stops half way leaves folders that nobody reads, and the next attempt writes its own.
All tables written in one step share the version number and become visible together.

This gives the merge jobs idempotent, restartable writes on any shared file system
without a table-format library.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Versions that stay readable after a newer one is committed.
KEPT_VERSIONS = 1


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[int, dict[str, str]] = {}  # by this object, which may remove them again

    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _record(self, version: int | None = None) -> tuple[int, dict[str, str]]:
        """A committed version, by default the last, and its tables' folders; version 0 if there is none."""
        try:
            log = self.spark.read.schema("version long, tables map<string,string>").json(self._commits())
        except AnalysisException:
            return 0, {}
        row = (log if version is None else log.where(F.col("version") == version)).orderBy(F.col("version").desc()).first()
        return (row["version"], row["tables"]) if row else (0, {})

    def latest_version(self) -> int:
        """The last committed version, or 0 when nothing is committed."""
        return self._record()[0]

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """Table ``name`` as of ``version`` (default: the last committed one)."""
        _, tables = self._record(version)
        return self.spark.read.parquet(f"{self.root}/{tables[name]}") if tables else None

    def write(self, name: str, df: DataFrame, version: int) -> None:
        """Write the table for a version that is not committed yet."""
        folder = f"{name}/v{version}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.root}/{folder}")
        self._written.setdefault(version, {})[name] = folder

    def commit(self, version: int) -> None:
        """Make every table written for ``version`` visible, and remove what this object wrote for
        versions before the last ``KEPT_VERSIONS``."""
        rec = self.spark.createDataFrame([(version, self._written[version])], "version long, tables map<string,string>")
        rec.coalesce(1).write.mode("append").json(self._commits())
        for old in [v for v in self._written if v < version - KEPT_VERSIONS]:
            for folder in self._written.pop(old).values():
                self._remove(f"{self.root}/{folder}")

    def _remove(self, path: str) -> None:
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
