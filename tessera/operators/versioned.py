"""A Parquet table kept as immutable data batches plus a commit log.

Plain Parquet folders cannot truncate, replace or append atomically, and a
job stopped halfway leaves partial files behind. Here each write puts its
rows in a new batch folder and only then appends one small commit record
(one JSON file per version). Readers list the commit log and read only
committed batches, so:

* an interrupted write is invisible (its batch has no commit) and can simply
  be run again;
* overwrite and truncate are one commit each, and earlier versions stay
  readable by version number until their batches are removed;
* each commit can carry metadata, such as which staged files it loaded,
  which makes "load each file once" checks atomic with the data.

Only the commit records (one per write, not per row) are read on the driver.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

APPEND = "append"
REPLACE = "replace"


@dataclass(frozen=True)
class Commit:
    version: int
    kind: str
    batch: str | None
    schema: str
    info: str


class VersionedTable:
    """A table at ``path`` whose versions are listed in ``<path>/_log``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._cached: list[Commit] | None = None

    # -- commit log ---------------------------------------------------------
    def commits(self) -> list[Commit]:
        """The commit log, read once per instance and extended by its own commits.

        Call ``refresh`` to see commits other writers made since.
        """
        if self._cached is None:
            try:
                rows = self.spark.read.schema(
                    "version long, kind string, batch string, schema string, info string"
                ).json(f"{self.path}/_log/*").collect()
            except AnalysisException:
                rows = []
            self._cached = sorted((Commit(r.version, r.kind, r.batch, r.schema, r.info)
                                   for r in rows), key=lambda c: c.version)
        return list(self._cached)

    def refresh(self) -> None:
        self._cached = None

    def version(self) -> int:
        commits = self.commits()
        return commits[-1].version if commits else 0

    def _commit(self, kind: str, batch: str | None, schema: StructType, info: dict) -> int:
        version = self.version() + 1
        record = [(version, kind, batch, schema.json(), json.dumps(info, sort_keys=True))]
        # mode "error" fails if another writer took this version first.
        try:
            (self.spark.createDataFrame(
                record, "version long, kind string, batch string, schema string, info string")
             .coalesce(1).write.mode("error").json(f"{self.path}/_log/{version:012d}"))
        except AnalysisException:
            self.refresh()
            raise
        self._cached = self.commits() + [Commit(*record[0])]
        return version

    # -- writes -------------------------------------------------------------
    def _write_batch(self, df: DataFrame) -> str:
        batch = f"batch-{uuid.uuid4().hex}"
        df.write.mode("error").parquet(f"{self.path}/data/{batch}")
        return batch

    def create(self, schema: StructType, info: dict | None = None) -> int:
        """Create or replace the table as empty with ``schema``."""
        return self._commit(REPLACE, None, schema, info or {"op": "create"})

    def append(self, df: DataFrame, info: dict | None = None) -> int:
        batch = self._write_batch(df)
        return self._commit(APPEND, batch, df.schema, info or {"op": "append"})

    def overwrite(self, df: DataFrame, info: dict | None = None) -> int:
        batch = self._write_batch(df)
        return self._commit(REPLACE, batch, df.schema, info or {"op": "overwrite"})

    def truncate(self, info: dict | None = None) -> int:
        """Remove every row, keeping the schema; the table stays readable."""
        commits = self.commits()
        if not commits:
            raise ValueError(f"table {self.path} does not exist")
        return self._commit(REPLACE, None, StructType.fromJson(json.loads(commits[-1].schema)),
                            info or {"op": "truncate"})

    # -- reads --------------------------------------------------------------
    def live_commits(self, version: int | None = None) -> list[Commit]:
        """Commits that make up the table at ``version``: from the last replace on."""
        commits = [c for c in self.commits() if version is None or c.version <= version]
        if not commits:
            raise ValueError(f"table {self.path} has no version {version}")
        start = max(i for i, c in enumerate(commits) if c.kind == REPLACE) \
            if any(c.kind == REPLACE for c in commits) else 0
        return commits[start:]

    def read(self, version: int | None = None,
             keep: Callable[[dict], bool] | None = None) -> DataFrame:
        """Rows of the table at ``version``; ``keep`` selects batches by commit metadata."""
        live = self.live_commits(version)
        schema = StructType.fromJson(json.loads(live[-1].schema))
        paths = [f"{self.path}/data/{c.batch}" for c in live
                 if c.batch and (keep is None or keep(json.loads(c.info)))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def infos(self, version: int | None = None) -> list[dict]:
        """Metadata of the live commits, oldest first."""
        return [json.loads(c.info) for c in self.live_commits(version)]
