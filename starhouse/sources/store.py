"""Versioned star storage: a load is accepted whole or not at all.

Each accepted load writes its tables under a fresh version folder and then
appends one row per table to a commit log (itself a Parquet table).  Readers
follow the commit log, so a load that fails halfway leaves only an unreferenced
folder and the previous version stays current.  No table is overwritten while a
plan reads it.  One writer at a time.

A version can hold tables by reference: ``adopt`` takes over tables stored elsewhere,
and ``keep`` carries unchanged tables of the current version forward.  A load that is
refused leaves its findings (such as the constraints it would break) in a refusal log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starhouse.schema import Star

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)
STAR_TABLES = ("dim_location", "dim_platform", "dim_device", "dim_date", "fact_usage")


class StarStore:
    """A folder holding committed versions of a star and any side tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"
        self.refusals_path = f"{self.root}/_refusals"

    def _commits(self) -> DataFrame | None:
        return self._records(self.commits_path)

    def _records(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def latest_version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.agg(F.max("version")).first()[0]

    def labels(self) -> DataFrame | None:
        """Every committed version with its label (one row per version)."""
        commits = self._commits()
        if commits is None:
            return None
        return commits.select("version", "label").distinct()

    def table_paths(self, name: str) -> list[str]:
        """Paths of every committed copy of table ``name``, oldest version first."""
        commits = self._commits()
        if commits is None:
            return []
        rows = commits.where(F.col("table_name") == name).orderBy("version").select("path").collect()
        return [r["path"] for r in rows]

    def has_label(self, label: str) -> bool:
        commits = self._commits()
        return commits is not None and commits.where(F.col("label") == label).limit(1).count() > 0

    def paths(self, version: int | None = None) -> dict[str, str]:
        commits = self._commits()
        if commits is None:
            return {}
        version = self.latest_version() if version is None else version
        rows = commits.where(F.col("version") == version).select("table_name", "path").collect()
        return {r["table_name"]: r["path"] for r in rows}

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.paths(version)[name])

    def read_star(self, version: int | None = None) -> Star:
        paths = self.paths(version)
        return Star.from_tables({name: self.spark.read.parquet(paths[name]) for name in STAR_TABLES})

    def begin(self) -> "PendingVersion":
        """Start a new version; its tables stay invisible until :meth:`PendingVersion.commit`."""
        current = self.latest_version()
        version = 1 if current is None else current + 1
        return PendingVersion(self, version, f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}")

    def commit(self, tables: dict[str, DataFrame], label: str = "") -> int:
        """Write ``tables`` under a new version and record it; nothing shows unless all succeed."""
        pending = self.begin()
        for name, df in tables.items():
            pending.write(name, df)
        return pending.commit(label)

    def adopt(self, paths: dict[str, str], label: str = "") -> int:
        """Make tables that are stored elsewhere the next version, without copying them."""
        pending = self.begin()
        pending.written.update(paths)
        return pending.commit(label)

    def refused(self, label: str) -> dict[str, DataFrame]:
        """What the refused load ``label`` left behind, by table name."""
        records = self._records(self.refusals_path)
        rows = [] if records is None else records.where(F.col("label") == label).select("table_name", "path").collect()
        return {r["table_name"]: self.spark.read.parquet(r["path"]) for r in rows}

    def _record(self, rows: list[tuple], path: str) -> None:
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(path)


class PendingVersion:
    """Tables written for one version of a store, not yet committed."""

    def __init__(self, store: StarStore, version: int, folder: str):
        self.store = store
        self.version = version
        self.folder = folder
        self.written: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet table ``name`` of this version and return it read back."""
        path = f"{self.folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self.written[name] = path
        return self.store.spark.read.parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as CSV with a header (fields quoted where needed)."""
        path = f"{self.folder}/{name}"
        from starhouse.sources.csv_files import CSV_OPTIONS

        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        self.written[name] = path
        return path

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(self.written[name])

    def keep(self, *names: str) -> None:
        """Carry tables of the current version forward as they are."""
        current = self.store.paths()
        self.written.update({name: current[name] for name in names})

    def commit(self, label: str = "") -> int:
        """Make every written table visible at once by appending the version to the commit log."""
        self.store._record([(self.version, name, path, label) for name, path in self.written.items()], self.store.commits_path)
        return self.version

    def refuse(self, label: str, *names: str) -> None:
        """Give the version up; only the tables ``names`` stay readable, through :meth:`StarStore.refused`."""
        self.store._record([(self.version, name, self.written[name], label) for name in names], self.store.refusals_path)
