"""A versioned table folder with all-or-nothing publication.

Parquet files cannot be updated in place, and overwriting a table that is being
read fails.  Each commit therefore writes every changed table to a new version
folder and then writes one small manifest that names the versions of all tables.
A reader only trusts versions that a manifest names, so a commit that fails half
way, at whatever step, leaves the previous state visible and can be tried again.  Extra key/value pairs (a stream offset,
a cursor, a fired flag, a ledger entry) travel in the same manifest and so are
committed together with the data.

Layout under ``root``::

    data/<table>/v=<n>-<attempt>/part-*.parquet
    _manifest/v=<n>/attempt=<id>/part-*.json      one row per table: table, path, meta

Version numbers only grow.  A store has one writer at a time: should two publish the same
version, the first manifest counts and the other writer gets an error.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "table string, path string, meta string"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading -------------------------------------------------------------
    def _manifests(self) -> DataFrame | None:
        try:
            manifests = self.spark.read.schema(MANIFEST_SCHEMA + ", v long, attempt string").json(f"{self.root}/_manifest")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return manifests.select("*", F.col("_metadata.file_modification_time").alias("written"))

    def version(self) -> int | None:
        """The latest published version, or None before the first commit."""
        manifests = self._manifests()
        if manifests is None:
            return None
        row = manifests.agg(F.max("v").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def manifest(self, version: int | None = None) -> dict:
        """``{"tables": {name: [paths]}, "meta": {...}, "attempt": id}`` of a published version."""
        version = self.version() if version is None else version
        if version is None:
            return {"tables": {}, "meta": {}, "attempt": None}
        rows = self._manifests().where(F.col("v") == version).collect()
        first = min(((r["written"], r["attempt"]) for r in rows), default=None)
        rows = [r for r in rows if (r["written"], r["attempt"]) == first]
        tables: dict[str, list[str]] = {}
        for r in sorted(rows, key=lambda r: (r["table"], r["path"] or "")):
            if r["table"] != "_meta":
                tables.setdefault(r["table"], []).append(r["path"])
        meta = {}
        for r in rows:
            if r["meta"]:
                meta.update(json.loads(r["meta"]))
        return {"tables": tables, "meta": meta, "attempt": first and first[1]}

    def meta(self) -> dict:
        return self.manifest()["meta"]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        paths = self.manifest(version)["tables"][table]
        return self.spark.read.parquet(*paths)

    def tables(self) -> list[str]:
        return sorted(self.manifest()["tables"])

    # -- writing -------------------------------------------------------------
    def commit(self, tables: dict[str, DataFrame] | None = None, meta: dict | None = None,
               appends: dict[str, DataFrame] | None = None, partition_by: dict[str, list[str]] | None = None,
               options: dict[str, dict] | None = None) -> int:
        """Write a new version and publish it with ``meta``.

        ``tables`` replace whole tables, ``appends`` add files to a table (a
        stream sink); tables not named stay as they were.  Returns the version.
        """
        previous = self.version()
        current = self.manifest(previous) if previous is not None else {"tables": {}, "meta": {}}
        version = 0 if previous is None else previous + 1
        attempt = uuid.uuid4().hex
        paths = {name: list(p) for name, p in current["tables"].items()}
        for name, df, replace in [(n, d, True) for n, d in (tables or {}).items()] + \
                [(n, d, False) for n, d in (appends or {}).items()]:
            path = f"{self.root}/data/{name}/v={version}-{attempt}"
            writer = df.write.mode("errorifexists")
            for key, value in (options or {}).get(name, {}).items():
                writer = writer.option(key, value)
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.parquet(path)
            paths[name] = [path] if replace else paths.get(name, []) + [path]
        merged = {**current["meta"], **(meta or {})}
        rows = [(name, path, None) for name, plist in sorted(paths.items()) for path in plist]
        rows.append(("_meta", None, json.dumps(merged, sort_keys=True, default=str)))
        (
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("errorifexists")
            .json(f"{self.root}/_manifest/v={version}/attempt={attempt}")
        )
        if self.manifest(version)["attempt"] != attempt:
            raise RuntimeError(f"another writer published version {version} of {self.root}")
        return version
