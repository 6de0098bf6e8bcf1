"""Stored Parquet tables with a log of numbered commits.

Rows are written to part folders that never change.  A commit adds one part to
the table or replaces all parts by a new one.  It becomes visible when a small
log entry with the next free number appears; creating that entry fails if
another writer was faster, so no two commits share a number and none is lost.
Readers see the parts of the newest commit that they find, never half of one.  A
writer that stops before its log entry leaves a part that no reader looks at.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from procurelens.session import create_file, path_exists

ENTRY = "version long, kind string, part string, rows long, committed_at timestamp, note string"


class TableChanged(RuntimeError):
    """Another writer has committed since the version that a change was based on."""


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.log_path = os.path.join(path, "_log")

    def commits(self) -> DataFrame | None:
        """The log, one row per commit; None for a table that was never written."""
        if not path_exists(self.spark, os.path.join(self.log_path, f"{1:012d}.json")):
            return None
        return self.spark.read.schema(ENTRY).json(self.log_path)

    def current_version(self) -> int | None:
        log = self.commits()
        return None if log is None else log.selectExpr("max(version)").first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table as it was after commit ``version``, by default the newest; None before the first commit."""
        log = self.commits()
        if log is None:
            return None
        entries = [r for r in sorted(log.collect(), key=lambda r: r.version) if version is None or r.version <= version]
        parts: list[str] = []
        for entry in entries:
            parts = [*(parts if entry.kind == "append" else []), entry.part]
        return self.spark.read.parquet(*[os.path.join(self.path, "parts", part) for part in parts]) if parts else None

    def commit(self, df: DataFrame, note: str = "", after: int | None = None) -> int:
        """Replace the table's content by ``df``; returns the new version number."""
        return self._add("replace", df, note, after)

    def append(self, df: DataFrame, note: str = "", after: int | None = None) -> int:
        """Add the rows of ``df`` without touching those that are there; returns the new version number.

        With ``after`` the commit must directly follow that version, otherwise
        ``TableChanged`` is raised.
        """
        return self._add("append", df, note, after)

    def append_new(self, df: DataFrame, key: str, note: str = "") -> None:
        """Add the rows of ``df`` whose ``key`` the table lacks, rows of writers that come in between included."""
        while True:
            seen = self.current_version() or 0
            new = df.join(self.read(seen).select(key), key, "left_anti").select(df.columns) if seen else df
            if seen and new.isEmpty():
                return
            try:
                self.append(new, note, after=seen)
                return
            except TableChanged:
                continue

    def _add(self, kind: str, df: DataFrame, note: str, after: int | None) -> int:
        part = uuid.uuid4().hex
        folder = os.path.join(self.path, "parts", part)
        df.write.parquet(folder)
        rows = self.spark.read.parquet(folder).count()
        version = ((self.current_version() or 0) if after is None else after) + 1
        while True:
            entry = {"version": version, "kind": kind, "part": part, "rows": rows, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), "note": note}
            if create_file(self.spark, os.path.join(self.log_path, f"{version:012d}.json"), json.dumps(entry)):
                return version
            if after is not None:
                raise TableChanged(f"{self.path} has changed since version {after}")
            version += 1
