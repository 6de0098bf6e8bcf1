"""Shared plumbing for jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from procurelens.session import workspace, workspace_root
from procurelens.sources.feeds import StoredFeeds, VendorFeeds

AS_OF = "2025-01-01"


# ``procurelens.canonical``: "materialize" (default) stores each feed's canonical rows
# when a job first reads it; "lazy" recomputes them inside each job's plan.
CANONICAL_MODE = "procurelens.canonical"


def feeds(spark: SparkSession, root: str) -> VendorFeeds:
    """Canonical views of the raw feeds under ``root``, always of the files that are there now.

    By default a feed is conformed when a job first reads it, and again only
    after its files or the vendor master's have changed.
    """
    if spark.conf.get(CANONICAL_MODE, "materialize") == "lazy":
        return VendorFeeds.from_raw(spark, root)
    return StoredFeeds(spark, root)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table (cuts lineage; readers see whole files)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job."""
    return workspace(spark, job)


def lasting_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which all runs of ``job`` over the feeds in ``root`` keep what must outlive them."""
    return os.path.join(workspace_root(spark), job, "of-" + hashlib.sha256(root.encode()).hexdigest()[:12])


def sub(path: str, *parts: str) -> str:
    """Join path parts."""
    return os.path.join(path, *parts)
