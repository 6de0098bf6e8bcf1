"""Stream sources and idempotent micro-batch sinks shared by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from procurelens.session import delete_folder, path_exists, pin_utc
from procurelens.sources.schemas import RAW_SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``folder``: ``<table>.parquet``, a file or a folder of parts, or ``<table>/*``."""
    pin_utc(spark)
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    nested = os.path.join(folder, table)
    if path_exists(spark, nested):
        return reader.load(nested)
    # A stream takes no single file, but it takes a pattern, which may match a file or a folder.
    return reader.load(os.path.join(folder, f"{table}.parque[t]"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replayed batch overwrites itself."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed micro-batch partitions of a sink (empty with ``schema`` before the first batch)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch_id bigint")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class PartitionedTarget:
    """A stored table that micro-batches change, rewritten one partition at a time.

    ``part`` is a text expression with few values, such as a row's month.  A
    batch writes new versions of the partitions that it touches to a folder of
    its own and then logs their names, which makes them current.  A replayed batch
    starts from the versions before it and overwrites itself, so any batching
    or restart gives the same table.  Versions that this object wrote are deleted
    once two later batches no longer needed them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, part: Column):
        self.spark, self.schema, self.part = spark, schema, part
        self.rows, self.log = os.path.join(folder, "rows"), os.path.join(folder, "log")
        self.written: set[str] = set()

    def versions(self, before: int | None = None) -> dict[str, int]:
        """The batch that wrote the current version of each partition, as seen by batch ``before``."""
        log = read_batches(self.spark, self.log, "part string")
        log = log if before is None else log.where(F.col("batch_id") < before)
        return {r.part: r.last for r in log.groupBy("part").agg(F.max("batch_id").alias("last")).collect()}

    def _path(self, part: str, batch_id: int) -> str:
        return os.path.join(self.rows, f"batch={batch_id}", f"part={part}")

    def read(self, versions: dict[str, int] | None = None) -> DataFrame:
        """The whole table, or the given versions of some partitions."""
        versions = self.versions() if versions is None else versions
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self._path(p, b) for p, b in sorted(versions.items())])

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Let ``merge`` settle the rows of every partition that ``changes`` touches, old and new together."""
        changes = changes.persist()
        try:
            touched = [r.part for r in changes.select(self.part.alias("part")).distinct().collect()]
            if not touched:
                return
            before = self.versions(batch_id)
            merged = merge(self.read({p: before[p] for p in touched if p in before}).unionByName(changes))
            merged.withColumn("part", self.part).write.mode("overwrite").partitionBy("part").parquet(os.path.join(self.rows, f"batch={batch_id}"))
            write_batch(self.spark.createDataFrame([(p,) for p in touched], "part string"), self.log, batch_id)
        finally:
            changes.unpersist()
        # What the batch before this one had replaced already; its own versions stay for a replay of this batch.
        current = {self._path(p, b) for p, b in before.items()}
        for path in self.written - current:
            delete_folder(self.spark, path)
        self.written = (self.written & current) | {self._path(p, batch_id) for p in touched}
