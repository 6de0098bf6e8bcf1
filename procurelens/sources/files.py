"""File sources and sinks: CSV/JSON intake, exports, snapshots with manifests, dataset health."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.session import subfolders
from procurelens.sources.schemas import RAW_SCHEMAS

# Accepted alternative column names of incoming files, matched after lower-casing
# and dropping non-alphanumerics, mapped to the canonical column.
COLUMN_ALIASES: Mapping[str, Mapping[str, str]] = {
    "vendor_master": {
        "id": "vendor_id",
        "name": "vendor_name",
        "contactemail": "email",
        "contactphone": "phone",
        "joindate": "start_date",
    },
    "performance_metrics": {
        "id": "metric_id",
        "ontimedelivery": "on_time_pct",
        "deliveryscore": "on_time_pct",
        "defectrate": "defect_rate_pct",
    },
}


def _squash(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isalnum())


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Rename known aliases, cast leniently to the declared types and add absent columns as NULL."""
    schema = RAW_SCHEMAS[table]
    aliases = {_squash(k): v for k, v in COLUMN_ALIASES.get(table, {}).items()}
    canonical = {_squash(f.name): f.name for f in schema.fields}
    found: dict[str, str] = {}
    for col in df.columns:
        key = _squash(col)
        target = canonical.get(key) or aliases.get(key)
        if target and target not in found:
            found[target] = col
    cols = []
    for field in schema.fields:
        if field.name in found:
            src = F.col(f"`{found[field.name]}`")
            cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A header CSV conformed to ``table``'s schema; a missing file gives an empty table."""
    try:
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    except AnalysisException:
        return spark.createDataFrame([], RAW_SCHEMAS[table])
    return conform_schema(raw, table)


def read_first_available(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """The first non-empty source among ``paths`` (CSV, JSON or Parquet by extension)."""
    for path in paths:
        ext = os.path.splitext(path)[1].lower().lstrip(".")
        fmt = {"csv": "csv", "json": "json", "parquet": "parquet"}.get(ext)
        if fmt is None:
            continue
        try:
            reader = spark.read.option("header", True) if fmt == "csv" else spark.read
            df = reader.format(fmt).load(path)
        except AnalysisException:
            continue
        if not df.isEmpty():
            return conform_schema(df, table)
    return spark.createDataFrame([], RAW_SCHEMAS[table])


def export_csv(df: DataFrame, path: str, headers: Mapping[str, str] | None = None) -> None:
    """Write ``df`` as header CSV, optionally renaming columns to display headers."""
    out = df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns]) if headers else df
    out.write.mode("overwrite").option("header", True).csv(path)


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON records keeping NULL fields explicitly."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row; NULL flags are mixed in so (NULL, 1) and (1, NULL) differ, in arrays too."""
    parts = []
    for c, kind in df.dtypes:
        value = F.col(f"`{c}`")
        parts += [value, F.isnull(value)]
        if kind.startswith("array<"):
            parts += [F.size(value), F.transform(value, F.isnull)]
    return F.xxhash64(*parts)


def table_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """(table_name, row_count, content_hash): an order- and layout-independent multiset fingerprint.

    The hash is the exact decimal sum of per-row 64-bit hashes under two seeds,
    so repeated rows count and no partitioning can change it.
    """
    h1 = row_fingerprint(df).cast("decimal(20,0)")
    h2 = F.xxhash64(row_fingerprint(df), F.lit("second-seed")).cast("decimal(20,0)")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(h1).alias("__a"),
        F.sum(h2).alias("__b"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        F.concat_ws(":", F.coalesce(F.col("__a").cast("string"), F.lit("0")), F.coalesce(F.col("__b").cast("string"), F.lit("0"))).alias("content_hash"),
    )


def snapshot_tables(tables: Mapping[str, DataFrame], path: str, codec: str = "zstd") -> DataFrame:
    """Write a compressed copy of every table and a manifest beside them; returns the manifest."""
    frames = []
    for name, df in tables.items():
        df.write.mode("overwrite").option("compression", codec).parquet(os.path.join(path, name))
        frames.append(table_fingerprint(df, name))
    manifest = frames[0]
    for f in frames[1:]:
        manifest = manifest.unionByName(f)
    manifest.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "_manifest"))
    return manifest.sparkSession.read.parquet(os.path.join(path, "_manifest"))


def verify_snapshot(spark: SparkSession, path: str, names: Sequence[str] = ()) -> DataFrame:
    """Recompute every copied table's fingerprint and compare with the manifest.

    Covers every table in the snapshot's folder, and ``names`` besides.  status:
    ok, changed (count or fingerprint differs), missing (in the manifest, copy
    absent) or extra (copy present, not in the manifest).
    """
    manifest = spark.read.parquet(os.path.join(path, "_manifest"))
    frames = []
    for name in sorted({*subfolders(spark, path), *names}):
        try:
            copy = spark.read.parquet(os.path.join(path, name))
        except AnalysisException:
            continue
        frames.append(table_fingerprint(copy, name))
    if frames:
        actual = frames[0]
        for f in frames[1:]:
            actual = actual.unionByName(f)
    else:
        actual = spark.createDataFrame([], "table_name string, row_count bigint, content_hash string")
    m = manifest.select("table_name", F.col("row_count").alias("expected_rows"), F.col("content_hash").alias("__expected"))
    a = actual.select("table_name", F.col("row_count").alias("actual_rows"), F.col("content_hash").alias("__actual"))
    both = m.join(a, "table_name", "full_outer")
    status = (
        F.when(F.col("__actual").isNull(), "missing")
        .when(F.col("__expected").isNull(), "extra")
        .when((F.col("expected_rows") == F.col("actual_rows")) & (F.col("__expected") == F.col("__actual")), "ok")
        .otherwise("changed")
    )
    return both.select("table_name", status.alias("status"), "expected_rows", "actual_rows")


def data_health(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Per dataset: rows, empty flag, location, stored size and latest file modification time."""
    frames = []
    for name, location in sources.items():
        df = spark.read.parquet(location)
        per_file = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").groupBy(
            "file_path"
        ).agg(F.count(F.lit(1)).alias("__rows"), F.first("file_size").alias("__size"), F.first("file_modification_time").alias("__mtime"))
        frames.append(
            per_file.agg(
                F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("rows"),
                F.sum("__size").cast("long").alias("size_bytes"),
                F.max("__mtime").alias("last_update"),
            ).select(
                F.lit(name).alias("dataset"),
                "rows",
                (F.col("rows") == 0).alias("is_empty"),
                F.lit(location).alias("source"),
                "size_bytes",
                "last_update",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


_NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)


def describe_table(df: DataFrame) -> DataFrame:
    """Profile every column: counts; mean, std, min, quartiles, max for numbers; distinct and mode otherwise."""
    from procurelens.operators.sequence import exact_quantiles

    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    other = [f.name for f in df.schema.fields if f.name not in numeric]
    long = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("num"), F.lit(None).cast("string").alias("txt")) for c in numeric],
                *[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"), F.col(f"`{c}`").cast("string").alias("txt")) for c in other],
            )
        ).alias("__v")
    ).select("__v.*")
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    nums = long.filter(F.col("column_name").isin(numeric)) if numeric else None
    texts = long.filter(F.col("column_name").isin(other)) if other else None
    result = names
    if nums is not None:
        moments = nums.groupBy("column_name").agg(
            F.count("num").alias("__nn"),
            F.avg("num").alias("mean"),
            F.stddev_samp("num").alias("std"),
        )
        q = exact_quantiles(nums.withColumn("__row", F.monotonically_increasing_id()), ["column_name"], "num",
                            [0.0, 0.25, 0.5, 0.75, 1.0], ["min", "q1", "median", "q3", "max"], tiebreak=["__row"])
        result = result.join(moments, "column_name", "left").join(q.drop("n"), "column_name", "left")
    if texts is not None:
        counts = texts.filter(F.col("txt").isNotNull()).groupBy("column_name", "txt").agg(F.count(F.lit(1)).alias("__c"))
        modes = counts.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct"),
            F.min_by("txt", F.struct(-F.col("__c"), F.col("txt"))).alias("mode"),
            F.max("__c").alias("mode_count"),
        )
        nonnull = texts.groupBy("column_name").agg(F.count("txt").alias("__tn"))
        result = result.join(modes, "column_name", "left").join(nonnull, "column_name", "left")
    cols = {
        "non_null": F.coalesce(*[F.col(c) for c in ("__nn", "__tn") if c in result.columns], F.lit(0)).cast("long"),
    }
    for c in ("mean", "std", "min", "q1", "median", "q3", "max"):
        cols[c] = F.col(c).cast("double") if c in result.columns else F.lit(None).cast("double")
    cols["distinct"] = F.col("distinct").cast("long") if "distinct" in result.columns else F.lit(None).cast("long")
    cols["mode"] = F.col("mode") if "mode" in result.columns else F.lit(None).cast("string")
    cols["mode_count"] = F.col("mode_count").cast("long") if "mode_count" in result.columns else F.lit(None).cast("long")
    return result.select("column_name", *[v.alias(k) for k, v in cols.items()])


def search_rows(df: DataFrame, text: str) -> DataFrame:
    """Rows where any column, as text, contains ``text`` as a literal substring ignoring case."""
    needle = F.lit(text.lower())
    hits = [F.coalesce(F.instr(F.lower(F.col(f"`{c}`").cast("string")), needle) > 0, F.lit(False)) for c in df.columns]
    cond = hits[0]
    for h in hits[1:]:
        cond = cond | h
    return df.filter(cond)


def read_relational(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Scan a relational table (or a parenthesised query with an alias) over JDBC.

    With a numeric ``partition_column``, ``bounds`` and ``partitions`` the scan is
    split into that many parallel range reads instead of one connection.
    """
    props = dict(properties or {})
    if partition_column and bounds and partitions:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1], numPartitions=partitions, properties=props
        )
    return spark.read.jdbc(url, table, properties=props)
