"""Reading the raw vendor feeds and conforming them into canonical tables.

Rules, applied in order to each of the six feeds:

1. Exact repeated rows count once.  Copies are dropped within each batch that is
   read and then within a part of their vendor's rows, so neither a group of
   copies nor a vendor holding a third of the rows lands whole in one task.
2. Labelled columns are trimmed, matched ignoring case and spelled as listed;
   other values become NULL.  Quarter labels become the quarter's first day.
3. A fact row is quarantined when its vendor is NULL or unknown, its date or
   quarter is NULL, or a 0-100 measure is out of range (NULL passes).
4. Superseded rows: a vendor with any ``file`` performance row loses its
   ``stored`` rows; a vendor-quarter of financials keeps only its newest row.

Every other job reads the canonical rows, either lazily from the raw feeds
(``VendorFeeds.from_raw``) or from tables written by ``write_canonical``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.functions.columns import (
    COMPLIANCE_STATUSES,
    CORRECTIVE_ACTION_STATUSES,
    MITIGATION_STATUSES,
    PERFORMANCE_SOURCES,
    RELATIONSHIP_HEALTH,
    RISK_LEVELS,
    VENDOR_CATEGORIES,
    VENDOR_STATUSES,
    canon_label,
    normalize_quarter,
    trim_ws,
)
from procurelens.session import create_file, path_exists, pin_utc, read_file, stored_files, workspace_root
from procurelens.sources.schemas import APPLICATION_SCHEMAS, FEED_KEYS, RAW_SCHEMAS

KEPT, QUARANTINED, SUPERSEDED = "kept", "quarantined", "superseded"
_INTERNAL = ("_fate", "_reason", "_known", "_has_file", "_chosen")

RISK_COMPONENTS = ("financial_risk", "operational_risk", "compliance_risk", "geopolitical_risk", "cyber_risk")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a feed folder (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema.

    Feed timestamps are UTC instants and every date cut (months, days, the
    reference date) is defined in UTC, so the session time zone is pinned to UTC.
    """
    pin_utc(spark)
    return spark.read.schema((RAW_SCHEMAS | APPLICATION_SCHEMAS)[name]).parquet(table_path(root, name))


def _out_of_range(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).between(0, 100)


def _vendor_reason(known: Column) -> Column:
    return F.when(F.col("vendor_id").isNull(), F.lit("missing vendor_id")).when(
        known.isNull(), F.lit("unknown vendor_id")
    )


def _first_reason(*conds: tuple[Column, str]) -> Column:
    expr = None
    for cond, text in conds:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr


def conform_vendor_master(raw: DataFrame) -> DataFrame:
    """Canonical vendor master: trimmed names, listed spellings of category, status and level."""
    return raw.select(
        "vendor_id",
        trim_ws("vendor_name").alias("vendor_name"),
        canon_label("category", VENDOR_CATEGORIES).alias("category"),
        "email",
        "phone",
        "contract_value",
        "start_date",
        "end_date",
        canon_label("status", VENDOR_STATUSES).alias("status"),
        canon_label("risk_level", RISK_LEVELS).alias("risk_level"),
        "country",
        "rating",
        "last_modified",
    ).withColumn("_fate", F.lit(KEPT)).withColumn("_reason", F.lit(None).cast("string"))


def _readings_with_reason(df: DataFrame) -> DataFrame:
    """Performance rows with trimmed labels and the first fault of their own values."""
    reason = _first_reason(
        (F.col("metric_date").isNull(), "missing metric_date"),
        (_out_of_range("on_time_pct"), "on_time_pct out of range"),
        (_out_of_range("quality_score"), "quality_score out of range"),
        (_out_of_range("defect_rate_pct"), "defect_rate_pct out of range"),
    )
    return df.withColumn("vendor_name", trim_ws("vendor_name")).withColumn("source", canon_label("source", PERFORMANCE_SOURCES)).withColumn("_reason", reason)


def _known_vendors(vendors: DataFrame) -> DataFrame:
    return vendors.select("vendor_id", F.lit(True).alias("_known"))


def distinct_in_batches(df: DataFrame) -> DataFrame:
    """``df`` without those copies of a row that are read in one batch with it; needs no shuffle."""

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.group_by(rows.column_names, use_threads=False).aggregate([]).to_batches()

    return df.mapInArrow(once, df.schema)


def distinct_with_facts(raw: DataFrame, facts: DataFrame, pieces: int = 16, key: str | None = None, chosen: DataFrame | None = None) -> DataFrame:
    """Every row once, with the columns that ``facts`` has for its vendor, or NULL.

    Whole rows are shuffled only once, dealt by vendor and by a hash of the row
    or of its ``key``: copies meet there, and so do the facts, of which each of a
    vendor's ``pieces`` gets its own.  ``chosen`` may name some of the rows by
    ``vendor_id``, ``key`` and other columns; each piece gets those that belong
    to it as ``_chosen``, an array of structs without the vendor.
    """

    def piece(*columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(pieces)).alias("_piece")

    rows = distinct_in_batches(raw).select("*", piece(*([key] if key else raw.columns))).repartition("vendor_id", "_piece").distinct()
    dealt = facts.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(pieces - 1).cast("bigint"))).alias("_piece"))
    if chosen is not None:
        named = F.struct(*[c for c in chosen.columns if c != "vendor_id"])
        dealt = dealt.join(chosen.groupBy("vendor_id", piece(key)).agg(F.collect_list(named).alias("_chosen")), ["vendor_id", "_piece"], "left")
    return rows.join(dealt.hint("shuffle_hash"), ["vendor_id", "_piece"], "left").drop("_piece")


def annotate_performance(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """De-duplicated performance rows with their fate (kept, quarantined, superseded) and reason.

    What a row needs from its vendor (is it known, has it valid file rows) is put
    together in one small table with a row per vendor.  The readings then take
    part in a single join, whose hot vendors adaptive execution can split.
    """
    file_vendors = (
        _readings_with_reason(raw)
        .filter(F.col("_reason").isNull() & (F.col("source") == "file"))
        .select("vendor_id")
        .distinct()
        .withColumn("_has_file", F.lit(True))
    )
    facts = _known_vendors(vendors).distinct().join(file_vendors, "vendor_id", "left")
    d = _readings_with_reason(distinct_with_facts(raw, facts))
    d = d.withColumn("_reason", F.coalesce(_vendor_reason(F.col("_known")), F.col("_reason")))
    fate = (
        F.when(F.col("_reason").isNotNull(), F.lit(QUARANTINED))
        .when((F.col("source") == "stored") & F.col("_has_file").isNotNull(), F.lit(SUPERSEDED))
        .otherwise(F.lit(KEPT))
    )
    return d.withColumn("_fate", fate)


def annotate_financials(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """De-duplicated financial rows; per vendor-quarter only the newest row stays kept."""

    quarter = normalize_quarter("period").alias("quarter")
    # The newest row per vendor-quarter, found by a partial aggregate over the raw rows
    # (repeats cannot change a maximum).  Its id then goes where the row itself is dealt,
    # so a quarter with many restatements never skews a task.
    newest = (
        raw.select("vendor_id", quarter, "last_modified", "fin_id")
        .filter(F.col("vendor_id").isNotNull() & F.col("quarter").isNotNull())
        .groupBy("vendor_id", "quarter")
        .agg(F.max(F.struct("last_modified", "fin_id")).alias("_w"))
        .select("vendor_id", "quarter", F.col("_w.fin_id").alias("fin_id"))
        .filter(F.col("fin_id").isNotNull())
    )
    d = (
        distinct_with_facts(raw, _known_vendors(vendors), key="fin_id", chosen=newest)
        .select("*", quarter)
        .withColumn("category", canon_label("category", VENDOR_CATEGORIES))
    )
    reason = F.coalesce(_vendor_reason(F.col("_known")), _first_reason((F.col("quarter").isNull(), "missing quarter")))
    is_newest = F.coalesce(F.array_contains("_chosen", F.struct("quarter", "fin_id")), F.lit(False))
    fate = F.when(F.col("_reason").isNotNull(), F.lit(QUARANTINED)).when(is_newest, F.lit(KEPT)).otherwise(F.lit(SUPERSEDED))
    return d.withColumn("_reason", reason).withColumn("_fate", fate)


def annotate_risk(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """De-duplicated risk assessments with listed levels and mitigation statuses."""
    d = (
        distinct_with_facts(raw, _known_vendors(vendors))
        .withColumn("risk_level", canon_label("risk_level", RISK_LEVELS))
        .withColumn("mitigation_status", canon_label("mitigation_status", MITIGATION_STATUSES))
    )
    reason = F.coalesce(
        _vendor_reason(F.col("_known")),
        _first_reason(
            (F.col("assessment_date").isNull(), "missing assessment_date"),
            *[(_out_of_range(c), f"{c} out of range") for c in RISK_COMPONENTS],
        ),
    )
    return _fate_from_reason(d.withColumn("_reason", reason))


def annotate_audits(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """De-duplicated audits with listed compliance and corrective-action statuses."""
    d = (
        distinct_with_facts(raw, _known_vendors(vendors))
        .withColumn("compliance_status", canon_label("compliance_status", COMPLIANCE_STATUSES))
        .withColumn(
            "corrective_action_status", canon_label("corrective_action_status", CORRECTIVE_ACTION_STATUSES)
        )
    )
    reason = F.coalesce(
        _vendor_reason(F.col("_known")),
        _first_reason(
            (F.col("audit_date").isNull(), "missing audit_date"),
            (_out_of_range("audit_score"), "audit_score out of range"),
        ),
    )
    return _fate_from_reason(d.withColumn("_reason", reason))


def annotate_outcomes(raw: DataFrame, vendors: DataFrame) -> DataFrame:
    """De-duplicated contract outcomes with quarters and listed relationship health."""
    d = (
        distinct_with_facts(raw, _known_vendors(vendors))
        .withColumn("quarter", normalize_quarter("period"))
        .withColumn("relationship_health", canon_label("relationship_health", RELATIONSHIP_HEALTH))
    )
    reason = F.coalesce(
        _vendor_reason(F.col("_known")),
        _first_reason((F.col("quarter").isNull(), "missing quarter")),
    )
    return _fate_from_reason(d.withColumn("_reason", reason))


def _fate_from_reason(d: DataFrame) -> DataFrame:
    return d.withColumn(
        "_fate", F.when(F.col("_reason").isNotNull(), F.lit(QUARANTINED)).otherwise(F.lit(KEPT))
    )


def fate_rows(annotated: DataFrame) -> DataFrame:
    """Annotated rows with public ``fate`` and ``reason`` columns and no other helper column."""
    rows = annotated.withColumnRenamed("_fate", "fate").withColumnRenamed("_reason", "reason")
    return rows.drop(*[c for c in _INTERNAL if c in rows.columns])


def write_fates(annotated: DataFrame, path: str, mode: str = "error") -> None:
    """Write annotated rows partitioned by fate.

    A task keeps one file open per fate; otherwise Spark would first sort all of
    its rows by fate, which takes as much memory again as the rows.
    """
    annotated.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "3")
    fate_rows(annotated).write.mode(mode).partitionBy("fate").parquet(path)


def _strip(d: DataFrame) -> DataFrame:
    return d.drop(*[c for c in _INTERNAL if c in d.columns])


class VendorFeeds:
    """The raw feeds of one folder and their canonical forms, all lazy DataFrames.

    Canonical tables are plain ``DataFrame`` attributes (``vendors``,
    ``performance``, ``financials``, ``risk``, ``audits``, ``outcomes``); raw
    tables come from ``raw(name)``.  Nothing runs until an action.
    """

    def __init__(self, spark: SparkSession, root: str, canonical_root: str | None = None):
        self.spark = spark
        self.root = root
        self.canonical_root = canonical_root
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, root: str) -> VendorFeeds:
        return cls(spark, root)

    @classmethod
    def from_canonical(cls, spark: SparkSession, raw_root: str, canonical_root: str) -> VendorFeeds:
        """Feeds whose canonical tables were written by ``write_canonical`` to ``canonical_root``."""
        return cls(spark, raw_root, canonical_root)

    def raw(self, name: str) -> DataFrame:
        key = f"raw:{name}"
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.root, name)
        return self._cache[key]

    def annotated(self, name: str) -> DataFrame:
        """De-duplicated rows of a feed with ``_fate`` and ``_reason`` columns."""
        key = f"annotated:{name}"
        if key not in self._cache:
            if name == "vendor_master":
                self._cache[key] = conform_vendor_master(self.raw("vendor_master"))
                return self._cache[key]
            vendors = self._canonical_vendor_rows()
            builders = {
                "performance_metrics": lambda: annotate_performance(self.raw("performance_metrics"), vendors),
                "financials": lambda: annotate_financials(self.raw("financials"), vendors),
                "risk_assessments": lambda: annotate_risk(self.raw("risk_assessments"), vendors),
                "audits": lambda: annotate_audits(self.raw("audits"), vendors),
                "vendor_outcomes": lambda: annotate_outcomes(self.raw("vendor_outcomes"), vendors),
            }
            self._cache[key] = builders[name]()
        return self._cache[key]

    def _canonical_vendor_rows(self) -> DataFrame:
        return self.canonical("vendor_master")

    def rows_schema(self, name: str) -> T.StructType:
        """Schema of a feed's written rows: the feed's columns, ``reason``, then the ``fate`` partition."""
        schema = fate_rows(self.annotated(name)).schema
        fields = [f for f in schema.fields if f.name != "fate"] + [schema["fate"]]
        return T.StructType(fields)

    def rows_path(self, name: str) -> str | None:
        """Where a feed's conformed rows are stored; None if they are computed in each plan."""
        return os.path.join(self.canonical_root, "rows", name) if self.canonical_root else None

    def _rows(self, name: str, *fates: str) -> DataFrame:
        key = f"rows:{name}:{fates}"
        if key not in self._cache:
            path = self.rows_path(name)
            if path:
                rows = self.spark.read.schema(VendorFeeds(self.spark, self.root).rows_schema(name)).parquet(path)
                df = rows.filter(F.col("fate").isin(*fates)).drop("fate", "reason")
            else:
                df = _strip(self.annotated(name).filter(F.col("_fate").isin(*fates)))
            self._cache[key] = df
        return self._cache[key]

    def canonical(self, name: str) -> DataFrame:
        return self._rows(name, KEPT)

    def valid(self, name: str) -> DataFrame:
        """Canonical rows together with those that newer ones have replaced."""
        return self._rows(name, KEPT, SUPERSEDED)

    @property
    def vendors(self) -> DataFrame:
        return self.canonical("vendor_master")

    @property
    def performance(self) -> DataFrame:
        return self.canonical("performance_metrics")

    @property
    def financials(self) -> DataFrame:
        return self.canonical("financials")

    @property
    def risk(self) -> DataFrame:
        return self.canonical("risk_assessments")

    @property
    def audits(self) -> DataFrame:
        return self.canonical("audits")

    @property
    def outcomes(self) -> DataFrame:
        return self.canonical("vendor_outcomes")


#: Raised with every change of the rules by which feeds are conformed, so that rows stored under older rules aren't reused.
RULES_VERSION = 1


class StoredFeeds(VendorFeeds):
    """Feeds that are conformed when first read and kept for as long as their files stay the same.

    A feed's rows are stored under a digest of the files it is made from (path,
    size and modification time, the vendor master's included).  New data
    therefore gives new rows, and later sessions with the same workspace reuse
    what is there.  A session writes to a folder of its own and then names it in
    a small file, which only the first of several sessions can create; the others
    read that one's rows.
    """

    def _files(self, name: str) -> list[tuple[str, int, int]]:
        key = f"files:{name}"
        if key not in self._cache:
            self._cache[key] = stored_files(self.spark, table_path(self.root, name))
        return self._cache[key]

    def rows_path(self, name: str) -> str:
        key = f"path:{name}"
        if key not in self._cache:
            made_from = (RULES_VERSION, *(self._files(part) for part in dict.fromkeys((name, "vendor_master"))))
            folder = os.path.join(workspace_root(self.spark), "canonical", f"{name}-{hashlib.sha256(repr(made_from).encode()).hexdigest()[:24]}")
            chosen = os.path.join(folder, "current")
            if not path_exists(self.spark, chosen):
                own = uuid.uuid4().hex
                write_fates(self.annotated(name), os.path.join(folder, own))
                create_file(self.spark, chosen, own)
            self._cache[key] = os.path.join(folder, read_file(self.spark, chosen))
        return self._cache[key]

    def store_all(self) -> None:
        """Conform every feed now."""
        self.rows_path("vendor_master")
        # The other feeds are independent jobs; submitting them together keeps every core busy.
        with ThreadPoolExecutor(max_workers=len(FEED_KEYS)) as pool:
            list(pool.map(self.rows_path, FEED_KEYS))


def conform_stats(feeds: VendorFeeds) -> DataFrame:
    """Row accounting per feed: rows_read = repeats_dropped + quarantined + superseded + rows_kept."""
    frames = []
    for name in FEED_KEYS:
        read = feeds.raw(name).agg(F.count(F.lit(1)).alias("rows_read"))
        fates = feeds.annotated(name).agg(
            F.count(F.lit(1)).alias("_distinct"),
            F.count_if(F.col("_fate") == QUARANTINED).alias("quarantined"),
            F.count_if(F.col("_fate") == SUPERSEDED).alias("superseded"),
            F.count_if(F.col("_fate") == KEPT).alias("rows_kept"),
        )
        frames.append(
            read.crossJoin(fates).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("_distinct")).alias("repeats_dropped"),
                "quarantined",
                "superseded",
                "rows_kept",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_canonical(feeds: VendorFeeds, out_root: str) -> DataFrame:
    """Write every feed's de-duplicated rows once, partitioned by fate; returns the row accounting.

    ``<out_root>/rows/<feed>/fate=kept`` holds the canonical rows that other jobs
    read, ``fate=quarantined`` the rejected rows with their ``reason`` and
    ``fate=superseded`` the replaced ones.  Outputs are replaced on every run, so
    a rerun gives the same tables.
    """

    def conform(name: str) -> None:
        path = os.path.join(out_root, "rows", name)
        write_fates(feeds.annotated(name), path, "overwrite")

    # The six feeds are independent jobs; submitting them together keeps every core busy.
    with ThreadPoolExecutor(max_workers=len(FEED_KEYS)) as pool:
        list(pool.map(conform, FEED_KEYS))
    return written_stats(VendorFeeds.from_canonical(feeds.spark, feeds.root, out_root))


def written_stats(feeds: VendorFeeds) -> DataFrame:
    """Row accounting of feeds whose conformed rows are stored (raw counts against the written fates)."""
    frames = []
    for name in FEED_KEYS:
        written = feeds.spark.read.schema(feeds.rows_schema(name)).parquet(feeds.rows_path(name))
        read = feeds.raw(name).agg(F.count(F.lit(1)).alias("rows_read"))
        fates = written.agg(
            F.count(F.lit(1)).alias("_distinct"),
            F.count_if(F.col("fate") == QUARANTINED).alias("quarantined"),
            F.count_if(F.col("fate") == SUPERSEDED).alias("superseded"),
            F.count_if(F.col("fate") == KEPT).alias("rows_kept"),
        )
        frames.append(
            read.crossJoin(fates).select(
                F.lit(name).alias("table_name"),
                "rows_read",
                (F.col("rows_read") - F.col("_distinct")).alias("repeats_dropped"),
                "quarantined",
                "superseded",
                "rows_kept",
            )
        )
    stats = frames[0]
    for f in frames[1:]:
        stats = stats.unionByName(f)
    return stats
