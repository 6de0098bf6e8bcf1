"""Firms registered more than once: finding their groups and merging each into one vendor."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.session import checkpoint_dir


def match_text(column: str) -> Column:
    """Text as it is compared: no white space around it, one space for each run inside, lower case; NULL if nothing is left."""
    text = F.lower(F.trim(F.regexp_replace(column, r"\s+", " ")))
    return F.when(text != "", text)


def follow(links: DataFrame) -> DataFrame:
    """``links`` (id, up), each id once and every ``up`` below its id, with ``up`` moved to the end of its way.

    Each turn doubles the steps taken, so a way of a million links takes twenty.
    """
    while True:
        further = links.select(F.col("id").alias("up"), F.col("up").alias("further"))
        links = links.join(further, "up", "left").select("id", F.coalesce("further", "up").alias("up"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def connected_groups(links: DataFrame) -> DataFrame:
    """(id, group_id): every id in ``links`` (a, b) with the smallest id that it is connected to.

    In each round every group joins the lowest group that one of its members is
    linked with, and chains of such joins are followed to their end.  At least
    half of the groups that are not complete disappear each time.
    """
    checkpoint_dir(links.sparkSession)
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("up"))
    # The first links already lead downwards, so they are followed like all later ones.
    ends = follow(groups.where("up < id"))
    groups = groups.select("id").join(ends, "id", "left").select("id", F.coalesce("up", "id").alias("group_id")).checkpoint()
    while True:
        own, other = groups.select(F.col("id").alias("a"), F.col("group_id").alias("own")), groups.select(F.col("id").alias("b"), F.col("group_id").alias("other"))
        joins = both.join(own, "a").join(other, "b").where("other < own").groupBy(F.col("own").alias("id")).agg(F.min("other").alias("up")).checkpoint()
        if joins.isEmpty():
            return groups
        moved = follow(joins).select(F.col("id").alias("group_id"), "up")
        groups = groups.join(moved, "group_id", "left").select("id", F.coalesce("up", "group_id").alias("group_id")).checkpoint()


def duplicate_groups(vendors: DataFrame) -> DataFrame:
    """(vendor_id, group_id) of the vendors that share their name and their email or phone with another, directly or through others."""
    keys = vendors.select("vendor_id", match_text("vendor_name").alias("name"), F.explode(F.array(F.struct(F.lit("email").alias("kind"), match_text("email").alias("value")), F.struct(F.lit("phone").alias("kind"), match_text("phone").alias("value")))).alias("k"))
    keys = keys.select("vendor_id", "name", "k.*").where("vendor_id is not null and name is not null and value is not null")
    # Everyone with a key is linked with its smallest id, so a key costs one link per vendor.
    first = keys.groupBy("name", "kind", "value").agg(F.min("vendor_id").alias("b"), F.max("vendor_id").alias("last")).where("b < last").drop("last")
    return connected_groups(keys.join(first, ["name", "kind", "value"]).select(F.col("vendor_id").alias("a"), "b").where("a <> b")).withColumnRenamed("id", "vendor_id")


def duplicate_vendors(vendors: DataFrame) -> DataFrame:
    """Each vendor that is registered more than once, with its group's smallest id and size."""
    groups = duplicate_groups(vendors)
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return vendors.select("vendor_id", "vendor_name", "source").join(groups, "vendor_id").join(sizes, "group_id").select("vendor_id", "vendor_name", "source", "group_id", "group_size")


def surviving_ids(vendors: DataFrame) -> DataFrame:
    """(vendor_id, surviving_id): the id under which each vendor goes on."""
    groups = duplicate_groups(vendors)
    return vendors.select("vendor_id").distinct().join(groups, "vendor_id", "left").select("vendor_id", F.coalesce("group_id", "vendor_id").alias("surviving_id"))


def merged_vendors(vendors: DataFrame, survivors: DataFrame) -> DataFrame:
    """One row per surviving vendor: all ids merged into it, and for each column the first value that a member has.

    Members of the delivered file come first, then smaller ids.  NULL and blank
    text are no values.
    """
    columns = [c for c in vendors.columns if c not in ("vendor_id", "source")]
    text = {name for name, kind in vendors.dtypes if kind == "string"}
    order = F.struct((F.col("source") != "primary").alias("later"), "vendor_id")

    def first_value(name: str) -> Column:
        held = F.col(name).rlike(r"\S") if name in text else F.col(name).isNotNull()
        return F.min_by(name, F.when(held, order)).alias(name)

    merged = vendors.join(survivors, "vendor_id").groupBy("surviving_id").agg(F.array_sort(F.collect_set("vendor_id")).alias("merged_ids"), *map(first_value, columns))
    return merged.withColumnRenamed("surviving_id", "vendor_id")


def under_surviving_ids(facts: DataFrame, survivors: DataFrame) -> DataFrame:
    """``facts`` with every merged vendor id replaced by the surviving one; other ids, NULL among them, stay."""
    moved = survivors.where("vendor_id <> surviving_id")
    return facts.join(moved, "vendor_id", "left").withColumn("vendor_id", F.coalesce("surviving_id", "vendor_id")).select(facts.columns)


def fact_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(vendor_id, fact_rows): the different rows of each vendor in all ``tables``."""
    counts = None
    for facts in tables.values():
        one = facts.distinct().groupBy("vendor_id").agg(F.count("*").alias("fact_rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts.groupBy("vendor_id").agg(F.sum("fact_rows").alias("fact_rows"))


def shadowed_edits(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """(vendor_id, field, file_value, stored_value): every field in which two tables with the same columns disagree about a vendor.

    Text is compared without surrounding white space and in lower case, and empty
    text equals NULL; both values are shown as they are.
    """
    columns = {name: kind for name, kind in delivered.dtypes if name != "vendor_id"}

    def unpivoted(df: DataFrame, shown: str, compared: str) -> DataFrame:
        def field(name: str, kind: str) -> Column:
            value = F.col(name)
            if kind == "string":
                text = F.lower(F.trim(F.regexp_replace(name, r"^\s+|\s+$", "")))
                return F.struct(F.lit(name).alias("field"), value.alias(shown), F.when(text != "", text).alias(compared))
            as_text = F.format_string("%.2f", value) if kind == "double" else value.cast("string")
            # format_string writes NULL as the word null.
            return F.struct(F.lit(name).alias("field"), F.when(value.isNotNull(), as_text).alias(shown), value.cast("string").alias(compared))

        return df.select("vendor_id", F.inline(F.array(*[field(n, k) for n, k in columns.items()])))

    both = unpivoted(delivered, "file_value", "a").join(unpivoted(stored, "stored_value", "b"), ["vendor_id", "field"])
    return both.where("not (a <=> b)").select("vendor_id", "field", "file_value", "stored_value")
