"""Stand-ins for vendors: sound firms of the same category and of similar size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens.operators.scorecard import with_targets
from procurelens.operators.sequence import ordered_sequence
from procurelens.session import checkpoint_dir


def backup_vendors(scorecard: DataFrame, targets: DataFrame, most: int = 3) -> DataFrame:
    """Each vendor with the number of firms that could stand in for it, and the ``most`` closest in contract value.

    A stand-in is active, not at high risk and at or above its category's
    performance benchmark.  A missing contract value counts as 0, and of
    equally close firms the smaller id comes first.

    Vendors are not compared with each other.  The distinct contract values of
    a category are numbered in order, each with its first few stand-ins, and
    the closest firms lie within ``most`` places of a vendor's own value.
    """
    checkpoint_dir(scorecard.sparkSession)
    sound = (F.col("status") == "Active") & (F.coalesce("risk_level", F.lit("")) != "High") & (F.col("avg_performance") >= F.col("avg_performance_benchmark"))
    vendors = with_targets(scorecard, targets).select(
        "vendor_id",
        "category",
        F.coalesce("contract_value", F.lit(0)).cast("decimal(18,2)").alias("size"),
        F.coalesce(sound & F.col("category").isNotNull(), F.lit(False)).alias("sound"),
    ).checkpoint()
    # One more than asked for, as a vendor may be among the firms of its own size.
    nth = F.row_number().over(Window.partitionBy("category", "size").orderBy("vendor_id"))
    firms = vendors.where("sound").withColumn("nth", nth).where(F.col("nth") <= most + 1).groupBy("category", "size").agg(F.collect_list("vendor_id").alias("firms"))
    sizes = vendors.where("category is not null").select("category", "size").distinct().join(firms, ["category", "size"], "left")
    places = ordered_sequence(sizes.withColumn("held", F.col("firms").isNotNull().cast("long")), ["category"], ["size"], running_sums=["held"])
    offers = places.where("held = 1").select("category", F.col("cum_held").alias("place"), "firms", F.col("size").alias("offered"))
    near = places.select("category", "size", F.explode(F.sequence(F.col("cum_held") - most, F.col("cum_held") + most)).alias("place"))
    options = near.join(offers, ["category", "place"]).select(
        "category", "size", F.transform("firms", lambda firm: F.struct(F.abs(F.col("offered") - F.col("size")).alias("gap"), firm.alias("id"))).alias("options")
    ).groupBy("category", "size").agg(F.flatten(F.collect_list("options")).alias("options"))
    counts = vendors.where("sound").groupBy("category").agg(F.count("*").alias("all_sound"))
    others = F.array_sort(F.filter("options", lambda option: option["id"] != F.col("vendor_id")))
    return vendors.join(options, ["category", "size"], "left").join(counts, "category", "left").select(
        "vendor_id",
        "category",
        (F.coalesce("all_sound", F.lit(0)) - F.col("sound").cast("long")).alias("candidates"),
        F.coalesce(F.slice(others, 1, most)["id"], F.array().cast("array<bigint>")).alias("backups"),
    )
