"""Isolation-forest anomaly scores for vendors (Liu, Ting and Zhou, 2008).

Trees are grown in parallel by Spark: each tree's sample is the ``sample_size``
vendors with the smallest seeded hash for that tree (a bounded group), grown by
``applyInPandas``.  The fitted forest (at most trees x 2 x sample_size nodes,
independent of the data size) is broadcast and every vendor is scored by
``mapInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procurelens.operators.sequence import exact_quantiles
from procurelens.session import ship_with_tasks

ship_with_tasks(__name__)

ANOMALY_FEATURES = ("avg_performance", "avg_on_time", "avg_defect_rate", "avg_quality")

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def grow_tree(pdf: pd.DataFrame, seed: int, features: int) -> pd.DataFrame:
    tree = int(pdf["tree"].iloc[0])
    x = pdf[[f"x{i}" for i in range(features)]].to_numpy(dtype=float)
    rng = np.random.default_rng(seed * 100_003 + tree)
    limit = math.ceil(math.log2(max(len(x), 2)))
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        node = len(nodes)
        nodes.append(None)
        pts = x[idx]
        spread = pts.max(axis=0) - pts.min(axis=0) if len(idx) else np.zeros(features)
        candidates = np.flatnonzero(spread > 0)
        if depth >= limit or len(idx) <= 1 or len(candidates) == 0:
            nodes[node] = (tree, node, -1, 0.0, -1, -1, len(idx))
            return node
        f = int(rng.choice(candidates))
        lo, hi = pts[:, f].min(), pts[:, f].max()
        thr = float(rng.uniform(lo, hi))
        go_left = pts[:, f] < thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node] = (tree, node, f, thr, left, right, len(idx))
        return node

    build(np.arange(len(x)), 0)
    return pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA.fields])


def _path_lengths(x: np.ndarray, forest: dict) -> np.ndarray:
    total = np.zeros(len(x))
    for tree, (feat, thr, left, right, size) in forest.items():
        node = np.zeros(len(x), dtype=int)
        depth = np.zeros(len(x))
        active = feat[node] >= 0
        while active.any():
            f = feat[node[active]]
            go_left = x[active, f] < thr[node[active]]
            nxt = np.where(go_left, left[node[active]], right[node[active]])
            node[active] = nxt
            depth[active] += 1
            active = feat[node] >= 0
        total += depth + np.array([average_path(s) for s in size[node]])
    return total / len(forest)


def isolation_scores(points: DataFrame, id_col: str, features: tuple[str, ...], trees: int = 100, sample_size: int = 256, seed: int = 42) -> DataFrame:
    """Isolation-forest score in (0, 1] per row of ``points`` (higher = more isolated)."""
    spark = points.sparkSession
    pts = points.select(id_col, *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    n = pts.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not n:
        return spark.createDataFrame([], T.StructType([T.StructField(id_col, T.LongType()), T.StructField("anomaly_score", T.DoubleType())]))
    psi = min(sample_size, n)
    # Keep a generous hash-rate pre-filter, then the psi smallest hashes per tree.
    rate = min(1.0, 4.0 * psi / n + 1e-9)

    def draw(tree: Column) -> Column:
        return F.pmod(F.xxhash64(F.col(id_col), tree, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)

    # A row is copied only for the trees that may sample it.
    drawn = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: draw(tree) < rate)
    candidates = pts.select("*", F.explode(drawn).alias("tree")).withColumn("__h", draw(F.col("tree")))
    # Each tree's candidate group holds about 4 x psi rows, so this window is bounded.
    ranked = candidates.withColumn("__r", F.row_number().over(Window.partitionBy("tree").orderBy("__h", id_col)))
    sample = ranked.filter(F.col("__r") <= psi).select("tree", *[f"x{i}" for i in range(len(features))])
    k = len(features)
    forest_rows = sample.groupBy("tree").applyInPandas(lambda pdf: grow_tree(pdf, seed, k), schema=NODE_SCHEMA).collect()
    forest: dict = {}
    for r in forest_rows:
        forest.setdefault(r["tree"], []).append(r)
    arrays = {}
    for t, rows in forest.items():
        rows = sorted(rows, key=lambda r: r["node"])
        arrays[t] = (
            np.array([r["feature"] for r in rows]),
            np.array([r["threshold"] for r in rows]),
            np.array([r["left"] for r in rows]),
            np.array([r["right"] for r in rows]),
            np.array([r["size"] for r in rows]),
        )
    shared = spark.sparkContext.broadcast(arrays)
    norm = average_path(psi)

    def score(batches):
        forest_arrays = shared.value
        for pdf in batches:
            x = pdf[[f"x{i}" for i in range(k)]].to_numpy(dtype=float)
            h = _path_lengths(x, forest_arrays)
            s = np.power(2.0, -h / norm) if norm > 0 else np.ones(len(x))
            yield pd.DataFrame({id_col: pdf[id_col].astype("int64"), "anomaly_score": s})

    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("anomaly_score", T.DoubleType())])
    return pts.mapInPandas(score, schema=schema)


def anomaly_scan(scorecard: DataFrame, contamination: float = 0.1, trees: int = 100, sample_size: int = 256, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Flag vendors scoring at or above the (1 - contamination) quantile; returns (flags, summary)."""
    complete = scorecard.filter(F.col("avg_performance").isNotNull() & F.col("avg_on_time").isNotNull() & F.col("avg_defect_rate").isNotNull() & F.col("avg_quality").isNotNull())
    scores = isolation_scores(complete, "vendor_id", ANOMALY_FEATURES, trees, sample_size, seed)
    cut = exact_quantiles(scores, [], "anomaly_score", [1.0 - contamination], ["__cut"], tiebreak=["vendor_id"])
    flags = scores.crossJoin(F.broadcast(cut.select("__cut"))).select(
        "vendor_id", "anomaly_score", (F.col("anomaly_score") >= F.col("__cut")).alias("is_anomaly")
    )
    return flags, anomaly_summary(flags)


def anomaly_summary(flags: DataFrame) -> DataFrame:
    """Flagged vendors, all vendors and the rate."""
    counts = flags.agg(F.count_if("is_anomaly").alias("anomalies"), F.count(F.lit(1)).alias("vendors"))
    return counts.withColumn("anomaly_rate", F.try_divide(F.col("anomalies").cast("double"), F.col("vendors").cast("double")))
