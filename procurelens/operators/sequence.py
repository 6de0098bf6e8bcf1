"""Ordered operations that never put a whole group into one task.

``Window.partitionBy(key)`` sends every row of a key to one task, so a vendor
holding a third of all readings would become a single straggler.  The helpers
here number rows within a key (or globally) with a range-partitioned sort:

1. ``repartitionByRange`` over (keys, order) splits even a hot key across many
   partitions (the bounds come from a sample of the data), and rows are sorted
   within each partition.
2. A monotonically increasing id gives each row its local position; the result
   is checkpointed to the shared checkpoint folder so the ids are stable and the
   lineage survives lost executors.
3. A small table of (partition, key) block sizes gives, per block, the number of
   rows of the same key in earlier partitions; adding it yields the sequence.

Latest-row lookups use ``max_by`` aggregates instead, which combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.columns import null_safe_join
from procurelens.session import checkpoint_dir

_MONO = "__mono"
_BLOCK = "__block"


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def _partitions(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def ordered_sequence(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "seq",
    buckets: int | None = None,
    running_sums: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = 1..n numbering the rows of each ``keys`` group in ``order``.

    ``order`` must make rows unique within a group (end it with an id column) so
    the numbering is deterministic.  With no keys the numbering is global.  For
    each column in ``running_sums`` a ``cum_<column>`` holds the running sum
    (NULLs skipped) up to and including the row.  Returns a DataFrame read from
    a checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    sort_cols = _cols(keys) + _cols(order)
    staged = (
        df.repartitionByRange(_partitions(df, buckets), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn(_BLOCK, F.shiftright(F.col(_MONO), 33))
    )
    if running_sums:
        # Running sums inside a block: the block is one range partition's share of a key,
        # so this window's groups are bounded by the partition size.
        local = Window.partitionBy(_BLOCK, *keys).orderBy(_MONO).rowsBetween(Window.unboundedPreceding, 0)
        for c in running_sums:
            staged = staged.withColumn(f"__lcum_{c}", F.sum(c).over(local))
    blocks = staged.groupBy(_BLOCK, *keys).agg(
        F.min(_MONO).alias("__first"),
        F.count(F.lit(1)).alias("__size"),
        *[F.sum(c).alias(f"__bsum_{c}") for c in running_sums],
    )
    before = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__size").over(before), F.lit(0)))
    for c in running_sums:
        blocks = blocks.withColumn(f"__bbefore_{c}", F.sum(f"__bsum_{c}").over(before))
    out = null_safe_join(staged, blocks, [_BLOCK, *keys])
    out = out.withColumn(name, F.col("__before") + F.col(_MONO) - F.col("__first") + 1)
    for c in running_sums:
        lc, bb = F.col(f"__lcum_{c}"), F.col(f"__bbefore_{c}")
        out = out.withColumn(
            f"cum_{c}", F.when(lc.isNull(), bb).when(bb.isNull(), lc).otherwise(lc + bb)
        )
    internal = [c for c in out.columns if c.startswith("__") and c not in df.columns and c != name]
    return out.drop(*internal)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    prefix: str = "prev_",
    seq_name: str = "seq",
    offset: int = 1,
) -> DataFrame:
    """Add the values of ``columns`` from the row ``offset`` places earlier in the same group.

    Equivalent to ``lag`` over a key-partitioned window, computed as an equi-join
    on (keys, sequence) so no task holds a whole group.
    """
    seq = ordered_sequence(df, keys, order, name=seq_name)
    prev = seq.select(
        *keys,
        (F.col(seq_name) + offset).alias(seq_name),
        *[F.col(c).alias(f"{prefix}{c}") for c in columns],
    )
    return null_safe_join(seq, prev, [*keys, seq_name], how="left")


def trailing_mean(df: DataFrame, key: str, order: Sequence[str], value: str, name: str, rows: int) -> DataFrame:
    """Add ``name``: the mean of ``value`` over each row and the ``rows - 1`` before it in its group, NULLs skipped.

    ``order`` must make rows unique within a group.  Rows are sorted over all
    tasks, so a large group lies in several blocks, and means are taken inside
    each block.  Only the first rows of a block also need rows of earlier
    blocks; for these the outermost rows of all blocks, a few each, are put in
    order once more.
    """
    checkpoint_dir(df.sparkSession)
    spread = df.repartitionByRange(_partitions(df, None), key, *order).withColumn(_BLOCK, F.spark_partition_id()).checkpoint()
    block = Window.partitionBy(_BLOCK, key)
    span = 1 - rows
    inside = spread.withColumns({
        name: F.avg(value).over(block.orderBy(*order).rowsBetween(span, 0)),
        "__from_start": F.row_number().over(block.orderBy(*order)),
        "__to_end": F.count(F.lit(1)).over(block.orderBy(*order).rowsBetween(1, rows)),
    })
    # A group in several blocks fills those in between, so there are fewer such groups than blocks.
    split = spread.select(_BLOCK, key).distinct().groupBy(key).agg(F.min(_BLOCK).alias("__first_block"), F.max(_BLOCK).alias("__last_block")).where("__first_block < __last_block")
    marked = inside.join(F.broadcast(split), key, "left")
    early = F.coalesce((F.col("__from_start") < rows) & (F.col(_BLOCK) > F.col("__first_block")), F.lit(False))
    edges = marked.where(F.col("__first_block").isNotNull() & ((F.col("__from_start") < rows) | (F.col("__to_end") < rows - 1)))
    joined = edges.withColumn(name, F.avg(value).over(Window.partitionBy(key).orderBy(*order).rowsBetween(span, 0))).where(early)
    return marked.where(~early).unionByName(joined).select(*df.columns, name)


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per ``keys`` group, via a map-side-combined ``max_by``."""
    columns = [c for c in (columns or df.columns) if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("__row")
    )
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in columns])


def latest_two(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Latest row per group plus ``prefix``-named columns of the row before it (NULL if none).

    ``order`` must end with a row id (no ties within a group).  A row-number
    filter over the group is planned with a partial group limit before the
    shuffle, so each map task sends at most two rows per group; the two rows are
    then folded into one per group.
    """
    cols = list(dict.fromkeys([*columns, *order]))
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    top = df.select(*keys, *cols).withColumn("__rn", F.row_number().over(newest_first)).filter(F.col("__rn") <= 2)
    row = F.struct(*[F.col(c) for c in cols])
    folded = top.groupBy(*keys).agg(
        F.max(F.when(F.col("__rn") == 1, row)).alias("__latest"),
        F.max(F.when(F.col("__rn") == 2, row)).alias("__prev"),
    )
    return folded.select(
        *keys,
        *[F.col(f"__latest.{c}").alias(c) for c in cols],
        *[F.col(f"__prev.{c}").alias(f"{prefix}{c}") for c in cols],
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles of ``value`` per group by linear interpolation at position (n-1)*p.

    NULL values are ignored.  Output: keys, ``n`` and one column per name.  The
    sort is distributed (``ordered_sequence``); only 2 rows per quantile are
    gathered per group.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*keys, value, *tiebreak)
    seq = ordered_sequence(vals, keys, [value, *tiebreak], name="__q")
    counts = seq.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    targets = counts.select(
        *keys,
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(nm).alias("name")) for p, nm in zip(probs, names)])
        ).alias("__t"),
    ).select(*keys, "n", "__t.p", "__t.name")
    targets = (
        targets.withColumn("__pos", (F.col("n") - 1) * F.col("p"))
        .withColumn("__i", F.floor("__pos").cast("long"))
        .withColumn("__frac", F.col("__pos") - F.col("__i"))
    )
    lo = null_safe_join(
        targets.withColumn("__q", F.col("__i") + 1),
        seq.select(*keys, "__q", F.col(value).alias("__lo")),
        [*keys, "__q"],
        how="left",
    ).drop("__q")
    both = null_safe_join(
        lo.withColumn("__q", F.col("__i") + 2),
        seq.select(*keys, "__q", F.col(value).alias("__hi")),
        [*keys, "__q"],
        how="left",
    )
    both = both.withColumn(
        "__v",
        F.when(F.col("__hi").isNull() | (F.col("__frac") == 0), F.col("__lo")).otherwise(
            F.col("__lo") + F.col("__frac") * (F.col("__hi") - F.col("__lo"))
        ),
    )
    return both.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("name") == nm, F.col("__v"))).alias(nm) for nm in names],
    )


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with the exact median of each of ``columns`` as a double, NULLs ignored.

    A sketch first gives two values close around every middle, ten times further
    apart than its error.  Rows below them are only counted, and just the values
    between them, about a five-hundredth of all, are put in order.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    around = values.agg(*[F.percentile_approx(c, [0.499, 0.501], 10000).alias(c) for c in columns]).first()
    known = [c for c in columns if around[c] is not None]
    counts = values.agg(
        F.count(F.lit(1)), *[F.struct(F.count(c), F.count_if(F.col(c) < around[c][0])).alias(c) for c in known]
    ).first()
    sizes = df.sparkSession.createDataFrame([(c, *counts[c]) for c in known], "column string, n bigint, below bigint")
    near = F.array(*[F.when(F.col(c).between(*around[c]), F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))) for c in known])
    near = values.select(F.explode(near).alias("near")).where("near IS NOT NULL") if known else sizes.selectExpr("struct(column, 0D AS value) AS near")
    in_order = Window.partitionBy("column").orderBy("value")
    ranked = near.groupBy("near.column", "near.value").count().join(F.broadcast(sizes), "column").withColumn("upto", F.col("below") + F.sum("count").over(in_order))
    lower, upper = (F.min(F.when(F.col("upto") >= F.floor((F.col("n") + k) / 2), F.col("value"))) for k in (1, 2))
    medians = ranked.groupBy("column").agg((lower + 0.5 * (upper - lower)).alias("median"))
    return medians.groupBy().agg(*[F.max(F.when(F.col("column") == c, F.col("median"))).alias(c) for c in columns])
