"""Running totals, row positions and exact order statistics without a one-task window.

``Window.orderBy`` without a partition key sends every row to one task. Here the
order is cut into value ranges instead: approximate quantiles of the first order
column give bucket bounds, ``Bucketizer`` (a JVM binary search) assigns each row
its range, a window runs inside each (group, bucket), and the totals of earlier
buckets are added from an offsets table with one row per (group, bucket), which
is joined like any other table, so there may be any number of groups.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one window task may sort; more rows are cut into value ranges.
ROWS_PER_BUCKET = 4_000_000
MAX_BUCKETS = 100_000
MAX_OFFSET_ROWS = 2_000_000
# A percentile sketch misses the asked rank by at most one in SKETCH_ACCURACY rows.
SKETCH_ACCURACY = 10_000


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return min(MAX_BUCKETS, max(1, math.ceil(n / max(1, rows_per_bucket))))


def _order_exprs(order_cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_cols]


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    prefix: str = "cum_",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Append inclusive running sums of ``sum_cols`` in ascending ``order_cols`` order per group.

    The first order column must be numeric; rows equal in all order columns are
    summed in an arbitrary but fixed order, so pass a unique key last when a
    row-level total is needed.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    df = df.persist()
    n = df.count()
    buckets = _bucket_count(n, rows_per_bucket)
    frame = (Window.unboundedPreceding, Window.currentRow)
    if buckets == 1:
        w = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy(*order_cols).rowsBetween(*frame)
        return df.select("*", *[F.sum(c).over(w).alias(prefix + c) for c in sum_cols])

    key = "_order_key"
    keyed = df.withColumn(key, F.col(order_cols[0]).cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted({b for b in keyed.approxQuantile(key, probs, 0.25 / buckets) if math.isfinite(b)})
    splits = [-math.inf] + bounds + [math.inf]
    bucketed = Bucketizer(splits=splits, inputCol=key, outputCol="_bucket", handleInvalid="keep").transform(keyed)

    totals = bucketed.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias("_t_" + c) for c in sum_cols])
    before = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *[F.col(c).alias("_g_" + c) for c in [*group_cols, "_bucket"]],
        *[F.coalesce(F.sum("_t_" + c).over(before), F.lit(0)).alias("_o_" + c) for c in sum_cols]
    )
    same = [F.col(c).eqNullSafe(F.col("_g_" + c)) for c in [*group_cols, "_bucket"]]
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(*frame)
    local = bucketed.select("*", *[F.sum(c).over(w).alias("_l_" + c) for c in sum_cols])
    joined = local.join(offsets, same)
    return joined.select(
        *df.columns, *[(F.col("_l_" + c) + F.col("_o_" + c)).alias(prefix + c) for c in sum_cols]
    )


def row_positions(
    df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (), name: str = "position",
) -> DataFrame:
    """1-based position of each row in ``order_cols`` order within its group (a distributed row_number).

    One global sort on (group, order) range-partitions on the whole composite
    key, so a hot value of the first order column is split across tasks by the
    later columns. A group's positions are the global ones minus the rows of
    earlier groups, taken from a small per-group count table.
    """
    group_cols = list(group_cols)
    ordered = sorted_positions(df, [F.col(c).asc() for c in [*group_cols, *order_cols]], name="_gpos")
    if not group_cols:
        return ordered.withColumnRenamed("_gpos", name)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*[F.col(c).asc() for c in group_cols]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group_cols, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_goff")).persist()
    if offsets.count() > MAX_OFFSET_ROWS:
        raise ValueError("too many groups for per-group positions")
    return ordered.join(F.broadcast(offsets), on=group_cols).select(
        *df.columns, (F.col("_gpos") - F.col("_goff")).cast("long").alias(name))


def sorted_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Global 1-based position after a distributed sort.

    ``orderBy`` range-partitions and sorts; ``monotonically_increasing_id`` then
    encodes (partition, index in partition). Per-partition counts (one row per
    partition) give each partition's offset, so positions are dense without
    moving every row to one task.
    """
    mid = "_mid"
    ordered = df.orderBy(*order).withColumn(mid, F.monotonically_increasing_id()).persist()
    pid = F.shiftright(F.col(mid), 33)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col(mid).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .select((F.col("_off") + local + F.lit(1)).cast("long").alias(name), *df.columns)
    )


def value_counts(df: DataFrame, col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct values with their row counts (map-side combined, so a hot value is one row)."""
    return df.groupBy(*group_cols, col).agg(F.count(F.lit(1)).alias("_n"))


def order_statistics(df: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Exact values at 0-based ascending ``ranks`` of a numeric column (nulls excluded).

    Values are grouped first, so the running total runs over distinct values;
    only the rows holding the requested ranks (at most len(ranks)) reach the driver.
    """
    counts = value_counts(df.filter(F.col(col).isNotNull()), col)
    cum = running_totals(counts, [col], ["_n"])
    wanted = None
    for r in ranks:
        cond = (F.col("cum__n") - F.col("_n") <= F.lit(int(r))) & (F.lit(int(r)) < F.col("cum__n"))
        wanted = cond if wanted is None else wanted | cond
    rows = cum.filter(wanted).select(col, "_n", "cum__n").collect()
    out: dict[int, float] = {}
    for r in ranks:
        for row in rows:
            if row["cum__n"] - row["_n"] <= r < row["cum__n"]:
                out[int(r)] = float(row[col])
    return out


def selected_ranks(df: DataFrame, col: str, ranks: Sequence[int], n: int) -> dict[int, float]:
    """Values at neighbouring 0-based ``ranks`` of n non-null values, without ordering all of them.

    A sketch gives two values that enclose the ranks. Values below the lower one become one group,
    those above the upper one are left out, and only the band between them is ordered. Should the
    sketch have missed a rank, all values are ordered instead.
    """
    slack = 2 / SKETCH_ACCURACY
    probs = [max(0.0, min(ranks) / n - slack), min(1.0, (max(ranks) + 1) / n + slack)]
    low, high = df.agg(F.percentile_approx(col, probs, SKETCH_ACCURACY).alias("band")).first()["band"]
    below = F.col(col) < F.lit(low)
    band = df.filter(F.col(col) <= F.lit(high)).select(F.when(below, F.lit(-math.inf)).otherwise(F.col(col)).alias(col))
    found = order_statistics(band, col, ranks)
    if all(r in found and (found[r] > -math.inf or low == -math.inf) for r in ranks):
        return found
    return order_statistics(df, col, ranks)


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float], n: int | None = None) -> dict[float, float]:
    """Percentiles interpolated linearly at 0-based position p*(n-1), as numpy's default does."""
    if n is None:
        n = df.filter(F.col(col).isNotNull()).count()
    if n == 0:
        return {p: math.nan for p in probs}
    out = {}
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        stats = selected_ranks(df, col, [lo, hi], n)
        v_lo, v_hi = stats[lo], stats[hi]
        out[p] = v_lo + (v_hi - v_lo) * (pos - lo) if v_hi != v_lo else v_lo
    return out
