"""Order-dependent computations that stay distributed when one key holds a large share of rows.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task. Two patterns here
avoid that:

* **Time-bucketed scans** for per-key running values over an event time whose span is bounded:
  rows are windowed within (key, time bucket), each bucket is summarised in one row, and the
  summaries (at most span / bucket width per key) are scanned per key to carry values across
  buckets. A hot key spreads over as many tasks as it has buckets.
* **Global positions** for ranking over a total order: a range-partitioned sort, a reliable
  checkpoint so both passes see the same partitions, per-partition counts (one row per
  partition) and offsets added to the within-partition index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_INDEX_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` (a total order), computed distributed."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    fixed = cut_lineage(ordered)
    part = F.shiftright(F.col("_mid"), _INDEX_BITS)
    counts = fixed.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_p", "_off")
    # one row per partition: a proven size bound, so it is broadcast
    joined = fixed.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return joined.withColumn(name, (F.col("_off") + index + 1).cast("bigint")).drop("_p", "_off", "_mid")


def equal_buckets(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` for a 1-based position, sizes differing by at most one, larger first."""
    q = F.floor(total / buckets)
    r = total - q * buckets
    big = r * (q + 1)
    return (
        F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big - 1) / q) + 1)
        .cast("int")
    )


def time_bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def running_per_key(
    df: DataFrame,
    key: str,
    ts: str,
    tie: str,
    sums: dict[str, Column],
    previous: dict[str, str] | None = None,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Per-key running values in (ts, tie) order, spread over (key, time bucket) tasks.

    Adds ``position`` (1-based), one running total per entry of ``sums`` (name -> expression,
    nulls counting as 0) and, for each ``previous`` entry (new name -> column), that column on
    the key's preceding row (null for the first). ``ts`` must be non-null.
    """
    previous = previous or {}
    b = "_rkbucket"
    staged = df.withColumn(b, time_bucket(ts, bucket_seconds))
    for name, expr in sums.items():
        staged = staged.withColumn(f"_rkv_{name}", F.coalesce(expr, F.lit(0)))
    local_w = Window.partitionBy(key, b).orderBy(F.col(ts), F.col(tie))
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_rklpos", F.row_number().over(local_w))
    for name in sums:
        local = local.withColumn(f"_rkl_{name}", F.sum(f"_rkv_{name}").over(upto))
    for name, col in previous.items():
        local = local.withColumn(f"_rklp_{name}", F.lag(col).over(local_w))

    # one summary row per (key, bucket); per key at most span / bucket_seconds rows
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in previous.values()]), F.struct(F.col(ts), F.col(tie))) if previous else None
    summary_aggs = [F.count(F.lit(1)).alias("_rkbn")] + [F.sum(f"_rkv_{n}").alias(f"_rkbs_{n}") for n in sums]
    if last is not None:
        summary_aggs.append(last.alias("_rkblast"))
    summary = staged.groupBy(key, b).agg(*summary_aggs)
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.coalesce(F.sum("_rkbn").over(before), F.lit(0)).alias("_rkcn")]
    carry_cols += [F.coalesce(F.sum(f"_rkbs_{n}").over(before), F.lit(0)).alias(f"_rkcs_{n}") for n in sums]
    if last is not None:
        carry_cols.append(F.lag("_rkblast").over(Window.partitionBy(key).orderBy(b)).alias("_rkcprev"))
    carry = summary.select(key, b, *carry_cols)

    out = local.join(carry, [key, b])
    out = out.withColumn("position", (F.col("_rkcn") + F.col("_rklpos")).cast("bigint"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_rkcs_{name}") + F.col(f"_rkl_{name}"))
    for name, col in previous.items():
        out = out.withColumn(name, F.when(F.col("_rklpos") == 1, F.col(f"_rkcprev.{col}")).otherwise(F.col(f"_rklp_{name}")))
    drop = [c for c in out.columns if c.startswith("_rk")]
    return out.drop(*drop)


def sessionize(
    df: DataFrame, key: str, ts: str, tie: str, gap_seconds: int, bucket_seconds: int = 60
) -> DataFrame:
    """Adds ``session_start``: the start time of the row's session within its key.

    A session starts at a key's first row and at every row whose ``ts`` is ``gap_seconds`` or
    more after the previous row's. Both scans are bucketed per key as in ``running_per_key``.
    """
    with_prev = running_per_key(df, key, ts, tie, {}, {"_prev_ts": ts}, bucket_seconds)
    gap = F.lit(gap_seconds * 1_000_000)
    starts = with_prev.withColumn(
        "_start_ts",
        F.when(
            F.col("_prev_ts").isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts"))) >= gap),
            F.unix_micros(F.col(ts)),
        ),
    ).drop("_prev_ts")
    # running maximum of start marks = the latest session start at or before each row
    b = "_bucket"
    staged = starts.withColumn(b, time_bucket(ts, bucket_seconds))
    local_w = Window.partitionBy(key, b).orderBy(F.col(ts), F.col(tie)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_lmax", F.max("_start_ts").over(local_w))
    summary = staged.groupBy(key, b).agg(F.max("_start_ts").alias("_bmax"))
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, b, F.max("_bmax").over(before).alias("_cmax"))
    out = local.join(carry, [key, b]).withColumn(
        "session_start", F.timestamp_micros(F.greatest(F.col("_lmax"), F.col("_cmax")))
    )
    return out.drop("_bucket", "_lmax", "_cmax", "_start_ts")
