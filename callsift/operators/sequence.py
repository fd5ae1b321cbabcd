"""Ordered operations within groups that may be very large.

"The next call to the same customer" or "the running count within a phone's
calls" are windows over a group.  A window partitioned by the group alone
puts a hot group (a test line called everywhere, one agent with a tenth of
all calls) into a single task.  These operators split each group by a coarse
bucket that is monotone in the order (an hour of the start time, say): the
window runs per (group, bucket), and values crossing bucket edges are
stitched from one summary row per (group, bucket), whose window per group
covers at most the number of occupied buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_bucket(ts: Column | str) -> Column:
    """Whole hours since 1970 of a TIMESTAMP_NTZ: a bucket monotone in time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.call_function("div", F.timestamp_diff("SECOND", epoch, ts), F.lit(3600))


def _keys(group: Sequence[str], bucket: str) -> list[str]:
    return [*group, bucket]


def with_next(
    df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], carry: Sequence[str], name: str = "next"
) -> DataFrame:
    """Adds struct column `name`: the `order` + `carry` columns of the next row of the group, NULL for the last.

    Rows are ordered by `order` (which must be unique within the group and
    agree with `bucket`).
    """
    fields = [*order, *[c for c in carry if c not in order]]
    row = F.struct(*[F.col(c) for c in fields])
    within = Window.partitionBy(*_keys(group, bucket)).orderBy(*order)
    local = df.withColumn("_nx", F.lead(row).over(within))
    heads = df.groupBy(*_keys(group, bucket)).agg(F.min(row).alias("_head"))
    per_group = Window.partitionBy(*group).orderBy(bucket)
    next_heads = heads.select(*_keys(group, bucket), F.lead("_head").over(per_group).alias("_next_head"))
    joined = local.join(next_heads, [*_keys(group, bucket)], "left")
    return joined.withColumn(name, F.coalesce("_nx", "_next_head")).drop("_nx", "_next_head")


def with_prev(
    df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], carry: Sequence[str], name: str = "prev"
) -> DataFrame:
    """Adds struct column `name`: the `order` + `carry` columns of the previous row of the group."""
    fields = [*order, *[c for c in carry if c not in order]]
    row = F.struct(*[F.col(c) for c in fields])
    within = Window.partitionBy(*_keys(group, bucket)).orderBy(*order)
    local = df.withColumn("_pv", F.lag(row).over(within))
    tails = df.groupBy(*_keys(group, bucket)).agg(F.max(row).alias("_tail"))
    per_group = Window.partitionBy(*group).orderBy(bucket)
    prev_tails = tails.select(*_keys(group, bucket), F.lag("_tail").over(per_group).alias("_prev_tail"))
    joined = local.join(prev_tails, [*_keys(group, bucket)], "left")
    return joined.withColumn(name, F.coalesce("_pv", "_prev_tail")).drop("_pv", "_prev_tail")


def with_running_max(
    df: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Adds `name`: the max of `value` over the group's rows up to and including this one (in `order`)."""
    within = Window.partitionBy(*_keys(group, bucket)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_lm", F.max(value).over(within))
    per_bucket = df.groupBy(*_keys(group, bucket)).agg(F.max(value).alias("_bm"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*_keys(group, bucket), F.max("_bm").over(earlier).alias("_carry"))
    joined = local.join(carry, [*_keys(group, bucket)], "left")
    return joined.withColumn(name, F.greatest("_lm", "_carry")).drop("_lm", "_carry")


def running_sum_peaks(
    events: DataFrame, group: Sequence[str], bucket: str, order: Sequence[str], delta: str, at: str
) -> DataFrame:
    """Per group: the largest running sum of `delta` in `order`, and the earliest `at` where it is reached.

    Returns group columns, `peak` and `peak_at`.  The running sum restarts
    for every group; buckets split a group as in the other operators.
    """
    within = Window.partitionBy(*_keys(group, bucket)).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = events.withColumn("_rs", F.sum(delta).over(within))
    # Per bucket: its total, its highest local running sum and the earliest instant reaching it.
    per_bucket = local.groupBy(*_keys(group, bucket)).agg(
        F.sum(delta).alias("_tot"),
        F.max("_rs").alias("_lmax"),
    )
    first_hit = (
        local.join(per_bucket.select(*_keys(group, bucket), "_lmax"), [*_keys(group, bucket)])
        .filter(F.col("_rs") == F.col("_lmax"))
        .groupBy(*_keys(group, bucket))
        .agg(F.min(at).alias("_lat"))
    )
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = per_bucket.join(first_hit, [*_keys(group, bucket)]).withColumn(
        "_carry", F.coalesce(F.sum("_tot").over(earlier), F.lit(0))
    )
    buckets = buckets.withColumn("_bpeak", F.col("_carry") + F.col("_lmax"))
    best = buckets.groupBy(*group).agg(F.max("_bpeak").alias("peak"))
    return (
        buckets.join(best, [*group])
        .filter(F.col("_bpeak") == F.col("peak"))
        .groupBy(*group)
        .agg(F.first("peak").alias("peak"), F.min("_lat").alias("peak_at"))
    )
