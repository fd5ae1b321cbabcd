"""What happens after a call: repeat contacts, kept promises, agents' busy hours, and when bad records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions import calltime
from callsift.functions.rounding import idiv, pct_half_up
from callsift.operators import sequence, validate
from callsift.plans.ingest import classify_records
from callsift.sources import tables

WEEK_SECONDS = 604_800
PROMISE, SALE = "PROMISE_TO_PAY", "SALE"
REASONS = ("missing_field", "bad_type", "duplicate", "malformed_timestamp", "negative_duration")
_ORDER = ["start_time", "call_id"]


def _followed(calls: DataFrame, carry: list[str]) -> DataFrame:
    """Calls with a phone, each with the phone's next call in `next`."""
    rows = calls.filter(F.col("customer_phone").isNotNull()).withColumn("_b", sequence.hour_bucket("start_time"))
    return sequence.with_next(rows, ["customer_phone"], "_b", _ORDER, carry)


def repeat_contact_rate(calls: DataFrame, within_seconds: int = WEEK_SECONDS) -> DataFrame:
    """Per language: customers with a connected call, and those called again within a week of one."""
    seq = _followed(calls.select("customer_phone", "language", "call_outcome", *_ORDER), []).filter(F.col("call_outcome") == "connected")
    soon = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("next.start_time")) <= within_seconds * 1_000_000
    customers = seq.groupBy("language", "customer_phone").agg(F.max(F.coalesce(soon, F.lit(False))).alias("again"))
    counted = customers.groupBy("language").agg(F.count("*").alias("customers"), F.count_if("again").alias("called_again"))
    return counted.withColumn("repeat_contact_pct", pct_half_up("called_again", "customers"))


REPEAT_CONTACT_RATE_SQL = """
WITH s AS (SELECT *, epoch_us(lead(start_time) OVER w) - epoch_us(start_time) AS gap
           FROM stored_calls WHERE customer_phone IS NOT NULL WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id)),
c AS (SELECT language, customer_phone, bool_or(coalesce(gap <= 604800000000, false)) AS again
      FROM s WHERE call_outcome = 'connected' GROUP BY ALL)
SELECT language, count(*) AS customers, count(*) FILTER (WHERE again) AS called_again,
       ((20000 * count(*) FILTER (WHERE again) + count(*)) // (2 * count(*))) / 100.0 AS repeat_contact_pct
FROM c GROUP BY language
"""


def promise_kept_followups(calls: DataFrame) -> DataFrame:
    """Per promise to pay: whether a sale or another promise follows on the phone, and the first of them."""
    ends = calls.select("customer_phone", "disposition_code", *_ORDER).filter(F.col("disposition_code").isin(PROMISE, SALE))
    seq = _followed(ends, ["disposition_code"]).filter(F.col("disposition_code") == PROMISE)
    # The last sale and the last promise of a phone decide whether any comes after a call.
    place = F.struct(*_ORDER)
    last = ends.groupBy("customer_phone").agg(*[F.max(F.when(F.col("disposition_code") == d, place)).alias(d) for d in (SALE, PROMISE)])
    later = lambda d: F.coalesce(F.col(d) > place, F.lit(False))
    return seq.join(last, "customer_phone").select(
        "call_id",
        "customer_phone",
        later(SALE).alias("later_sale"),
        later(PROMISE).alias("later_promise"),
        F.col("next.call_id").alias("followup_call_id"),
        F.col("next.disposition_code").alias("followup_disposition"),
    )


PROMISE_KEPT_FOLLOWUPS_SQL = """
WITH e AS (SELECT * FROM stored_calls WHERE customer_phone IS NOT NULL AND disposition_code IN ('SALE', 'PROMISE_TO_PAY')),
s AS (SELECT *, lead(call_id) OVER w AS followup_call_id, lead(disposition_code) OVER w AS followup_disposition,
             count(*) FILTER (WHERE disposition_code = 'SALE') OVER later AS sales,
             count(*) FILTER (WHERE disposition_code = 'PROMISE_TO_PAY') OVER later AS promises
      FROM e WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id),
                    later AS (PARTITION BY customer_phone ORDER BY start_time, call_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT call_id, customer_phone, sales > 0 AS later_sale, promises > 0 AS later_promise, followup_call_id, followup_disposition
FROM s WHERE disposition_code = 'PROMISE_TO_PAY'
"""


def agent_utilisation_by_hour(calls: DataFrame) -> DataFrame:
    """Talk time of each agent in each clock hour; a call across hours counts in each by its part.

    Rows run from an agent's first to last busy hour of a date, idle hours between them with 0.
    """
    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = lambda c: F.timestamp_diff("MICROSECOND", zero, F.col(c))
    hour = F.lit(3_600_000_000)
    spans = calls.select("agent_id", micros("start_time").alias("a"), micros("end_time").alias("b")).filter("b > a")
    floor_hour = lambda c: idiv(c - F.pmod(c, hour), hour)
    parts = spans.withColumn("h", F.explode(F.sequence(floor_hour(F.col("a")), floor_hour(F.col("b") - 1))))
    talked = F.least(F.col("b"), (F.col("h") + 1) * hour) - F.greatest(F.col("a"), F.col("h") * hour)
    busy = parts.groupBy("agent_id", "h").agg(F.sum(talked).alias("us")).withColumn("day", idiv(F.col("h") - F.pmod("h", F.lit(24)), F.lit(24)))
    # A day has at most 24 busy hours, so the map of an agent's day is small.
    days = busy.groupBy("agent_id", "day").agg(F.map_from_entries(F.collect_list(F.struct("h", "us"))).alias("by_hour"))
    hours = F.map_keys("by_hour")
    filled = days.select("agent_id", "by_hour", F.explode(F.sequence(F.array_min(hours), F.array_max(hours))).alias("h"))
    us = F.coalesce(F.try_element_at("by_hour", F.col("h")), F.lit(0))
    return filled.select(
        "agent_id",
        F.timestamp_add("HOUR", F.col("h"), zero).alias("hour_start"),
        (us / F.lit(1e6)).alias("talk_seconds"),
        pct_half_up(us, hour).alias("utilisation_pct"),
    )


AGENT_UTILISATION_BY_HOUR_SQL = """
WITH p AS (SELECT agent_id, start_time AS a, end_time AS b,
                  unnest(generate_series(date_trunc('hour', start_time), end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
           FROM stored_calls WHERE end_time > start_time),
t AS (SELECT agent_id, h, sum(epoch_us(least(b, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h)))::BIGINT AS us FROM p GROUP BY ALL),
g AS (SELECT agent_id, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM t GROUP BY agent_id, CAST(h AS DATE))
SELECT g.agent_id, g.h AS hour_start, coalesce(us, 0) / 1e6 AS talk_seconds,
       ((20000 * coalesce(us, 0) + 3600000000) // 7200000000) / 100.0 AS utilisation_pct
FROM g LEFT JOIN t ON g.agent_id IS NOT DISTINCT FROM t.agent_id AND g.h = t.h
"""


def quarantine_trend_by_day(raw: DataFrame) -> DataFrame:
    """Per UTC day of arrival and reason class: records rejected, and all records of the day."""
    classified = classify_records(raw, keep=("received_at",))
    reason = validate.reason_class("rejection_reason")
    days = classified.groupBy(calltime.utc_date("received_at").alias("received_date")).agg(
        F.count("*").alias("received"), *[F.count_if(reason == r).alias(r) for r in REASONS]
    )
    each = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rejected")) for r in REASONS])
    return days.select("received_date", "received", F.explode(each).alias("r")).select("received_date", "r.reason", "r.rejected", "received")


def run_repeat_contact_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_contact_rate(tables.read_calls(spark, tables_dir))


def run_promise_kept_followups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promise_kept_followups(tables.read_calls(spark, tables_dir))


def run_agent_utilisation_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_utilisation_by_hour(tables.read_calls(spark, tables_dir))


def run_quarantine_trend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_trend_by_day(tables.read_call_records(spark, tables_dir))
