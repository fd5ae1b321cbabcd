"""Customer contact sequences: callback follow-up, SLA breaches, sessions, callback chains, concurrency.

All of these order a phone's calls by (start_time, call_id).  They use the
bucketed sequence operators, so a phone called everywhere is split over many
tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions.rounding import pct_half_up
from callsift.operators import sequence
from callsift.sources import tables

ORDER = ("start_time", "call_id")
GROUP = ("customer_phone",)


def _phone_calls(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("customer_phone").isNotNull()).select(
        "call_id", "customer_phone", "start_time", "call_outcome", "call_date", sequence.hour_bucket("start_time").alias("_b")
    )


def _callbacks(calls: DataFrame) -> DataFrame:
    """Requested callbacks, each with the `next` call to the same phone."""
    seq = sequence.with_next(_phone_calls(calls), GROUP, "_b", ORDER, ["call_outcome"])
    return seq.filter(F.col("call_outcome") == "callback_requested")


def _apart_by_more(earlier: str, later: str, seconds: int) -> Column:
    """Whether two times lie more than `seconds` apart, fractions included."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) > seconds * 1_000_000


def callback_followup_delay(calls: DataFrame) -> DataFrame:
    """Every requested callback with the next call to the same phone and the delay in whole seconds."""
    return _callbacks(calls).select(
        "call_id",
        "customer_phone",
        F.col("next.call_id").alias("next_call_id"),
        F.col("next.call_outcome").alias("next_outcome"),
        F.timestamp_diff("SECOND", F.col("start_time"), F.col("next.start_time")).alias("delay_seconds"),
        "call_date",
    )


CALLBACK_FOLLOWUP_DELAY_SQL = """
WITH s AS (SELECT call_id, customer_phone, start_time, call_outcome,
                  lead(call_id) OVER w AS next_call_id, lead(call_outcome) OVER w AS next_outcome, lead(start_time) OVER w AS next_start
           FROM stored_calls WHERE customer_phone IS NOT NULL
           WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id))
SELECT call_id, customer_phone, next_call_id, next_outcome,
       CAST(epoch(next_start) - epoch(start_time) AS BIGINT) AS delay_seconds
FROM s WHERE call_outcome = 'callback_requested'
"""


def callback_sla_breaches(calls: DataFrame, within_seconds: int = 86400) -> DataFrame:
    """Per day: requested callbacks, and those with no further call to the phone within `within_seconds`."""
    followed = F.coalesce(~_apart_by_more("start_time", "next.start_time", within_seconds), F.lit(False))
    g = _callbacks(calls).groupBy("call_date").agg(F.count(F.lit(1)).alias("callbacks"), F.count_if(followed).alias("followed"))
    g = g.withColumn("breached", F.col("callbacks") - F.col("followed"))
    return g.withColumn("breach_pct", pct_half_up("breached", "callbacks", 2))


CALLBACK_SLA_BREACHES_SQL = """
WITH s AS (SELECT call_date, call_outcome, epoch(lead(start_time) OVER w) - epoch(start_time) AS d
           FROM stored_calls WHERE customer_phone IS NOT NULL
           WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id)),
g AS (SELECT call_date, count(*) AS callbacks, count(*) FILTER (WHERE d IS NOT NULL AND d <= 86400) AS followed
      FROM s WHERE call_outcome = 'callback_requested' GROUP BY call_date)
SELECT call_date, callbacks, followed, callbacks - followed AS breached,
       ((20000 * (callbacks - followed) + callbacks) // (2 * callbacks)) / 100.0 AS breach_pct FROM g
"""


def callback_conversion_by_hour(calls: DataFrame) -> DataFrame:
    """Per local hour of a callback request: requests, those followed by another call, and those whose next call connected."""
    seq = sequence.with_next(_phone_calls(calls).withColumn("call_hour", F.hour("start_time")), GROUP, "_b", ORDER, ["call_outcome"])
    cb = seq.filter(F.col("call_outcome") == "callback_requested")
    g = cb.groupBy(F.col("call_hour").cast("int").alias("call_hour")).agg(
        F.count(F.lit(1)).alias("callbacks"),
        F.count_if(F.col("next").isNotNull()).alias("followed"),
        F.count_if(F.col("next.call_outcome") == "connected").alias("converted"),
    )
    return g.withColumn("conversion_pct", pct_half_up("converted", "callbacks", 2))


CALLBACK_CONVERSION_BY_HOUR_SQL = """
WITH s AS (SELECT start_time, call_outcome, lead(call_id) OVER w AS next_id, lead(call_outcome) OVER w AS next_outcome
           FROM stored_calls WHERE customer_phone IS NOT NULL
           WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id))
SELECT CAST(hour(start_time) AS INTEGER) AS call_hour, count(*) AS callbacks, count(next_id) AS followed,
       count(*) FILTER (WHERE next_outcome = 'connected') AS converted,
       ((20000 * count(*) FILTER (WHERE next_outcome = 'connected') + count(*)) // (2 * count(*))) / 100.0 AS conversion_pct
FROM s WHERE call_outcome = 'callback_requested' GROUP BY 1
"""


def customer_contact_sessions(calls: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    """A phone's calls grouped into sessions separated by more than `gap_seconds` between starts."""
    base = _phone_calls(calls)
    seq = sequence.with_prev(base, GROUP, "_b", ORDER, [])
    opens = F.col("prev").isNull() | _apart_by_more("prev.start_time", "start_time", gap_seconds)
    marked = seq.withColumn("_open_at", F.when(opens, F.col("start_time")))
    # Starts are non-decreasing in the order, so the running max of opening starts is the session's start.
    sessions = sequence.with_running_max(marked, GROUP, "_b", ORDER, "_open_at", "session_start")
    return sessions.groupBy("customer_phone", "session_start").agg(
        F.max("start_time").alias("session_last_start"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("call_outcome") == "connected").alias("connected"),
    )


CUSTOMER_CONTACT_SESSIONS_SQL = """
WITH s AS (SELECT customer_phone, start_time, call_outcome,
                  CASE WHEN lag(start_time) OVER w IS NULL OR epoch(start_time) - epoch(lag(start_time) OVER w) > 7200 THEN 1 ELSE 0 END AS o
           FROM stored_calls WHERE customer_phone IS NOT NULL
           WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id)),
n AS (SELECT *, sum(o) OVER (PARTITION BY customer_phone ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT customer_phone, min(start_time) AS session_start, max(start_time) AS session_last_start, count(*) AS calls,
       count(*) FILTER (WHERE call_outcome = 'connected') AS connected
FROM n GROUP BY customer_phone, k
"""


def callback_chain_depth(calls: DataFrame) -> DataFrame:
    """Chains of consecutive callback requests to one phone: length in links and the call they end on."""
    base = _phone_calls(calls)
    seq = sequence.with_next(base, GROUP, "_b", ORDER, ["call_outcome"])
    seq = sequence.with_prev(seq, GROUP, "_b", ORDER, ["call_outcome"])
    is_cb = F.col("call_outcome") == "callback_requested"
    starts = is_cb & (F.col("prev").isNull() | ~F.coalesce(F.col("prev.call_outcome") == "callback_requested", F.lit(False)))
    key = F.struct("start_time", "call_id")
    marked = seq.withColumn("_start_key", F.when(starts, key))
    runs = sequence.with_running_max(marked, GROUP, "_b", ORDER, "_start_key", "_chain")
    cb = runs.filter(is_cb)
    last = F.max(F.struct("start_time", "call_id", F.col("next").alias("nx")))
    per_chain = cb.groupBy("customer_phone", "_chain").agg(F.count(F.lit(1)).alias("_m"), last.alias("_last"))
    has_next = F.col("_last.nx").isNotNull()
    return per_chain.select(
        F.col("_chain.call_id").alias("call_id"),
        F.when(has_next, F.col("_m")).otherwise(F.col("_m") - 1).cast("long").alias("chain_length"),
        F.when(has_next, F.col("_last.nx.call_id")).otherwise(F.col("_last.call_id")).alias("final_call_id"),
        F.when(has_next, F.col("_last.nx.call_outcome")).otherwise(F.lit("callback_requested")).alias("final_outcome"),
    )


CALLBACK_CHAIN_DEPTH_SQL = """
WITH s AS (SELECT customer_phone, call_id, start_time, call_outcome = 'callback_requested' AS cb,
                  lag(call_outcome) OVER w = 'callback_requested' AS prev_cb,
                  lead(call_id) OVER w AS next_id, lead(call_outcome) OVER w AS next_outcome,
                  row_number() OVER w AS rn
           FROM stored_calls WHERE customer_phone IS NOT NULL
           WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time, call_id)),
m AS (SELECT *, CASE WHEN cb AND NOT coalesce(prev_cb, false) THEN rn END AS start_rn FROM s),
r AS (SELECT *, max(start_rn) OVER (PARTITION BY customer_phone ORDER BY rn ROWS UNBOUNDED PRECEDING) AS chain FROM m),
c AS (SELECT customer_phone, chain, count(*) AS k, max(rn) AS last_rn FROM r WHERE cb GROUP BY 1, 2)
SELECT st.call_id, CASE WHEN l.next_id IS NOT NULL THEN c.k ELSE c.k - 1 END AS chain_length,
       coalesce(l.next_id, l.call_id) AS final_call_id,
       CASE WHEN l.next_id IS NOT NULL THEN l.next_outcome ELSE 'callback_requested' END AS final_outcome
FROM c JOIN r st ON st.customer_phone = c.customer_phone AND st.rn = c.chain
       JOIN r l ON l.customer_phone = c.customer_phone AND l.rn = c.last_rn
"""


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Per local date: the most calls in progress at once (start <= t < end) and the earliest such instant.

    Each call is clipped to every date it touches; within a date, +1 at the
    clipped start and -1 at the clipped end, ends before starts at one instant.
    """
    live = calls.filter(F.col("start_time") < F.col("end_time")).select("start_time", "end_time")
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_time")))
    days = live.select("start_time", "end_time", F.explode(F.sequence(F.to_date("start_time"), last_day)).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    clipped = days.select(
        "day",
        F.greatest(F.col("start_time"), day_start).alias("s"),
        F.least(F.col("end_time"), day_end).alias("e"),
        day_end.alias("_day_end"),
    )
    starts = clipped.select("day", F.col("s").alias("t"), F.lit(1).alias("delta"))
    ends = clipped.filter(F.col("e") < F.col("_day_end")).select("day", F.col("e").alias("t"), F.lit(-1).alias("delta"))
    events = starts.unionByName(ends).withColumn("_b", F.hour("t"))
    peaks = sequence.running_sum_peaks(events, ["day"], "_b", ["t", "delta"], "delta", "t")
    return peaks.select("day", F.col("peak").cast("long").alias("peak_concurrent"), "peak_at")


PEAK_CONCURRENT_CALLS_SQL = """
WITH live AS (SELECT start_time, end_time FROM stored_calls WHERE start_time < end_time),
d AS (SELECT start_time, end_time,
             CAST(unnest(generate_series(CAST(start_time AS DATE), CAST(end_time - INTERVAL 1 MICROSECOND AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
      FROM live),
c AS (SELECT day, greatest(start_time, CAST(day AS TIMESTAMP)) AS s, least(end_time, CAST(day + 1 AS TIMESTAMP)) AS e,
             CAST(day + 1 AS TIMESTAMP) AS de FROM d),
ev AS (SELECT day, s AS t, 1 AS delta FROM c UNION ALL SELECT day, e, -1 FROM c WHERE e < de),
rs AS (SELECT day, t, sum(delta) OVER (PARTITION BY day ORDER BY t, delta ROWS UNBOUNDED PRECEDING) AS n FROM ev),
mx AS (SELECT day, max(n) AS peak FROM rs GROUP BY day)
SELECT rs.day, CAST(mx.peak AS BIGINT) AS peak_concurrent, min(rs.t) AS peak_at
FROM rs JOIN mx ON rs.day = mx.day AND rs.n = mx.peak GROUP BY rs.day, mx.peak
"""


def _calls(spark, tables_dir):
    return tables.read_calls(spark, tables_dir)


def run_callback_followup_delay(spark, tables_dir):
    return callback_followup_delay(_calls(spark, tables_dir)).drop("call_date")


def run_callback_conversion_by_hour(spark, tables_dir):
    return callback_conversion_by_hour(_calls(spark, tables_dir))


def run_callback_sla_breaches(spark, tables_dir):
    return callback_sla_breaches(_calls(spark, tables_dir))


def run_customer_contact_sessions(spark, tables_dir):
    return customer_contact_sessions(_calls(spark, tables_dir))


def run_callback_chain_depth(spark, tables_dir):
    return callback_chain_depth(_calls(spark, tables_dir))


def run_peak_concurrent_calls(spark, tables_dir):
    return peak_concurrent_calls(_calls(spark, tables_dir))
