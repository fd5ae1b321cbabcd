"""Operational analytics over the stored call table.

Each function takes the call table as a DataFrame.  Grouped measures use
partial aggregation, so an agent or phone holding a large share of the calls
is folded map-side before the shuffle.  Calendar measures (rolling windows,
week-over-week, anomalies) work on one row per day, whose count is bounded
by the calendar span, never by the call volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift import schema
from callsift.functions import calltime
from callsift.functions.rounding import cents, cents_to_amount, mean_of_cents, pct_half_up, ratio_half_away
from callsift.sources import tables


def _connected():
    return F.col("call_outcome") == "connected"


def _n():
    return F.count(F.lit(1))


# ---------------------------------------------------------------- grouped measures


def agent_daily_activity(calls: DataFrame) -> DataFrame:
    return calls.groupBy("agent_id", "call_date").agg(
        _n().alias("calls"),
        F.count_if(_connected()).alias("connected"),
        F.sum("call_duration_seconds").alias("talk_seconds"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
    )


AGENT_DAILY_ACTIVITY_SQL = """
SELECT agent_id, call_date, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       sum(call_duration_seconds) AS talk_seconds, min(start_time) AS first_start, max(end_time) AS last_end
FROM stored_calls GROUP BY agent_id, call_date
"""


def hour_weekday_heatmap(calls: DataFrame) -> DataFrame:
    g = calls.groupBy(calltime.iso_weekday("call_date").alias("weekday"), "call_hour").agg(
        _n().alias("calls"), F.count_if(F.col("call_outcome") == "callback_requested").alias("callbacks")
    )
    return g.withColumn("callback_rate_pct", pct_half_up("callbacks", "calls", 2))


HOUR_WEEKDAY_HEATMAP_SQL = """
SELECT CAST(isodow(call_date) AS INTEGER) AS weekday, call_hour, count(*) AS calls,
       count(*) FILTER (WHERE call_outcome = 'callback_requested') AS callbacks,
       ((20000 * count(*) FILTER (WHERE call_outcome = 'callback_requested') + count(*)) // (2 * count(*))) / 100.0 AS callback_rate_pct
FROM stored_calls GROUP BY 1, 2
"""


def connect_rate_by_language_hour(calls: DataFrame) -> DataFrame:
    g = calls.groupBy("language", "call_hour").agg(_n().alias("calls"), F.count_if(_connected()).alias("connected"))
    return g.withColumn("connect_rate_pct", pct_half_up("connected", "calls", 2))


CONNECT_RATE_BY_LANGUAGE_HOUR_SQL = """
SELECT language, call_hour, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       ((20000 * count(*) FILTER (WHERE call_outcome = 'connected') + count(*)) // (2 * count(*))) / 100.0 AS connect_rate_pct
FROM stored_calls GROUP BY 1, 2
"""


def disposition_mix_by_outcome(calls: DataFrame) -> DataFrame:
    pairs = calls.groupBy("call_outcome", "disposition_code").agg(_n().alias("calls"))
    # Outcome totals are sums over the (outcome, disposition) pairs: a handful of rows per outcome.
    total = F.sum("calls").over(Window.partitionBy("call_outcome"))
    return pairs.withColumn("pct_within_outcome", pct_half_up("calls", total, 2))


DISPOSITION_MIX_BY_OUTCOME_SQL = """
WITH p AS (SELECT call_outcome, disposition_code, count(*) AS calls FROM stored_calls GROUP BY 1, 2)
SELECT call_outcome, disposition_code, calls,
       ((20000 * calls + sum(calls) OVER (PARTITION BY call_outcome)) // (2 * sum(calls) OVER (PARTITION BY call_outcome))) / 100.0 AS pct_within_outcome
FROM p
"""


def promised_amount_by_day(calls: DataFrame) -> DataFrame:
    ptp = calls.filter(F.col("disposition_code") == "PROMISE_TO_PAY")
    real = ~F.col("is_amount_imputed")
    g = ptp.groupBy("call_date").agg(
        _n().alias("promise_calls"),
        F.count_if(real).alias("with_amount"),
        F.coalesce(F.sum(F.when(real, cents("amount_promised"))), F.lit(0)).alias("_cents"),
    )
    return g.select(
        "call_date",
        "promise_calls",
        "with_amount",
        cents_to_amount("_cents").alias("promised_total"),
        mean_of_cents("_cents", "with_amount", 2).alias("avg_promised"),
    )


PROMISED_AMOUNT_BY_DAY_SQL = """
WITH g AS (
  SELECT call_date, count(*) AS promise_calls, count(*) FILTER (WHERE NOT is_amount_imputed) AS with_amount,
         coalesce(sum(CAST(round(amount_promised * 100) AS BIGINT)) FILTER (WHERE NOT is_amount_imputed), 0) AS c
  FROM stored_calls WHERE disposition_code = 'PROMISE_TO_PAY' GROUP BY call_date)
SELECT call_date, promise_calls, with_amount, c / 100.0 AS promised_total,
       CASE WHEN with_amount = 0 THEN NULL
            ELSE sign(c) * ((2 * 100 * abs(c) + 100 * with_amount) // (2 * 100 * with_amount)) / 100.0 END AS avg_promised
FROM g
"""


def imputed_amount_share_by_day(calls: DataFrame) -> DataFrame:
    g = calls.groupBy("call_date").agg(
        _n().alias("calls"),
        F.count_if(F.col("is_amount_imputed")).alias("imputed"),
        F.count_if((F.col("amount_promised") == 0) & ~F.col("is_amount_imputed")).alias("zero_not_imputed"),
    )
    return g.withColumn("imputed_pct", pct_half_up("imputed", "calls", 2))


IMPUTED_AMOUNT_SHARE_BY_DAY_SQL = """
SELECT call_date, count(*) AS calls, count(*) FILTER (WHERE is_amount_imputed) AS imputed,
       count(*) FILTER (WHERE amount_promised = 0 AND NOT is_amount_imputed) AS zero_not_imputed,
       ((20000 * count(*) FILTER (WHERE is_amount_imputed) + count(*)) // (2 * count(*))) / 100.0 AS imputed_pct
FROM stored_calls GROUP BY call_date
"""


def retry_effectiveness(calls: DataFrame) -> DataFrame:
    g = calls.groupBy("retry_flag").agg(
        _n().alias("calls"),
        F.count_if(_connected()).alias("connected"),
        F.count_if(F.col("call_outcome") == "callback_requested").alias("callbacks"),
    )
    return g.withColumn("connect_rate_pct", pct_half_up("connected", "calls", 2)).withColumn(
        "callback_rate_pct", pct_half_up("callbacks", "calls", 2)
    )


RETRY_EFFECTIVENESS_SQL = """
SELECT retry_flag, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       count(*) FILTER (WHERE call_outcome = 'callback_requested') AS callbacks,
       ((20000 * count(*) FILTER (WHERE call_outcome = 'connected') + count(*)) // (2 * count(*))) / 100.0 AS connect_rate_pct,
       ((20000 * count(*) FILTER (WHERE call_outcome = 'callback_requested') + count(*)) // (2 * count(*))) / 100.0 AS callback_rate_pct
FROM stored_calls GROUP BY retry_flag
"""


def daily_outcome_pivot(calls: DataFrame) -> DataFrame:
    known = F.col("call_outcome").isin(*schema.OUTCOMES)
    return calls.groupBy("call_date").agg(
        *[F.count_if(F.col("call_outcome") == o).alias(o) for o in schema.OUTCOMES],
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other_outcome"),
        _n().alias("total_calls"),
    )


DAILY_OUTCOME_PIVOT_SQL = """
SELECT call_date,
       count(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       count(*) FILTER (WHERE call_outcome = 'no_answer') AS no_answer,
       count(*) FILTER (WHERE call_outcome = 'dropped') AS dropped,
       count(*) FILTER (WHERE call_outcome = 'callback_requested') AS callback_requested,
       count(*) FILTER (WHERE NOT coalesce(call_outcome IN ('connected', 'no_answer', 'dropped', 'callback_requested'), false)) AS other_outcome,
       count(*) AS total_calls
FROM stored_calls GROUP BY call_date
"""


def outcome_rollup_by_language(calls: DataFrame) -> DataFrame:
    """Detail, per-language subtotal and grand-total rows, all from the detail counts; an empty table has a grand total of 0."""
    detail = calls.groupBy("language", "call_outcome").agg(_n().alias("calls"))
    none, total = F.lit(None).cast("string"), F.coalesce(F.sum("calls"), F.lit(0)).cast("long").alias("calls")
    languages = detail.groupBy("language").agg(total).select("language", none.alias("call_outcome"), F.lit("language").alias("level"), "calls")
    everything = detail.agg(total).select(none.alias("language"), none.alias("call_outcome"), F.lit("all").alias("level"), "calls")
    return detail.select("language", "call_outcome", F.lit("detail").alias("level"), "calls").unionByName(languages).unionByName(everything)


OUTCOME_ROLLUP_BY_LANGUAGE_SQL = """
SELECT language, call_outcome, 'detail' AS level, count(*) AS calls FROM stored_calls GROUP BY 1, 2
UNION ALL SELECT language, NULL, 'language', count(*) FROM stored_calls GROUP BY 1
UNION ALL SELECT NULL, NULL, 'all', count(*) FROM stored_calls
"""


def customer_call_history(calls: DataFrame) -> DataFrame:
    real = ~F.col("is_amount_imputed")
    g = calls.filter(F.col("customer_phone").isNotNull()).groupBy("customer_phone").agg(
        _n().alias("calls"),
        F.count_if(_connected()).alias("connected"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.coalesce(F.sum(F.when(real, cents("amount_promised"))), F.lit(0)).alias("_cents"),
    )
    return g.withColumn("promised_total", cents_to_amount("_cents")).drop("_cents")


CUSTOMER_CALL_HISTORY_SQL = """
SELECT customer_phone, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       min(start_time) AS first_start, max(start_time) AS last_start,
       coalesce(sum(CAST(round(amount_promised * 100) AS BIGINT)) FILTER (WHERE NOT is_amount_imputed), 0) / 100.0 AS promised_total
FROM stored_calls WHERE customer_phone IS NOT NULL GROUP BY customer_phone
"""


def top_customers_by_calls(calls: DataFrame, k: int = 20) -> DataFrame:
    counts = calls.filter(F.col("customer_phone").isNotNull()).groupBy("customer_phone").agg(_n().alias("calls"))
    top = counts.orderBy(F.desc("calls"), F.asc("customer_phone")).limit(k)
    # k rows only: the numbering window runs over the top-k result.
    position = F.row_number().over(Window.orderBy(F.desc("calls"), F.asc("customer_phone")))
    return top.select(position.cast("int").alias("position"), "customer_phone", "calls")


TOP_CUSTOMERS_BY_CALLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY calls DESC, customer_phone) AS INTEGER) AS position, customer_phone, calls
FROM (SELECT customer_phone, count(*) AS calls FROM stored_calls WHERE customer_phone IS NOT NULL GROUP BY 1
      ORDER BY calls DESC, customer_phone LIMIT 20)
"""


def agent_rank_within_language(calls: DataFrame) -> DataFrame:
    g = calls.groupBy("language", "agent_id").agg(_n().alias("calls"), F.count_if(_connected()).alias("connected"))
    # Exact rate as a decimal with 18 fractional digits: distinct fractions of counts below 1e9 never tie.
    exact = F.col("connected").cast("decimal(20,0)") / F.col("calls").cast("decimal(20,0)")
    rank = F.rank().over(Window.partitionBy("language").orderBy(F.desc("_rate")))
    return (
        g.withColumn("_rate", exact)
        .withColumn("connect_rate_pct", pct_half_up("connected", "calls", 2))
        .withColumn("rank", rank.cast("int"))
        .drop("_rate")
    )


AGENT_RANK_WITHIN_LANGUAGE_SQL = """
WITH g AS (SELECT language, agent_id, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected
           FROM stored_calls GROUP BY 1, 2)
SELECT a.language, a.agent_id, a.calls, a.connected,
       ((20000 * a.connected + a.calls) // (2 * a.calls)) / 100.0 AS connect_rate_pct,
       CAST(1 + (SELECT count(*) FROM g b WHERE b.language IS NOT DISTINCT FROM a.language
                 AND b.connected * a.calls > a.connected * b.calls) AS INTEGER) AS rank
FROM g a
"""


def duration_histogram(calls: DataFrame, width: int = 30) -> DataFrame:
    bins = calls.groupBy((F.floor(F.col("call_duration_seconds") / width) * width).cast("long").alias("bin_start")).agg(
        _n().alias("calls")
    )
    # One row per occupied bin: bounded by the duration range, not the call count.
    cumulative = F.sum("calls").over(Window.orderBy("bin_start").rowsBetween(Window.unboundedPreceding, 0))
    return bins.withColumn("cumulative_calls", cumulative.cast("long"))


DURATION_HISTOGRAM_SQL = """
WITH b AS (SELECT CAST(30 * floor(call_duration_seconds / 30) AS BIGINT) AS bin_start, count(*) AS calls FROM stored_calls GROUP BY 1)
SELECT bin_start, calls, CAST(sum(calls) OVER (ORDER BY bin_start) AS BIGINT) AS cumulative_calls FROM b
"""


def duration_percentiles_by_outcome(calls: DataFrame, percents=(50, 90, 99)) -> DataFrame:
    """Exact nearest-rank percentiles per outcome.

    The durations of each outcome are first counted per distinct value (a
    partial aggregate), and ranks are found on the cumulative counts of those
    distinct values, so no task ever sorts an outcome's raw rows.
    """
    values = calls.groupBy("call_outcome", "call_duration_seconds").agg(_n().alias("k"))
    w = Window.partitionBy("call_outcome").orderBy("call_duration_seconds")
    cum = values.withColumn("cum", F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "n", F.sum("k").over(Window.partitionBy("call_outcome"))
    )
    cum = cum.withColumn("prev", F.col("cum") - F.col("k"))
    picks = []
    for p in percents:
        # 1-based position ceil(p * n / 100) in exact integer arithmetic.
        pos = F.call_function("div", F.lit(p) * F.col("n") + F.lit(99), F.lit(100))
        hit = (F.col("prev") < pos) & (pos <= F.col("cum"))
        picks.append(F.min(F.when(hit, F.col("call_duration_seconds"))).alias(f"p{p}_seconds"))
    return cum.groupBy("call_outcome").agg(
        F.first("n").alias("calls"),
        F.min("call_duration_seconds").alias("min_seconds"),
        *picks,
        F.max("call_duration_seconds").alias("max_seconds"),
    ).select("call_outcome", "calls", "min_seconds", *[f"p{p}_seconds" for p in percents], "max_seconds")


DURATION_PERCENTILES_BY_OUTCOME_SQL = """
WITH r AS (SELECT call_outcome, call_duration_seconds AS d,
                  row_number() OVER (PARTITION BY call_outcome ORDER BY call_duration_seconds) AS rn,
                  count(*) OVER (PARTITION BY call_outcome) AS n FROM stored_calls)
SELECT call_outcome, max(n) AS calls, min(d) AS min_seconds,
       max(d) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50_seconds,
       max(d) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90_seconds,
       max(d) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99_seconds,
       max(d) AS max_seconds
FROM r GROUP BY call_outcome
"""


def agent_connect_rate_outliers(calls: DataFrame, min_calls: int = 100, z: float = 2.0) -> DataFrame:
    agents = (
        calls.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(_n().alias("calls"), F.count_if(_connected()).alias("_c"))
        .filter(F.col("calls") >= min_calls)
        .withColumn("connect_rate", F.col("_c") / F.col("calls"))
    )
    # One row per qualifying agent: the peer statistics run over the agent rows.
    peers = Window.partitionBy()
    sd = F.stddev_pop("connect_rate").over(peers)
    zs = F.when(sd == 0, F.lit(None).cast("double")).otherwise((F.col("connect_rate") - F.avg("connect_rate").over(peers)) / sd)
    return agents.withColumn("z_score", zs).select(
        "agent_id", "calls", "connect_rate", "z_score", F.coalesce(F.abs("z_score") > z, F.lit(False)).alias("is_outlier")
    )


AGENT_CONNECT_RATE_OUTLIERS_SQL = """
WITH a AS (SELECT agent_id, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') / count(*) AS connect_rate
           FROM stored_calls WHERE agent_id IS NOT NULL GROUP BY agent_id HAVING count(*) >= 100),
s AS (SELECT avg(connect_rate) AS m, stddev_pop(connect_rate) AS sd FROM a)
SELECT agent_id, calls, connect_rate, CASE WHEN sd = 0 THEN NULL ELSE (connect_rate - m) / sd END AS z_score,
       coalesce(abs(CASE WHEN sd = 0 THEN NULL ELSE (connect_rate - m) / sd END) > 2, false) AS is_outlier
FROM a, s
"""


# ---------------------------------------------------------------- calendar measures


def daily_counts_calendar(calls: DataFrame) -> DataFrame:
    """calls and connected for every date from the first to the last call_date, 0 on empty days."""
    daily = calls.filter(F.col("call_date").isNotNull()).groupBy("call_date").agg(
        _n().alias("calls"), F.count_if(_connected()).alias("connected")
    )
    span = daily.agg(F.min("call_date").alias("lo"), F.max("call_date").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("call_date"))
    return days.join(daily, "call_date", "left").select(
        "call_date",
        F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
        F.coalesce("connected", F.lit(0)).cast("long").alias("connected"),
    )


DAILY_VOLUME_CALENDAR_SQL = """
WITH d AS (SELECT call_date, count(*) AS calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected
           FROM stored_calls WHERE call_date IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY)) AS DATE) AS call_date FROM d)
SELECT days.call_date, coalesce(calls, 0) AS calls, coalesce(connected, 0) AS connected
FROM days LEFT JOIN d USING (call_date)
"""


def _day_number(c: str = "call_date"):
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def rolling_7day_connect_rate(calls: DataFrame) -> DataFrame:
    cal = daily_counts_calendar(calls)
    w = Window.orderBy(_day_number()).rangeBetween(-6, 0)
    rolled = cal.select(
        "call_date",
        F.sum("calls").over(w).cast("long").alias("calls_7d"),
        F.sum("connected").over(w).cast("long").alias("connected_7d"),
    )
    return rolled.withColumn("rate_7d_pct", pct_half_up("connected_7d", "calls_7d", 2))


ROLLING_7DAY_CONNECT_RATE_SQL = (
    "WITH cal AS (" + DAILY_VOLUME_CALENDAR_SQL + "), r AS (SELECT call_date, "
    "CAST(sum(calls) OVER (ORDER BY call_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS calls_7d, "
    "CAST(sum(connected) OVER (ORDER BY call_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS connected_7d FROM cal) "
    "SELECT call_date, calls_7d, connected_7d, CASE WHEN calls_7d = 0 THEN NULL "
    "ELSE ((20000 * connected_7d + calls_7d) // (2 * calls_7d)) / 100.0 END AS rate_7d_pct FROM r"
)


def week_over_week_volume(calls: DataFrame) -> DataFrame:
    week = F.date_sub(F.col("call_date"), F.weekday("call_date"))
    weekly = calls.filter(F.col("call_date").isNotNull()).groupBy(week.alias("week_start")).agg(_n().alias("calls"))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), F.col("calls").alias("prev_week_calls"))
    joined = weekly.join(prev, "week_start", "left").withColumn(
        "prev_week_calls", F.coalesce("prev_week_calls", F.lit(0)).cast("long")
    )
    change = ratio_half_away(F.col("calls") - F.col("prev_week_calls"), F.col("prev_week_calls"), 1, times=100)
    return joined.withColumn("change_pct", change).select("week_start", "calls", "prev_week_calls", "change_pct")


WEEK_OVER_WEEK_VOLUME_SQL = """
WITH w AS (SELECT CAST(call_date - CAST(isodow(call_date) - 1 AS INTEGER) AS DATE) AS week_start, count(*) AS calls
           FROM stored_calls WHERE call_date IS NOT NULL GROUP BY 1),
j AS (SELECT a.week_start, a.calls, coalesce(b.calls, 0) AS prev_week_calls
      FROM w a LEFT JOIN w b ON b.week_start = a.week_start - 7)
SELECT week_start, calls, prev_week_calls,
       CASE WHEN prev_week_calls = 0 THEN NULL
            ELSE sign(calls - prev_week_calls) * ((2 * 1000 * abs(calls - prev_week_calls) + prev_week_calls) // (2 * prev_week_calls)) / 10.0 END AS change_pct
FROM j
"""


def daily_volume_anomalies(calls: DataFrame, days: int = 28, z: float = 3.0) -> DataFrame:
    cal = daily_counts_calendar(calls).select("call_date", "calls")
    w = Window.orderBy(_day_number()).rangeBetween(-days, -1)
    out = cal.select(
        "call_date",
        "calls",
        F.count(F.lit(1)).over(w).alias("_k"),
        F.avg("calls").over(w).alias("trailing_mean"),
        F.stddev_pop("calls").over(w).alias("trailing_sd"),
    ).filter(F.col("_k") == days)
    zs = F.when(F.col("trailing_sd") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("calls") - F.col("trailing_mean")) / F.col("trailing_sd")
    )
    return out.withColumn("z_score", zs).select(
        "call_date",
        "calls",
        "trailing_mean",
        "trailing_sd",
        "z_score",
        F.coalesce(F.abs("z_score") > z, F.lit(False)).alias("is_anomaly"),
    )


DAILY_VOLUME_ANOMALIES_SQL = (
    "WITH cal AS (" + DAILY_VOLUME_CALENDAR_SQL + "), s AS (SELECT call_date, calls, "
    "count(*) OVER w AS k, avg(calls) OVER w AS trailing_mean, stddev_pop(calls) OVER w AS trailing_sd FROM cal "
    "WINDOW w AS (ORDER BY call_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)) "
    "SELECT call_date, calls, trailing_mean, trailing_sd, "
    "CASE WHEN trailing_sd = 0 THEN NULL ELSE (calls - trailing_mean) / trailing_sd END AS z_score, "
    "coalesce(abs(CASE WHEN trailing_sd = 0 THEN NULL ELSE (calls - trailing_mean) / trailing_sd END) > 3, false) AS is_anomaly "
    "FROM s WHERE k = 28"
)


# ---------------------------------------------------------------- row-level audits and layouts


def rederive_stored_fields_check(calls: DataFrame) -> DataFrame:
    """Rows whose stored derived fields disagree with their stored times (null on either side differs)."""

    def differs(stored, derived):
        return stored.isNull() | derived.isNull() | (stored != derived)

    checks = [
        ("call_duration_seconds", calltime.seconds_between("start_time", "end_time")),
        ("call_hour", F.hour("start_time")),
        ("call_date", F.to_date("start_time")),
        ("is_weekend", calltime.is_weekend_date(F.to_date("start_time"))),
        ("duration_bucket", calltime.duration_bucket("call_duration_seconds")),
    ]
    names = F.concat_ws(", ", *[F.when(differs(F.col(c), d), F.lit(c)) for c, d in checks])
    return calls.select("call_id", names.alias("mismatched_columns")).filter(F.col("mismatched_columns") != "")


REDERIVE_STORED_FIELDS_CHECK_SQL = """
WITH c AS (SELECT call_id, concat_ws(', ',
  CASE WHEN call_duration_seconds IS NULL OR start_time IS NULL OR end_time IS NULL
         OR call_duration_seconds <> (epoch_us(end_time) - epoch_us(start_time)) / 1e6 THEN 'call_duration_seconds' END,
  CASE WHEN call_hour IS NULL OR start_time IS NULL OR call_hour <> hour(start_time) THEN 'call_hour' END,
  CASE WHEN call_date IS NULL OR start_time IS NULL OR call_date <> CAST(start_time AS DATE) THEN 'call_date' END,
  CASE WHEN is_weekend IS NULL OR start_time IS NULL OR is_weekend <> (isodow(start_time) >= 6) THEN 'is_weekend' END,
  CASE WHEN duration_bucket IS NULL OR call_duration_seconds IS NULL OR duration_bucket <>
       CASE WHEN call_duration_seconds < 60 THEN 'short' WHEN call_duration_seconds <= 300 THEN 'medium' ELSE 'long' END
       THEN 'duration_bucket' END) AS mismatched_columns FROM stored_calls)
SELECT * FROM c WHERE mismatched_columns <> ''
"""


EXPORT_CALLS_VIEW_SQL = """
SELECT call_id, agent_id, customer_phone, strftime(start_time, '%Y-%m-%d %H:%M:%S') || '+05:30' AS start_time,
       strftime(end_time, '%Y-%m-%d %H:%M:%S') || '+05:30' AS end_time, call_outcome, language, disposition_code,
       amount_promised, CAST(retry_flag AS INTEGER) AS retry_flag, call_duration_seconds, call_hour,
       strftime(call_date, '%Y-%m-%d') AS call_date, CAST(is_weekend AS INTEGER) AS is_weekend, duration_bucket,
       CAST(is_amount_imputed AS INTEGER) AS is_amount_imputed
FROM stored_calls
"""


def ingestion_run_history(log: DataFrame) -> DataFrame:
    g = log.groupBy(calltime.utc_date("run_timestamp").alias("run_date")).agg(
        _n().alias("runs"),
        F.sum("records_processed").cast("long").alias("processed"),
        F.sum("records_rejected").cast("long").alias("rejected"),
        F.sum("records_loaded").cast("long").alias("loaded"),
    )
    return g.withColumn("reject_pct", pct_half_up("rejected", "processed", 2))


INGESTION_RUN_HISTORY_SQL = """
SELECT CAST(timezone('UTC', run_timestamp) AS DATE) AS run_date, count(*) AS runs,
       CAST(sum(records_processed) AS BIGINT) AS processed, CAST(sum(records_rejected) AS BIGINT) AS rejected,
       CAST(sum(records_loaded) AS BIGINT) AS loaded,
       CASE WHEN sum(records_processed) = 0 THEN NULL
            ELSE ((20000 * sum(records_rejected) + sum(records_processed)) // (2 * sum(records_processed))) / 100.0 END AS reject_pct
FROM ingestion_log GROUP BY 1
"""


# ---------------------------------------------------------------- table-folder entry points


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_calls(spark, tables_dir)


def run_agent_daily_activity(spark, tables_dir):
    return agent_daily_activity(_calls(spark, tables_dir))


def run_hour_weekday_heatmap(spark, tables_dir):
    return hour_weekday_heatmap(_calls(spark, tables_dir))


def run_connect_rate_by_language_hour(spark, tables_dir):
    return connect_rate_by_language_hour(_calls(spark, tables_dir))


def run_disposition_mix_by_outcome(spark, tables_dir):
    return disposition_mix_by_outcome(_calls(spark, tables_dir))


def run_promised_amount_by_day(spark, tables_dir):
    return promised_amount_by_day(_calls(spark, tables_dir))


def run_imputed_amount_share_by_day(spark, tables_dir):
    return imputed_amount_share_by_day(_calls(spark, tables_dir))


def run_retry_effectiveness(spark, tables_dir):
    return retry_effectiveness(_calls(spark, tables_dir))


def run_daily_outcome_pivot(spark, tables_dir):
    return daily_outcome_pivot(_calls(spark, tables_dir))


def run_outcome_rollup_by_language(spark, tables_dir):
    return outcome_rollup_by_language(_calls(spark, tables_dir))


def run_customer_call_history(spark, tables_dir):
    return customer_call_history(_calls(spark, tables_dir))


def run_top_customers_by_calls(spark, tables_dir):
    return top_customers_by_calls(_calls(spark, tables_dir))


def run_agent_rank_within_language(spark, tables_dir):
    return agent_rank_within_language(_calls(spark, tables_dir))


def run_duration_histogram(spark, tables_dir):
    return duration_histogram(_calls(spark, tables_dir))


def run_duration_percentiles_by_outcome(spark, tables_dir):
    return duration_percentiles_by_outcome(_calls(spark, tables_dir))


def run_agent_connect_rate_outliers(spark, tables_dir):
    return agent_connect_rate_outliers(_calls(spark, tables_dir))


def run_daily_volume_calendar(spark, tables_dir):
    return daily_counts_calendar(_calls(spark, tables_dir))


def run_rolling_7day_connect_rate(spark, tables_dir):
    return rolling_7day_connect_rate(_calls(spark, tables_dir))


def run_week_over_week_volume(spark, tables_dir):
    return week_over_week_volume(_calls(spark, tables_dir))


def run_daily_volume_anomalies(spark, tables_dir):
    return daily_volume_anomalies(_calls(spark, tables_dir))


def run_rederive_stored_fields_check(spark, tables_dir):
    return rederive_stored_fields_check(_calls(spark, tables_dir))


def run_export_calls_view(spark, tables_dir):
    from callsift.operators.enrich import export_view

    return export_view(_calls(spark, tables_dir))


def run_ingestion_run_history(spark, tables_dir):
    return ingestion_run_history(tables.read_table(spark, tables_dir, "ingestion_log"))
