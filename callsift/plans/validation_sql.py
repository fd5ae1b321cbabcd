"""Reference SQL (DuckDB dialect) for record validation and what is built on it.

These state the same rules in another engine's SQL, over views named like the
tables, so tests can check the Spark jobs against an independent reading.
"""

from __future__ import annotations

from callsift import schema

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
_TIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"


def _decoded(source: str) -> str:
    cols = []
    for k in schema.RAW_KEYS:
        cols.append(f"json_type(payload, '$.{k}') AS t_{k}")
        cols.append(f"CASE WHEN json_type(payload, '$.{k}') = 'VARCHAR' THEN json_extract_string(payload, '$.{k}') END AS s_{k}")
        cols.append(f"json_extract(payload, '$.{k}')::VARCHAR AS j_{k}")
    return f"SELECT batch_id, line_no, payload, {', '.join(cols)} FROM {source}"


def _time_ok(k: str) -> str:
    return (
        f"(t_{k} = 'VARCHAR' AND regexp_matches(s_{k}, '{_TIME_RE}') "
        f"AND try_strptime(s_{k}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)"
    )


def _domain(k: str, allowed) -> str:
    values = ", ".join(f"'{v}'" for v in allowed)
    shown = f"CASE WHEN t_{k} = 'VARCHAR' THEN s_{k} WHEN t_{k} = 'NULL' THEN 'None' ELSE j_{k} END"
    return (
        f"WHEN NOT coalesce(t_{k} = 'VARCHAR' AND s_{k} IN ({values}), false) "
        f"THEN 'bad_type: invalid {k} ''' || {shown} || ''''"
    )


def classified_sql(source: str = "call_records", per_batch: bool = False) -> str:
    """Every record with call_id and rejection_reason, in the default rule order.

    With `per_batch`, duplicates are only detected within a batch.
    """
    scope = "batch_id, " if per_batch else ""
    missing = ", ".join(f"CASE WHEN t_{k} IS NULL THEN '{k}' END" for k in schema.REQUIRED_KEYS)
    pre = (
        "CASE WHEN concat_ws(', ', " + missing + ") <> '' THEN 'missing_field: ' || concat_ws(', ', " + missing + ") "
        "WHEN coalesce(t_retry_flag, '') <> 'BOOLEAN' THEN 'bad_type: retry_flag must be boolean' "
        + _domain("call_outcome", schema.OUTCOMES)
        + " "
        + _domain("language", schema.LANGUAGES)
        + " "
        + _domain("disposition_code", schema.DISPOSITIONS)
        + " END"
    )
    return f"""
WITH d AS ({_decoded(source)}),
p AS (
  SELECT *, {pre} AS pre,
         CASE WHEN t_call_id = 'VARCHAR' THEN s_call_id END AS call_id,
         CASE WHEN {_time_ok('start_time')} THEN strptime(s_start_time, '%Y-%m-%dT%H:%M:%S') END AS start_utc,
         CASE WHEN {_time_ok('end_time')} THEN strptime(s_end_time, '%Y-%m-%dT%H:%M:%S') END AS end_utc
  FROM d),
r AS (
  SELECT *, CASE WHEN pre IS NULL THEN row_number() OVER (PARTITION BY {scope}pre IS NULL, call_id ORDER BY batch_id, line_no) END AS rn
  FROM p)
SELECT *,
  CASE WHEN pre IS NOT NULL THEN pre
       WHEN rn > 1 THEN 'duplicate: call_id ' || coalesce(call_id, 'None') || ' already seen'
       WHEN start_utc IS NULL OR end_utc IS NULL THEN 'malformed_timestamp'
       WHEN end_utc < start_utc THEN 'negative_duration' END AS rejection_reason
FROM r
"""


def time_rules_first_sql(source: str = "call_records") -> str:
    """Rejection reasons with the time rules first and first-wins dedup last."""
    base = classified_sql(source)
    return f"""
WITH c AS ({base}),
p2 AS (SELECT *, CASE WHEN start_utc IS NULL OR end_utc IS NULL THEN 'malformed_timestamp'
                      WHEN end_utc < start_utc THEN 'negative_duration' ELSE pre END AS pre2 FROM c),
r2 AS (SELECT *, CASE WHEN pre2 IS NULL THEN row_number() OVER (PARTITION BY pre2 IS NULL, call_id ORDER BY batch_id, line_no) END AS rn2 FROM p2)
SELECT batch_id, line_no, call_id,
       CASE WHEN pre2 IS NOT NULL THEN pre2
            WHEN rn2 > 1 THEN 'duplicate: call_id ' || coalesce(call_id, 'None') || ' already seen' END AS rejection_reason
FROM r2
"""


def validate_sql() -> str:
    return f"SELECT batch_id, line_no, call_id, rejection_reason FROM ({classified_sql()})"


def rejection_breakdown_sql() -> str:
    return (
        f"SELECT split_part(rejection_reason, ':', 1) AS reason, count(*) AS records FROM ({classified_sql()}) "
        "WHERE rejection_reason IS NOT NULL GROUP BY 1 ORDER BY records DESC, reason"
    )


def run_counts_sql() -> str:
    return (
        f"SELECT count(*) AS records_processed, count(rejection_reason) AS records_rejected, "
        f"count(*) - count(rejection_reason) AS records_loaded FROM ({classified_sql()})"
    )


def reject_reasons_by_batch_sql() -> str:
    return (
        f"SELECT batch_id, split_part(rejection_reason, ':', 1) AS reason, count(*) AS records FROM ({classified_sql()}) "
        "WHERE rejection_reason IS NOT NULL GROUP BY 1, 2"
    )


def enriched_sql(source: str = "call_records", per_batch: bool = False) -> str:
    """The typed call rows of the clean records."""
    local_start = "(start_utc + INTERVAL 330 MINUTE)"
    local_end = "(end_utc + INTERVAL 330 MINUTE)"
    dur = "(epoch_us(end_utc) - epoch_us(start_utc)) / 1e6"
    return f"""
SELECT batch_id, call_id, s_agent_id AS agent_id,
       CASE WHEN t_customer_phone = 'VARCHAR' THEN s_customer_phone
            WHEN t_customer_phone IN {_NUMBER_TYPES} THEN j_customer_phone END AS customer_phone,
       {local_start} AS start_time, {local_end} AS end_time,
       s_call_outcome AS call_outcome, s_language AS language, s_disposition_code AS disposition_code,
       CASE WHEN t_amount_promised IN {_NUMBER_TYPES} THEN CAST(j_amount_promised AS DOUBLE) ELSE 0.0 END AS amount_promised,
       CAST(j_retry_flag AS BOOLEAN) AS retry_flag,
       {dur} AS call_duration_seconds,
       CAST(hour({local_start}) AS INTEGER) AS call_hour,
       CAST({local_start} AS DATE) AS call_date,
       isodow({local_start}) >= 6 AS is_weekend,
       CASE WHEN {dur} < 60 THEN 'short' WHEN {dur} <= 300 THEN 'medium' ELSE 'long' END AS duration_bucket,
       NOT coalesce(t_amount_promised IN {_NUMBER_TYPES}, false) AS is_amount_imputed
FROM ({classified_sql(source, per_batch)}) WHERE rejection_reason IS NULL
"""


def upserted_sql(source: str = "call_records") -> str:
    """stored_calls with every clean record replacing the row with its call_id."""
    return f"""
WITH e AS (SELECT * EXCLUDE (batch_id) FROM ({enriched_sql(source)}))
SELECT * FROM stored_calls s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.call_id IS NOT DISTINCT FROM s.call_id)
UNION ALL SELECT * FROM e
"""


RUN_ORDER = """
SELECT b.batch_id, row_number() OVER (ORDER BY b.landed_at, b.batch_id) AS run
FROM call_batches b WHERE b.file_format = 'jsonl' AND b.batch_id IN (SELECT batch_id FROM call_records)
"""


def runs_in_order_sql() -> str:
    """The call table after one run per listed JSON-lines batch, in landing order (last run wins)."""
    return f"""
WITH o AS ({RUN_ORDER}),
e AS (SELECT e.*, o.run FROM ({enriched_sql("call_records", per_batch=True)}) e JOIN o USING (batch_id)),
w AS (SELECT * EXCLUDE (batch_id, run, k) FROM (
        SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY run DESC) AS k FROM e) WHERE k = 1)
SELECT * FROM stored_calls s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.call_id IS NOT DISTINCT FROM s.call_id)
UNION ALL SELECT * FROM w
"""


def stream_quarantine_sql() -> str:
    from callsift.plans.stress import quarantine_columns_sql

    return f"""
WITH o AS ({RUN_ORDER})
SELECT {quarantine_columns_sql()} FROM ({classified_sql("call_records", per_batch=True)}) c
WHERE rejection_reason IS NOT NULL AND batch_id IN (SELECT batch_id FROM o)
"""


def stream_agent_counts_sql() -> str:
    return f"""
WITH o AS ({RUN_ORDER}),
ids AS (SELECT DISTINCT e.call_id FROM ({enriched_sql("call_records", per_batch=True)}) e JOIN o USING (batch_id)),
t AS ({runs_in_order_sql()})
SELECT agent_id, count(*) AS total_calls, count(*) FILTER (WHERE call_outcome = 'connected') AS connected
FROM t WHERE EXISTS (SELECT 1 FROM ids WHERE ids.call_id IS NOT DISTINCT FROM t.call_id) GROUP BY agent_id
"""


def first_seen_sql() -> str:
    return f"""
WITH o AS ({RUN_ORDER}),
c AS (SELECT c.call_id, c.batch_id, c.line_no, o.run FROM ({classified_sql()}) c JOIN o USING (batch_id) WHERE c.pre IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY run, line_no) AS k FROM c)
SELECT call_id, batch_id, line_no FROM r WHERE k = 1
"""


def hourly_watermark_sql(delay_hours: int = 6) -> str:
    """Exact reading of the watermark rule: before run k, the max eligible event time of runs before k minus the delay."""
    outcomes = ", ".join(f"'{o}'" for o in schema.OUTCOMES)
    return f"""
WITH o AS ({RUN_ORDER}),
d AS ({_decoded("call_records")}),
e AS (SELECT o.run, CASE WHEN {_time_ok('start_time')} THEN strptime(s_start_time, '%Y-%m-%dT%H:%M:%S') END AS et,
             s_call_outcome AS call_outcome FROM d JOIN o USING (batch_id)),
el AS (SELECT * FROM e WHERE et IS NOT NULL AND call_outcome IN ({outcomes})),
m AS (SELECT run, max(et) AS mx FROM el GROUP BY run),
wm AS (SELECT o.run, max(m.mx) - INTERVAL {delay_hours} HOUR AS wm FROM o LEFT JOIN m ON m.run < o.run GROUP BY o.run)
SELECT date_trunc('hour', et) AS window_start, call_outcome, count(*) AS calls
FROM el JOIN wm USING (run) WHERE wm.wm IS NULL OR el.et >= wm.wm GROUP BY 1, 2
"""


VALIDATE_CALL_RECORDS_SQL = validate_sql()
VALIDATE_TIME_RULES_FIRST_SQL = time_rules_first_sql()
REJECTION_BREAKDOWN_SQL = rejection_breakdown_sql()
RUN_COUNTS_SQL = run_counts_sql()
REJECT_REASONS_BY_BATCH_SQL = reject_reasons_by_batch_sql()
ENRICH_CLEAN_CALLS_SQL = "SELECT * EXCLUDE (batch_id) FROM (" + enriched_sql() + ")"
INGEST_CALL_RECORDS_SQL = upserted_sql()
INGEST_BATCHES_IN_ORDER_SQL = runs_in_order_sql()
STREAMING_AGENT_COUNTS_SQL = stream_agent_counts_sql()
STREAMING_FIRST_SEEN_DEDUP_SQL = first_seen_sql()
STREAMING_HOURLY_OUTCOMES_WATERMARK_SQL = hourly_watermark_sql()
REPAIR_STORED_CALLS_SQL = """
SELECT * REPLACE (
  (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS call_duration_seconds,
  CAST(hour(start_time) AS INTEGER) AS call_hour,
  CAST(start_time AS DATE) AS call_date,
  isodow(start_time) >= 6 AS is_weekend,
  CASE WHEN epoch_us(end_time) - epoch_us(start_time) < 60000000 THEN 'short'
       WHEN epoch_us(end_time) - epoch_us(start_time) <= 300000000 THEN 'medium'
       WHEN start_time IS NOT NULL AND end_time IS NOT NULL THEN 'long' END AS duration_bucket)
FROM stored_calls
"""
INGEST_AND_REPORT_SQL = (
    "WITH stored_calls AS (" + upserted_sql() + ") "
    "SELECT language, count(*) AS total_calls, "
    "CAST(count(*) FILTER (WHERE call_outcome = 'connected') AS BIGINT) AS connected_calls, "
    "((20000 * count(*) FILTER (WHERE call_outcome = 'connected') + count(*)) // (2 * count(*))) / 100.0 AS connect_rate_pct "
    "FROM stored_calls GROUP BY language"
)
