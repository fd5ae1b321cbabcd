"""Data-quality monitors over the raw landings, and incoming-versus-stored comparisons.

These read call_records (and the manifest and array files) as landed, before
any rule is applied, to show emitter problems: schema drift, out-of-domain
values, repeats, late arrival and short or replayed deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift import schema
from callsift.functions import calltime, rawjson
from callsift.operators import enrich as enrich_ops
from callsift.operators import validate
from callsift.plans.ingest import classify_records
from callsift.sources import tables


def json_key_type_profile(raw: DataFrame) -> DataFrame:
    """(json_key, json_type) pairs with the rows and distinct batches that carry them."""
    entries = rawjson.spread_for_decoding(raw).select(
        "batch_id", F.explode(F.parse_json("payload").cast("map<string,variant>")).alias("json_key", "_v")
    ).select("batch_id", "json_key", rawjson.type_name(F.schema_of_variant("_v")).alias("json_type"))
    per_batch = entries.groupBy("json_key", "json_type", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_batch.groupBy("json_key", "json_type")
        .agg(F.sum("_n").cast("long").alias("records"), F.count(F.lit(1)).alias("batches"))
        .orderBy("json_key", "json_type")
    )


JSON_KEY_TYPE_PROFILE_SQL = """
WITH k AS (SELECT batch_id, unnest(json_keys(payload)) AS json_key, payload FROM call_records),
t AS (SELECT batch_id, json_key, json_type(payload, '$."' || json_key || '"') AS jt FROM k)
SELECT json_key, CASE jt WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS records, count(DISTINCT batch_id) AS batches
FROM t GROUP BY 1, 2
"""


def invalid_domain_values(decoded: DataFrame) -> DataFrame:
    """Out-of-domain values of the three enumerated fields, with their occurrences."""
    parts = []
    for key, allowed in schema.DOMAINS.items():
        t, s = F.col(rawjson.type_col(key)), F.col(rawjson.str_col(key))
        ok = F.coalesce((t == "string") & s.isin(*allowed), F.lit(False))
        parts.append(
            decoded.filter(t.isNotNull() & ~ok).select(F.lit(key).alias("field"), F.col(rawjson.text_col(key)).alias("value"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("field", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def _invalid_domain_sql() -> str:
    parts = []
    for key, allowed in schema.DOMAINS.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(
            f"SELECT '{key}' AS field, CASE WHEN json_type(payload, '$.{key}') = 'VARCHAR' THEN json_extract_string(payload, '$.{key}') "
            f"WHEN json_type(payload, '$.{key}') = 'NULL' THEN NULL ELSE json_extract(payload, '$.{key}')::VARCHAR END AS value "
            f"FROM call_records WHERE json_type(payload, '$.{key}') IS NOT NULL AND NOT coalesce(json_type(payload, '$.{key}') = 'VARCHAR' "
            f"AND json_extract_string(payload, '$.{key}') IN ({values}), false)"
        )
    return "SELECT field, value, count(*) AS occurrences FROM (" + " UNION ALL ".join(parts) + ") GROUP BY 1, 2"


INVALID_DOMAIN_VALUES_SQL = _invalid_domain_sql()


def duplicate_call_id_report(decoded: DataFrame) -> DataFrame:
    """String call ids seen on more than one raw row: rows, distinct payload texts and batches.

    Payload texts are compared through a SHA-256 digest, so the long texts
    never cross the shuffle.
    """
    ids = decoded.filter(F.col(rawjson.type_col("call_id")) == "string").select(
        F.col(rawjson.str_col("call_id")).alias("call_id"), "batch_id", "_digest"
    )
    g = ids.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_digest").alias("distinct_payloads"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
    )
    return g.filter(F.col("rows") > 1)


DUPLICATE_CALL_ID_REPORT_SQL = """
SELECT json_extract_string(payload, '$.call_id') AS call_id, count(*) AS rows, count(DISTINCT payload) AS distinct_payloads,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM call_records WHERE json_type(payload, '$.call_id') = 'VARCHAR' GROUP BY 1 HAVING count(*) > 1
"""


def late_arrival_by_batch(decoded: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per batch: rows, rows with a valid start time, rows landing over a day late, and the worst delay."""
    start = calltime.parse_raw_time(F.col(rawjson.str_col("start_time")))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    delay_us = F.unix_micros("received_at") - F.timestamp_diff("MICROSECOND", epoch, start)
    delay = F.call_function("div", delay_us, F.lit(1_000_000))
    d = decoded.select("batch_id", delay.alias("_delay"))
    return d.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_delay").alias("timed_rows"),
        F.count_if(F.col("_delay") > late_after_seconds).alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_BY_BATCH_SQL = """
WITH d AS (SELECT batch_id, CASE WHEN json_type(payload, '$.start_time') = 'VARCHAR'
             AND regexp_matches(json_extract_string(payload, '$.start_time'), '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}$')
             THEN try_strptime(json_extract_string(payload, '$.start_time'), '%Y-%m-%dT%H:%M:%S') END AS st, received_at
           FROM call_records),
e AS (SELECT batch_id, CASE WHEN st IS NOT NULL THEN
        CAST(trunc((epoch_us(received_at) - epoch_us(st)) / 1000000) AS BIGINT) END AS delay FROM d)
SELECT batch_id, count(*) AS rows, count(delay) AS timed_rows, count(*) FILTER (WHERE delay > 86400) AS late_rows,
       max(delay) AS max_delay_seconds FROM e GROUP BY batch_id
"""


def batch_manifest_reconciliation(batches: DataFrame, records: DataFrame, files: DataFrame) -> DataFrame:
    from_lines = records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("line_no").alias("_lines")
    )
    from_files = files.select("batch_id", F.json_array_length("content").cast("long").alias("_items")).groupBy(
        "batch_id"
    ).agg(F.sum("_items").alias("_items"))
    listed = batches.select("batch_id", "file_format", "declared_records", F.lit(True).alias("_listed"))
    ids = listed.select("batch_id").unionByName(from_lines.select("batch_id")).unionByName(from_files.select("batch_id")).distinct()
    j = ids.join(listed, "batch_id", "left").join(from_lines, "batch_id", "left").join(from_files, "batch_id", "left")
    received = (F.coalesce("_rows", F.lit(0)) + F.coalesce("_items", F.lit(0))).cast("long")
    distinct_lines = (F.coalesce("_lines", F.lit(0)) + F.coalesce("_items", F.lit(0))).cast("long")
    status = (
        F.when(F.col("_listed").isNull(), "unlisted")
        .when(F.col("declared_records").isNull(), "undeclared")
        .when(received == F.col("declared_records"), "ok")
        .when(received < F.col("declared_records"), "short")
        .otherwise("excess")
    )
    return j.select(
        "batch_id",
        "file_format",
        "declared_records",
        received.alias("received_records"),
        distinct_lines.alias("distinct_lines"),
        status.alias("status"),
    )


BATCH_MANIFEST_RECONCILIATION_SQL = """
WITH l AS (SELECT batch_id, count(*) AS r, count(DISTINCT line_no) AS dl FROM call_records GROUP BY 1),
f AS (SELECT batch_id, sum(json_array_length(content)) AS items FROM call_files GROUP BY 1),
ids AS (SELECT batch_id FROM call_batches UNION SELECT batch_id FROM l UNION SELECT batch_id FROM f),
j AS (SELECT ids.batch_id, b.file_format, b.declared_records, b.batch_id IS NOT NULL AS listed,
             CAST(coalesce(l.r, 0) + coalesce(f.items, 0) AS BIGINT) AS received_records,
             CAST(coalesce(l.dl, 0) + coalesce(f.items, 0) AS BIGINT) AS distinct_lines
      FROM ids LEFT JOIN call_batches b USING (batch_id) LEFT JOIN l USING (batch_id) LEFT JOIN f USING (batch_id))
SELECT batch_id, file_format, declared_records, received_records, distinct_lines,
       CASE WHEN NOT listed THEN 'unlisted' WHEN declared_records IS NULL THEN 'undeclared'
            WHEN received_records = declared_records THEN 'ok' WHEN received_records < declared_records THEN 'short'
            ELSE 'excess' END AS status
FROM j
"""


def raw_volume_by_source(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Arrivals per emitter source and UTC day, with how many batches landed on another day.

    The manifest has one row per batch; adaptive execution broadcasts it when
    its runtime size is small.
    """
    manifest = batches.select("batch_id", "source", calltime.utc_date("landed_at").alias("_landed_date"))
    j = records.select("batch_id", calltime.utc_date("received_at").alias("received_date")).join(manifest, "batch_id", "left")
    late = F.when(F.col("_landed_date") != F.col("received_date"), F.col("batch_id"))
    return j.groupBy("source", "received_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct(late).alias("late_batches"),
    )


RAW_VOLUME_BY_SOURCE_SQL = """
SELECT b.source, CAST(timezone('UTC', r.received_at) AS DATE) AS received_date, count(*) AS records,
       count(DISTINCT r.batch_id) AS batches,
       count(DISTINCT CASE WHEN CAST(timezone('UTC', b.landed_at) AS DATE) <> CAST(timezone('UTC', r.received_at) AS DATE)
                           THEN r.batch_id END) AS late_batches
FROM call_records r LEFT JOIN call_batches b USING (batch_id) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- dedup variant and incoming vs stored

RULES_WITHOUT_DEDUP = tuple(r for r in validate.DEFAULT_RULES if not r.is_duplicate_rule)


def dedup_keep_latest_start(raw: DataFrame) -> DataFrame:
    """Per call id, the valid record with the latest start (ties to the later arrival)."""
    candidates = classify_records(raw, RULES_WITHOUT_DEDUP).filter(F.col("rejection_reason").isNull())
    best = candidates.groupBy("call_id").agg(F.max(F.struct("start_utc", "batch_id", "line_no")).alias("_b"))
    return best.select(
        "call_id", F.col("_b.batch_id").alias("batch_id"), F.col("_b.line_no").alias("line_no"), F.col("_b.start_utc").alias("start_time")
    )


def _dedup_latest_sql() -> str:
    from callsift.plans.validation_sql import classified_sql

    return f"""
WITH c AS (SELECT * FROM ({classified_sql()}) WHERE pre IS NULL AND start_utc IS NOT NULL AND end_utc IS NOT NULL AND end_utc >= start_utc),
r AS (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY start_utc DESC, batch_id DESC, line_no DESC) AS k FROM c)
SELECT call_id, batch_id, line_no, start_utc AS start_time FROM r WHERE k = 1
"""


DEDUP_KEEP_LATEST_START_SQL = _dedup_latest_sql()

COMPARED_COLUMNS = schema.CALL_COLUMNS[1:]


def _null_safe_differs(a, b):
    return ~a.eqNullSafe(b)


def upsert_change_summary(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    s = stored.select(F.lit(True).alias("_s"), *[F.col(c).alias(f"s_{c}") for c in schema.CALL_COLUMNS])
    i = incoming.select(F.lit(True).alias("_i"), *[F.col(c).alias(f"i_{c}") for c in schema.CALL_COLUMNS])
    j = s.join(i, s["s_call_id"].eqNullSafe(i["i_call_id"]), "full_outer")
    changed = F.lit(False)
    for c in COMPARED_COLUMNS:
        changed = changed | _null_safe_differs(F.col(f"s_{c}"), F.col(f"i_{c}"))
    both = F.col("_s").isNotNull() & F.col("_i").isNotNull()
    return j.agg(
        F.count_if(F.col("_s").isNull()).alias("inserted"),
        F.count_if(both & changed).alias("updated"),
        F.count_if(both & ~changed).alias("unchanged"),
        F.count_if(F.col("_i").isNull()).alias("untouched"),
    )


def _as_text(c: str, dtype: str):
    col = F.col(c)
    if dtype == "timestamp":
        return calltime.format_ntz_seconds(col)
    if dtype == "boolean":
        return F.when(col, F.lit("true")).when(~col, F.lit("false"))
    text = col.cast("string")
    if dtype != "double":
        return text
    # Doubles from ten million on are written with an exponent; the same digits without it.
    plain = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


_TEXT_TYPES = {
    "start_time": "timestamp",
    "end_time": "timestamp",
    "retry_flag": "boolean",
    "amount_promised": "double",
    "call_duration_seconds": "double",
    "is_weekend": "boolean",
    "is_amount_imputed": "boolean",
}


def stored_vs_incoming_diff(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per (call id, column) where an incoming clean record differs from the stored row."""
    s = stored.select(*[F.col(c).alias(f"s_{c}") for c in schema.CALL_COLUMNS])
    i = incoming.select(*[F.col(c).alias(f"i_{c}") for c in schema.CALL_COLUMNS])
    j = s.join(i, s["s_call_id"].eqNullSafe(i["i_call_id"]))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                _null_safe_differs(F.col(f"s_{c}"), F.col(f"i_{c}")).alias("d"),
                _as_text(f"s_{c}", _TEXT_TYPES.get(c, "")).alias("stored_value"),
                _as_text(f"i_{c}", _TEXT_TYPES.get(c, "")).alias("incoming_value"),
            )
            for c in COMPARED_COLUMNS
        ]
    )
    return (
        j.select(F.col("s_call_id").alias("call_id"), F.explode(cells).alias("x"))
        .filter(F.col("x.d"))
        .select("call_id", "x.column_name", "x.stored_value", "x.incoming_value")
    )


def _incoming_sql() -> str:
    from callsift.plans.validation_sql import enriched_sql

    return f"SELECT * EXCLUDE (batch_id) FROM ({enriched_sql()})"


def _change_summary_sql() -> str:
    differs = " OR ".join(f"s.{c} IS DISTINCT FROM e.{c}" for c in COMPARED_COLUMNS)
    return f"""
WITH e AS ({_incoming_sql()}),
m AS (SELECT ({differs}) AS changed FROM e JOIN stored_calls s ON s.call_id IS NOT DISTINCT FROM e.call_id)
SELECT
  (SELECT count(*) FROM e WHERE NOT EXISTS (SELECT 1 FROM stored_calls s WHERE s.call_id IS NOT DISTINCT FROM e.call_id)) AS inserted,
  (SELECT count(*) FROM m WHERE changed) AS updated,
  (SELECT count(*) FROM m WHERE NOT changed) AS unchanged,
  (SELECT count(*) FROM stored_calls s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.call_id IS NOT DISTINCT FROM s.call_id)) AS untouched
"""


def _diff_sql() -> str:
    def text(side: str, c: str) -> str:
        kind = _TEXT_TYPES.get(c, "")
        if kind == "timestamp":
            return f"strftime({side}.{c}, '%Y-%m-%d %H:%M:%S')"
        if c == "call_date":
            return f"strftime({side}.{c}, '%Y-%m-%d')"
        return f"CAST({side}.{c} AS VARCHAR)"

    parts = [
        f"SELECT s.call_id, '{c}' AS column_name, {text('s', c)} AS stored_value, {text('e', c)} AS incoming_value "
        f"FROM j s JOIN e ON s.call_id IS NOT DISTINCT FROM e.call_id WHERE s.{c} IS DISTINCT FROM e.{c}"
        for c in COMPARED_COLUMNS
    ]
    return f"WITH e AS ({_incoming_sql()}), j AS (SELECT * FROM stored_calls) " + " UNION ALL ".join(parts)


UPSERT_CHANGE_SUMMARY_SQL = _change_summary_sql()
STORED_VS_INCOMING_DIFF_SQL = _diff_sql()


# ---------------------------------------------------------------- table-folder entry points


def _raw(spark, tables_dir):
    return tables.read_call_records(spark, tables_dir)


def _decoded(spark, tables_dir, keep=("batch_id", "line_no", "received_at")):
    return rawjson.decode(_raw(spark, tables_dir), keep=keep)


def run_json_key_type_profile(spark, tables_dir):
    return json_key_type_profile(_raw(spark, tables_dir))


def run_invalid_domain_values(spark, tables_dir):
    return invalid_domain_values(_decoded(spark, tables_dir))


def run_duplicate_call_id_report(spark, tables_dir):
    raw = _raw(spark, tables_dir).withColumn("_digest", F.sha2("payload", 256))
    return duplicate_call_id_report(rawjson.decode(raw, keep=("batch_id", "line_no", "_digest")))


def run_late_arrival_by_batch(spark, tables_dir):
    return late_arrival_by_batch(_decoded(spark, tables_dir))


def run_batch_manifest_reconciliation(spark, tables_dir):
    return batch_manifest_reconciliation(
        tables.read_table(spark, tables_dir, "call_batches"),
        _raw(spark, tables_dir),
        tables.read_table(spark, tables_dir, "call_files"),
    )


def run_raw_volume_by_source(spark, tables_dir):
    return raw_volume_by_source(_raw(spark, tables_dir), tables.read_table(spark, tables_dir, "call_batches"))


def run_dedup_keep_latest_start(spark, tables_dir):
    return dedup_keep_latest_start(_raw(spark, tables_dir))


def _incoming(spark, tables_dir):
    return enrich_ops.enrich(classify_records(_raw(spark, tables_dir)))


def run_upsert_change_summary(spark, tables_dir):
    return upsert_change_summary(tables.read_calls(spark, tables_dir), _incoming(spark, tables_dir))


def run_stored_vs_incoming_diff(spark, tables_dir):
    return stored_vs_incoming_diff(tables.read_calls(spark, tables_dir), _incoming(spark, tables_dir))
