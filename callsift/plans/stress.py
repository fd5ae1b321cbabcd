"""Validation stress tests and sink round trips.

The stress test rebuilds raw records from the stored table (so its size
follows the table), injects known faults and validates them; the round trips
write records or rejects out and read them back through the same parsers the
ingestion job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsift import schema
from callsift.functions import calltime
from callsift.operators import enrich as enrich_ops
from callsift.operators import faults
from callsift.plans.ingest import classify_records
from callsift.session import fresh_folder
from callsift.sources import raw as raw_sources
from callsift.sources import sinks, tables
from callsift.sources.staging import staged

_POS_BITS = 33


def dense_index(df: DataFrame, order_col: str, name: str = "_i") -> DataFrame:
    """Adds a 0-based dense row number in `order_col` order (a unique key), without a one-task window.

    The frame is range-partitioned and sorted; each row's position in its
    partition comes from monotonically_increasing_id, and partition offsets
    are cumulative counts over one row per partition.
    """
    ordered = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    ided = staged(ordered.withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    ided = ided.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    counts = ided.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running offset window is over partitions, not rows.
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return ided.join(offsets, "_pid").withColumn(name, F.col("_off") + F.col("_pos")).drop(
        "_mid", "_pid", "_pos", "_off"
    )


def _raw_time_text(local_ts) -> F.Column:
    utc = calltime.to_utc(local_ts)
    text = utc.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))


def rebuild_raw_records(calls: DataFrame) -> DataFrame:
    """One JSON record per stored call with the ten raw keys (UTC times, null amount where imputed)."""
    numbered = dense_index(calls, "call_id")
    record = F.struct(
        F.col("call_id"),
        F.col("agent_id"),
        F.col("customer_phone"),
        _raw_time_text(F.col("start_time")).alias("start_time"),
        _raw_time_text(F.col("end_time")).alias("end_time"),
        F.col("call_outcome"),
        F.col("language"),
        F.col("disposition_code"),
        F.when(~F.col("is_amount_imputed"), F.col("amount_promised")).alias("amount_promised"),
        F.col("retry_flag"),
    )
    return numbered.select(F.col("_i"), F.to_json(record, {"ignoreNullFields": "false"}).alias("payload"))


def stress_records(calls: DataFrame) -> DataFrame:
    """Rebuilt records with the stress faults, as a raw frame in arrival order (batch_id, line_no)."""
    base = rebuild_raw_records(calls)
    i = F.col("_i")
    keys = F.array(*[F.lit(k) for k in schema.REQUIRED_KEYS])
    drop = F.element_at(keys, (F.call_function("div", i, F.lit(7)) % len(schema.REQUIRED_KEYS) + 1).cast("int"))
    payload = F.when(i % 7 == 3, faults.drop_key(F.col("payload"), drop)).otherwise(F.col("payload"))
    staged = base.withColumn("payload", payload)
    payload = F.when(
        i % 33 == 8, faults.set_string(F.col("payload"), F.lit("start_time"), F.lit(faults.BAD_TIMESTAMPS[0]))
    ).otherwise(F.col("payload"))
    staged = staged.withColumn("payload", payload)
    originals = staged.select(F.lit(0).cast("long").alias("batch_id"), i.alias("line_no"), "payload")
    copies = staged.filter(i % 20 == 19).select(F.lit(1).cast("long").alias("batch_id"), i.alias("line_no"), "payload")
    return originals.unionByName(copies)


def validation_stress_test(calls: DataFrame) -> DataFrame:
    classified = classify_records(stress_records(calls))
    cls = F.coalesce(F.substring_index("rejection_reason", ":", 1), F.lit("clean"))
    return classified.groupBy(cls.alias("reason")).agg(F.count(F.lit(1)).alias("records"))


def _stress_sql() -> str:
    keys = ", ".join(f"'{k}'" for k in schema.REQUIRED_KEYS)
    return f"""
WITH n AS (SELECT *, row_number() OVER (ORDER BY call_id) - 1 AS i FROM stored_calls),
f AS (SELECT i, call_id,
        CASE WHEN i % 7 = 3 THEN [{keys}][(i // 7) % 9 + 1] END AS dropped FROM n),
g AS (SELECT i, call_id, dropped,
        CASE WHEN dropped IS NOT NULL THEN 'missing_field'
             WHEN i % 33 = 8 AND dropped IS DISTINCT FROM 'start_time' THEN 'malformed_timestamp' END AS own FROM f),
r AS (SELECT i, 0 AS copy, own, dropped FROM g UNION ALL SELECT i, 1, own, dropped FROM g WHERE i % 20 = 19)
SELECT reason, count(*) AS records FROM (
  SELECT CASE WHEN dropped IS NOT NULL THEN 'missing_field' WHEN copy = 1 THEN 'duplicate'
              WHEN own IS NOT NULL THEN own ELSE 'clean' END AS reason FROM r) GROUP BY reason
"""


VALIDATION_STRESS_TEST_SQL = _stress_sql()


# ---------------------------------------------------------------- round trips


def raw_json_roundtrip(raw: DataFrame, folder: str) -> DataFrame:
    """Writes raw records as JSON lines under `folder`, reads them back and validates what was read."""
    raw_sources.write_jsonl(raw, folder)
    back = raw_sources.read_jsonl(raw.sparkSession, folder)
    return classify_records(back).select("batch_id", "line_no", "rejection_reason")


def quarantine_csv_roundtrip(raw: DataFrame, folder: str) -> DataFrame:
    rejects = enrich_ops.quarantine_rows(classify_records(raw))
    sinks.write_delimited(rejects, folder)
    return sinks.read_delimited(raw.sparkSession, folder, schema.REJECTS_SCHEMA)


def quarantine_columns_sql() -> str:
    """DuckDB select list of a quarantine row over the reference classification's columns."""

    def text(k: str) -> str:
        token = f"""regexp_extract(payload, '[{{,]\\s*"{k}"\\s*:\\s*(-?[0-9][0-9.eE+\\-]*)', 1)"""
        return (
            f"CASE WHEN t_{k} = 'VARCHAR' THEN s_{k} WHEN t_{k} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN {token} "
            f"WHEN t_{k} IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN j_{k} END AS {k}"
        )

    cols = ", ".join(text(k) for k in schema.RAW_KEYS)
    return (
        f"{cols}, rejection_reason, CASE WHEN rejection_reason = 'negative_duration' "
        f"THEN (epoch_us(end_utc) - epoch_us(start_utc)) / 1e6 END AS call_duration_seconds, batch_id, line_no"
    )


def _quarantine_sql() -> str:
    from callsift.plans.validation_sql import classified_sql

    return f"SELECT {quarantine_columns_sql()} FROM ({classified_sql()}) WHERE rejection_reason IS NOT NULL"


QUARANTINE_REJECTS_SQL = _quarantine_sql()


def _raw_json_roundtrip_sql() -> str:
    from callsift.plans.validation_sql import classified_sql

    return f"SELECT batch_id, line_no, rejection_reason FROM ({classified_sql()})"


RAW_JSON_ROUNDTRIP_SQL = _raw_json_roundtrip_sql()


# ---------------------------------------------------------------- table-folder entry points


def run_validation_stress_test(spark, tables_dir):
    return validation_stress_test(tables.read_calls(spark, tables_dir))


def run_inject_missing_fields(spark, tables_dir):
    return faults.inject_missing_fields(tables.read_call_records(spark, tables_dir))


def run_inject_duplicate_rows(spark, tables_dir):
    return faults.inject_duplicate_rows(tables.read_call_records(spark, tables_dir))


def run_inject_malformed_timestamps(spark, tables_dir):
    return faults.inject_malformed_timestamps(tables.read_call_records(spark, tables_dir))


def run_inject_faults_by_count(spark, tables_dir):
    return faults.inject_faults_by_count(tables.read_call_records(spark, tables_dir), seed=42, missing=75, copies=25, bad_times=15)


def run_raw_json_roundtrip(spark, tables_dir):
    return raw_json_roundtrip(tables.read_call_records(spark, tables_dir), fresh_folder(spark, "raw-jsonl"))


def run_quarantine_csv_roundtrip(spark, tables_dir):
    return quarantine_csv_roundtrip(tables.read_call_records(spark, tables_dir), fresh_folder(spark, "quarantine-csv"))
