"""Following calls from the records that arrived to the rows the call table holds, or does not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift import schema
from callsift.functions.rounding import cents, cents_to_amount, pct_half_up
from callsift.operators import validate
from callsift.operators.enrich import enrich
from callsift.plans.ingest import ARRIVAL, classify_records
from callsift.plans.validation_sql import RUN_ORDER, classified_sql, enriched_sql
from callsift.sources import tables

_VALUES = [c for c in schema.CALL_COLUMNS if c != "call_id"]


def version_history(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Every version each call's row has had, as successive loads would leave it, without replaying them.

    `stored` holds the rows from before; `loads` the clean rows of all loads with `batch_id` and `landed_at`, at most one a
    call and load.  Loads follow each other by landing time, then batch.  A row equal to the one before it opens no
    version.  Null call ids are one call.  A task holds all rows of one call, which are no more than there are loads.
    """
    before = stored.select(*schema.CALL_COLUMNS, F.lit(None).cast("timestamp").alias("_landed"), F.lit(None).cast("long").alias("from_batch_id"), F.lit(0).alias("_loaded"))
    after = loads.select(*schema.CALL_COLUMNS, F.col("landed_at").alias("_landed"), F.col("batch_id").alias("from_batch_id"), F.lit(1).alias("_loaded"))
    in_turn = Window.partitionBy("call_id").orderBy("_loaded", "_landed", "from_batch_id")
    row = F.struct(*_VALUES)
    opened = before.unionByName(after).withColumn("_previous", F.lag(row).over(in_turn)).filter(~row.eqNullSafe(F.col("_previous")))
    return opened.select(
        "call_id",
        F.row_number().over(in_turn).cast("long").alias("version_no"),
        "from_batch_id",
        F.lead("from_batch_id").over(in_turn).alias("to_batch_id"),
        *_VALUES,
    )


CALL_VERSION_HISTORY_SQL = f"""
WITH o AS ({RUN_ORDER}),
a AS (SELECT * EXCLUDE (run, batch_id), 0 AS run, NULL AS from_batch_id FROM (SELECT *, 0 AS run, 0 AS batch_id FROM stored_calls)
      UNION ALL BY NAME
      SELECT e.* EXCLUDE (batch_id), o.run, batch_id AS from_batch_id FROM ({enriched_sql("call_records", per_batch=True)}) e JOIN o USING (batch_id)),
v AS (SELECT *, row({", ".join(_VALUES)}) AS vals FROM a),
c AS (SELECT *, row_number() OVER w AS k, lag(vals) OVER w AS previous FROM v WINDOW w AS (PARTITION BY call_id ORDER BY run))
SELECT call_id, row_number() OVER w AS version_no, from_batch_id, lead(from_batch_id) OVER w AS to_batch_id, {", ".join(_VALUES)}
FROM c WHERE k = 1 OR vals IS DISTINCT FROM previous WINDOW w AS (PARTITION BY call_id ORDER BY run)
"""


def lost_calls(classified: DataFrame, stored: DataFrame) -> DataFrame:
    """Calls whose records were all rejected and that no earlier load stored.

    `first_reason` is that of the earliest record.  A call is recoverable where a record fails the duplicate rule alone: an
    earlier one had claimed the call id and then failed a rule that comes later.
    """
    reason = F.col("rejection_reason")
    late = F.coalesce(*[rule.reason() for rule in (validate.MALFORMED, validate.NEGATIVE)])
    good = reason.isNull() | (validate.reason_class(reason) == validate.DUPLICATE) & late.isNull()
    repeated = F.coalesce(validate.reason_class(reason) == validate.DUPLICATE, F.lit(False))  # a batch landed twice repeats its places
    calls = classified.filter(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by(reason, F.struct(*ARRIVAL, repeated)).alias("first_reason"),
        F.bool_or(good).alias("recoverable"),
        F.count(F.when(reason.isNull(), 1)).alias("_loaded"),
    )
    return calls.filter("_loaded = 0").drop("_loaded").join(stored.select("call_id"), "call_id", "left_anti")


LOST_CALLS_SQL = f"""
SELECT call_id, count(*) AS records, arg_min(rejection_reason, (batch_id, line_no, rejection_reason LIKE 'duplicate:%')) AS first_reason,
       bool_or(rejection_reason LIKE 'duplicate:%' AND start_utc IS NOT NULL AND end_utc IS NOT NULL AND end_utc >= start_utc) AS recoverable
FROM ({classified_sql()}) c WHERE call_id IS NOT NULL AND call_id NOT IN (SELECT call_id FROM stored_calls WHERE call_id IS NOT NULL)
GROUP BY call_id HAVING count(rejection_reason) = count(*)
"""


def campaign_results(raw: DataFrame) -> DataFrame:
    """Per campaign named in the payload: calls, customers, connect rate and money promised; null where none is named as text.

    Customers are counted through one row a campaign and phone, so a campaign that holds most calls is split over tasks.
    """
    campaign = F.variant_get(F.parse_json("payload"), "$.campaign", "variant")
    named = raw.withColumn("campaign", F.when(F.schema_of_variant(campaign) == "STRING", F.variant_get(campaign, "$", "string")))
    calls = enrich(classify_records(named, keep=("campaign",)), keep=("campaign",))
    connected = F.col("call_outcome") == "connected"
    promised = F.when(~F.col("is_amount_imputed"), cents("amount_promised"))
    phones = calls.groupBy("campaign", "customer_phone").agg(F.count(F.lit(1)).alias("calls"), F.count_if(connected).alias("connected"), F.sum(promised).alias("cents"))
    known = F.col("customer_phone").isNotNull()
    totals = phones.groupBy("campaign").agg(
        F.sum("calls").alias("calls"),
        F.sum("connected").alias("connected"),
        F.count_if(known).alias("customers"),
        F.count_if(known & (F.col("connected") > 0)).alias("customers_reached"),
        F.coalesce(cents_to_amount(F.sum("cents")), F.lit(0.0)).alias("promised_total"),
    )
    return totals.select("campaign", "calls", "connected", "customers", "customers_reached", pct_half_up("connected", "calls").alias("connect_rate_pct"), "promised_total")


CAMPAIGN_RESULTS_SQL = f"""
WITH e AS (SELECT c.*, CASE WHEN json_type(payload, '$.campaign') = 'VARCHAR' THEN json_extract_string(payload, '$.campaign') END AS campaign,
                  CASE WHEN t_customer_phone = 'VARCHAR' THEN s_customer_phone WHEN t_customer_phone IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN j_customer_phone END AS phone
           FROM ({classified_sql()}) c WHERE rejection_reason IS NULL)
SELECT campaign, count(*) AS calls, count(*) FILTER (WHERE s_call_outcome = 'connected') AS connected, count(DISTINCT phone) AS customers,
       count(DISTINCT phone) FILTER (WHERE s_call_outcome = 'connected') AS customers_reached,
       ((20000 * count(*) FILTER (WHERE s_call_outcome = 'connected') + count(*)) // (2 * count(*))) / 100.0 AS connect_rate_pct,
       coalesce(CAST(sum(CASE WHEN t_amount_promised IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_amount_promised AS DECIMAL(18, 2)) END) AS DOUBLE), 0) AS promised_total
FROM e GROUP BY campaign
"""


def run_call_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of every call over `stored_calls` and the listed JSON-lines batches of `call_records`."""
    raw = tables.read_call_records(spark, tables_dir)
    batches = tables.read_table(spark, tables_dir, "call_batches").filter("file_format = 'jsonl'").select("batch_id", "landed_at")
    loads = enrich(classify_records(raw, scope=("batch_id",)), keep=("batch_id",)).join(batches, "batch_id")
    return version_history(tables.read_calls(spark, tables_dir), loads)


def run_lost_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_calls(classify_records(tables.read_call_records(spark, tables_dir)), tables.read_calls(spark, tables_dir))


def run_campaign_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_results(tables.read_call_records(spark, tables_dir))
