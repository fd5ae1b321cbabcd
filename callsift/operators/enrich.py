"""Enrichment of clean raw records into typed call rows, and the reverse text layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift import schema
from callsift.functions import calltime
from callsift.functions.rawjson import str_col


def impute_amount(amount, flag_name: str = "is_amount_imputed", value: float = 0.0):
    """(filled amount, flag): a NULL or NaN amount becomes `value` and is flagged; a real 0 is not."""
    missing = amount.isNull() | F.isnan(amount)
    return F.when(missing, F.lit(value)).otherwise(amount).alias("amount_promised"), missing.alias(flag_name)


def enrich(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed call rows, in the column order of the call table, for rows whose rejection_reason is NULL; `keep` columns follow.

    Times are UTC in the record and local (+05:30) in the table; hour, date
    and weekend come from the local start, duration from the two times.
    """
    clean = classified.filter(F.col("rejection_reason").isNull())
    start = calltime.to_local(F.col("start_utc"))
    end = calltime.to_local(F.col("end_utc"))
    phone = F.coalesce(F.col(str_col("customer_phone")), F.col("phone_number_text"))
    amount, imputed = impute_amount(F.col("amount"))
    staged = clean.select(
        F.col("call_id"),
        F.col(str_col("agent_id")).alias("agent_id"),
        phone.alias("customer_phone"),
        start.alias("start_time"),
        end.alias("end_time"),
        F.col(str_col("call_outcome")).alias("call_outcome"),
        F.col(str_col("language")).alias("language"),
        F.col(str_col("disposition_code")).alias("disposition_code"),
        amount,
        F.col("retry").alias("retry_flag"),
        calltime.seconds_between(F.col("start_utc"), F.col("end_utc")).alias("call_duration_seconds"),
        imputed,
        *keep,
    )
    return staged.select(
        *schema.CALL_COLUMNS[:11],
        F.hour("start_time").cast("int").alias("call_hour"),
        F.to_date("start_time").alias("call_date"),
        calltime.is_weekend_date(F.to_date("start_time")).alias("is_weekend"),
        calltime.duration_bucket("call_duration_seconds").alias("duration_bucket"),
        "is_amount_imputed",
        *keep,
    )


def rederive(calls: DataFrame) -> DataFrame:
    """Call rows with duration, hour, date, weekend flag and bucket computed anew from their local times; all else unchanged."""
    duration, date = calltime.seconds_between("start_time", "end_time"), F.to_date("start_time")
    return calls.withColumns({
        "call_duration_seconds": duration,
        "call_hour": F.hour("start_time").cast("int"),
        "call_date": date,
        "is_weekend": calltime.is_weekend_date(date),
        "duration_bucket": calltime.duration_bucket(duration),
    })


def quarantine_rows(classified: DataFrame, order: tuple[str, ...] = ("batch_id", "line_no")) -> DataFrame:
    """One row per rejected record: the raw keys as text, the reason, the negative duration and the origin."""
    rejected = classified.filter(F.col("rejection_reason").isNotNull())
    neg = F.when(
        F.col("rejection_reason") == "negative_duration",
        calltime.seconds_between(F.col("start_utc"), F.col("end_utc")),
    )
    return rejected.select(
        *[F.col(f"x_{k}").alias(k) for k in schema.RAW_KEYS],
        F.col("rejection_reason"),
        neg.alias("call_duration_seconds"),
        *[F.col(c) for c in order],
    )


def export_view(calls: DataFrame) -> DataFrame:
    """The legacy text layout: sixteen columns, local times with offset text, flags as 0/1."""
    def flag(c: str):
        return F.col(c).cast("int").alias(c)

    return calls.select(
        "call_id",
        "agent_id",
        "customer_phone",
        calltime.format_local_text("start_time").alias("start_time"),
        calltime.format_local_text("end_time").alias("end_time"),
        "call_outcome",
        "language",
        "disposition_code",
        "amount_promised",
        flag("retry_flag"),
        "call_duration_seconds",
        "call_hour",
        F.col("call_date").cast("string").alias("call_date"),
        flag("is_weekend"),
        "duration_bucket",
        flag("is_amount_imputed"),
    )

