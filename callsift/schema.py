"""Names, domains and types of the call data.

Everything the rules, enrichment and reports need to agree on lives here, so a
deployment with other domains or another local offset changes one module.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Keys every raw call record must carry, in the order a missing_field reason lists them.
REQUIRED_KEYS = (
    "call_id",
    "agent_id",
    "customer_phone",
    "start_time",
    "end_time",
    "call_outcome",
    "language",
    "disposition_code",
    "retry_flag",
)

# The ten raw keys kept from a record: the required ones plus the optional amount.
RAW_KEYS = (
    "call_id",
    "agent_id",
    "customer_phone",
    "start_time",
    "end_time",
    "call_outcome",
    "language",
    "disposition_code",
    "amount_promised",
    "retry_flag",
)

# Allowed values of the three enumerated fields (exact, case-sensitive).
OUTCOMES = ("connected", "no_answer", "dropped", "callback_requested")
LANGUAGES = ("Hindi", "English", "Marathi")
DISPOSITIONS = ("SALE", "PROMISE_TO_PAY", "NOT_INTERESTED", "ESCALATED", "HANGUP")

DOMAINS = {
    "call_outcome": OUTCOMES,
    "language": LANGUAGES,
    "disposition_code": DISPOSITIONS,
}

# Raw times are naive UTC text; stored times are wall-clock times at this offset.
LOCAL_OFFSET = "+05:30"
LOCAL_OFFSET_SECONDS = 5 * 3600 + 30 * 60

# The one accepted text shape of a raw time.
RAW_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"

# Duration buckets: short below SHORT_BELOW seconds, medium up to MEDIUM_UPTO inclusive, long above.
SHORT_BELOW = 60
MEDIUM_UPTO = 300
BUCKETS = ("short", "medium", "long")

CALL_COLUMNS = (
    "call_id",
    "agent_id",
    "customer_phone",
    "start_time",
    "end_time",
    "call_outcome",
    "language",
    "disposition_code",
    "amount_promised",
    "retry_flag",
    "call_duration_seconds",
    "call_hour",
    "call_date",
    "is_weekend",
    "duration_bucket",
    "is_amount_imputed",
)

CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType()),
        T.StructField("agent_id", T.StringType()),
        T.StructField("customer_phone", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("call_outcome", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("disposition_code", T.StringType()),
        T.StructField("amount_promised", T.DoubleType()),
        T.StructField("retry_flag", T.BooleanType()),
        T.StructField("call_duration_seconds", T.DoubleType()),
        T.StructField("call_hour", T.IntegerType()),
        T.StructField("call_date", T.DateType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("duration_bucket", T.StringType()),
        T.StructField("is_amount_imputed", T.BooleanType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("records_processed", T.LongType()),
        T.StructField("records_rejected", T.LongType()),
        T.StructField("records_loaded", T.LongType()),
    ]
)

RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Columns of a quarantine row: the raw keys as text, the reason, and where the record came from.
REJECT_COLUMNS = RAW_KEYS + ("rejection_reason", "call_duration_seconds", "batch_id", "line_no")

REJECTS_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in RAW_KEYS]
    + [
        T.StructField("rejection_reason", T.StringType()),
        T.StructField("call_duration_seconds", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
