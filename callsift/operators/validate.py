"""Ordered validation rules and the clean/reject split.

A record gets the reason of the first rule it fails.  Rules are plain Column
expressions over a decoded raw frame (see `callsift.functions.rawjson.decode`),
except the duplicate rule, which depends on the other records: a record is a
duplicate when an earlier record (in arrival order) that passed every rule
before the duplicate rule carries an equal call id (null ids are equal).

First-wins dedup is computed without a window over the call id, because one
id (null, or a misbehaving emitter's constant) can hold a large share of all
records: the earliest arrival per id is a partially aggregated `min`, and the
result is joined back with null-safe equality, where adaptive execution can
split a hot key.  The narrow decoded frame is checkpointed once before the
dedup, so the aggregate and the join read it instead of decoding twice, and a
row id taken before the checkpoint tells exact copies of a row apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift import schema
from callsift.functions import calltime
from callsift.functions.rawjson import str_col, type_col
from callsift.session import checkpoint_root

DUPLICATE = "duplicate"


@dataclass(frozen=True)
class Rule:
    """One validation rule: a name and a Column giving its reason, or NULL when the record passes."""

    name: str
    reason: Callable[[], Column] | None

    @property
    def is_duplicate_rule(self) -> bool:
        return self.reason is None


def _absent(k: str) -> Column:
    return F.col(type_col(k)).isNull()


def missing_keys_reason(keys: Sequence[str] = schema.REQUIRED_KEYS) -> Column:
    names = F.concat_ws(", ", *[F.when(_absent(k), F.lit(k)) for k in keys])
    return F.when(names != "", F.concat(F.lit("missing_field: "), names))


def boolean_reason(key: str = "retry_flag") -> Column:
    return F.when(
        F.coalesce(F.col(type_col(key)), F.lit("absent")) != "boolean",
        F.lit(f"bad_type: {key} must be boolean"),
    )


def value_text_for_message(key: str) -> Column:
    """The value as a message shows it: string content, 'None' for null, else its JSON text."""
    t = F.col(type_col(key))
    return (
        F.when(t == "string", F.col(str_col(key)))
        .when(t.isNull() | (t == "null"), F.lit("None"))
        .otherwise(F.col(f"x_{key}"))
    )


def domain_reason(key: str, allowed: Sequence[str]) -> Column:
    ok = (F.col(type_col(key)) == "string") & F.col(str_col(key)).isin(*allowed)
    return F.when(
        ~F.coalesce(ok, F.lit(False)),
        F.concat(F.lit(f"bad_type: invalid {key} '"), value_text_for_message(key), F.lit("'")),
    )


def malformed_time_reason() -> Column:
    return F.when(F.col("start_utc").isNull() | F.col("end_utc").isNull(), F.lit("malformed_timestamp"))


def negative_duration_reason() -> Column:
    return F.when(F.col("end_utc") < F.col("start_utc"), F.lit("negative_duration"))


MISSING = Rule("missing_field", missing_keys_reason)
RETRY_TYPE = Rule("retry_flag_type", boolean_reason)
OUTCOME = Rule("call_outcome_domain", lambda: domain_reason("call_outcome", schema.OUTCOMES))
LANGUAGE = Rule("language_domain", lambda: domain_reason("language", schema.LANGUAGES))
DISPOSITION = Rule("disposition_domain", lambda: domain_reason("disposition_code", schema.DISPOSITIONS))
DEDUP = Rule(DUPLICATE, None)
MALFORMED = Rule("malformed_timestamp", malformed_time_reason)
NEGATIVE = Rule("negative_duration", negative_duration_reason)

# The default order: structure and domains, then first-wins dedup, then the time rules.
DEFAULT_RULES = (MISSING, RETRY_TYPE, OUTCOME, LANGUAGE, DISPOSITION, DEDUP, MALFORMED, NEGATIVE)

# Time rules first, so a record with a bad time never claims its call id.
TIME_FIRST_RULES = (MALFORMED, NEGATIVE, MISSING, RETRY_TYPE, OUTCOME, LANGUAGE, DISPOSITION, DEDUP)


def with_parsed_times(decoded: DataFrame) -> DataFrame:
    """Adds start_utc and end_utc: the raw times parsed strictly, NULL when malformed."""
    return decoded.withColumn("start_utc", calltime.parse_raw_time(F.col(str_col("start_time")))).withColumn(
        "end_utc", calltime.parse_raw_time(F.col(str_col("end_time")))
    )


@cache
def _first_reason(rules: tuple[Rule, ...]) -> Column:
    reasons = [r.reason() for r in rules]
    if not reasons:
        return F.lit(None).cast("string")
    return F.coalesce(*reasons) if len(reasons) > 1 else reasons[0]


def flag_first_arrivals(
    df: DataFrame,
    eligible: Column,
    key: str = "call_id",
    order: Sequence[str] = ("batch_id", "line_no"),
    tiebreak: str = "_uid",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Adds `_is_first`: true for the earliest eligible row per key, false for later eligible rows.

    NULL for ineligible rows.  Null keys compare equal.  `tiebreak` is a
    stable unique row id that orders exact copies (rows equal in `order`).
    With `scope` (say batch_id), first arrivals are found within each scope.
    """
    arrival = F.struct(*[F.col(c) for c in order], F.col(tiebreak))
    flagged = df.withColumn("_eligible", eligible)
    keys = [*scope, key]
    # A conditional min rather than a filter: the winners are one partially aggregated row per key.
    winners = flagged.groupBy(*[F.col(k).alias(f"_w_{k}") for k in keys]).agg(
        F.min(F.when(F.col("_eligible"), arrival)).alias("_win")
    )
    cond = None
    for k in keys:
        c = flagged[k].eqNullSafe(winners[f"_w_{k}"])
        cond = c if cond is None else cond & c
    joined = flagged.join(winners, cond, "left")
    return joined.withColumn("_is_first", F.when(F.col("_eligible"), arrival == F.col("_win"))).drop(
        *[f"_w_{k}" for k in keys], "_win", "_eligible"
    )


def classify(
    decoded: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    key: str = "call_id",
    order: Sequence[str] = ("batch_id", "line_no"),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Adds `call_id` (the payload string, else NULL) and `rejection_reason` (NULL when clean).

    `decoded` comes from `rawjson.decode`; `order` names the arrival order.
    With `scope`, duplicates are detected only within each scope value (each
    batch classified as if alone).
    """
    df = with_parsed_times(decoded).withColumn("call_id", F.col(str_col("call_id")))
    dup_at = next((i for i, r in enumerate(rules) if r.is_duplicate_rule), None)
    if dup_at is None:
        return df.withColumn("rejection_reason", _first_reason(tuple(rules)))
    before, after = tuple(rules[:dup_at]), tuple(rules[dup_at + 1 :])
    checkpoint_root(df.sparkSession)
    df = df.withColumn("_pre", _first_reason(before)).withColumn("_uid", F.monotonically_increasing_id()).checkpoint()
    df = flag_first_arrivals(df, F.col("_pre").isNull(), key=key, order=order, scope=scope)
    dup_reason = F.when(
        F.col("_pre").isNull() & ~F.col("_is_first"),
        F.concat(F.lit("duplicate: call_id "), F.coalesce(F.col(key), F.lit("None")), F.lit(" already seen")),
    )
    return df.withColumn("rejection_reason", F.coalesce(F.col("_pre"), dup_reason, _first_reason(after))).drop(
        "_pre", "_is_first", "_uid"
    )


def reason_class(reason: Column | str) -> Column:
    """The text of a rejection reason before its first colon."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return F.substring_index(r, ":", 1)
