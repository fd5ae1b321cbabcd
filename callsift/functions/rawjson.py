"""Column expressions over a raw JSON call record.

A raw record is parsed once into a VARIANT, which keeps the three states a
typed JSON read would merge: an absent key (SQL NULL), a JSON null (variant
null, type VOID) and a value of any JSON type.  `decode` turns the record into
narrow typed columns so that the wide payload never crosses a shuffle.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift import schema

REC = "_rec"


def field(key: str, rec: str = REC) -> Column:
    """The value under a top-level key as a variant; SQL NULL when the key is absent."""
    return F.variant_get(F.col(rec), f"$.{key}", "variant")


# Pieces of JSON text for a scan that keeps track of strings and depth.
_TOKENS = r'(?s)\\.|"|[{}\[\]]|[^"\\{}\[\]]+'


def _scan(text: Column, start: Column, step) -> Column:
    """Folds `step(state, token, quote)` over the pieces; the state's `quoted` and `depth` are kept here."""

    def move(state: Column, token: Column) -> Column:
        outside = ~state["quoted"]
        change = F.when(outside & token.isin("{", "["), 1).when(outside & token.isin("}", "]"), -1).otherwise(0)
        return step(state, token, state["quoted"] != (token == '"'), state["depth"] + change)

    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKENS), 0), start, move)


def number_token(payload: Column, key: str) -> Column:
    """The number after a top-level key exactly as written ('3843.10' stays '3843.10').

    JSON parsers normalise numbers, so the text is read from the payload.  A
    quote cannot appear unescaped inside a JSON string, so a key that occurs
    once is found by a pattern; only where it occurs again, in a nested object
    for instance, the text is scanned for the one at the top level.
    """
    start = F.struct(F.lit(False).alias("quoted"), F.lit(0).alias("depth"), F.lit("").alias("last"), F.lit(None).cast("string").alias("found"))

    def step(state: Column, token: Column, quoted: Column, depth: Column) -> Column:
        value = F.regexp_extract(token, r"^\s*:\s*(-?[0-9][0-9.eE+\-]*)", 1)
        here = ~state["quoted"] & (state["depth"] == 1) & (state["last"] == key) & (value != "")
        last = F.when(state["quoted"] & (token != '"'), F.concat(state["last"], token)).when(token == '"', F.when(state["quoted"], state["last"]).otherwise("")).otherwise("")
        return F.struct(quoted.alias("quoted"), depth.alias("depth"), last.alias("last"), F.coalesce(state["found"], F.when(here, value)).alias("found"))

    once = F.regexp_extract(payload, r'[{,]\s*"' + key + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
    again = F.regexp_count(payload, F.lit('"' + key + r'"\s*:')) > 1
    return F.when(again, _scan(payload, start, step)["found"]).otherwise(once)


def array_elements(content: Column) -> Column:
    """The objects of a JSON array, each as its own text exactly as written."""
    start = F.struct(
        F.lit(False).alias("quoted"), F.lit(0).alias("depth"), F.lit(1).alias("at"), F.lit(0).alias("begin"), F.array().cast("array<struct<begin:int,size:int>>").alias("found")
    )

    def step(state: Column, token: Column, quoted: Column, depth: Column) -> Column:
        opens, closes = (state["depth"] == 1) & (depth == 2), (state["depth"] == 2) & (depth == 1)
        whole = F.struct(state["begin"].alias("begin"), (state["at"] + 1 - state["begin"]).alias("size"))
        return F.struct(
            quoted.alias("quoted"),
            depth.alias("depth"),
            (state["at"] + F.length(token)).alias("at"),
            F.when(opens, state["at"]).otherwise(state["begin"]).alias("begin"),
            F.when(closes, F.concat(state["found"], F.array(whole))).otherwise(state["found"]).alias("found"),
        )

    return F.transform(_scan(content, start, step)["found"], lambda e: F.substring(content, e["begin"], e["size"]))


def type_col(key: str) -> str:
    return f"t_{key}"


def str_col(key: str) -> str:
    return f"s_{key}"


def text_col(key: str) -> str:
    return f"x_{key}"


def type_name(variant_schema: Column) -> Column:
    """Maps a variant schema string (STRING, BIGINT, OBJECT<...>, ...) to its JSON type name."""
    return (
        F.when(variant_schema.isNull(), F.lit(None).cast("string"))
        .when(variant_schema == "STRING", F.lit("string"))
        .when(variant_schema == "BOOLEAN", F.lit("boolean"))
        .when(variant_schema == "VOID", F.lit("null"))
        .when(variant_schema.startswith("OBJECT"), F.lit("object"))
        .when(variant_schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def spread_for_decoding(raw: DataFrame) -> DataFrame:
    """Raw records spread over at least as many tasks as the cluster has cores.

    Decoding JSON is the costly per-row step.  A large landing already comes
    in many file splits and is left as it is; a landing of few large files
    would otherwise be decoded by few tasks, so it is first spread round-robin.
    Asking for the number of tasks runs all joins and shuffles that `raw` needs, so this is for frames read from files.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if not raw.isStreaming and raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


@cache
def _decoding_steps() -> tuple[list[Column], ...]:
    """The columns that each step of `decode` adds.

    They are the same for every landing and take seconds to put together, so a job over many small landings does it once.
    """
    keys = schema.RAW_KEYS
    variants = [field(k).alias(f"v_{k}") for k in keys]
    # The variant's schema string is computed once per key, then mapped to a JSON type name.
    schemas = [F.schema_of_variant(F.col(f"v_{k}")).alias(f"sv_{k}") for k in keys]
    types = [type_name(F.col(f"sv_{k}")).alias(type_col(k)) for k in keys]
    types += [F.when(F.col(f"sv_{k}") == "STRING", F.variant_get(F.col(f"v_{k}"), "$", "string")).alias(str_col(k)) for k in keys]
    out = []
    for k in keys:
        v, t = F.col(f"v_{k}"), F.col(type_col(k))
        text = (
            F.when(t == "string", F.col(str_col(k)))
            .when(t == "number", number_token(F.col("_payload"), k))
            .when(t.isin("boolean", "object", "array"), F.to_json(v))
        )
        out += [t, F.col(str_col(k)), text.alias(text_col(k))]
    out += [
        F.when(F.col(type_col("amount_promised")) == "number", F.variant_get("v_amount_promised", "$", "double")).alias(
            "amount"
        ),
        F.when(F.col(type_col("retry_flag")) == "boolean", F.variant_get("v_retry_flag", "$", "boolean")).alias("retry"),
        F.when(
            F.col(type_col("customer_phone")) == "number", F.variant_get("v_customer_phone", "$", "string")
        ).alias("phone_number_text"),
    ]
    return variants, schemas, types, out


def decode(raw: DataFrame, payload: str = "payload", keep: tuple[str, ...] = (), spread: bool = True) -> DataFrame:
    """Decode each raw record into the columns the rules, enrichment and quarantine need.

    For every raw key k: t_k (JSON type or NULL when absent), s_k (the string
    content when the value is a string) and x_k (the value as text: string
    content, numbers and booleans as written, NULL for absent or JSON null).
    Also amount (the JSON number as double), retry (the JSON boolean) and
    phone_number_text (the digits of a phone sent as a number).
    `keep` names input columns carried through unchanged.  Without `spread` the records stay in the tasks they come in.
    Parsing raises on a payload that is not valid JSON, which fails the job.

    The record is parsed once; each later step reads the previous step's
    columns, so no expression is evaluated twice for a row.
    """
    variants, schemas, types, out = _decoding_steps()
    names = [f"v_{k}" for k in schema.RAW_KEYS]
    raw = spread_for_decoding(raw) if spread else raw
    step1 = raw.select(*keep, F.col(payload).alias("_payload"), F.parse_json(F.col(payload)).alias(REC))
    step2 = step1.select(*keep, "_payload", *variants)
    step3 = step2.select(*keep, "_payload", *names, *schemas)
    step4 = step3.select(*keep, "_payload", *names, *types)
    return step4.select(*keep, *out)
