"""Fault injection over raw call records, to stress a validation job at scale.

Each operator takes a raw frame (batch_id, line_no, received_at, payload)
and a deterministic choice of rows; unchosen rows keep their payload text
byte for byte.  Chosen payloads are edited as JSON objects (a map of
variants), so every other key keeps its exact JSON value and type, nulls
included; key order and spacing of an edited payload may change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callsift import schema
from callsift.sources.staging import staged

# The five bad time strings put into chosen records, in order.
BAD_TIMESTAMPS = ("2024-02-30T10:00:00", "30-13-2024 10:00:00", "", "not-a-timestamp", "2024/01/15 25:61:00")


def _as_map(payload: Column) -> Column:
    return F.parse_json(payload).cast("map<string,variant>")


def _map_json(m: Column) -> Column:
    return F.to_json(m)


def drop_key(payload: Column, key: Column) -> Column:
    """The payload without the top-level `key` (unchanged text when the key is absent)."""
    m = _as_map(payload)
    return F.when(F.map_contains_key(m, key), _map_json(F.map_filter(m, lambda k, v: k != key))).otherwise(payload)


def set_string(payload: Column, key: Column, value: Column) -> Column:
    """The payload with top-level `key` set to the JSON string `value`, only when the key is present."""
    m = _as_map(payload)
    as_variant = F.parse_json(F.to_json(F.array(value)))
    new = F.transform_values(m, lambda k, v: F.when(k == key, F.element_at(as_variant.cast("array<variant>"), 1)).otherwise(v))
    return F.when(F.map_contains_key(m, key), _map_json(new)).otherwise(payload)


def inject_missing_fields(raw: DataFrame, every: int = 50, at: int = 7, keys: Sequence[str] = schema.REQUIRED_KEYS) -> DataFrame:
    """Rows with line_no % every == at lose required key number (line_no div every) % len(keys)."""
    chosen = (F.col("line_no") % every) == at
    pick = F.element_at(F.array(*[F.lit(k) for k in keys]), (F.call_function("div", F.col("line_no"), F.lit(every)) % len(keys) + 1).cast("int"))
    return raw.withColumn("payload", F.when(chosen, drop_key(F.col("payload"), pick)).otherwise(F.col("payload")))


def inject_duplicate_rows(raw: DataFrame, every: int = 40, at: int = 3, line_shift: int = 1_000_000) -> DataFrame:
    """All rows plus a later copy (line_no + line_shift, same batch) of each row with line_no % every == at."""
    copies = raw.filter((F.col("line_no") % every) == at).withColumn("line_no", F.col("line_no") + F.lit(line_shift))
    return raw.unionByName(copies)


def inject_malformed_timestamps(raw: DataFrame, every: int = 60, at: int = 11, bad: Sequence[str] = BAD_TIMESTAMPS) -> DataFrame:
    """Rows with line_no % every == at get bad[k % len(bad)] in start_time (k even) or end_time (k odd),
    where k = line_no div every; nothing changes when that key is absent."""
    chosen = (F.col("line_no") % every) == at
    k = F.call_function("div", F.col("line_no"), F.lit(every))
    key = F.when(k % 2 == 0, F.lit("start_time")).otherwise(F.lit("end_time"))
    value = F.element_at(F.array(*[F.lit(b) for b in bad]), (k % len(bad) + 1).cast("int"))
    return raw.withColumn("payload", F.when(chosen, set_string(F.col("payload"), key, value)).otherwise(F.col("payload")))


def _draw(rows: DataFrame, count: int, seed: int) -> DataFrame:
    """Exactly `count` of the distinct rows, or all if there are fewer; every choice of so many rows is equally likely.

    Rows are drawn by the size of a seeded hash.  Their number in each of 65,536 ranges of it tells which ranges are taken
    whole, so only the rows of one range are sorted.
    """
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *rows.columns)).withColumn("_range", F.shiftright("_key", 48))
    sizes = sorted(tuple(r) for r in keyed.groupBy("_range").count().collect())
    edge, left = None, count
    for edge, size in sizes:
        if size > left:
            break
        left -= size
    else:
        return rows
    whole = keyed.filter(F.col("_range") < edge)
    return whole.unionByName(keyed.filter(F.col("_range") == edge).orderBy("_key", *rows.columns).limit(left)).select(*rows.columns)


def inject_faults_by_count(raw: DataFrame, seed: int, missing: int, copies: int, bad_times: int) -> DataFrame:
    """All rows, with an exact number of random faults of three kinds, and what was done to each.

    First `missing` rows lose a random required key, named by `removed_key`.  Then `copies` rows get an exact copy, marked
    by `is_copy`.  Then `bad_times` of the rows and copies get a random bad string as start or end time, and
    `bad_time_key` names which.  Where the payload lacks the key it stays as it is.  The same seed and rows give the same
    faults, however the rows are partitioned.

    Rows are known by their hash and a running number among equal ones, so the draws never move a payload.
    """
    row_hash = F.xxhash64(*raw.columns)
    counted = raw.groupBy(row_hash.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    rows = staged(counted.select("_row", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_nth")), "fault-rows")

    def pick(values: Sequence[str], salt: str) -> Column:
        place = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "_row", "_nth"), F.lit(len(values))) + 1
        return F.element_at(F.array(*[F.lit(v) for v in values]), place.cast("int"))

    copied = _draw(rows, copies, seed + 1)
    either = rows.withColumn("is_copy", F.lit(False)).unionByName(copied.withColumn("is_copy", F.lit(True)))
    bad = F.struct(pick(("start_time", "end_time"), "time key").alias("key"), pick(BAD_TIMESTAMPS, "bad time").alias("value"))
    marks = _draw(rows, missing, seed).select("_row", "_nth", pick(schema.REQUIRED_KEYS, "missing").alias("removed_key"))
    marks = marks.unionByName(copied.withColumn("_copied", F.lit(True)), allowMissingColumns=True)
    marks = marks.unionByName(_draw(either, bad_times, seed + 2).withColumn("_bad", bad), allowMissingColumns=True)
    marks = staged(marks.groupBy("_row", "_nth").agg(
        F.max("removed_key").alias("removed_key"),
        F.max("_copied").alias("_copied"),
        *[F.max(F.when(F.col("is_copy") == copy, F.col("_bad"))).alias(name) for copy, name in ((False, "_first"), (True, "_second"))],
    ), "fault-marks")

    hashed = raw.withColumn("_row", row_hash)
    nth = F.row_number().over(Window.partitionBy("_row").orderBy(*raw.columns))
    marked = hashed.join(marks.select("_row").distinct(), "_row", "left_semi").withColumn("_nth", nth).join(marks, ["_row", "_nth"], "left")
    original, copy = (F.struct(F.lit(is_copy).alias("is_copy"), F.col(name).alias("bad")) for is_copy, name in ((False, "_first"), (True, "_second")))
    marked = marked.withColumn("_one", F.explode(F.when(F.col("_copied"), F.array(original, copy)).otherwise(F.array(original))))
    without = F.when(F.col("removed_key").isNotNull(), drop_key(F.col("payload"), F.col("removed_key"))).otherwise(F.col("payload"))
    marked = marked.withColumn("payload", without)
    broken = F.when(F.col("_one.bad").isNotNull(), set_string(F.col("payload"), F.col("_one.bad.key"), F.col("_one.bad.value"))).otherwise(F.col("payload"))
    marked = marked.withColumn("payload", broken).select(*raw.columns, "_one.is_copy", "removed_key", F.col("_one.bad.key").alias("bad_time_key"))
    none = F.lit(None).cast("string")
    others = hashed.join(marks, "_row", "left_anti").select(*raw.columns, F.lit(False).alias("is_copy"), none.alias("removed_key"), none.alias("bad_time_key"))
    return others.unionByName(marked)
