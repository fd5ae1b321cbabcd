"""Ingestion jobs: raw records to the call table, with quarantine and audit.

One run: decode and classify the raw records, quarantine the rejects, enrich
the clean ones, upsert them into the current table by call_id, write the new
table version partitioned by call_date, and commit with one audit row.  The
classified frame is persisted because three writes and the counts read it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift import schema
from callsift.functions import rawjson
from callsift.operators import enrich as enrich_ops
from callsift.operators import validate
from callsift.session import fresh_folder, side_by_side
from callsift.sources import raw as raw_sources
from callsift.sources import tables
from callsift.sources.store import CallStore

ARRIVAL = ("batch_id", "line_no")
FILE_ARRIVAL = ("batch_id", "is_array", "line_no")

# A fixed run time for the table-folder entry points, so their audit rows are repeatable.
DEFAULT_RUN_TIME = datetime(2025, 6, 15, 0, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class RunCounts:
    run_id: int
    processed: int
    rejected: int
    loaded: int


def classify_records(
    raw: DataFrame,
    rules: Sequence[validate.Rule] = validate.DEFAULT_RULES,
    order: Sequence[str] = ARRIVAL,
    keep: Sequence[str] = (),
    scope: Sequence[str] = (),
    spread: bool = True,
) -> DataFrame:
    """Decodes and classifies raw records (columns `order` + payload); adds call_id and rejection_reason.

    With `scope`, duplicate detection stays within each scope value.  `spread` is for `rawjson.decode`.
    """
    decoded = rawjson.decode(raw, keep=tuple(dict.fromkeys([*order, *keep, *scope])), spread=spread)
    return validate.classify(decoded, rules, order=order, scope=scope)


def run_counts(classified: DataFrame) -> DataFrame:
    """records_processed, records_rejected, records_loaded of one classified run (one row)."""
    return classified.agg(*_counts())


def _counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("records_processed"),
        F.count_if(F.col("rejection_reason").isNotNull()).alias("records_rejected"),
        F.count_if(F.col("rejection_reason").isNull()).alias("records_loaded"),
    ]


def ingest_classified(
    store: CallStore,
    classified: DataFrame,
    run_time: datetime,
    order: Sequence[str] = ARRIVAL,
    run_id: int | None = None,
    loaded_keys_path: str | None = None,
    token: str | None = None,
) -> RunCounts:
    """Runs the write side of one ingestion over an already classified frame.

    `run_id` defaults to one above the log's largest id.  When
    `loaded_keys_path` is given, the call ids loaded by the run are written
    there too (before the commit).  `token` marks the run as the caller's own.
    """
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        steps = [run_counts(classified).first, store.current_version, *([store.next_run_id] if run_id is None else [])]
        c, base, *next_run = side_by_side(store.spark, steps)
        run_id = next_run[0] if run_id is None else run_id
        incoming = enrich_ops.enrich(classified)
        # Nothing is visible before the commit, so the order of these writes does not matter.
        writes = [
            lambda: store.write_version(run_id, base.run_id, incoming, base=base),
            lambda: store.write_quarantine(run_id, enrich_ops.quarantine_rows(classified, tuple(order))),
        ]
        if loaded_keys_path is not None:
            writes.append(lambda: incoming.select("call_id").write.mode("overwrite").parquet(loaded_keys_path))
        side_by_side(store.spark, writes)
        store.commit(run_id, run_time, c["records_processed"], c["records_rejected"], c["records_loaded"], token)
        return RunCounts(run_id, c["records_processed"], c["records_rejected"], c["records_loaded"])
    finally:
        classified.unpersist()


def ingest_classified_runs(
    store: CallStore, classified: DataFrame, run_time: datetime, tokens: dict[int, str], loaded_keys_path: Callable[[int], str]
) -> None:
    """The write side of several successive runs at once; `classified` names the run of each record in `run_id`.

    Every run gets the table version, quarantine, loaded call ids and audit row that it would get alone.  `tokens` has
    the token of each run, in the order of the runs, and `loaded_keys_path` the folder for its call ids.
    """
    folder = fresh_folder(store.spark, "classified-runs")
    classified.write.partitionBy("run_id").parquet(folder)
    records = store.spark.read.schema(classified.schema).parquet(folder)
    counted, base = side_by_side(store.spark, [records.groupBy("run_id").agg(*_counts()).collect, store.current_version])
    writes = [lambda: store.write_versions(list(tokens), base, enrich_ops.enrich(records, keep=("run_id",)))]
    for run_id in tokens:
        own = records.filter(F.col("run_id") == run_id)
        writes.append(lambda run_id=run_id, own=own: store.write_quarantine(run_id, enrich_ops.quarantine_rows(own)))
        writes.append(lambda run_id=run_id, own=own: enrich_ops.enrich(own).select("call_id").write.mode("overwrite").parquet(loaded_keys_path(run_id)))
    side_by_side(store.spark, writes)
    counts = {r["run_id"]: r for r in counted}
    store.commit_runs([(n, run_time, *(counts[n][c] for c in ("records_processed", "records_rejected", "records_loaded")), token) for n, token in tokens.items()])


def ingest(
    store: CallStore,
    raw: DataFrame,
    run_time: datetime | None = None,
    rules: Sequence[validate.Rule] = validate.DEFAULT_RULES,
    order: Sequence[str] = ARRIVAL,
) -> RunCounts:
    """One ingestion run of raw records into the store."""
    run_time = run_time or datetime.now(timezone.utc)
    return ingest_classified(store, classify_records(raw, rules, order), run_time, order)


def ingest_files(store: CallStore, paths: str | list[str], run_time: datetime | None = None, batch_pattern: str | None = None) -> RunCounts:
    """One ingestion run over landed files, JSON lines (`*.jsonl`) and JSON arrays (`*.json`) mixed.

    Duplicates are found across files and formats.  A file that is not valid JSON fails the run before it writes anything.
    `batch_pattern` finds a batch's number in its path, see `read_record_files`.
    """
    records = raw_sources.read_record_files(store.spark, paths, batch_pattern=batch_pattern)
    classified = classify_records(records, order=FILE_ARRIVAL, spread=False)
    return ingest_classified(store, classified, run_time or datetime.now(timezone.utc), FILE_ARRIVAL)


def repair(store: CallStore, run_time: datetime | None = None) -> int:
    """Recomputes the derived fields of every stored call from its times, and moves misdated calls to their date.

    The repair is a run of its own, without records, so readers see the previous table until it commits.  Repairing a
    sound table writes no date.  Returns the run id.
    """
    run_id = store.next_run_id()
    store.write_quarantine(run_id, store.spark.createDataFrame([], schema.REJECTS_SCHEMA))
    store.rewrite_version(run_id, store.committed_run(), enrich_ops.rederive)
    store.commit(run_id, run_time or datetime.now(timezone.utc), 0, 0, 0)
    return run_id


def open_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> CallStore:
    """A store seeded with the folder's stored_calls and ingestion_log (read in place)."""
    return CallStore(
        spark,
        root or fresh_folder(spark, "call-store"),
        seed_calls=tables.table_path(tables_dir, "stored_calls"),
        seed_log=tables.table_path(tables_dir, "ingestion_log"),
    )


# ---------------------------------------------------------------- table-folder entry points


def run_validate_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with the first rule it fails (NULL when clean)."""
    classified = classify_records(tables.read_call_records(spark, tables_dir))
    return classified.select("batch_id", "line_no", "call_id", "rejection_reason")


def run_validate_time_rules_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As validate_call_records, with the time rules ahead of the others and dedup last."""
    classified = classify_records(tables.read_call_records(spark, tables_dir), validate.TIME_FIRST_RULES)
    return classified.select("batch_id", "line_no", "call_id", "rejection_reason")


def run_enrich_clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_ops.enrich(classify_records(tables.read_call_records(spark, tables_dir)))


def run_quarantine_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with their raw values as text; also saved with a header under the work folder."""
    from callsift.sources import sinks

    rejects = enrich_ops.quarantine_rows(classify_records(tables.read_call_records(spark, tables_dir)))
    folder = fresh_folder(spark, "quarantine")
    sinks.write_delimited(rejects, folder)
    return sinks.read_delimited(spark, folder, schema.REJECTS_SCHEMA)


def run_rejection_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = classify_records(tables.read_call_records(spark, tables_dir))
    return rejection_breakdown(classified)


def rejection_breakdown(classified: DataFrame) -> DataFrame:
    """Rejected rows per reason class, largest first."""
    rejected = classified.filter(F.col("rejection_reason").isNotNull())
    return (
        rejected.groupBy(validate.reason_class("rejection_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.desc("records"), "reason")
    )


def run_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_counts(classify_records(tables.read_call_records(spark, tables_dir)))


def run_reject_reasons_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per (batch, reason class), classified over all batches at once."""
    classified = classify_records(tables.read_call_records(spark, tables_dir))
    return (
        classified.filter(F.col("rejection_reason").isNotNull())
        .groupBy("batch_id", validate.reason_class("rejection_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def run_ingest_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One full ingestion run over call_records on top of stored_calls; returns the committed table."""
    store = open_store(spark, tables_dir)
    ingest(store, tables.read_call_records(spark, tables_dir), DEFAULT_RUN_TIME)
    return store.calls()


def run_ingest_array_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ingestion run over the legacy JSON-array files; returns the committed table."""
    store = open_store(spark, tables_dir)
    records = raw_sources.array_file_records(tables.read_table(spark, tables_dir, "call_files"))
    ingest(store, records, DEFAULT_RUN_TIME)
    return store.calls()


def run_audit_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit log after one ingestion run is appended to it."""
    store = open_store(spark, tables_dir)
    ingest(store, tables.read_call_records(spark, tables_dir), DEFAULT_RUN_TIME)
    return store.log()


def run_ingest_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then connect rate by language over the table the run committed."""
    from callsift.plans import reports

    store = open_store(spark, tables_dir)
    ingest(store, tables.read_call_records(spark, tables_dir), DEFAULT_RUN_TIME)
    return reports.connect_rate_by_language(store.calls())


def ingest_batches_in_order(
    store: CallStore, raw: DataFrame, batches: DataFrame, run_time: datetime, after_run: Callable[[int], None] | None = None
) -> list[RunCounts]:
    """One run per listed JSON-lines batch with rows, in landing order (landed_at, then batch_id).

    Each run sees only its batch, so first-wins holds inside a batch and the
    latest batch wins across batches.  The run list is one row per batch,
    small next to the records.  `after_run` is called with the batch id of each
    run once it is committed.
    """
    present = raw.select("batch_id").distinct()
    runs = (
        batches.filter(F.col("file_format") == "jsonl")
        .join(present, "batch_id")
        .select("batch_id", "landed_at")
        .orderBy("landed_at", "batch_id")
        .collect()
    )
    # Every batch is classified in one pass, duplicates detected within its own batch;
    # the runs then only write, one after another, and each reads the folder of its batch.
    classified = classify_records(raw, scope=("batch_id",)).withColumn("_batch", F.col("batch_id"))
    folder = fresh_folder(store.spark, "classified-batches")
    classified.hint("rebalance", "_batch").write.partitionBy("_batch").parquet(folder)
    results = []
    for r in runs:
        batch = store.spark.read.schema(classified.drop("_batch").schema).parquet(f"{folder}/_batch={r['batch_id']}")
        results.append(ingest_classified(store, batch, run_time))
        if after_run is not None:
            after_run(r["batch_id"])
    return results


def run_ingest_batches_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = open_store(spark, tables_dir)
    ingest_batches_in_order(
        store,
        tables.read_call_records(spark, tables_dir),
        tables.read_table(spark, tables_dir, "call_batches"),
        DEFAULT_RUN_TIME,
    )
    return store.calls()


def run_repair_stored_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored calls after one repair."""
    store = open_store(spark, tables_dir)
    repair(store, DEFAULT_RUN_TIME)
    return store.calls()


class _StopRun(Exception):
    pass


def run_rerun_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops a run after its table version is written but before it commits, then runs again.

    The stopped attempt leaves an orphaned table folder and no audit row; the
    rerun reuses the run id, overwrites the folder and commits.
    """
    store = open_store(spark, tables_dir)
    raw = tables.read_call_records(spark, tables_dir)

    class Stopping(CallStore):
        def commit(self, *args, **kwargs):
            raise _StopRun()

    stopping = Stopping(spark, store.root, store.seed_calls, store.seed_log)
    try:
        ingest(stopping, raw, DEFAULT_RUN_TIME)
    except _StopRun:
        pass
    ingest(store, raw, DEFAULT_RUN_TIME)
    return store.calls()
