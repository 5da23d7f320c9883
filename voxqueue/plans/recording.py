"""Jobs that record a pass: results, states, audit rows, forced failures,
the pass summary, and whole passes (single, resumed, repeated, streamed).

Outcomes are computed once per job run and written before any writer uses
them, so the recognizer answers each clip once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue import schemas
from voxqueue.functions import states
from voxqueue.functions.times import moment
from voxqueue.operators import record, rollup
from voxqueue.operators import transcribe as tr
from voxqueue.operators.recognize import ReplyTableRecognizer
from voxqueue.plans import passes
from voxqueue.plans.common import queue_of, table, tables, workspace
from voxqueue.sources.store import TableStore, source_paths
from voxqueue.sources.tables import Tables, read_parts, table_path

TS = passes.PASS_TIME


def _outcomes(spark: SparkSession, source: str, store: TableStore) -> DataFrame:
    t = tables(spark, source)
    outcomes = tr.transcribe_jobs(queue_of(t), t.audio_store, ReplyTableRecognizer(t.recognitions))
    return store.write("v1", passes.OUTCOMES,
                       outcomes.select(*passes.OUTCOME_SCHEMA.fieldNames()))


def upsert_results(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "upsert_results")
    new = record.upsert_results(table(spark, source, "job_sub_results"),
                                _outcomes(spark, source, store), TS)
    return store.write("v1", "job_sub_results", new)


def set_master_state(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "set_master_state")
    new = record.set_master_state(table(spark, source, "job_masters"),
                                  _outcomes(spark, source, store), TS)
    return store.write("v1", "job_masters", new)


def set_job_state(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "set_job_state")
    new = record.set_job_state(table(spark, source, "job_subs"),
                               _outcomes(spark, source, store), TS)
    return store.write("v1", "job_subs", new)


def append_history(spark: SparkSession, source: str) -> DataFrame:
    """Publish the audit table with this pass's rows as a new part; return the new rows."""
    store = workspace(spark, "append_history")
    return _append_history(spark, source, store, record.history_rows(_outcomes(spark, source, store)))


def _append_history(spark: SparkSession, source: str, store: TableStore, rows: DataFrame) -> DataFrame:
    """Only the new rows are written; the existing ones stay where they are."""
    parts = store.add_part("v1", "job_sub_histories", table_path(source, "job_sub_histories"), rows, updates=False)
    store.publish("v1", {"job_sub_histories": parts})
    return read_parts(spark, parts[-1], "job_sub_histories")


def fail_jobs(spark: SparkSession, source: str) -> DataFrame:
    """Force the jobs a stopped pass left in PROGRESS to FAIL."""
    store = workspace(spark, "fail_jobs")
    subs = table(spark, source, "job_subs")
    stuck = subs.filter(states.is_("process_code", states.STT)
                        & states.is_("state", states.PROGRESS)).select(
        "job_master_id", F.col("id").alias("job_sub_id"))
    new_subs, new_masters, rows = record.fail_jobs(
        subs, table(spark, source, "job_masters"), table(spark, source, "job_sub_histories"),
        stuck, TS)
    store.write("v1", "job_subs", new_subs)
    store.write("v1", "job_masters", new_masters)
    rows = _append_history(spark, source, store, rows)
    return rows.select("job_master_id", "job_sub_id", "id", "user_id", "process_code",
                       "state", "reject_state")


def pass_summary(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "pass_summary")
    return record.pass_summary(_outcomes(spark, source, store))


def run_pass(spark: SparkSession, source: str) -> DataFrame:
    store = workspace(spark, "run_pass")
    return passes.run_pass(spark, source_paths(source), store, "pass-0001").report(spark)


class _StopAfter:
    """Step hook that interrupts a pass once ``n`` tables are written."""

    def __init__(self, n: int):
        self.n = n
        self.seen = 0

    def __call__(self, step: str) -> None:
        self.seen += 1
        if self.seen >= self.n:
            raise passes.PassInterrupted(f"stopped after {step}")


def resume_pass(spark: SparkSession, source: str, stop_after: int = 4) -> DataFrame:
    """Stop a pass after ``stop_after`` written tables, then run it again
    under the same version; the second run completes what is missing."""
    store = workspace(spark, "resume_pass")
    inputs = source_paths(source)
    try:
        passes.run_pass(spark, inputs, store, "pass-0001", on_step=_StopAfter(stop_after))
    except passes.PassInterrupted:
        pass
    return passes.run_pass(spark, inputs, store, "pass-0001").report(spark)


def repeat_passes(spark: SparkSession, source: str, n: int = 3) -> DataFrame:
    store = workspace(spark, "repeat_passes")
    results = passes.repeat_passes(spark, source_paths(source), store, n)
    out = None
    for k, res in enumerate(results, start=1):
        rep = res.report(spark).select(F.lit(k).alias("pass"), "*")
        out = rep if out is None else out.unionByName(rep)
    return out


def _key_text(name: str) -> Column:
    return F.concat_ws("/", *schemas.KEYS[name]).alias("row_key")


def _changed(rows: DataFrame, name: str, op: str | Column, *columns: str) -> DataFrame:
    values = [F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c == "updated_datetime" else F.col(c)
              for c in columns]
    return rows.select(
        F.lit(name).alias("table_name"), _key_text(name),
        (F.lit(op) if isinstance(op, str) else op).alias("op"),
        F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("new_values"))


def changes(old: Tables, outcomes: DataFrame, new: Tables, ts: datetime) -> DataFrame:
    """Every row that a pass inserted or updated, as values to set by key.

    Jobs, masters, results and audit rows follow from the outcomes. A unit of
    the roll-up changed if it was open before the pass and is complete after
    it. No table is compared as a whole.
    """
    at = moment(ts).alias("updated_datetime")
    known = old.job_sub_results.select(*tr.JOB_KEY, F.lit(True).alias("_known"))
    results = outcomes.select(*tr.JOB_KEY, "value", at).join(known, tr.JOB_KEY, "left")
    out = [
        _changed(outcomes.select("job_master_id", F.col("job_sub_id").alias("id"), "state", at),
                 "job_subs", "update", "state", "updated_datetime"),
        _changed(record.master_states(outcomes).select("id", F.col("_new_state").alias("current_state"), at),
                 "job_masters", "update", "current_state", "updated_datetime"),
        _changed(results, "job_sub_results", F.when(F.col("_known"), "update").otherwise("insert"),
                 "value", "updated_datetime"),
        _changed(record.history_rows(outcomes), "job_sub_histories", "insert",
                 "user_id", "process_code", "state", "reject_state"),
    ]
    for name, is_open in [("segments", rollup.open_segments), ("sections", rollup.open_sections),
                          ("section_users", rollup.open_assignees)]:
        complete = new.get(name).filter(states.is_("current_state", states.COMPLETE))
        marked = complete.join(is_open(old.get(name)).select(*schemas.KEYS[name]), schemas.KEYS[name], "left_semi")
        out.append(_changed(marked, name, "update", "current_state", "updated_datetime"))
    return reduce(DataFrame.unionByName, out)


def export_changes(spark: SparkSession, source: str) -> DataFrame:
    """Run a pass and list its inserts and updates, to bring the database
    that the tables were exported from to the same state."""
    store = workspace(spark, "export_changes")
    res = passes.run_pass(spark, source_paths(source), store, "pass-0001")
    return store.write(res.version, "_changes",
                       changes(tables(spark, source), res.outcomes, store.load(res.version), res.ts))


def write_tables(spark: SparkSession, source: str) -> DataFrame:
    """Run a pass, then read every table of the published version back."""
    store = workspace(spark, "write_tables")
    res = passes.run_pass(spark, source_paths(source), store, "pass-0001", copy_all=True)
    published = store.load(res.version)
    rows = []
    for name in schemas.TABLE_NAMES:
        df = published.get(name)
        rows.append((name, df.count(), df.distinct().count() if name != "audio_store"
                     else df.select("path", F.sha2("content", 256)).distinct().count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, distinct_rows bigint")
