"""Recording a pass: results, states and the audit trail.

Every writer returns the next version of its table from the previous one
and the pass outcomes; rows a pass does not touch are passed through
exactly. ``ts`` is the single pass time stamped on every changed row that
has a time column.

Outcomes carry ``job_master_id, job_sub_id, state, value`` and, for the
audit trail, the job's ``user_id``, ``reject_state`` and
``next_history_id`` (its highest history id plus one).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxqueue import schemas
from voxqueue.functions import states
from voxqueue.functions.times import moment

JOB_KEY = ["job_master_id", "job_sub_id"]


def _ts(ts: datetime) -> Column:
    return moment(ts)


def result_rows(outcomes: DataFrame, ts: datetime) -> DataFrame:
    """The row to store for each outcome."""
    return outcomes.select(*JOB_KEY, "value", _ts(ts).alias("updated_datetime"))


def upsert_results(job_sub_results: DataFrame, outcomes: DataFrame, ts: datetime) -> DataFrame:
    """Insert each outcome's value, replacing the stored row of its key."""
    kept = job_sub_results.join(outcomes.select(*JOB_KEY), JOB_KEY, "left_anti")
    return kept.unionByName(result_rows(outcomes, ts)).select(*schemas.JOB_SUB_RESULTS.fieldNames())


def _overlay(table: DataFrame, updates: DataFrame, on: list[str],
             sets: dict[str, Column]) -> DataFrame:
    """Left-join ``updates`` (carrying ``_hit``) and replace ``sets`` columns
    on hit rows; the table's column order is kept."""
    joined = table.join(updates.withColumn("_hit", F.lit(True)), on, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = []
    for name in table.columns:
        if name in sets:
            cols.append(F.when(hit, sets[name]).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def set_job_state(job_subs: DataFrame, outcomes: DataFrame, ts: datetime) -> DataFrame:
    """Each processed job takes its outcome's state and ``ts``."""
    updates = outcomes.select(
        "job_master_id", F.col("job_sub_id").alias("id"), F.col("state").alias("_new_state"))
    return _overlay(job_subs, updates, ["job_master_id", "id"],
                    {"state": F.col("_new_state"), "updated_datetime": _ts(ts)})


def master_states(outcomes: DataFrame) -> DataFrame:
    """Per master with outcomes: FAIL if any of them failed, else COMPLETE."""
    return outcomes.groupBy("job_master_id").agg(
        F.max(states.is_("state", states.FAIL)).alias("_any_fail")
    ).select(
        F.col("job_master_id").alias("id"),
        F.when(F.col("_any_fail"), F.lit(states.FAIL))
        .otherwise(F.lit(states.COMPLETE)).alias("_new_state"),
    )


def set_master_state(job_masters: DataFrame, outcomes: DataFrame, ts: datetime) -> DataFrame:
    """Masters of processed jobs take the combined state and ``ts``; their
    jobs not processed in the pass do not count."""
    return _overlay(job_masters, master_states(outcomes), ["id"],
                    {"current_state": F.col("_new_state"), "updated_datetime": _ts(ts)})


def history_rows(outcomes: DataFrame, process: str = states.STT) -> DataFrame:
    """The two audit rows of each attempt.

    ``next_history_id`` (n + 1) gets ``PROGRESS`` with reject_state '0';
    n + 2 gets ``COMPLETE`` with the job's own reject_state, or ``FAIL``
    with '0'.
    """
    n1 = F.col("next_history_id")
    complete = states.is_("state", states.COMPLETE)
    rows = F.array(
        F.struct(n1.alias("id"), F.lit(states.PROGRESS).alias("state"),
                 F.lit("0").alias("reject_state")),
        F.struct((n1 + 1).alias("id"), F.col("state").alias("state"),
                 F.when(complete, F.col("reject_state")).otherwise(F.lit("0"))
                 .alias("reject_state")),
    )
    return outcomes.select(
        "job_master_id", "job_sub_id", "user_id", F.inline(rows)
    ).select(
        F.col("id").cast("bigint"), "job_master_id", "job_sub_id", "user_id",
        F.lit(process).alias("process_code"), "state", "reject_state",
    )


def append_history(job_sub_histories: DataFrame, outcomes: DataFrame,
                   process: str = states.STT) -> DataFrame:
    """The audit table with every existing row, repeats included, and the
    new rows of this pass appended."""
    return job_sub_histories.unionByName(history_rows(outcomes, process))


def fail_jobs(job_subs: DataFrame, job_masters: DataFrame, job_sub_histories: DataFrame,
              keys: DataFrame, ts: datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Force the jobs of ``keys`` (job_master_id, job_sub_id) and their
    masters to FAIL, and add one audit row per job.

    Returns (new job_subs, new job_masters, new history rows). Stored
    results are not touched. The audit row numbers after the job's highest
    history id and copies user and process from the job.
    """
    listed = job_subs.join(
        keys.select("job_master_id", F.col("job_sub_id").alias("id")).distinct(),
        ["job_master_id", "id"], "left_semi")
    new_subs = _overlay(job_subs, listed.select("job_master_id", "id"), ["job_master_id", "id"],
                        {"state": F.lit(states.FAIL), "updated_datetime": _ts(ts)})
    masters = listed.select(F.col("job_master_id").alias("id")).distinct()
    new_masters = _overlay(job_masters, masters, ["id"],
                           {"current_state": F.lit(states.FAIL), "updated_datetime": _ts(ts)})
    audited = job_sub_histories.join(
        listed.select("job_master_id", F.col("id").alias("job_sub_id")), JOB_KEY, "left_semi")
    max_ids = audited.groupBy(*JOB_KEY).agg(F.max("id").alias("_max"))
    rows = (
        listed.withColumnRenamed("id", "job_sub_id")
        .join(max_ids, JOB_KEY, "left")
        .select(
            (F.coalesce("_max", F.lit(0)) + 1).cast("bigint").alias("id"),
            "job_master_id", "job_sub_id", "user_id", "process_code",
            F.lit(states.FAIL).alias("state"), F.lit("0").alias("reject_state"),
        )
    )
    return new_subs, new_masters, rows


def pass_summary(outcomes: DataFrame) -> DataFrame:
    """Exactly one row describing a pass, also when it read nothing."""
    def by_reason(r: str) -> Column:
        return F.count_if(states.is_("reason", r)).cast("bigint").alias(r.lower())

    return outcomes.agg(
        F.count(F.lit(1)).cast("bigint").alias("jobs_read"),
        F.count_if(states.is_("state", states.COMPLETE)).cast("bigint").alias("complete"),
        F.count_if(states.is_("state", states.FAIL)).cast("bigint").alias("failed"),
        *[by_reason(r) for r in states.REASONS],
        F.count_if(F.coalesce(F.col("empty_results"), F.lit(False)))
        .cast("bigint").alias("empty_results"),
    ).withColumn("no_work", F.col("jobs_read") == 0)
