"""Selecting the work of a pass.

A transcription job (a ``job_subs`` row) is ready when it is pending (state
``WAIT`` or ``FAIL`` in the process), its master exists, its master's
predecessor has at least one stored result, and its master's project has
the requested project type. The predecessor's own state is not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxqueue.functions import states
from voxqueue.operators.joins import growing

JOB_KEY = ["job_master_id", "job_sub_id"]


def pending_jobs(job_subs: DataFrame, process: str = states.STT) -> DataFrame:
    """Jobs of ``process`` waiting for a first attempt or a retry.

    All job columns are kept; the job's ``id`` is renamed ``job_sub_id``.
    """
    return (
        job_subs
        .filter(states.is_("process_code", process)
                & states.is_in("state", states.WAIT, states.FAIL))
        .withColumnRenamed("id", "job_sub_id")
    )


def with_master(jobs: DataFrame, job_masters: DataFrame) -> DataFrame:
    """Attach the master's ``pre_job_id`` and ``master_project_id``.

    Jobs without a master are dropped. The master's state is not checked.
    """
    masters = job_masters.select(
        F.col("id").alias("job_master_id"),
        "pre_job_id",
        F.col("project_id").alias("master_project_id"),
    )
    return jobs.join(growing(masters), "job_master_id", "inner")


def first_results(job_sub_results: DataFrame) -> DataFrame:
    """Per master, the stored result with the lowest job_sub_id.

    Its value is taken whatever it is, null included. ``min`` over a
    (job_sub_id, value) struct orders by job_sub_id first and is computed
    partially before the shuffle.
    """
    return (
        job_sub_results
        .groupBy("job_master_id")
        .agg(F.min(F.struct("job_sub_id", "value")).alias("_first"))
        .select(
            F.col("job_master_id").alias("pre_job_id"),
            F.col("_first.job_sub_id").alias("pre_job_sub_id"),
            F.col("_first.value").alias("value"),
        )
    )


def with_predecessor_result(jobs: DataFrame, job_sub_results: DataFrame) -> DataFrame:
    """Attach the predecessor master's first stored result as ``value``.

    Jobs whose ``pre_job_id`` is null or has no stored result are not ready
    and are dropped. Results are first cut down to the predecessors of these
    jobs, so that only their values are aggregated.
    """
    wanted = jobs.select(F.col("pre_job_id").alias("job_master_id"))
    inputs = job_sub_results.join(growing(wanted), "job_master_id", "left_semi")
    return jobs.join(growing(first_results(inputs)), "pre_job_id", "inner")


def with_project(
    jobs: DataFrame, projects: DataFrame, project_type: str = states.DEFAULT_PROJECT_TYPE
) -> DataFrame:
    """Attach ``to_lang`` and ``project_type_code`` of the master's project,
    keeping only projects of ``project_type`` (exact match)."""
    typed = projects.filter(states.is_("project_type_code", project_type)).select(
        F.col("id").alias("master_project_id"), "to_lang", "project_type_code"
    )
    return jobs.join(typed, "master_project_id", "inner")


def history_counts(job_sub_histories: DataFrame) -> DataFrame:
    """Per job with history: all rows, distinct rows and the highest id.

    Audit rows with the same job key and id are copies of one row, so the
    distinct rows of a job are its distinct ids. Rows are partitioned once
    by job key; both aggregations then run inside that partitioning, with
    no second shuffle.
    """
    return _count_rows(job_sub_histories.select(*JOB_KEY, "id").repartition(*JOB_KEY))


def _count_rows(histories: DataFrame) -> DataFrame:
    per_id = histories.groupBy(*JOB_KEY, "id").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy(*JOB_KEY).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.max("id").alias("max_id"),
    )


def with_history_count(jobs: DataFrame, job_sub_histories: DataFrame,
                       keys: DataFrame | None = None) -> DataFrame:
    """Attach ``history_cnt`` (distinct audit rows, 0 if none) and
    ``next_history_id`` (highest id plus 1, 1 if none).

    Only the audit rows of these jobs are counted. ``keys`` may name them by
    a table that is cheaper to compute than ``jobs`` and holds at least its
    job keys.
    """
    wanted = (jobs if keys is None else keys).select(*JOB_KEY)
    relevant = job_sub_histories.select(*JOB_KEY, "id").join(growing(wanted), JOB_KEY, "left_semi")
    return _with_counts(jobs, _count_rows(relevant))


def with_stored_count(jobs: DataFrame, counts: DataFrame, keys: DataFrame) -> DataFrame:
    """As ``with_history_count``, from counts kept with the tables instead of the audit trail."""
    wanted = counts.join(growing(keys.select(*JOB_KEY)), JOB_KEY, "left_semi")
    return _with_counts(jobs, merged_counts(wanted))


def merged_counts(counts: DataFrame) -> DataFrame:
    """One row per job from counts of separate parts of the audit trail.

    No audit row may be in two of the parts. A pass numbers its rows after all
    earlier ones of the job, so what it appends is always separate.
    """
    return counts.groupBy(*JOB_KEY).agg(
        F.sum("distinct_rows").alias("distinct_rows"), F.max("max_id").alias("max_id"))


def _with_counts(jobs: DataFrame, counts: DataFrame) -> DataFrame:
    counts = counts.select(*JOB_KEY, F.col("distinct_rows").alias("_cnt"), F.col("max_id").alias("_max"))
    return (
        jobs.join(growing(counts), JOB_KEY, "left")
        .withColumn("history_cnt", F.coalesce("_cnt", F.lit(0)).cast("bigint"))
        .withColumn("next_history_id", (F.coalesce("_max", F.lit(0)) + 1).cast("bigint"))
        .drop("_cnt", "_max")
    )


QUEUE_COLUMNS = [
    "job_master_id", "job_sub_id", "process_code", "user_id", "pre_job_id",
    "state", "reject_state", "reject_comment", "project_id", "section_id",
    "segment_id", "created_datetime", "updated_datetime", "value", "to_lang",
    "project_type_code", "history_cnt",
]


def work_queue(
    projects: DataFrame,
    job_masters: DataFrame,
    job_subs: DataFrame,
    job_sub_results: DataFrame,
    job_sub_histories: DataFrame,
    project_type: str = states.DEFAULT_PROJECT_TYPE,
    process: str = states.STT,
    counts: DataFrame | None = None,
) -> DataFrame:
    """The jobs ready for a pass with their input, language and history.

    Returns the queue columns plus ``master_project_id``, ``document_id``
    and ``next_history_id``, which recording a pass needs. With ``counts``
    of the audit rows per job, the audit trail itself is not read.
    """
    pending = pending_jobs(job_subs, process)
    jobs = with_master(pending, job_masters)
    jobs = with_project(jobs, projects, project_type)
    jobs = with_predecessor_result(jobs, job_sub_results)
    jobs = (with_history_count(jobs, job_sub_histories, pending) if counts is None
            else with_stored_count(jobs, counts, pending))
    return jobs.select(*QUEUE_COLUMNS, "master_project_id", "document_id", "next_history_id")


def key_after(after: tuple[int, int] | None) -> F.Column:
    if after is None:
        return F.lit(True)
    jm, js = after
    return (F.col("job_master_id") > F.lit(jm)) | (
        (F.col("job_master_id") == F.lit(jm)) & (F.col("job_sub_id") > F.lit(js))
    )


def next_jobs(queue: DataFrame, n: int, after: tuple[int, int] | None = None) -> DataFrame:
    """The first ``n`` jobs with a key strictly greater than ``after``, in
    ascending key order, numbered by ``place`` from 1.

    The cap is the feature: it bounds the size of one pass. ``orderBy``
    followed by ``limit`` plans as a per-partition top-n merged on one task
    that holds at most ``n`` rows.
    """
    top = queue.filter(key_after(after)).orderBy(*JOB_KEY).limit(n)
    order = Window.orderBy(*JOB_KEY)
    return top.select(*JOB_KEY, F.row_number().over(order).cast("int").alias("place"))


def nth_key(queue: DataFrame, n: int) -> tuple[int, int] | None:
    """Key of the ``n``-th job in ascending key order, or None if fewer."""
    rows = queue.select(*JOB_KEY).orderBy(*JOB_KEY).offset(n - 1).limit(1).collect()
    if not rows:
        return None
    return (rows[0]["job_master_id"], rows[0]["job_sub_id"])
