"""Integrity audits of the work-queue tables.

These jobs find the rows that keep work out of the queue or make a pass
misbehave: broken links, contradictory states, replayed audit rows,
numbering gaps, unusable manifests and missing audio. Each takes a
SparkSession and a snapshot directory and returns a DataFrame; jobs that
quarantine or clean rows also write them to a fresh store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue import schemas
from voxqueue.functions import manifest, states
from voxqueue.functions.language import lang_code
from voxqueue.functions.times import moment
from voxqueue.operators import queue as q
from voxqueue.operators import rollup as r
from voxqueue.operators import transcribe as tr
from voxqueue.operators.joins import growing, spread
from voxqueue.plans import selection
from voxqueue.plans.common import queue_of, table, tables, workspace
from voxqueue.plans.passes import PASS_TIME

H = schemas.HIERARCHY


def _null_as_text(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit("NULL"))


def segment_blockers(spark: SparkSession, source: str) -> DataFrame:
    """Open segments held back by transcription masters that are not complete."""
    masters = table(spark, source, "job_masters")
    not_done = ~states.is_("current_state", states.COMPLETE)
    per_segment = (
        masters
        .filter(states.is_("process_code", states.STT)
                & F.col("segment_id").isNotNull())
        .groupBy(*H, F.col("segment_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(not_done).alias("open_masters"),
            F.array_sort(F.collect_set(F.when(not_done, _null_as_text("current_state"))))
            .alias("states"),
        )
        .filter(F.col("open_masters") > 0)
    )
    return (
        r.open_segments(table(spark, source, "segments"))
        .select(*H, "id")
        .join(per_segment, [*H, "id"], "inner")
    )


def result_state_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Finished transcription jobs whose stored result contradicts their state."""
    jobs = table(spark, source, "job_subs").filter(
        states.is_("process_code", states.STT)
        & states.is_in("state", states.COMPLETE, states.FAIL)
    ).select("job_master_id", F.col("id").alias("job_sub_id"), "state")
    results = table(spark, source, "job_sub_results").select(
        *q.JOB_KEY, "value", F.lit(True).alias("_has_row"))
    joined = jobs.join(results, q.JOB_KEY, "left")
    is_error = states.is_("value", states.ERROR_VALUE)
    complete = states.is_("state", states.COMPLETE)
    problem = (
        F.when(complete & F.col("value").isNull(), F.lit("COMPLETE_NO_RESULT"))
        .when(complete & is_error, F.lit("COMPLETE_ERROR"))
        .when(~complete & ~is_error, F.lit("FAIL_NO_ERROR"))
    )
    return (joined.select(*q.JOB_KEY, "state", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def unfinished_inputs(spark: SparkSession, source: str) -> DataFrame:
    """Queued jobs whose predecessor master is missing or not complete."""
    t = tables(spark, source)
    pre = t.job_masters.select(F.col("id").alias("pre_job_id"),
                               F.col("current_state").alias("pre_state"),
                               F.lit(True).alias("_exists"))
    return (
        queue_of(t).select(*q.JOB_KEY, "pre_job_id")
        .join(pre, "pre_job_id", "left")
        .select(*q.JOB_KEY, "pre_job_id",
                F.coalesce("_exists", F.lit(False)).alias("pre_exists"), "pre_state")
        .filter(~states.is_("pre_state", states.COMPLETE))
    )


def blocked_jobs(spark: SparkSession, source: str) -> DataFrame:
    """Why pending transcription jobs are not in the work queue."""
    t = tables(spark, source)
    pending = q.pending_jobs(t.job_subs).select(*q.JOB_KEY)
    masters = t.job_masters.select(
        F.col("id").alias("job_master_id"), "pre_job_id",
        F.col("project_id").alias("master_project_id"), F.lit(True).alias("_master"))
    inputs = t.job_sub_results.select(F.col("job_master_id").alias("pre_job_id")).distinct() \
        .withColumn("_input", F.lit(True)).withColumn("_spread", F.lit(0).cast("bigint"))
    projects = t.projects.select(F.col("id").alias("master_project_id"), "project_type_code",
                                 F.lit(True).alias("_project"))
    joined = (pending.join(masters, "job_master_id", "left")
              .withColumn("_spread", spread("pre_job_id", *q.JOB_KEY))
              .join(inputs, ["pre_job_id", "_spread"], "left")
              .join(projects, "master_project_id", "left"))
    cause = (
        F.when(F.col("_master").isNull(), F.lit("NO_MASTER"))
        .when(F.col("pre_job_id").isNull(), F.lit("NO_PREDECESSOR"))
        .when(F.col("_input").isNull(), F.lit("NO_INPUT"))
        .when(F.col("_project").isNull(), F.lit("NO_PROJECT"))
        .when(~states.is_("project_type_code", states.DEFAULT_PROJECT_TYPE), F.lit("OTHER_TYPE"))
    )
    return joined.select(*q.JOB_KEY, cause.alias("cause")).filter(F.col("cause").isNotNull())


def stuck_jobs(spark: SparkSession, source: str, ts=None) -> DataFrame:
    """Transcription jobs left in PROGRESS, which no pass selects again."""
    at = moment(ts or PASS_TIME)
    since = F.coalesce("updated_datetime", "created_datetime")
    micros = F.timestamp_diff("MICROSECOND", since, at)
    return (
        table(spark, source, "job_subs")
        .filter(states.is_("process_code", states.STT) & states.is_("state", states.PROGRESS))
        .select("job_master_id", F.col("id").alias("job_sub_id"), "user_id",
                since.alias("since"),
                F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("stuck_seconds"))
    )


def _distinct_histories(spark: SparkSession, source: str) -> DataFrame:
    """Audit rows once each: replayed identical copies collapse to one."""
    return table(spark, source, "job_sub_histories").distinct()


def _histories_by_job(spark: SparkSession, source: str) -> DataFrame:
    """Audit rows once each, partitioned by job key.

    Collapsing copies and then grouping by job both run inside one
    partitioning by job key, so the audit table is shuffled once. No job
    key is hot: a job holds a handful of audit rows.
    """
    return table(spark, source, "job_sub_histories").repartition(*q.JOB_KEY).distinct()


def retry_counts(spark: SparkSession, source: str) -> DataFrame:
    h = _histories_by_job(spark, source).filter(states.is_("process_code", states.STT))
    return h.groupBy(*q.JOB_KEY).agg(
        F.count_if(states.is_("state", states.PROGRESS)).alias("attempts"),
        F.count_if(states.is_("state", states.FAIL)).alias("failures"),
        F.max_by("state", "id").alias("last_state"),
    )


def history_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Jobs whose audit numbering has gaps or replayed rows."""
    h = table(spark, source, "job_sub_histories").repartition(*q.JOB_KEY)
    per_row = h.groupBy(*h.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_job = per_row.groupBy(*q.JOB_KEY).agg(
        F.max("id").alias("max_id"),
        F.min("id").alias("_min"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_n").alias("_rows"),
        F.collect_set("id").alias("_ids"),
    ).withColumn("_ids_n", F.size("_ids"))
    flagged = per_job.filter(
        (F.col("_ids_n") != F.col("max_id")) | (F.col("_min") < 1)
        | (F.col("_rows") > F.col("_distinct"))
    )
    missing = F.when(
        F.col("max_id") >= 1,
        F.array_sort(F.array_except(F.sequence(F.lit(1).cast("bigint"), F.col("max_id")),
                                    F.col("_ids"))),
    ).otherwise(F.array().cast("array<bigint>"))
    return flagged.select(*q.JOB_KEY, "max_id", missing.alias("missing_ids"),
                          (F.col("_rows") - F.col("_distinct")).cast("bigint")
                          .alias("repeated_rows"))


def dedupe_histories(spark: SparkSession, source: str) -> DataFrame:
    """Write the audit table with each replayed row kept once."""
    store = workspace(spark, "dedupe_histories")
    return store.write("v1", "job_sub_histories", _distinct_histories(spark, source))


def job_state_paths(spark: SparkSession, source: str) -> DataFrame:
    h = _histories_by_job(spark, source)
    return h.groupBy(*q.JOB_KEY).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("id", _null_as_text("state")
                                                              .alias("s")))),
                        lambda x: x["s"]), ">").alias("path"),
        F.count(F.lit(1)).alias("steps"),
    )


def master_state_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Masters whose stored state is held by none of their jobs."""
    masters = table(spark, source, "job_masters").select(
        F.col("id").alias("job_master_id"), "process_code", "current_state")
    jobs = table(spark, source, "job_subs").select("job_master_id", "state")
    per_master = jobs.groupBy("job_master_id").agg(
        F.array_sort(F.collect_set("state")).alias("job_states"))
    joined = masters.join(per_master, "job_master_id", "inner")
    held = F.coalesce(F.array_contains("job_states", F.col("current_state")), F.lit(False))
    return joined.filter(~held).select(
        F.col("job_master_id").alias("id"), "process_code", "current_state", "job_states")


def orphan_jobs(spark: SparkSession, source: str) -> DataFrame:
    masters = table(spark, source, "job_masters")
    ids = masters.select(F.col("id").alias("job_master_id"))
    jobs = table(spark, source, "job_subs").join(ids, "job_master_id", "left_anti").select(
        F.lit("job_without_master").alias("kind"), "job_master_id",
        F.col("id").alias("job_sub_id"), F.lit(None).cast("bigint").alias("pre_job_id"))
    dangling = (
        masters.filter(F.col("pre_job_id").isNotNull())
        .join(masters.select(F.col("id").alias("pre_job_id")), "pre_job_id", "left_anti")
        .select(F.lit("missing_predecessor").alias("kind"),
                F.col("id").alias("job_master_id"),
                F.lit(None).cast("bigint").alias("job_sub_id"), "pre_job_id")
    )
    return jobs.unionByName(dangling)


def _stored_manifests(spark: SparkSession, source: str) -> DataFrame:
    """Every stored result value read as a manifest (no queue applied)."""
    return tr.parse_manifests(table(spark, source, "job_sub_results"))


def repeated_clips(spark: SparkSession, source: str) -> DataFrame:
    """Manifests that list the same audio path more than once."""
    clips = tr.explode_clips(_stored_manifests(spark, source)).filter(F.col("path").isNotNull())
    return (
        clips.groupBy(*q.JOB_KEY, "path")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("pos").cast("int").alias("first_pos"))
        .filter(F.col("occurrences") >= 2)
    )


def clip_index_order(spark: SparkSession, source: str) -> DataFrame:
    """Manifests whose clip indexes step backwards or repeat.

    Transcripts keep the clip list's order, not index order, so such a
    manifest yields a transcript whose indexes look scrambled or doubled to
    a reader that sorts by index. Indexes read as in ``explode_clips``
    (missing, null or a null clip: 0). Computed inside each row with array
    functions; nothing is exploded or shuffled.
    """
    parsed = _stored_manifests(spark, source).filter(
        ~F.col("bad_manifest") & F.col("has_clip_list"))
    idx = F.transform(manifest.clip_list("manifest"),
                      manifest.clip_index)
    n = F.size(idx)
    back = F.when(n >= 2, F.filter(F.sequence(F.lit(1), n - 1),
                                   lambda i: F.get(idx, i) < F.get(idx, i - 1))) \
        .otherwise(F.array().cast("array<int>"))
    return parsed.select(
        *q.JOB_KEY, n.cast("int").alias("clips"),
        F.size(back).cast("int").alias("backward_steps"),
        F.get(back, 0).cast("int").alias("first_backward_pos"),
        (n - F.size(F.array_distinct(idx))).cast("int").alias("repeated_indexes"),
    ).filter((F.col("backward_steps") > 0) | (F.col("repeated_indexes") > 0))


def manifest_validation(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine the manifests transcription jobs depend on that would fail."""
    t = tables(spark, source)
    inputs = t.job_masters.filter(states.is_("process_code", states.STT)).select(
        F.col("pre_job_id").alias("job_master_id")).distinct()
    checked = tr.parse_manifests(t.job_sub_results.join(inputs, "job_master_id", "left_semi"))
    clips = tr.fetch_audio(tr.explode_clips(checked), t.audio_store, with_content=False)
    per_job = clips.groupBy(*q.JOB_KEY).agg(
        F.min(F.when(F.col("path").isNull(), F.col("pos"))).alias("_no_ref"),
        F.min(F.when(F.col("path").isNotNull() & F.col("missing"), F.col("pos")))
        .alias("_not_stored"),
    )
    joined = checked.select(*q.JOB_KEY, "bad_manifest", "has_clip_list").join(
        per_job, q.JOB_KEY, "left")
    problem = (
        F.when(F.col("bad_manifest"), F.lit(states.BAD_MANIFEST))
        .when(~F.col("has_clip_list"), F.lit(states.NO_CLIP_LIST))
        .when(F.col("_no_ref").isNotNull(), F.lit("NO_AUDIO_REF"))
        .when(F.col("_not_stored").isNotNull(), F.lit("NOT_STORED"))
    )
    pos = (F.when(problem == "NO_AUDIO_REF", F.col("_no_ref"))
           .when(problem == "NOT_STORED", F.col("_not_stored")))
    listed = joined.select(*q.JOB_KEY, problem.alias("problem"),
                           pos.cast("int").alias("clip_pos")).filter(
        F.col("problem").isNotNull())
    return workspace(spark, "manifest_validation").write("v1", "quarantine", listed)


def result_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Stored result values by shape."""
    res = table(spark, source, "job_sub_results")
    m = manifest.parse("value")
    shape = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("value") == F.lit(states.ERROR_VALUE), F.lit("error"))
        .when(manifest.is_object(m), F.lit("object"))
        .when(manifest.items(m).isNotNull(), F.lit("array"))
        .otherwise(F.lit("other"))
    )
    return res.select(shape.alias("shape"), "job_master_id").groupBy("shape").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("job_master_id").alias("masters"))


def stored_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Transcripts stored for completed transcription jobs, one row per clip."""
    jobs = table(spark, source, "job_subs").filter(
        states.is_("process_code", states.STT) & states.is_("state", states.COMPLETE)
    ).select("job_master_id", F.col("id").alias("job_sub_id"))
    res = table(spark, source, "job_sub_results").join(growing(jobs), q.JOB_KEY, "left_semi")
    item = F.col("item")
    return (
        res.select(*q.JOB_KEY, F.posexplode(manifest.items(manifest.parse("value"))).alias("pos", "item"))
        .filter(manifest.is_object(item))
        .select(*q.JOB_KEY, "pos", manifest.integer(item, "$.index").alias("clip_index"),
                manifest.text(item, "$.sttText").alias("stt_text"))
    )


def missing_audio(spark: SparkSession, source: str) -> DataFrame:
    """Audio paths manifests reference that the audio store does not hold."""
    t = tables(spark, source)
    clips = tr.explode_clips(tr.parse_manifests(t.job_sub_results)).filter(
        F.col("path").isNotNull())
    index = tr.audio_index(t.audio_store).withColumn("_row", F.lit(True))
    return (
        clips.join(index, "path", "left")
        .filter(~F.coalesce(F.col("_stored"), F.lit(False)))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("refs"),
             F.count_distinct("job_master_id").alias("masters"),
             F.coalesce(F.max("_row"), F.lit(False)).alias("stored_null"))
    )


def section_count_mismatches(spark: SparkSession, source: str) -> DataFrame:
    segs = table(spark, source, "segments").groupBy(*H).agg(
        F.count(F.lit(1)).alias("_n")).withColumnRenamed("section_id", "id")
    sections = table(spark, source, "sections")
    joined = sections.join(segs, ["project_id", "document_id", "id"], "left").withColumn(
        "actual_segments", F.coalesce("_n", F.lit(0)).cast("bigint"))
    return joined.filter(
        F.col("segment_count").isNull() | (F.col("segment_count") != F.col("actual_segments"))
    ).select("project_id", "document_id", "id", "segment_count", "actual_segments",
             "current_state")


def idle_assignees(spark: SparkSession, source: str) -> DataFrame:
    """Open assignees with no transcription job in their section."""
    subs = table(spark, source, "job_subs")
    stt = subs.filter(states.is_("process_code", states.STT)).select(*H, "user_id")
    any_jobs = subs.groupBy(*H, "user_id").agg(F.count(F.lit(1)).alias("_other"))
    return (
        r.open_assignees(table(spark, source, "section_users")).select(*H, "user_id")
        .join(stt, [*H, "user_id"], "left_anti")
        .join(any_jobs, [*H, "user_id"], "left")
        .select(*H, "user_id", F.coalesce("_other", F.lit(0)).cast("bigint").alias("other_jobs"))
    )


def language_validation(spark: SparkSession, source: str) -> DataFrame:
    """Projects whose target language the recognizer cannot use."""
    t = tables(spark, source)
    bad = t.projects.filter(lang_code("to_lang").isNull())
    pending = q.with_master(q.pending_jobs(t.job_subs), t.job_masters).groupBy(
        F.col("master_project_id").alias("id")).agg(F.count(F.lit(1)).alias("_pending"))
    return bad.join(pending, "id", "left").select(
        "id", "to_lang", "project_type_code",
        F.coalesce("_pending", F.lit(0)).cast("bigint").alias("pending"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each audit returns where plain SQL can; tests compare against it.

SEGMENT_BLOCKERS_SQL = """
WITH m AS (
  SELECT project_id, document_id, section_id, segment_id AS id, count(*) AS total,
         count(*) FILTER (WHERE NOT coalesce(current_state = 'COMPLETE', false))
           AS open_masters,
         list_sort(list_distinct(list(coalesce(current_state, 'NULL'))
           FILTER (WHERE NOT coalesce(current_state = 'COMPLETE', false)))) AS states
  FROM job_masters WHERE process_code = 'STT'
  GROUP BY project_id, document_id, section_id, segment_id)
SELECT s.project_id, s.document_id, s.section_id, s.id, m.total, m.open_masters, m.states
FROM segments s JOIN m ON m.project_id = s.project_id AND m.document_id = s.document_id
  AND m.section_id = s.section_id AND m.id = s.id
WHERE s.current_process = 'STT' AND s.current_state = 'WAIT' AND m.open_masters > 0
"""

RESULT_STATE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT s.job_master_id, s.id AS job_sub_id, s.state,
         CASE WHEN s.state = 'COMPLETE' AND r.value IS NULL THEN 'COMPLETE_NO_RESULT'
              WHEN s.state = 'COMPLETE' AND r.value = 'ERROR' THEN 'COMPLETE_ERROR'
              WHEN s.state = 'FAIL' AND coalesce(r.value = 'ERROR', false) = false
                THEN 'FAIL_NO_ERROR' END AS problem
  FROM job_subs s LEFT JOIN job_sub_results r
    ON r.job_master_id = s.job_master_id AND r.job_sub_id = s.id
  WHERE s.process_code = 'STT' AND s.state IN ('COMPLETE', 'FAIL'))
WHERE problem IS NOT NULL
"""

BLOCKED_JOBS_SQL = """
SELECT * FROM (
  SELECT s.job_master_id, s.id AS job_sub_id,
         CASE WHEN m.id IS NULL THEN 'NO_MASTER'
              WHEN m.pre_job_id IS NULL THEN 'NO_PREDECESSOR'
              WHEN NOT EXISTS (SELECT 1 FROM job_sub_results r
                               WHERE r.job_master_id = m.pre_job_id) THEN 'NO_INPUT'
              WHEN p.id IS NULL THEN 'NO_PROJECT'
              WHEN coalesce(p.project_type_code = 'A', false) = false THEN 'OTHER_TYPE'
         END AS cause
  FROM job_subs s
  LEFT JOIN job_masters m ON m.id = s.job_master_id
  LEFT JOIN projects p ON p.id = m.project_id
  WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL'))
WHERE cause IS NOT NULL
"""

STUCK_JOBS_SQL = """
SELECT job_master_id, id AS job_sub_id, user_id,
       coalesce(updated_datetime, created_datetime) AS since,
       CAST(floor(date_diff('microsecond', coalesce(updated_datetime, created_datetime),
                            TIMESTAMP '2024-08-01 00:00:00') / 1000000.0) AS BIGINT)
         AS stuck_seconds
FROM job_subs WHERE process_code = 'STT' AND state = 'PROGRESS'
"""

RETRY_COUNTS_SQL = """
SELECT job_master_id, job_sub_id,
       count(*) FILTER (WHERE state = 'PROGRESS') AS attempts,
       count(*) FILTER (WHERE state = 'FAIL') AS failures,
       arg_max_null(state, id) AS last_state
FROM (SELECT DISTINCT * FROM job_sub_histories) WHERE process_code = 'STT'
GROUP BY job_master_id, job_sub_id
"""

HISTORY_GAPS_SQL = """
WITH d AS (
  SELECT job_master_id, job_sub_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
         min(id) AS min_id, max(id) AS max_id, list(DISTINCT id) AS ids,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM job_sub_histories d
            WHERE d.job_master_id = h.job_master_id AND d.job_sub_id = h.job_sub_id))
           AS n_distinct
  FROM job_sub_histories h GROUP BY job_master_id, job_sub_id)
SELECT job_master_id, job_sub_id, max_id,
       CASE WHEN max_id >= 1
            THEN list_filter(generate_series(1, max_id), lambda x: NOT list_contains(ids, x))
            ELSE CAST([] AS BIGINT[]) END AS missing_ids,
       n_rows - n_distinct AS repeated_rows
FROM d WHERE n_ids <> max_id OR min_id < 1 OR n_rows > n_distinct
"""

DEDUPE_HISTORIES_SQL = "SELECT DISTINCT * FROM job_sub_histories"

JOB_STATE_PATHS_SQL = """
SELECT job_master_id, job_sub_id,
       string_agg(coalesce(state, 'NULL'), '>' ORDER BY id) AS path, count(*) AS steps
FROM (SELECT DISTINCT * FROM job_sub_histories) GROUP BY job_master_id, job_sub_id
"""

MASTER_STATE_CONFLICTS_SQL = """
WITH j AS (SELECT job_master_id,
                  coalesce(list_sort(list_distinct(list(state) FILTER
                  (WHERE state IS NOT NULL))), []) AS job_states
           FROM job_subs GROUP BY job_master_id)
SELECT m.id, m.process_code, m.current_state, j.job_states
FROM job_masters m JOIN j ON j.job_master_id = m.id
WHERE NOT coalesce(list_contains(j.job_states, m.current_state), false)
"""

ORPHAN_JOBS_SQL = """
SELECT 'job_without_master' AS kind, s.job_master_id, s.id AS job_sub_id,
       CAST(NULL AS BIGINT) AS pre_job_id
FROM job_subs s WHERE NOT EXISTS (SELECT 1 FROM job_masters m WHERE m.id = s.job_master_id)
UNION ALL
SELECT 'missing_predecessor', m.id, CAST(NULL AS BIGINT), m.pre_job_id
FROM job_masters m
WHERE m.pre_job_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM job_masters p WHERE p.id = m.pre_job_id)
"""

SECTION_COUNT_MISMATCHES_SQL = """
WITH n AS (SELECT project_id, document_id, section_id, count(*) AS c FROM segments
           GROUP BY project_id, document_id, section_id)
SELECT s.project_id, s.document_id, s.id, s.segment_count,
       CAST(coalesce(n.c, 0) AS BIGINT) AS actual_segments, s.current_state
FROM sections s LEFT JOIN n ON n.project_id = s.project_id
  AND n.document_id = s.document_id AND n.section_id = s.id
WHERE s.segment_count IS NULL OR s.segment_count <> coalesce(n.c, 0)
"""

IDLE_ASSIGNEES_SQL = """
SELECT a.project_id, a.document_id, a.section_id, a.user_id,
       (SELECT count(*) FROM job_subs j WHERE j.project_id = a.project_id
          AND j.document_id = a.document_id AND j.section_id = a.section_id
          AND j.user_id = a.user_id) AS other_jobs
FROM section_users a
WHERE a.process_code = 'STT' AND a.current_state = 'WAIT'
  AND NOT EXISTS (SELECT 1 FROM job_subs j WHERE j.process_code = 'STT'
          AND j.project_id = a.project_id AND j.document_id = a.document_id
          AND j.section_id = a.section_id AND j.user_id = a.user_id)
"""

LANGUAGE_VALIDATION_SQL = """
SELECT p.id, p.to_lang, p.project_type_code,
       (SELECT count(*) FROM job_subs s JOIN job_masters m ON m.id = s.job_master_id
        WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL')
          AND m.project_id = p.id) AS pending
FROM projects p
WHERE p.to_lang IS NULL OR p.to_lang NOT IN ('en', 'ja', 'zh', 'es', 'ru', 'de', 'fr', 'ko')
"""

UNFINISHED_INPUTS_SQL = """
WITH q AS (""" + selection.WORK_QUEUE_SQL + """)
SELECT q.job_master_id, q.job_sub_id, q.pre_job_id, p.id IS NOT NULL AS pre_exists,
       p.current_state AS pre_state
FROM q LEFT JOIN job_masters p ON p.id = q.pre_job_id
WHERE NOT coalesce(p.current_state = 'COMPLETE', false)
"""
