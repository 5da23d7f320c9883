"""From queued jobs to outcomes: manifests, clips, audio, recognition.

A job is decided all or nothing. Reasons are tested in this order, the
first match wins:

1. ``BAD_MANIFEST``: its input is not a usable manifest;
2. ``BAD_LANGUAGE``: its project's target language has no recognizer code;
3. ``NO_CLIP_LIST``: the manifest has no clip list (an empty list is fine);
4. the error of its lowest-positioned failing clip: ``AUDIO_MISSING`` (the
   clip, its audioFile or filePath is null, or the audio store has no
   content for that exact path), else ``RECOGNIZER_ERROR``.

A failure stores ``ERROR``; a success stores the JSON list of
``{index, sttText}`` in clip-list order. Jobs failing checks 1 to 3 are
filtered out before any recognizer call, since a filter after the call
would save nothing.

Data movement: clips are exploded in place (no shuffle) and joined to the
audio store by path. A recognizer that needs no audio gets only which paths
are stored, so no audio is shuffled; one that needs it gets the bytes from a
single scan of the store, which drops audio that no clip refers to. Clip transcripts are regrouped by job (one shuffle,
each group bounded by its manifest's length).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxqueue.functions import language, manifest, states, transcript
from voxqueue.operators.joins import growing, spread
from voxqueue.operators.recognize import Recognizer

JOB_KEY = ["job_master_id", "job_sub_id"]
CLIP_KEY = ["job_master_id", "job_sub_id", "pos"]
PATH_FILTER_BITS = 1 << 27
"""Size of the filter of wanted audio paths: 16 MB at most."""


def parse_manifests(queue: DataFrame) -> DataFrame:
    """Add the parsed ``manifest`` and the manifest facts of each job.

    ``bad_manifest``; and for a good manifest ``record_time``,
    ``recording_path`` (the whole recording, never transcribed),
    ``has_clip_list`` and ``clip_count`` (null entries included, null
    without a list). The facts are null for a bad manifest.
    """
    m = F.col("manifest")
    bad = manifest.is_bad(m)
    clips = manifest.clip_list(m)
    return (
        queue
        .withColumn("manifest", manifest.parse("value"))
        .withColumn("bad_manifest", bad)
        .withColumn("record_time", F.when(~bad, manifest.text(m, "$.recordTime")))
        .withColumn("recording_path", F.when(~bad, manifest.clip_path(m)))
        .withColumn("has_clip_list", F.when(~bad, clips.isNotNull()))
        .withColumn("clip_count", F.when(~bad, F.size(clips)).cast("int"))
        .withColumn("clip_count", F.when(F.col("has_clip_list"), F.col("clip_count")).cast("int"))
    )


def explode_clips(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per clip-list entry of good manifests, in list order.

    ``pos`` is the 0-based list position, ``clip_index`` the index as an
    integer (missing or null is 0), ``path`` and ``file_name`` come from the
    clip's audioFile (null when the entry or its audioFile is null). Null
    entries are kept; an empty list gives no row. ``keep`` names job
    columns to carry along.
    """
    keep = keep or []
    good = parsed.filter(~F.col("bad_manifest") & F.col("has_clip_list"))
    exploded = good.select(
        *JOB_KEY, *keep,
        F.posexplode(manifest.clip_list("manifest")).alias("pos", "clip"),
    )
    return exploded.select(
        *JOB_KEY, *keep,
        F.col("pos").cast("int").alias("pos"),
        manifest.clip_index(F.col("clip")).alias("clip_index"),
        manifest.clip_path(F.col("clip")).alias("path"),
        manifest.text(F.col("clip"), "$.audioFile.storageFileName").alias("file_name"),
    )


def audio_index(audio_store: DataFrame) -> DataFrame:
    """Per stored path: whether it has content, and its length in bytes.

    Aggregates fixed-width facts only, so no audio bytes are shuffled.
    """
    return audio_store.groupBy("path").agg(
        F.max(F.col("content").isNotNull()).alias("_stored"),
        F.max(F.length("content")).cast("bigint").alias("_bytes"),
    )


def _path_bit(clips_or_store: DataFrame) -> DataFrame:
    """Add the place of each path's bit: a bitmap ``_bitmap`` and a position ``_bit`` in it."""
    place = F.pmod(F.xxhash64("path"), F.lit(PATH_FILTER_BITS)) + 1
    return (clips_or_store.withColumn("_bitmap", F.bitmap_bucket_number(place))
            .withColumn("_bit", F.bitmap_bit_position(place)))


def referenced_audio(audio_store: DataFrame, clips: DataFrame) -> DataFrame:
    """The stored audio that clips refer to, and a little other, found without moving any audio.

    The paths of all clips mark bits of a filter of a fixed size. Each task that
    reads the store drops the rows whose bit is not marked, before any shuffle.
    With ten million paths about 7% of the other rows pass.
    """
    marks = (_path_bit(clips.where("path IS NOT NULL").select("path")).groupBy("_bitmap")
             .agg(F.bitmap_construct_agg("_bit").alias("_marks")))
    byte = F.conv(F.hex(F.substring("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    # At most PATH_FILTER_BITS / 8 bytes in all, whatever the number of clips.
    return _path_bit(audio_store).join(F.broadcast(marks), "_bitmap").where(marked).select(*audio_store.columns)


def fetch_audio(clips: DataFrame, audio_store: DataFrame, with_content: bool = True,
                tasks: int | None = None) -> DataFrame:
    """Attach each clip's audio by exact path and flag missing audio.

    ``missing`` is true when the path is null, nothing is stored under it,
    or its content is null; zero-byte content is present. Clips are never
    dropped or repeated. With ``with_content=False`` only availability and
    size are looked up: the store is reduced to these facts before it is
    shuffled. Rows of the store that share a path are copies, so any one
    serves. ``tasks`` sets into how many tasks the clips are divided. With
    content, only audio that clips refer to is moved; the clips are checkpointed
    first, since they serve twice.
    """
    key = ["path", "_spread"]
    clips = clips.withColumn("_spread", spread("path", *CLIP_KEY))
    if with_content:
        clips = clips.checkpoint()
        # 0 for every path; as a constant it would vanish from the keys of the join.
        audio = referenced_audio(audio_store, clips).withColumn("_spread", spread("path", "path"))
        if tasks:
            # Both sides alike, or the join would deal them anew, by their bytes.
            clips, audio = clips.repartition(tasks, *key), audio.repartition(tasks, *key)
        copies = Window.partitionBy(*key).orderBy(F.col("content").isNull())
        audio = audio.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").drop("_copy")
        stored, size = F.col("content").isNotNull(), F.length("content").cast("bigint")
    else:
        clips = clips.repartition(tasks, *key) if tasks else clips
        audio = audio_index(audio_store).withColumn("_spread", F.lit(0).cast("bigint"))
        stored, size = F.coalesce(F.col("_stored"), F.lit(False)), F.col("_bytes")
    return (clips.join(growing(audio), key, "left")
            .withColumn("missing", ~stored)
            .withColumn("audio_bytes", size)
            .drop("_spread", "_stored", "_bytes"))


def best_transcripts(recognized: DataFrame) -> DataFrame:
    """Add ``stt_text`` and fold a reply without a usable best alternative
    into ``failed``."""
    return (
        recognized
        .withColumn("failed", F.col("failed") | transcript.reply_failed("results"))
        .withColumn("stt_text", F.when(~F.col("failed"), transcript.best_text("results")))
    )


def pre_checks(parsed: DataFrame) -> DataFrame:
    """Add ``lang_code`` and ``pre_reason``: the first of BAD_MANIFEST,
    BAD_LANGUAGE and NO_CLIP_LIST that applies, else null."""
    with_lang = parsed.withColumn("lang_code", language.lang_code("to_lang"))
    reason = (
        F.when(F.col("bad_manifest"), F.lit(states.BAD_MANIFEST))
        .when(F.col("lang_code").isNull(), F.lit(states.BAD_LANGUAGE))
        .when(~F.col("has_clip_list"), F.lit(states.NO_CLIP_LIST))
    )
    return with_lang.withColumn("pre_reason", reason)


@dataclass(frozen=True)
class ClipWork:
    """Intermediate frames of transcription, exposed for reporting."""

    checked: DataFrame    # queued jobs with pre_reason and manifest facts
    clip_results: DataFrame  # per clip: index, stt_text, error


CHECKED_COLUMNS = [*JOB_KEY, "manifest", "bad_manifest", "has_clip_list", "clip_count", "lang_code",
                   "pre_reason", "user_id", "reject_state", "next_history_id", "master_project_id"]


def clip_work(queue: DataFrame, audio_store: DataFrame, recognizer: Recognizer) -> ClipWork:
    """Check, explode, fetch and recognize the clips of the queued jobs.

    The checked queue feeds three branches (the outcome of every job, the
    clips of the jobs that pass, and their regrouping), so it is
    checkpointed once to the session's checkpoint folder instead of
    selecting and parsing the queue three times.
    """
    checked = pre_checks(parse_manifests(queue)).select(*CHECKED_COLUMNS).checkpoint(eager=True)
    ok = checked.filter(F.col("pre_reason").isNull())
    tasks = None
    if recognizer.needs_audio:
        n = ok.agg(F.sum("clip_count")).first()[0] or 0
        tasks = max(1, math.ceil(n / recognizer.clips_per_task))
    clips = fetch_audio(explode_clips(ok, keep=["lang_code"]), audio_store,
                        with_content=recognizer.needs_audio, tasks=tasks)
    error = (F.when(F.col("missing"), F.lit(states.AUDIO_MISSING))
             .when(F.col("failed"), F.lit(states.RECOGNIZER_ERROR)))
    results = best_transcripts(recognizer.recognize(clips)).select(
        *CLIP_KEY, "clip_index", F.when(~F.col("missing"), F.col("stt_text")).alias("stt_text"),
        error.alias("error"))
    return ClipWork(checked, results)


def assemble_results(jobs: DataFrame, clip_results: DataFrame) -> DataFrame:
    """Per job of ``jobs`` (those passing the pre-checks): ``results``, the
    ``{index, sttText}`` list in list-position order when no clip failed,
    else null with ``error`` and ``error_pos`` of the lowest failing clip.
    A job without clips gets an empty list."""
    per_job = clip_results.groupBy(*JOB_KEY).agg(
        F.sort_array(F.collect_list(F.struct("pos", "clip_index", "stt_text"))).alias("_items"),
        F.min(F.when(F.col("error").isNotNull(), F.struct("pos", "error"))).alias("_err"),
    )
    items = F.transform(
        F.col("_items"),
        lambda x: F.struct(x["clip_index"].alias("index"), x["stt_text"].alias("sttText")),
    )
    empty = F.array().cast("array<struct<index:int,sttText:string>>")
    return (
        jobs.select(*JOB_KEY)
        .join(growing(per_job), JOB_KEY, "left")
        .select(
            *JOB_KEY,
            F.when(F.col("_err").isNull(), F.coalesce(items, empty))
            .cast("array<struct<index:int,sttText:string>>").alias("results"),
            F.col("_err.error").alias("error"),
            F.col("_err.pos").cast("int").alias("error_pos"),
        )
    )


OUTCOME_COLUMNS = ["job_master_id", "job_sub_id", "state", "value", "reason"]


def transcribe_jobs(queue: DataFrame, audio_store: DataFrame, recognizer: Recognizer) -> DataFrame:
    """One outcome per queued job.

    Columns: ``job_master_id, job_sub_id, state, value, reason`` plus
    ``clip_count``, ``failed_pos``, ``empty_results`` and the job facts
    recording a pass needs (``user_id, reject_state, next_history_id,
    master_project_id``).
    """
    work = clip_work(queue, audio_store, recognizer)
    ok = work.checked.filter(F.col("pre_reason").isNull())
    assembled = assemble_results(ok, work.clip_results)
    joined = work.checked.join(growing(assembled), JOB_KEY, "left")
    reason = F.coalesce(F.col("pre_reason"), F.col("error"))
    failed = reason.isNotNull()
    return joined.select(
        *JOB_KEY,
        F.when(failed, F.lit(states.FAIL)).otherwise(F.lit(states.COMPLETE)).alias("state"),
        F.when(failed, F.lit(states.ERROR_VALUE))
        .otherwise(transcript.encode("results")).alias("value"),
        reason.alias("reason"),
        F.col("clip_count"),
        F.col("error_pos").alias("failed_pos"),
        (~failed & (F.size("results") == 0)).alias("empty_results"),
        "user_id", "reject_state", "next_history_id", "master_project_id",
    )
