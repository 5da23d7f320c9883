"""Fixed schemas and keys of the work-queue tables.

Every table is read against these definitions; nothing is inferred. ``H``
in the docs stands for the hierarchy columns ``project_id, document_id,
section_id``. Section ids repeat across documents and segment ids across
sections, so they identify a row only together with their parents.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HIERARCHY = ["project_id", "document_id", "section_id"]

PROJECTS = _struct(("id", L), ("to_lang", S), ("project_type_code", S))

JOB_MASTERS = _struct(
    ("id", L), ("pre_job_id", L), ("project_id", L), ("document_id", L),
    ("section_id", L), ("segment_id", L), ("process_code", S),
    ("current_state", S), ("updated_datetime", TS),
)

JOB_SUBS = _struct(
    ("job_master_id", L), ("id", L), ("project_id", L), ("document_id", L),
    ("section_id", L), ("segment_id", L), ("user_id", L), ("process_code", S),
    ("state", S), ("reject_state", S), ("reject_comment", S),
    ("created_datetime", TS), ("updated_datetime", TS),
)

JOB_SUB_RESULTS = _struct(
    ("job_master_id", L), ("job_sub_id", L), ("value", S), ("updated_datetime", TS),
)

JOB_SUB_HISTORIES = _struct(
    ("id", L), ("job_master_id", L), ("job_sub_id", L), ("user_id", L),
    ("process_code", S), ("state", S), ("reject_state", S),
)

SEGMENTS = _struct(
    ("project_id", L), ("document_id", L), ("section_id", L), ("id", L),
    ("current_process", S), ("current_state", S), ("updated_datetime", TS),
)

SECTIONS = _struct(
    ("project_id", L), ("document_id", L), ("id", L), ("segment_count", L),
    ("current_process", S), ("current_state", S), ("updated_datetime", TS),
)

SECTION_USERS = _struct(
    ("project_id", L), ("document_id", L), ("section_id", L), ("user_id", L),
    ("process_code", S), ("current_state", S), ("updated_datetime", TS),
)

AUDIO_STORE = _struct(("path", S), ("content", T.BinaryType()))

RECOGNITIONS = _struct(
    ("path", S), ("results", T.ArrayType(T.ArrayType(S))), ("error", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "projects": PROJECTS,
    "job_masters": JOB_MASTERS,
    "job_subs": JOB_SUBS,
    "job_sub_results": JOB_SUB_RESULTS,
    "job_sub_histories": JOB_SUB_HISTORIES,
    "segments": SEGMENTS,
    "sections": SECTIONS,
    "section_users": SECTION_USERS,
    "audio_store": AUDIO_STORE,
    "recognitions": RECOGNITIONS,
}

KEYS: dict[str, list[str]] = {
    "projects": ["id"],
    "job_masters": ["id"],
    "job_subs": ["job_master_id", "id"],
    "job_sub_results": ["job_master_id", "job_sub_id"],
    "job_sub_histories": ["job_master_id", "job_sub_id", "id"],
    "segments": ["project_id", "document_id", "section_id", "id"],
    "sections": ["project_id", "document_id", "id"],
    "section_users": ["project_id", "document_id", "section_id", "user_id", "process_code"],
    "audio_store": ["path"],
    "recognitions": ["path"],
}

TABLE_NAMES = list(SCHEMAS)

# Tables a pass rewrites; the other three are read-only inputs that a new
# table version keeps pointing at.
MUTABLE_TABLES = [
    "job_masters", "job_subs", "job_sub_results", "job_sub_histories",
    "segments", "sections", "section_users",
]
READ_ONLY_TABLES = ["projects", "audio_store", "recognitions"]

# Stored transcript: one {index, sttText} per clip in manifest order.
TRANSCRIPT_ITEM = T.StructType([
    T.StructField("index", T.IntegerType(), True),
    T.StructField("sttText", S, True),
])
TRANSCRIPT = T.ArrayType(TRANSCRIPT_ITEM)

RESULTS = T.ArrayType(T.ArrayType(S))
