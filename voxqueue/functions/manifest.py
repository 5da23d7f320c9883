"""Recording manifests: parse, validate and unpack into clips.

A manifest is the JSON object stored by a recording job::

    {"audioFile": {...}, "recordTime": "87",
     "audioResultBySegment": [{"index": 1, "audioFile": {"filePath": ...}}, ...]}

Parsing rules:

* null, empty or blank text, text that is not JSON, and JSON that is not an
  object (an array, a string, a number) are bad manifests;
* of a field that an object names twice, the last value counts;
* field names may be unquoted, and text after the first complete object is
  ignored;
* a clip ``index`` may be a JSON integer or a string of an optional sign and
  digits; anything else (``"x3"``, ``3.5``, ``true``) makes the manifest bad.
  A missing or null index means 0;
* any other field of an unexpected type counts as missing.

JSON is read into variants, which keep the type that each value has in the
text: ``3`` and ``"3"`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

_FILE = "struct<originFileName: string, storageFileName: string, filePath: string, fileType: string, fileSize: string>"
KNOWN_FIELDS = (f"audioFile {_FILE}, recordTime string, audioResultBySegment array<struct<index: string, audioFile: {_FILE}>>, "
                "unreadable string")

# Text of an integer index: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(value: str | Column) -> Column:
    """The first JSON value of a text as a variant; null if there is none.

    A variant refuses an object that names a field twice. Such a manifest is
    read by its known fields, and these are written without the repeats.
    """
    variant = F.from_json(_c(value), "variant", JSON_OPTIONS)
    known = F.from_json(_c(value), KNOWN_FIELDS, JSON_OPTIONS | {"columnNameOfCorruptRecord": "unreadable"})
    plain = F.when(_c(value).rlike(r"^\s*\{") & known["unreadable"].isNull(), F.to_json(known))
    return F.coalesce(variant, F.from_json(plain, "variant", JSON_OPTIONS))


def is_object(json: Column) -> Column:
    return F.coalesce(F.schema_of_variant(json).startswith("OBJECT<"), F.lit(False))


def items(json: Column) -> Column:
    """The elements of a JSON array as variants; null for anything else."""
    return F.try_variant_get(json, "$", "array<variant>")


def text(json: Column, path: str) -> Column:
    """The value at ``path`` as text; null if it is missing or null."""
    return F.try_variant_get(json, path, "string")


def _kind(json: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(json, path, "variant"))


def integer(json: Column, path: str, kind: str = "int") -> Column:
    """The value at ``path`` if it is a JSON integer that fits ``kind``, else null."""
    return F.when(_kind(json, path) == "BIGINT", F.try_variant_get(json, path, kind))


def string(json: Column, path: str) -> Column:
    """The value at ``path`` if it is a JSON string, else null."""
    return F.when(_kind(json, path) == "STRING", text(json, path))


def bad_index(clip: Column) -> Column:
    """True for an index that is present but neither an integer nor the text of one."""
    index = text(clip, "$.index")
    readable = _kind(clip, "$.index").isin("BIGINT", "STRING") & index.rlike(INTEGER_TEXT) & index.try_cast("int").isNotNull()
    return index.isNotNull() & ~readable


def is_bad(manifest: str | Column) -> Column:
    """True when a parsed manifest cannot be used at all."""
    m = _c(manifest)
    return ~is_object(m) | F.coalesce(F.exists(clip_list(m), bad_index), F.lit(False))


def clip_index(clip: Column) -> Column:
    """The index of a clip of a usable manifest; missing or null means 0."""
    return F.coalesce(text(clip, "$.index").try_cast("int"), F.lit(0))


def clip_list(manifest: str | Column) -> Column:
    return F.try_variant_get(_c(manifest), "$.audioResultBySegment", "array<variant>")


def clip_path(clip: Column) -> Column:
    """filePath of a clip; null when the clip or its audioFile is null."""
    return text(clip, "$.audioFile.filePath")
