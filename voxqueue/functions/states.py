"""State and process codes, and the exact predicates over them.

All comparisons are exact and case-sensitive, without trimming: ``'wait'``,
``'Wait '`` and null never match ``'WAIT'``. Comparisons against null give
false, never null, so they can be negated safely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Process codes
REC = "REC"
STT = "STT"
TRN = "TRN"

# Job and unit states
WAIT = "WAIT"
PROGRESS = "PROGRESS"
COMPLETE = "COMPLETE"
FAIL = "FAIL"

# Stored value of a failed job
ERROR_VALUE = "ERROR"

# Failure reasons of a job, in the order they are tested
BAD_MANIFEST = "BAD_MANIFEST"
BAD_LANGUAGE = "BAD_LANGUAGE"
NO_CLIP_LIST = "NO_CLIP_LIST"
AUDIO_MISSING = "AUDIO_MISSING"
RECOGNIZER_ERROR = "RECOGNIZER_ERROR"
REASONS = [BAD_MANIFEST, BAD_LANGUAGE, NO_CLIP_LIST, AUDIO_MISSING, RECOGNIZER_ERROR]

DEFAULT_PROCESS = STT
DEFAULT_PROJECT_TYPE = "A"


def is_(col: str | Column, value: str) -> Column:
    """Exact equality to a literal that gives false, never null, for null.

    Written as null-safe equality so that, used as a filter, it is pushed
    into the Parquet scan.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.eqNullSafe(F.lit(value))


def is_in(col: str | Column, *values: str) -> Column:
    """``is_`` for any of ``values``; false for null."""
    out = None
    for v in values:
        one = is_(col, v)
        out = one if out is None else out | one
    return out if out is not None else F.lit(False)
