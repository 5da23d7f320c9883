"""Speech-service replies to clip transcripts, and transcripts to JSON.

A reply is an ordered list of results, each an ordered list of alternative
texts with the best first. A clip transcript joins the best alternative of
every result with no separator and no trimming; no results give ``''``.
A reply fails when it is null, or when some result has no alternative or a
null first alternative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxqueue import schemas


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def reply_failed(results: str | Column) -> Column:
    r = _c(results)
    no_best = F.exists(r, lambda alts: F.get(alts, 0).isNull())
    return r.isNull() | F.coalesce(no_best, F.lit(False))


def best_text(results: str | Column) -> Column:
    """Concatenated best alternatives; null when the reply failed."""
    r = _c(results)
    joined = F.array_join(F.transform(r, lambda alts: F.get(alts, 0)), "")
    return F.when(~reply_failed(r), joined)


def encode(items: str | Column) -> Column:
    """JSON text of an ordered list of ``{index, sttText}`` items."""
    return F.to_json(_c(items).cast(schemas.TRANSCRIPT))


def decode(value: str | Column) -> Column:
    """Stored transcript text back to its items; null when not a JSON array."""
    return F.from_json(_c(value), schemas.TRANSCRIPT)
