"""Literals of points in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(ts: datetime) -> Column:
    """``ts`` as it reads on the clock, whatever the session's time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
