"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def growing(table: DataFrame) -> DataFrame:
    """One side of a join whose two sides both grow with the queue.

    Spark may send such a side to all tasks by way of its driver, judging by its
    compressed size, which can be a small part of what it takes in memory. Sorted
    by key, both sides stay where the tasks are, whatever their size.
    """
    return table.hint("merge")


def spread(key: str, *by: str) -> Column:
    """A second join key for rows whose ``key`` is often null.

    Such rows match nothing, yet a left join would send all of them to one
    task. Here they get a hash of ``by``, and rows with a key get 0, which the
    other side of the join carries too.
    """
    return F.when(F.col(key).isNull(), F.xxhash64(*by)).otherwise(F.lit(0).cast("bigint"))
