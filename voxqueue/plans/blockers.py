"""Which masters must be finished first, and how much waits behind each.

An unfinished master waits for its predecessor while that one is unfinished
too. These links form chains of any length that end in a root, or run in a
loop. They are followed by doubling: each round joins every master with the
one its link has reached so far, so a chain of n links takes log2(n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.functions import states
from voxqueue.plans.common import table


def _jump(moving: DataFrame, links: DataFrame, *columns: F.Column) -> DataFrame:
    """Move each link of ``moving`` on to where the link of its target leads."""
    there = links.select(F.col("id").alias("target"), *[F.col(c).alias(f"_{c}") for c in links.columns if c != "id"])
    return moving.join(there, "target").select("id", F.col("_target").alias("target"), *columns)


def follow(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow (id, target) to the end, where a node is its own target.

    Returns (id, target, steps) of the nodes that reach an end, and the
    others, which lead into a loop. All targets must be nodes.
    """
    ended = F.col("id") == F.col("target")
    links = links.select("id", "target", F.when(ended, 0).otherwise(1).cast("bigint").alias("steps"),
                         ended.alias("ended")).checkpoint()
    done = -1
    while True:
        now = links.filter("ended").count()
        if now == done:  # ends lie at every distance up to the longest, so no chain goes on
            return links.filter("ended").drop("ended"), links.filter("NOT ended").select("id")
        done = now
        moved = _jump(links.filter("NOT ended"), links, (F.col("steps") + F.col("_steps")).alias("steps"),
                      F.col("_ended").alias("ended"))
        links = links.filter("ended").unionByName(moved).checkpoint()


def loop_lows(links: DataFrame) -> DataFrame:
    """The lowest id of each loop, for links (id, target) that all lead into loops."""
    n = links.count()
    links = links.withColumn("low", F.col("id"))
    reach = 1
    while reach < n:
        links = _jump(links, links, F.least("low", "_low").alias("low")).checkpoint()
        reach *= 2
    # After n steps every link is inside its loop, and has been all around it.
    lows = links.select(F.col("id").alias("target"), F.col("low").alias("id"))
    return links.select("target").distinct().join(lows, "target").select("id").distinct()


def unfinished_roots(job_masters: DataFrame) -> DataFrame:
    """One row per master that others wait for, or that waits for none itself.

    ``waiting`` counts the unfinished masters that lead to it and ``depth`` is
    the longest way. The root of a loop is its lowest id. ``cause`` is LOOP,
    MISSING when the named predecessor does not exist, or OPEN.
    """
    masters = job_masters.select("id", "pre_job_id", "process_code", "current_state")
    unfinished = masters.filter(~states.is_("current_state", states.COMPLETE))
    before = unfinished.select(F.col("id").alias("pre_job_id"), F.col("id").alias("target"))
    named = unfinished.filter("pre_job_id IS NOT NULL").select("id", "pre_job_id").join(before, "pre_job_id", "left")
    free = unfinished.filter("pre_job_id IS NULL").select("id", F.col("id").alias("target"))
    # A master that names itself is a loop, not an end.
    links = named.select("id", F.coalesce("target", "id").alias("target"),
                         (F.col("pre_job_id") == F.col("id")).alias("own")).unionByName(
        free.withColumn("own", F.lit(False))).checkpoint()
    own = links.filter("own").select("id")
    chained, looping = follow(links.select("id", "target"))

    rings = links.join(looping, "id", "left_semi").select("id", "target").checkpoint()
    lows = loop_lows(rings).withColumn("low", F.lit(True)).checkpoint()
    cut = rings.join(lows, "id", "left").select("id", F.when(F.col("low"), F.col("id")).otherwise(F.col("target")).alias("target"))
    ringed, _ = follow(cut)

    roots = chained.unionByName(ringed).groupBy(F.col("target").alias("id")).agg(
        (F.count(F.lit(1)) - 1).alias("waiting"), F.max("steps").alias("depth"))
    loops = lows.select("id").unionByName(own).withColumn("loop", F.lit(True))
    found = masters.join(roots, "id").join(loops, "id", "left")
    exists = masters.select(F.col("id").alias("pre_job_id"), F.lit(True).alias("known"))
    missing = found.filter("pre_job_id IS NOT NULL").select("id", "pre_job_id").join(
        exists, "pre_job_id", "left_anti").select("id", F.lit(True).alias("missing"))
    cause = F.when(F.col("loop"), "LOOP").when(F.col("missing"), "MISSING").otherwise("OPEN")
    return found.join(missing, "id", "left").select(
        F.col("id").alias("job_master_id"), "process_code", "current_state", cause.alias("cause"), "waiting", "depth")


def root_blockers(spark: SparkSession, source: str) -> DataFrame:
    """Trace all unfinished work back to the masters to finish first."""
    return unfinished_roots(table(spark, source, "job_masters"))
