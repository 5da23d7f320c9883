"""Mix overlapping sources to target weights by min-cost flow.

Documents that belong to the same set of sources are interchangeable for the
mix, so they are first summed up by that set. A small flow network then
decides how many words each set gives to each source: a word may be repeated
up to three times, and each repetition costs more than the one before, so
text is repeated only where a source runs short. Documents are then drawn in
a seeded order until their set has given its words.

Only the sums by set of sources reach the driver, never documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxqueue.llm import arrays

WEIGHTS = (5.0, 2.0, 1.0)
"""Weights of the sources in order of name, repeating."""

REPEAT_COSTS = (0.0, 1.0, 3.0)
"""Cost of the first, second and third use of a word; it is never used more often."""

BUCKETS = 4096
"""Parts of a set of documents in its seeded order; only the part at the boundary is sorted."""

SEED = 17


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the number of words in place of the last column, the text."""
    for batch in batches:
        for first, end, texts in arrays.slices(batch.column(batch.num_columns - 1)):
            begins, _ = texts.words()
            part = batch.slice(first, end - first)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(arrays.counts_by(texts.owner(begins), len(texts)))],
                names=[*batch.schema.names[:-1], "size"])


def targets(sizes: Sequence[float], weights: Sequence[float], most: float = len(REPEAT_COSTS)) -> list[float]:
    """Share the sum of ``sizes`` by weight; what exceeds ``most`` times a size is shared again."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        whole = sum(weights[k] for k in open_)
        full = {k for k in open_ if left * weights[k] / whole > most * sizes[k]}
        for k in full or open_:
            out[k] = most * sizes[k] if full else left * weights[k] / whole
        if not full:
            break
        left -= sum(out[k] for k in full)
        open_ -= full
    return out


def route(supply: Sequence[float], members: Sequence[Sequence[int]], quota: Sequence[float],
          costs: Sequence[float] = REPEAT_COSTS) -> list[list[float]]:
    """Words that each set of documents gives to each source, at the least cost of repetition.

    ``supply`` has the words of each set and ``members`` its sources. Flow is
    sent along the cheapest path that is left until all quotas are met or
    nothing more can be sent.
    """
    n, m = len(supply), len(quota)
    start, end = n + m, n + m + 1
    heads: list[int] = []
    room: list[float] = []
    price: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + m + 2)]

    def arc(a: int, b: int, capacity: float, cost: float) -> int:
        for node, head, space, p in ((a, b, capacity, cost), (b, a, 0.0, -cost)):
            out[node].append(len(heads))
            heads.append(head)
            room.append(space)
            price.append(p)
        return len(heads) - 2

    for k, words in enumerate(supply):
        for cost in costs:
            arc(start, k, words, cost)
    between = [{s: arc(k, n + s, math.inf, 0.0) for s in set(own)} for k, own in enumerate(members)]
    for s, words in enumerate(quota):
        arc(n + s, end, words, 0.0)
    least = 1e-9 * max(1.0, sum(quota))
    while True:
        distance, via, queue = {start: 0.0}, {}, [start]
        for node in queue:  # grows while cheaper paths are found
            for e in out[node]:
                there = distance[node] + price[e]
                if room[e] > least and there < distance.get(heads[e], math.inf) - 1e-12:
                    distance[heads[e]], via[heads[e]] = there, e
                    queue.append(heads[e])
        if end not in distance:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = heads[via[node] ^ 1]
        sent = min(room[e] for e in path)
        for e in path:
            room[e] -= sent
            room[e ^ 1] += sent
    return [[room[own[s] ^ 1] if s in own else 0.0 for s in range(m)] for own in between]


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """Decide how many times each document enters the mix.

    ``sized`` has doc_id, sources (an array of source names, null being a
    source of its own) and size in words. Returns its rows with ``source_size``
    and ``target`` of the document's first source by name, and ``times``, the
    number of times that the mix takes the document (0 to 3). A null or empty
    array counts as the null source. Equal inputs give equal mixes.
    """
    sources = F.array_sort(F.array_distinct("sources"))
    sources = F.when(F.size("sources") > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    sized = sized.select("doc_id", sources.alias("sources"), "size").withColumn("own", F.to_json("sources")).checkpoint()
    sums = sized.groupBy("own").agg(F.first("sources").alias("sources"), F.sum("size").alias("words")).collect()
    sets = [(tuple(x.sources), x.words or 0, x.own) for x in sums]
    if not sets:
        return sized.selectExpr("doc_id", "sources", "size", "0L source_size", "0D target", "0 times")
    key = lambda x: (x is None, (x or "").encode("utf-32-be"))
    names = sorted({x for own, _, _ in sets for x in own}, key=key)
    sets.sort(key=lambda x: [key(name) for name in x[0]])
    whole = [sum(words for own, words, _ in sets if name in own) for name in names]
    # Text in several sources counts once in the mix.
    quota = targets(whole, [weights[k % len(weights)] for k in range(len(names))])
    given = route([words for _, words, _ in sets], [[names.index(x) for x in own] for own, _, _ in sets], quota)
    rows = []
    for (own, words, label), sent in zip(sets, given, strict=True):
        first = names.index(min(own, key=key))
        wanted = min(sum(sent), len(REPEAT_COSTS) * words)
        times = int(wanted // words) if words else 0
        rows.append((label, int(whole[first]), float(quota[first]), times, float(wanted - times * words)))
    plan = sized.sparkSession.createDataFrame(rows, "own string, source_size long, target double, base int, more double")

    # Draw documents for the part of a repetition: whole buckets first, then those before the boundary.
    sized = sized.withColumn("place", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.pmod("place", F.lit(BUCKETS)))
    before = Window.partitionBy("own").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = sized.groupBy("own", "bucket").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(before), F.lit(0))).join(F.broadcast(plan), "own")
    near = sized.join(buckets, ["own", "bucket"]).withColumn(
        "state", F.expr("CASE WHEN before + words <= more THEN 1 WHEN before >= more THEN 0 END"))
    inner = Window.partitionBy("own", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = near.where("state IS NULL").withColumn("state", (F.col("before") + F.sum("size").over(inner) <= F.col("more")).cast("int"))
    drawn = near.where("state IS NOT NULL").unionByName(edge).select(
        "doc_id", "sources", "own", "size", "source_size", "target", "base", "more", "state").checkpoint()

    # One more document, the one whose size is nearest to what is still missing, if it brings the mix nearer.
    gaps = drawn.groupBy("own").agg((F.first("more") - F.sum(F.col("size") * F.col("state"))).alias("gap"))
    off = F.abs(F.col("gap") - F.col("size"))
    filled = drawn.where("state = 0 AND size > 0").join(F.broadcast(gaps), "own").where(off < F.col("gap")).groupBy("own").agg(
        F.min(F.struct(off.alias("off"), "doc_id")).alias("best")).select("own", F.col("best.doc_id").alias("extra"))
    chosen = F.coalesce(F.col("doc_id") == F.col("extra"), F.lit(False))
    return drawn.join(F.broadcast(filled), "own", "left").select(
        "doc_id", "sources", "size", "source_size", "target", (F.col("base") + F.col("state") + chosen.cast("int")).alias("times"))


def sized_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, sources, size) of documents that each have one source."""
    return documents.select("doc_id", F.array("source").alias("sources"), "text").mapInArrow(
        word_counts, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, sources array<string>, size long")


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, to meet the sources' targets."""
    mixed = mix_sources(sized_documents(spark.read.parquet(f"{table_dir}/documents.parquet")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times")
