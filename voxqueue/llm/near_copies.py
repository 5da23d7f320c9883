"""Find near copies of documents by ordered minimum hashes and alignment.

Every text is cut into shingles of five words, and equal shingles within a
text are numbered, so that a shingle and its number occur once. A sketch is
the pair of shingles with the two smallest hashes, in the order in which
they stand in the text. Two texts share a sketch with a probability of about
the square of their similarity, and not if the shared parts changed places.

1. Texts that are equal byte for byte are one text from here on.
2. Texts that share a sketch form a bucket. Each text of a bucket is paired
   with one leader of the bucket only, so a bucket of n texts gives n - 1
   pairs. The leader is the text that shares most with others, which in a
   family of edited copies is the one nearest to all.
3. Each pair is verified by a banded alignment of its shingles.
4. Linked texts form a class. Buckets that still hold several classes are
   searched whole: all texts of different classes there that may be similar
   are verified too, so no link between classes is lost.

A family of copies thus costs a few comparisons per text, however large it is.
The whole search compares short signatures, in cells of bounded size, and
passes on just the pairs whose estimated similarity is near the threshold.

Similarity is the number of aligned shingles over those of both texts
together, so 0.8 means the same as for sets of shingles where text was
replaced, added or removed in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import arrays
from voxqueue.llm.components import connected

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 12
"""A pair of texts with similarity 0.8 shares none of 12 with a chance of 5 in a million."""

BINS = 256
"""Bytes of a signature: shingles are dealt to bins by their hashes, and each bin keeps a byte of its least."""

DEVIATIONS = 4
"""A pair is passed over if its estimate is so many standard deviations too low: 3 in 100,000 at the threshold."""

CELL_TEXTS = 2048
"""Texts of a bucket that one cell compares with as many others."""

STRIP_TEXTS = 32
"""Texts that are compared with the others of their cell at once."""

PAIRS_PER_TASK = 500
"""Members of one leader that are aligned in one group, so that no leader makes a long task."""

_POSITION = np.uint64((1 << 24) - 1)
_NONE = np.uint64((1 << 64) - 1)


def shingles(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each shingle and its text, in order.

    A text of fewer than five words has one shingle of all its words, a text
    without words has none.
    """
    begins, ends = texts.words()
    words, owner = texts.hashes(begins, ends), texts.owner(begins)
    n_words = arrays.counts_by(owner, len(texts))
    first = np.cumsum(n_words) - n_words
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    value = np.zeros(len(words), np.uint64)
    place = np.arange(len(words)) - first[owner] if len(words) else np.zeros(0, np.int64)
    for k in range(SHINGLE_WORDS):
        inside = place + k < n_words[owner]
        value = value * np.uint64(0x9FB21C651E98DF25) + np.where(inside, padded[k:k + len(words)], np.uint64(k))
    whole = (place + SHINGLE_WORDS <= n_words[owner]) | (place == 0)
    return arrays.mix(value[whole]), owner[whole]


def sketches(texts: arrays.Texts, count: int = SKETCHES) -> tuple[list[list[int]], np.ndarray]:
    """The sketches of each text, as signed 64-bit integers, and the signature of each."""
    value, owner = shingles(texts)
    sizes = arrays.counts_by(owner, len(texts))
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    if not len(filled):
        return [[] for _ in range(len(texts))], np.zeros((len(texts), BINS), np.uint8)
    order = np.lexsort((value, owner))  # equal shingles stay in the order of the text
    same = np.zeros(len(value), np.int64)
    same[1:] = (value[order][1:] == value[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    run = np.arange(len(value)) - np.maximum.accumulate(np.where(same == 0, np.arange(len(value)), 0))
    number = np.empty(len(value), np.uint64)
    number[order] = run
    labelled = arrays.mix(value + number * np.uint64(0xC2B2AE3D27D4EB4F))
    place = np.arange(len(value)) - np.repeat(starts, sizes[filled])
    low = place.astype(np.uint64) & _POSITION
    found = np.empty((len(filled), count), np.uint64)
    for k in range(count):
        hashed = labelled * np.uint64(2 * k * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15 & (1 << 64) - 1 | 1)
        hashed ^= hashed >> np.uint64(32)
        hashed = (hashed & ~_POSITION) | low
        least = np.minimum.reduceat(hashed, starts)
        one = starts + (least & _POSITION).astype(np.int64)
        hashed[one] = _NONE
        least = np.minimum.reduceat(hashed, starts)
        two = np.where(least == _NONE, one, starts + (least & _POSITION).astype(np.int64))
        early, late = np.minimum(one, two), np.maximum(one, two)
        found[:, k] = arrays.mix(labelled[early] * np.uint64(3) + labelled[late] + np.uint64(k))
    out: list[list[int]] = [[] for _ in range(len(texts))]
    for at, row in zip(filled, found.view(np.int64).tolist(), strict=True):
        out[at] = row
    return out, _signatures(labelled, owner, len(texts))


def _signatures(labelled: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """One row of bins for each of n texts; 0 marks an empty bin."""
    least = np.full(n * BINS, _NONE)
    np.minimum.at(least, owner * BINS + (labelled % np.uint64(BINS)).astype(np.int64), labelled)
    kept = (arrays.mix(least) % np.uint64(255)).astype(np.uint8) + np.uint8(1)
    return np.where(least == _NONE, np.uint8(0), kept).reshape(n, BINS)


def _may_be_similar(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Whether the signatures in the rows of ``a`` and ``b`` allow for a similarity of ``least``."""
    used = np.count_nonzero(a | b, axis=1)
    equal = np.count_nonzero((a == b) & (a > 0), axis=1)
    # The fuller the bins, the more shingles both texts have, and the fewer of them the signatures saw.
    free = np.maximum(1 - used / BINS, 1e-9)
    unseen = 1 + used / np.minimum(BINS * np.log(free), -1e-9)
    spread = np.sqrt(least * (1 - least) * used * np.clip(unseen, 0, 1))
    return equal >= least * used - DEVIATIONS * spread - 1  # In short texts two shingles in one bin count for a lot.


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, texts in arrays.slices(batch.column(1)):
            found, signatures = sketches(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), batch.column(2).slice(first, end - first),
                 pa.array(found, pa.list_(pa.int64())), pa.array([x.tobytes() for x in signatures], pa.binary())],
                names=["doc_id", "digest", "sketches", "signature"])


def aligned(a: list[int], b: list[int], band: int) -> int:
    """Length of the longest common subsequence within a band of the diagonal.

    Works on a whole row of the alignment at a time, held in the bits of one
    integer. Equal beginnings and ends are cut off first.
    """
    first = 0
    while first < len(a) and first < len(b) and a[first] == b[first]:
        first += 1
    last = 0
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    a, b = a[first:len(a) - last], b[first:len(b) - last]
    if not a or not b:
        return first + last
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    everything = (1 << len(b)) - 1
    window = (1 << 2 * band + 1) - 1
    row = everything
    for i, x in enumerate(a):
        match = places.get(x)
        if match:
            match &= window << i - band if i >= band else window >> band - i
            both = row & match
            row = (row + both | row - both) & everything
    return first + last + len(b) - row.bit_count()


def similarity(a: list[int], b: list[int], least: float = SIMILARITY) -> float:
    """Aligned shingles over those of both texts together; 0 if surely below ``least``."""
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    needed = total * least / (1 + least)
    distinct = set(a)
    if len(distinct.intersection(b)) + len(a) - len(distinct) < needed:
        return 0.0
    # More shingles than these outside the alignment would push the pair below the threshold.
    band = int(total - 2 * needed) + 1
    match = aligned(a, b, band)
    return match / (total - match)


def _as_shingles(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return shingles(arrays.Texts(data, np.array([0, len(data)])))[0].tolist()


def _verify(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, []
        for batch in batches:
            found = []
            for lead, member, text in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if member is None:
                    leader, own = lead, _as_shingles(text)
                elif lead == leader:
                    likeness = similarity(own, _as_shingles(text), least)
                    if likeness >= least:
                        found.append((lead, member, likeness))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["a", "b", "similarity"])
    return run


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each text of a bucket with its leader, the one of most ``weight``."""
    leaders = members.groupBy("sketch").agg(F.max(F.struct("weight", F.xxhash64("sketch", "id"), "id")).alias("top"))
    return (members.join(leaders.select("sketch", F.col("top.id").alias("leader")), "sketch").where("id <> leader")
            .groupBy(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).agg(F.min("leader").alias("leader")))


def _cell_pairs(bucket: int, left: list[np.ndarray], right: list[np.ndarray] | None, least: float) -> np.ndarray:
    """Pairs of ids, of different classes, that may be similar.

    Compares ``left`` with ``right``, or with itself. A pair that meets in
    several buckets is found only in that of its first common sketch.
    """
    ids, roots, own, signatures = left
    other_ids, other_roots, others, other_signatures = right or left
    found = []
    for first in range(0, len(ids), STRIP_TEXTS):
        apart = roots[first:first + STRIP_TEXTS, None] != other_roots
        if right is None:
            apart = np.triu(apart, first + 1)
        a, b = np.nonzero(apart)
        a += first
        here = own[a, (own[a] == others[b]).argmax(axis=1)] == bucket
        a, b = a[here], b[here]
        likely = _may_be_similar(signatures[a], other_signatures[b], least)
        found.append(np.stack([ids[a[likely]], other_ids[b[likely]]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _search(least: float):
    """Rows (sketch, x, y, block, id, root, sketches, signature), sorted by cell, to pairs (a, b)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] | None = None

        def pairs(rows: list[np.ndarray], whole: bool) -> tuple[np.ndarray, list[np.ndarray]]:
            """The pairs of all complete cells, and the rows of the last one unless the input has ended."""
            cell = np.stack(rows[:3], axis=1)
            cuts = np.flatnonzero((cell[1:] != cell[:-1]).any(axis=1)) + 1
            cuts = np.concatenate([[0], cuts, [len(cell)] if whole else []]).astype(np.int64)
            found = [np.zeros((0, 2), np.int64)]
            for first, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                bucket, x, y = cell[first].tolist()
                texts = [column[first:end] for column in rows[4:]]
                if x == y:
                    found.append(_cell_pairs(bucket, texts, None, least))
                else:
                    early = rows[3][first:end] == x
                    found.append(_cell_pairs(bucket, [c[early] for c in texts], [c[~early] for c in texts], least))
            return np.concatenate(found), [column[cuts[-1]:] for column in rows]

        def batch_of(found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.min(axis=1)), pa.array(found.max(axis=1))], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                rows = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(6)]
                rows.append(batch.column(6).flatten().to_numpy().reshape(batch.num_rows, SKETCHES))
                rows.append(np.frombuffer(b"".join(batch.column(7).to_pylist()), np.uint8).reshape(batch.num_rows, BINS))
                if kept is not None:
                    rows = [np.concatenate(both) for both in zip(kept, rows, strict=True)]
                found, kept = pairs(rows, False)
                yield batch_of(found)
        if kept is not None:
            yield batch_of(pairs(kept, True)[0])
    return run


def _class_pairs(members: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """All pairs of texts of different classes that share a sketch and may be similar: (a, b, leader).

    ``members`` has (id, sketch, root). A bucket is cut into blocks, and every
    two blocks meet in one cell, so that no task holds a whole bucket.
    """
    mixed = (members.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
             .where("low <> high").select("sketch", F.ceil(F.col("n") / CELL_TEXTS).alias("blocks")))
    placed = (members.join(mixed, "sketch").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return (placed.join(sketched, "id")
            .select("sketch", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"), "block",
                    "id", "root", "sketches", "signature")
            .repartition("sketch", "x", "y").sortWithinPartitions("sketch", "x", "y")
            .mapInArrow(_search(least), "a long, b long").withColumn("leader", F.col("a")))


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs that hold under alignment: (a, b, similarity)."""
    pairs = pairs.select(
        "leader", F.when(F.col("a") == F.col("leader"), F.col("b")).otherwise(F.col("a")).alias("member"))
    groups = pairs.groupBy("leader").agg(F.ceil(F.count("*") / PAIRS_PER_TASK).alias("parts"))
    members = pairs.join(groups, "leader").withColumn("part", F.pmod(F.xxhash64("member"), F.col("parts")))
    wanted = members.select(F.col("member").alias("id"), "leader", "member", "part").unionByName(
        groups.select(F.col("leader").alias("id"), "leader", F.lit(None).cast("long").alias("member"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    return (wanted.join(texts, "id")
            .repartition("leader", "part").sortWithinPartitions("leader", "part", F.col("member").asc_nulls_first())
            .select("leader", "member", "text")
            .mapInArrow(_verify(least), "a long, b long, similarity double"))


def near_copies(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Return (doc_id, class_id, copy_of, n_links) for each document.

    ``class_id`` is the lowest doc_id of the class of near copies that holds
    the document; a document unlike all others is alone in its class.
    ``copy_of`` is the lowest doc_id with exactly the same text, and
    ``n_links`` the number of verified links of that text.

    A null text counts as empty, and texts without words are copies only of
    equal texts. Rows with a null doc_id are left out. A doc_id that repeats
    has as many rows in the result. Other columns are ignored.
    """
    documents = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = documents.select("doc_id", "text", F.unhex(F.md5(F.encode("text", "utf-8"))).alias("digest")).mapInArrow(
        _sketch_batches, "doc_id long, digest binary, sketches array<long>, signature binary").checkpoint()
    texts = sketched.groupBy("digest").agg(F.min("doc_id").alias("id"), F.first("sketches").alias("sketches"), F.first("signature").alias("signature"))
    entries = texts.select("id", F.explode("sketches").alias("sketch"))
    shared = entries.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    members = entries.join(shared, "sketch").checkpoint()
    # Only texts in a bucket are ever compared: one pass takes them out of the table.
    centre = members.groupBy("id").agg(F.sum("n").alias("weight")).checkpoint()
    compared = centre.select("id").join(documents.withColumnRenamed("doc_id", "id"), "id").select("id", "text").checkpoint()

    # First the text of each bucket that shares most with others leads it.
    links = _links(_leader_pairs(members.join(centre, "id")), compared, least).checkpoint()

    # Then all texts that still share a bucket with other classes look for links to those.
    classes = connected(links.select("a", "b"))
    rooted = members.join(classes, "id", "left").select("id", "sketch", F.coalesce("root", "id").alias("root"))
    pairs = _class_pairs(rooted, texts.select("id", "sketches", "signature"), least).checkpoint()
    links = links.unionByName(_links(pairs, compared, least)).checkpoint()
    classes = connected(links.select("a", "b"))

    first = texts.select("digest", F.col("id").alias("copy_of"))
    out = sketched.select("doc_id", "digest").join(first, "digest").drop("digest")
    degree = links.select(F.explode(F.array("a", "b")).alias("copy_of")).groupBy("copy_of").agg(F.count("*").alias("n_links"))
    return (out.join(classes.withColumnRenamed("id", "copy_of"), "copy_of", "left").join(degree, "copy_of", "left")
            .select("doc_id", F.coalesce("root", "copy_of").alias("class_id"), "copy_of",
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")))


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{table_dir}/documents.parquet"))
