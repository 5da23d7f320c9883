"""Pack documents into as few training sequences as possible.

A document's token ids end with a separator id. Documents longer than a
sequence are cut into pieces; only the first piece may be shorter than one.
Full pieces are sequences of their own. The others are dealt to groups of a
few thousand, and each group is packed by a grouping genetic algorithm:

* an individual is a packing; it is better the fuller its full bins are;
* a crossover injects whole well-filled bins of one parent into the other,
  removes the bins that then hold a piece twice, and puts the pieces that
  they held besides into the tightest gaps, longest first;
* each group is evolved on several islands with seeds of their own. After
  the first epoch every island's best packing moves on to the next island,
  where the second epoch crosses it with the local one.

Groups run in parallel, and none is larger than GROUP_PIECES or so.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import arrays, tokens

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_PIECES = 4096
ISLANDS = 2
POPULATION = 4
CROSSOVERS = 12
WELL_FILLED = 0.995
LEAST_FILLED = 0.9

Bins = list[list[int]]


class Packing:
    """Bins of pieces, with the gaps that are left in them."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.bins: Bins = []
        self._gaps: dict[int, list[int]] = {}
        self._open = 0  # bit g is set if a bin has a gap of g

    def _offer(self, at: int, gap: int) -> None:
        if gap:
            self._gaps.setdefault(gap, []).append(at)
            self._open |= 1 << gap

    def add(self, pieces: list[int]) -> None:
        """Add a bin as it is."""
        self.bins.append(pieces)
        self._offer(len(self.bins) - 1, self.capacity - sum(self.sizes[x] for x in pieces))

    def fit(self, piece: int) -> None:
        """Put a piece into the bin with the smallest gap that holds it."""
        size = self.sizes[piece]
        wide = self._open >> size
        if not wide:
            self.add([piece])
            return
        gap = size + (wide & -wide).bit_length() - 1
        own = self._gaps[gap]
        at = own.pop()
        if not own:
            self._open ^= 1 << gap
        self.bins[at].append(piece)
        self._offer(at, gap - size)


def _fitness(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first; among equals, uneven filling leaves more room for the next step."""
    return -len(bins), sum((sum(sizes[x] for x in own) / capacity) ** 2 for own in bins)


def _packed(order: list[int], sizes: list[int], capacity: int) -> Bins:
    packing = Packing(sizes, capacity)
    for piece in order:
        packing.fit(piece)
    return packing.bins


def crossed(a: Bins, b: Bins, sizes: list[int], capacity: int, rng: random.Random) -> Bins:
    """Inject well-filled bins of ``b`` into ``a``."""
    full = [own for own in b if sum(sizes[x] for x in own) >= WELL_FILLED * capacity]
    taken = [own for own in full if rng.random() < 0.5] or full[:1]
    inside = {x for own in taken for x in own}
    packing, displaced = Packing(sizes, capacity), []
    for own in taken:
        packing.add(list(own))
    for own in a:  # its emptiest bins are opened too, so that their pieces can close gaps
        if inside.isdisjoint(own) and sum(sizes[x] for x in own) >= LEAST_FILLED * capacity:
            packing.add(list(own))
        else:
            displaced.extend(x for x in own if x not in inside)
    for piece in sorted(displaced, key=lambda x: -sizes[x]):
        packing.fit(piece)
    return packing.bins


def evolve(sizes: list[int], parents: list[Bins], capacity: int, seed: int) -> Bins:
    """The best packing after some crossovers; ends early once no packing can be better."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    population = list(parents)
    falling = sorted(range(len(sizes)), key=lambda x: -sizes[x])
    while len(population) < POPULATION and not any(len(x) == least for x in population):
        jitter = [sizes[x] * (1 + 0.1 * len(population) * rng.random()) for x in range(len(sizes))]
        order = sorted(falling, key=lambda x: -jitter[x]) if population or seed % ISLANDS else falling
        population.append(_packed(order, sizes, capacity))
    ranked = sorted(((_fitness(x, sizes, capacity), x) for x in population), key=lambda x: x[0], reverse=True)
    for _ in range(CROSSOVERS):
        if -ranked[0][0][0] == least or len(ranked) < 2:
            break
        a, b = rng.sample(ranked, 2)
        child = crossed(a[1], b[1], sizes, capacity, rng)
        ranked.append((_fitness(child, sizes, capacity), child))
        ranked.sort(key=lambda x: x[0], reverse=True)
        ranked.pop()
    return ranked[0][1]


def _island(capacity: int, epoch: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Evolve one group on one island, from the packings that came to it."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own, island = int(rows["own"].iloc[0]), int(rows["island"].iloc[0])
        rows = rows.sort_values(["came_from", "row"])
        first = rows[rows["came_from"] == rows["came_from"].iloc[0]]
        sizes = first["length"].tolist()
        parents = []
        if epoch:
            for _, packing in rows.groupby("came_from", sort=True):
                bins: Bins = [[] for _ in range(int(packing["bin"].max()) + 1)]
                for piece, at in enumerate(packing["bin"].tolist()):
                    bins[at].append(piece)
                parents.append(bins)
        best = evolve(sizes, parents, capacity, 1000 * own + 10 * epoch + island)
        at, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
        for k, pieces in enumerate(best):
            end = 0
            for x in pieces:
                at[x], offset[x] = k, end
                end += sizes[x]
        return pd.DataFrame({"own": own, "island": island, "row": first["row"].to_numpy(), "length": sizes,
                             "bin": at, "offset": offset, "bins": len(best)})
    return run


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` from 1 to ``capacity``; all its columns and
    rows stay, equal rows are packed one by one. Sequences have no gaps
    before their end. The ids are any distinct numbers.
    """
    pieces = pieces.drop("sequence_id", "offset", "row").checkpoint().withColumn("row", F.monotonically_increasing_id())
    full = pieces.where(F.col("length") >= capacity).withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")})
    rest = pieces.where(F.col("length") < capacity)
    groups = max(1, round(rest.count() / GROUP_PIECES))
    dealt = rest.select(F.pmod(F.xxhash64("row"), F.lit(groups)).alias("own"), "row", "length",
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ISLANDS - 1).cast("long"))).alias("island"))
    schema = "own long, island long, row long, length long, bin long, offset long, bins long"
    start = dealt.withColumns({"came_from": F.col("island"), "bin": F.lit(0).cast("long")})
    first = start.groupBy("own", "island").applyInPandas(_island(capacity, 0), schema)
    moved = first.select("own", "row", "length", "bin", F.col("island").alias("came_from"),
                         F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island"))
    second = moved.groupBy("own", "island").applyInPandas(_island(capacity, 1), schema).checkpoint()
    best = second.groupBy("own").agg(F.min(F.struct("bins", "island")).alias("best")).select("own", F.col("best.island").alias("island"))
    placed = second.join(best, ["own", "island"]).select(
        "row", (F.col("own") * (1 << 20) + F.col("bin")).alias("sequence_id"), "offset")
    return full.unionByName(rest.join(placed, "row")).drop("row")


def _cut(folder: str | None, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(folder)
        for batch in batches:
            for first, end, texts in arrays.slices(batch.column(1)):
                ids, sizes = encoder.encode(texts)
                docs, rows, flat, done = batch.column(0).slice(first, end - first), [], [], 0
                for k, size in enumerate(sizes.tolist()):
                    own = np.append(ids[done:done + size], np.uint32(SEPARATOR)).astype("<u4")
                    done += size
                    begin, piece = 0, 0
                    while begin < len(own):
                        stop = begin + ((len(own) - begin - 1) % capacity + 1 if piece == 0 else capacity)
                        rows.append((k, piece, begin, stop - begin, zlib.crc32(own[begin:stop])))
                        flat.append(own[begin:stop])
                        begin, piece = stop, piece + 1
                columns = [np.array(x, np.int64) for x in zip(*rows, strict=True)]
                out = [docs.take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])]
                if with_ids:
                    bounds = np.concatenate([[0], np.cumsum(columns[3])]).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(flat).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(out, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(out)])
    return run


def cut_documents(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS,
                  with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those that are longer than a sequence.

    Returns (doc_id, piece, start, length, ids_crc32) for each piece, and its
    token ids if asked for. A null text counts as empty and is one piece that
    holds only the separator. ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(_cut(tokenizer_dir, capacity, with_ids), schema)


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    pieces = cut_documents(spark.read.parquet(f"{table_dir}/documents.parquet"))
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
