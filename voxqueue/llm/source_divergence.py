"""Audit how far apart the sources of each language are in their choice of words.

Words are shuffled as 64-bit digests; their text comes last, and only for the
words that are reported. A second pass over the documents finds the least and
the greatest text behind each digest that matters. Where these differ, two words
share the digest, and a third pass counts them apart, so counts are exact.

A group is a language and a source. Its share of a word is smoothed and held as
an integer, in parts of a billion, so that results do not depend on the order in
which anything is added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxqueue.llm import arrays

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000

SLICE_BYTES = 8 << 20
"""Bytes of text whose words are counted together before anything is shuffled."""
FILTER_BITS = 24
"""Low bits of a digest by which a pass over the documents tells the words it is asked for: 2 MB, however many these are."""
BLOCK_TERMS, STRIP_SOURCES = 256, 256
"""Sources are compared in tiles of so many words of about so many sources."""

# Letters of any script: everything but ASCII controls, digits and marks. Only A to Z change case.
_LETTER = np.ones(256, bool)
_LETTER[:0x41] = _LETTER[0x5B:0x61] = _LETTER[0x7B:0x80] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32

KEY = ["lang", "digest", "own"]
"""``own`` is empty, or the word itself if it shares its digest with another word."""

Batches = Iterator[pa.RecordBatch]


def _terms(batch: pa.RecordBatch, bits: int) -> Iterator[tuple[list[tuple[str, str]], arrays.Texts, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of a batch: groups of its rows, texts, and begin, end and digest of every word."""
    for first, end, texts in arrays.slices(batch.column(2), SLICE_BYTES):
        texts = arrays.Texts(_LOWER[texts.data], texts.bounds)
        begins, ends = texts.runs(_LETTER[texts.data])
        digests = texts.hashes(begins, ends) >> np.uint64(64 - bits)
        groups = list(zip(*(batch.column(k).slice(first, end - first).to_pylist() for k in (0, 1)), strict=True))
        yield groups, texts, begins, ends, digests


def _counts(batches: Batches, bits: int) -> Batches:
    """Occurrences and documents of each digest in each group."""
    for batch in batches:
        for rows, texts, begins, _, digests in _terms(batch, bits):
            if not len(digests):
                continue
            groups = sorted(set(rows))
            number = {x: k for k, x in enumerate(groups)}
            group = np.array([number[x] for x in rows])
            order = np.argsort(digests, kind="stable")
            digests, owner = digests[order], texts.owner(begins)[order]
            new = np.concatenate([[True], digests[1:] != digests[:-1]])
            starts = np.flatnonzero(new | np.concatenate([[True], owner[1:] != owner[:-1]]))
            times = np.diff(np.append(starts, len(digests)))
            key = np.cumsum(new)[starts] * len(groups) + group[owner[starts]]
            _, first, which = np.unique(key, return_index=True, return_inverse=True)
            names = [groups[k] for k in group[owner[starts[first]]]]
            yield pa.RecordBatch.from_arrays([
                pa.array([x[0] for x in names], pa.string()), pa.array([x[1] for x in names], pa.string()),
                pa.array(digests[starts[first]].view(np.int64)),
                pa.array(np.bincount(which, times).astype(np.int64)), pa.array(np.bincount(which)),
            ], names=["lang", "source", "digest", "n", "documents"])


def _same_bytes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, models: np.ndarray) -> np.ndarray:
    """Which words equal the word at the place in ``models``, byte by byte."""
    sizes = ends - begins
    same = sizes == sizes[models]
    sizes = np.where(same, sizes, 0)
    stops = np.cumsum(sizes)
    step = np.arange(stops[-1] if len(stops) else 0) - np.repeat(stops - sizes, sizes)
    differs = data[np.repeat(begins, sizes) + step] != data[np.repeat(begins[models], sizes) + step]
    same[np.repeat(np.arange(len(sizes)), sizes)[differs]] = False
    return same


def _asked(wanted: np.ndarray, digests: np.ndarray) -> np.ndarray:
    low = digests & np.uint64((1 << FILTER_BITS) - 1)
    return (wanted[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _names(batches: Batches, bits: int, wanted: np.ndarray) -> Batches:
    """Every text behind each wanted digest."""
    for batch in batches:
        for _, texts, begins, ends, digests in _terms(batch, bits):
            asked = _asked(wanted, digests)
            begins, ends, digests = begins[asked], ends[asked], digests[asked]
            _, first, which = np.unique(digests, return_index=True, return_inverse=True)
            others = np.flatnonzero(~_same_bytes(texts.data, begins, ends, first[which])) if len(which) else []
            data = texts.data.tobytes()
            found = sorted({(int(digests[k].view(np.int64)), data[begins[k]:ends[k]].decode()) for k in (*first, *others)})
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.string())],
                                             names=["digest", "term"])


def _counts_by_text(batches: Batches, bits: int, wanted: np.ndarray) -> Batches:
    """As ``_counts``, for wanted digests, with a row for each text."""
    for batch in batches:
        for rows, texts, begins, ends, digests in _terms(batch, bits):
            data, times, documents = texts.data.tobytes(), Counter(), Counter()
            asked = np.flatnonzero(_asked(wanted, digests))
            last: dict[tuple, int] = {}
            for k, row in zip(asked, texts.owner(begins[asked]), strict=True):
                key = (*rows[row], int(digests[k].view(np.int64)), data[begins[k]:ends[k]].decode())
                times[key] += 1
                documents[key] += last.get(key) != row
                last[key] = row
            columns = list(zip(*times, strict=True)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays([
                pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string()),
                pa.array(times.values(), pa.int64()), pa.array([documents[x] for x in times], pa.int64()),
            ], names=["lang", "source", "digest", "own", "n", "documents"])


def _filter(digests: DataFrame) -> np.ndarray:
    """Marks the low bits of all digests; gathered as bitmaps of a fixed size in all."""
    low = F.col("digest").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    found = digests.groupBy(F.bitmap_bucket_number(low).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bits")).collect()
    marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for x in found:
        marks[(x["at"] - 1) * 4096:x["at"] * 4096] = np.frombuffer(x["bits"], np.uint8)
    return marks


def _kept(counts: DataFrame, least: int) -> DataFrame:
    """Sum up counts; keep words of enough documents of the language, with their ``total`` there.

    Dealt by word, which holds at most one row for each source, so one shuffle serves both sums.
    """
    word = Window.partitionBy(*KEY)
    return (counts.repartition(*KEY).groupBy(*KEY, "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .withColumn("documents", F.sum("documents").over(word)).withColumn("total", F.sum("n").over(word))
            .where(F.col("documents") >= least).drop("documents"))


def term_counts(documents: DataFrame, least: int = LEAST_DOCUMENTS, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Counts per word and group of the words in at least ``least`` documents of a language, and the words' texts.

    The first frame has ``lang, source, digest, own, n, total``, the second ``digest, term``.
    """
    def scan(function: Callable, schema: str, **options: object) -> DataFrame:
        return documents.select("lang", "source", "text").mapInArrow(partial(function, bits=digest_bits, **options), schema)

    kept = _kept(scan(_counts, "lang string, source string, digest long, n long, documents long").withColumn("own", F.lit("")), least).checkpoint()
    names = (scan(_names, "digest long, term string", wanted=_filter(kept)).groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
             .join(kept.select("digest").distinct(), "digest", "left_semi").checkpoint())
    shared = names.where("term != last").select("digest")
    wanted = _filter(shared)
    if wanted.any():
        apart = scan(_counts_by_text, "lang string, source string, digest long, own string, n long, documents long", wanted=wanted)
        kept = kept.join(shared, "digest", "left_anti").unionByName(_kept(apart.join(shared, "digest", "left_semi"), least)).checkpoint()
    return kept, names.select("digest", "term")


def _share(n: Column, all_n: Column, terms: Column) -> Column:
    """A smoothed share in parts of a billion, rounded down, plus one."""
    above = (n.cast("decimal(20,0)") + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    below = all_n.cast("decimal(20,0)") + terms * SMOOTHING
    return F.call_function("div", above, below) + 1


def _tile_distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences over the words of one tile, for each two of its sources, in both orders.

    Rows without a digest name the sources and the share of a word that they lack.
    """
    sources = rows[rows["digest"].isna()].drop_duplicates("source").sort_values("source").reset_index(drop=True)
    rows = rows[rows["digest"].notna()]
    which = pd.Series(sources.index, index=sources["source"])
    terms = rows.groupby(["digest", "own"]).ngroup().to_numpy()
    shares = np.repeat(sources["share"].to_numpy(np.int64)[:, None], terms.max() + 1 if len(terms) else 0, axis=1)
    shares[which[rows["source"]].to_numpy(), terms] = rows["share"].to_numpy(np.int64)
    strip = sources["strip"].to_numpy()
    low, high = (int(sources[x].iloc[0]) for x in ("low", "high"))
    out = []
    for k, source in enumerate(sources["source"]):
        others = np.flatnonzero((strip == (high if strip[k] == low else low)) & (np.arange(len(strip)) != k))
        out.append(pd.DataFrame({"source": source, "item": sources["source"].to_numpy()[others], "value": np.abs(shares[others] - shares[k]).sum(axis=1)}))
    return pd.concat(out).assign(lang=sources["lang"].iloc[0])[["lang", "source", "item", "value"]]


def divergences(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """How far each group is from the other sources of its language, and the words it prefers.

    ``documents`` has text, lang and source; nulls count as ''. Returns ``lang,
    source, part, item, value, rank``. Part ``pair`` has a row for each other
    source of the language with the summed difference of shares (0 where the
    language keeps no word). Part ``term`` has the ``top`` words whose share is
    furthest above that of the language. Ties are ranked by item. Repeated rows
    count as often as they occur; without any row the result is empty.
    """
    documents = documents.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("text", "lang", "source")))
    counts, names = term_counts(documents, least, digest_bits)
    words = counts.groupBy(*KEY).agg(F.first("total").alias("total")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_n"))
    sources = documents.select("lang", "source").distinct()
    sizes = (sources.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("group_n")), ["lang", "source"], "left")
             .join(sources.groupBy("lang").agg(F.count("*").alias("sources")), "lang").join(words, "lang", "left")
             .fillna(0, ["group_n", "terms", "lang_n"])
             .withColumn("blocks", F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)))
             .withColumn("strips", F.ceil(F.col("sources") / STRIP_SOURCES)).checkpoint())
    share = _share(F.col("n"), F.col("group_n"), F.col("terms"))
    shares = counts.join(sizes, ["lang", "source"]).withColumn("share", share)

    absent = sizes.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(None).cast("long").alias("digest"), F.lit("").alias("own"), F.lit(0).alias("n"))
    absent = absent.withColumn("share", F.when(F.col("terms") > 0, share).otherwise(0))
    strip = F.pmod(F.xxhash64("source"), "strips")
    columns = ["lang", "source", "digest", "own", "share", "block", "strips"]
    tiles = (shares.withColumn("block", F.pmod("digest", "blocks")).select(columns).unionByName(absent.select(columns))
             .withColumn("strip", strip).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
             .withColumn("low", F.least("strip", "other")).withColumn("high", F.greatest("strip", "other")))
    pairs = (tiles.groupBy("lang", "low", "high", "block").applyInPandas(_tile_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    above = shares.withColumn("value", F.col("share") - _share(F.col("total"), F.col("lang_n"), F.col("terms"))).where("value > 0")
    group = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # Words that tie for the last place all stay until their texts can decide.
    first = above.withColumn("place", F.rank().over(group)).where(F.col("place") <= top)
    named = first.join(names, "digest", "left").withColumn("item", F.when(F.col("own") == "", F.col("term")).otherwise(F.col("own")))

    rank = F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank")
    terms = named.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank).where(F.col("rank") <= top)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank).unionByName(terms)


def source_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return divergences(spark.read.parquet(f"{table_dir}/documents.parquet"))


# Reference SQL (DuckDB dialect): the same report from counts of the words themselves.

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (
  SELECT d, lang, source,
         unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 30),
langs AS (SELECT lang, count(*) AS v, sum(n) AS all_n FROM kept GROUP BY ALL),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, source, coalesce(sum(n), 0) AS all_n FROM sources LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, coalesce(c.n, 0) AS n, 1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 5) // (s.all_n + 5 * v) AS p,
         1 + 1000000000::HUGEINT * (k.n + 5) // (l.all_n + 5 * v) AS q
  FROM sizes s JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN counts c USING (lang, source, term)),
pairs AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
items AS (SELECT * FROM pairs UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
