"""Choose among ranked alternatives by how well their words follow each other.

A language's model counts which word follows which in transcripts that are
already stored. It can be large, so it is never sent whole to the tasks: each
reply lists the word pairs that its alternatives can form, and these are joined
to the counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxqueue import schemas
from voxqueue.operators.joins import growing
from voxqueue.operators.transcribe import CLIP_KEY

SPACES = r"[ \t\r\n]+"


def word_pairs(transcripts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count neighbouring words per language of ``transcripts`` (lang_code, stt_text).

    Returns ``lang_code, a, b, n_pair, n_first`` (how often b follows a, and
    any word does), and ``lang_code, vocabulary`` (distinct words).
    """
    words = transcripts.select("lang_code", F.filter(F.split("stt_text", SPACES), lambda x: x != "").alias("words"))
    vocabulary = (words.select("lang_code", F.explode("words").alias("word")).groupBy("lang_code")
                  .agg(F.count_distinct("word").alias("vocabulary")))
    neighbours = F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))
    pairs = (words.where(F.size("words") > 1).select("lang_code", F.inline(neighbours).alias("a", "b")).where("b IS NOT NULL")
             .groupBy("lang_code", "a", "b").agg(F.count("*").alias("n_pair")))
    firsts = pairs.groupBy("lang_code", "a").agg(F.sum("n_pair").alias("n_first"))
    return pairs.join(growing(firsts), ["lang_code", "a"]), vocabulary


def best_choice(results: list[list[str | None]], weight: Callable[[str, str], float]) -> tuple[list[int], float]:
    """The place of the chosen alternative of each result, and the score.

    For each word that a choice so far can end with, only the best choice is
    kept, since nothing else of it matters for what follows.
    """
    states: dict[str | None, tuple[float, tuple | None]] = {None: (0.0, None)}
    for alternatives in results:
        following: dict[str | None, tuple[float, tuple | None]] = {}
        for place, text in enumerate(alternatives):
            if text is None:
                continue
            words = [x for x in re.split(SPACES, text) if x]
            own = sum(weight(a, b) for a, b in zip(words, words[1:], strict=False)) - place
            for last, (score, chosen) in states.items():
                joint = weight(last, words[0]) if words and last is not None else 0.0
                end, value = words[-1] if words else last, score + own + joint
                if end not in following or value > following[end][0]:
                    following[end] = value, (place, chosen)
        states = following
    score, chosen = max(states.values(), key=lambda x: x[0])
    places = []
    while chosen is not None:
        place, chosen = chosen
        places.append(place)
    return places[::-1], score


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word pairs that any choice of a reply's alternatives can form."""
    for batch in batches:
        rows, firsts, seconds = [], [], []
        for row, results in enumerate(batch.column("results").to_pylist()):
            asked: set[tuple[str, str]] = set()

            def note(a: str, b: str, asked: set = asked) -> float:
                asked.add((a, b))
                return 0.0

            best_choice(results, note)
            rows += [row] * len(asked)
            firsts += [a for a, _ in asked]
            seconds += [b for _, b in asked]
        kept = batch.select([*CLIP_KEY, "lang_code"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(firsts, pa.string()), pa.array(seconds, pa.string())],
                                         names=[*CLIP_KEY, "lang_code", "a", "b"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        choices, texts, scores = [], [], []
        for results, weights in zip(batch.column("results").to_pylist(), batch.column("weights").to_pylist(), strict=True):
            known = {(x["a"], x["b"]): x["weight"] for x in weights or ()}
            places, score = best_choice(results, lambda a, b, known=known: known[a, b])
            choices.append(places)
            texts.append("".join(alternatives[k] for alternatives, k in zip(results, places, strict=True)))
            scores.append(round(score, 6) + 0.0)
        yield pa.RecordBatch.from_arrays(
            [*batch.select(CLIP_KEY).columns, pa.array(choices, pa.list_(pa.int32())), pa.array(texts, pa.string()), pa.array(scores, pa.float64())],
            names=[*CLIP_KEY, "choice", "stt_text", "score"])


def rescore(replies: DataFrame, transcripts: DataFrame) -> DataFrame:
    """The alternatives of each reply whose words follow each other best.

    ``replies`` has the clip key, ``lang_code`` and ``results``, each with a text
    that is not null; ``transcripts`` has ``lang_code, stt_text``. Each pair of
    neighbouring words adds the logarithm of how much likelier the second one is
    after the first than by chance, and each place below the first alternative
    costs 1. Without transcripts in the language only places count.
    """
    replies = replies.select(*CLIP_KEY, "lang_code", "results").checkpoint()
    pairs, vocabulary = word_pairs(transcripts)
    pairs = pairs.checkpoint()
    key = replies.select(*CLIP_KEY).schema
    clip = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in key.fields)
    asked = replies.mapInArrow(_possible_pairs, f"{clip}, lang_code string, a string, b string")
    # A first word is known even where this pair is not.
    firsts = pairs.groupBy("lang_code", "a").agg(F.first("n_first").alias("n_first"))
    counted = (asked.join(growing(pairs.drop("n_first")), ["lang_code", "a", "b"], "left")
               .join(growing(firsts), ["lang_code", "a"], "left")
               .join(vocabulary, "lang_code", "left").fillna(0, ["n_pair", "n_first", "vocabulary"]))
    weight = F.when(F.col("vocabulary") > 0, F.log(
        F.col("vocabulary") * (F.col("n_pair") + 1) / (F.col("n_first") + F.col("vocabulary")))).otherwise(0.0)
    weights = counted.groupBy(*CLIP_KEY).agg(F.collect_list(F.struct("a", "b", weight.alias("weight"))).alias("weights"))
    results = schemas.RESULTS.simpleString()
    return replies.join(growing(weights), CLIP_KEY, "left").select(*CLIP_KEY, F.col("results").cast(results), "weights").mapInArrow(
        _choose, f"{clip}, choice array<int>, stt_text string, score double")
