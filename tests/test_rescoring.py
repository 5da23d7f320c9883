"""Chosen alternatives against a search of all choices, with counts made word by word."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from voxqueue.functions.language import LANGUAGE_CODES
from voxqueue.operators import rescore
from voxqueue.plans import audits, rescoring, transcription


def plain_score(texts: list[str], places: tuple, transcripts: list[str]) -> float:
    """The score of one choice, from the transcripts of its language."""
    def words(text: str) -> list[str]:
        return [x for x in re.split("[ \t\r\n]+", text) if x]

    pairs = Counter(x for text in transcripts for x in itertools.pairwise(words(text)))
    firsts = Counter()
    for (a, _), n in pairs.items():
        firsts[a] += n
    vocabulary = len({x for text in transcripts for x in words(text)})
    said = [x for text in texts for x in words(text)]
    score = -sum(places)
    if vocabulary:
        score += sum(math.log(vocabulary * (pairs[x] + 1) / (firsts[x[0]] + vocabulary)) for x in itertools.pairwise(said))
    return score


def best_score(results: list, transcripts: list[str]) -> float:
    return max(plain_score([alts[k] for alts, k in zip(results, places, strict=True)], places, transcripts)
               for places in itertools.product(*([k for k, x in enumerate(alts) if x is not None] for alts in results)))


def test_choice_is_the_best_of_all(spark):
    rng = random.Random(5)

    def text() -> str:
        return rng.choice((" ", "", "\t")).join(rng.choice(("a", "b", "c ", " d", "")) for _ in range(rng.randint(0, 5)))

    transcripts = [(rng.choice(("xx", "yy")), text()) for _ in range(200)] + [("xx", None)]
    replies = [(k, 1, 0, rng.choice(("xx", "yy", "none")), [[text(), *(rng.choice((text(), None)) for _ in range(3))] for _ in range(rng.randint(0, 5))])
               for k in range(80)]
    known = defaultdict(list)
    for lang, said in transcripts:
        known[lang] += [said] if said is not None else []
    found = rescore.rescore(
        spark.createDataFrame(replies, "job_master_id long, job_sub_id long, pos int, lang_code string, results array<array<string>>"),
        spark.createDataFrame(transcripts, "lang_code string, stt_text string")).collect()
    assert len(found) == len(replies)
    for x in found:
        _, _, _, lang, results = replies[x.job_master_id]
        texts = [alts[k] for alts, k in zip(results, x.choice, strict=True)]
        assert x.stt_text == "".join(texts)
        assert x.score == pytest.approx(plain_score(texts, x.choice, known[lang]), abs=2e-6)
        assert x.score == pytest.approx(best_score(results, known[lang]), abs=2e-6)


def test_replies_of_the_queue(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    masters = {x.id: x.project_id for x in spark.read.parquet(f"{folder}/job_masters.parquet").collect()}
    languages = {x.id: LANGUAGE_CODES.get(x.to_lang) for x in spark.read.parquet(f"{folder}/projects.parquet").collect()}
    known = defaultdict(list)
    for x in audits.stored_transcripts(spark, folder).collect():
        known[languages.get(masters.get(x.job_master_id))] += [x.stt_text] if x.stt_text is not None else []
    replies = {x[:3]: x for x in transcription.recognize(spark, folder).collect()
               if not x.failed and all(alts and alts[0] is not None for alts in x.results)}
    found = {x[:3]: x for x in rescoring.rescore_alternatives(spark, folder).collect()}
    assert found.keys() == replies.keys()
    for key, x in found.items():
        if math.prod(len(alts) for alts in replies[key].results) <= 200:
            assert x.score == pytest.approx(best_score(replies[key].results, known[replies[key].lang_code]), abs=2e-6)
