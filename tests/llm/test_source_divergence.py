"""The divergence report against its SQL, with words that share digests and odd rows."""

from __future__ import annotations

import random

import duckdb
import pandas as pd
import pytest

from voxqueue.llm import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank int, digest string"


def sql_rows(rows: list[tuple]) -> list[tuple]:
    documents = pd.DataFrame(rows, columns=["doc_id", "text", "lang", "source", "rank", "digest"]).astype({"text": object, "lang": object, "source": object})
    connection = duckdb.connect()
    connection.register("made", documents)
    connection.execute("CREATE TABLE documents AS SELECT text::VARCHAR AS text, lang::VARCHAR AS lang, source::VARCHAR AS source FROM made")
    return sorted(connection.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents with unequal shares of words, among them nulls, repeated rows and a very long text."""
    rng = random.Random(2)
    words = ["the", "The", "été", "ÉTÉ", "straße", "日本語", "a_b", "x9y", "don't", *(f"w{chr(97 + k)}" for k in range(26)), *(f"n{chr(97 + k)}" for k in range(26))]
    out = []
    for k in range(400):
        source = rng.choice(("one", "two", "three", None))
        begin = {"one": 0, "two": 15}.get(source, 5)
        text = " ".join(rng.choice(words[begin:begin + 45]) for _ in range(rng.randint(0, 40)))
        out.append((k, text, rng.choice(("aa", "aa", "bb", None)), source, 1, "own column"))
    rare = [(500, "only here", "cc", "one", 1, ""), (501, None, "cc", "two", 1, ""), (502, "", "dd", None, 1, "")]
    return out + out[:20] + rare + [(503, "long word " * 30000, "aa", "one", None, None)]


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_report_equals_counts_of_the_words_themselves(spark, rows, digest_bits):
    found = source_divergence.divergences(spark.createDataFrame(rows, SCHEMA), digest_bits=digest_bits)
    want = sql_rows(rows)
    assert any(x[2] == "term" for x in want)
    assert sorted(map(tuple, found.collect())) == want


def test_sources_are_compared_in_tiles(spark, rows, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 7)
    monkeypatch.setattr(source_divergence, "STRIP_SOURCES", 2)
    assert sorted(map(tuple, source_divergence.divergences(spark.createDataFrame(rows, SCHEMA)).collect())) == sql_rows(rows)


def test_no_documents(spark):
    assert source_divergence.divergences(spark.createDataFrame([], SCHEMA)).collect() == []
