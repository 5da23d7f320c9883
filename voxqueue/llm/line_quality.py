"""Clean documents line by line, then reject those that lose too much.

Each line with a word is judged on its own:

* navigation: every fourth word or more is a separator such as ``|``;
* symbols: more than a tenth of its characters are ``#*$%&|<>``;
* shouting: every fourth word or more ends in two exclamation marks;
* unpunctuated: over 60 words without a full stop, comma or other mark;
* boilerplate: it is short and holds a licence, copyright or cookie phrase,
  or such phrases are a fifth of it; a longer text may mention one;
* repeated: it equals an earlier line of the document.

Lines that fail are removed. A document is rejected if its failed lines held
more than half of its words, if it has fewer than 50 words, or if more than
half of its words lie in word triples that it repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxqueue.llm import arrays

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST = 0.5
MAX_SEPARATORS = 0.25
MAX_SYMBOLS = 0.1
MAX_UNPUNCTUATED_WORDS = 60
MAX_SHORT_WORDS = 25
MAX_BOILERPLATE = 0.2

# Phrases of licence, copyright and consent lines, in lower case.
BOILERPLATE = (
    b"all rights reserved", b"licensed under", b"public license", b"copyright (c)", b"terms of service",
    b"privacy policy", b"uses cookies", b"accept cookies", b"cookie policy", b"subscribe to our newsletter",
)

_LONGS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines", "n_lost_words")
VERDICT = T.StructType([T.StructField(x, T.LongType()) for x in _LONGS] + [
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])


def _table(characters: bytes) -> np.ndarray:
    marked = np.zeros(256, bool)
    marked[list(characters)] = True
    return marked


_SYMBOLS, _MARKS, _SEPARATORS = _table(b"#*$%&|<>"), _table(b".,;:!?"), _table(b"|>/-")

# Characters other than ASCII's that end a sentence or a part of one in any script, by Unicode's Terminal_Punctuation, and the ellipsis.
_OTHER_MARKS = re.compile(
    "["
    "\u037e\u0387\u0589\u05c3\u060c\u061b\u061d-\u061f\u06d4\u0700-\u070a\u070c\u07f8\u07f9\u0830-\u0835\u0837-\u083e\u085e"
    "\u0964\u0965\u0e5a\u0e5b\u0f08\u0f0d-\u0f12\u104a\u104b\u1361-\u1368\u166e\u16eb-\u16ed\u1735\u1736\u17d4-\u17d6\u17da"
    "\u1802-\u1805\u1808\u1809\u1944\u1945\u1aa8-\u1aab\u1b4e\u1b4f\u1b5a\u1b5b\u1b5d-\u1b5f\u1b7d-\u1b7f\u1c3b-\u1c3f"
    "\u1c7e\u1c7f\u2024\u2026\u203c\u203d\u2047-\u2049\u2cf9-\u2cfb\u2e2e\u2e3c\u2e41\u2e4c\u2e4e\u2e4f\u2e53\u2e54"
    "\u2e60\u2e61\u3001\u3002\ua4fe\ua4ff\ua60d-\ua60f\ua6f3-\ua6f7\ua876\ua877\ua8ce\ua8cf\ua92f\ua9c7-\ua9c9\uaa5d-\uaa5f"
    "\uaadf\uaaf0\uaaf1\uabeb\ufe12\ufe15\ufe16\ufe50-\ufe52\ufe54-\ufe57\uff01\uff0c\uff0e\uff1a\uff1b\uff1f\uff61\uff64"
    "\U0001039f\U000103d0\U00010857\U0001091f\U00010a56\U00010a57\U00010af0-\U00010af5\U00010b3a-\U00010b3f"
    "\U00010b99-\U00010b9c\U00010f55-\U00010f59\U00010f86-\U00010f89\U00011047-\U0001104d\U000110be-\U000110c1"
    "\U00011141-\U00011143\U000111c5\U000111c6\U000111cd\U000111de\U000111df\U00011238-\U0001123c\U000112a9"
    "\U000113d4\U000113d5\U0001144b-\U0001144d\U0001145a\U0001145b\U000115c2-\U000115c5\U000115c9-\U000115d7"
    "\U00011641\U00011642\U0001173c-\U0001173e\U00011944\U00011946\U00011a42\U00011a43\U00011a9b\U00011a9c"
    "\U00011aa1\U00011aa2\U00011c41-\U00011c43\U00011c71\U00011ef7\U00011ef8\U00011f43\U00011f44\U00012470-\U00012474"
    "\U00016a6e\U00016a6f\U00016af5\U00016b37-\U00016b39\U00016b44\U00016d6e\U00016d6f\U00016e97\U00016e98\U0001bc9f"
    "\U0001da87-\U0001da8a"
    "]")


def _sums(marked: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return sums


def _seen_before(value: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an equal value of the same owner stands earlier, and whether one stands anywhere else."""
    order = np.lexsort((value, owner))
    equal = np.zeros(len(value) + 1, bool)
    if len(value) > 1:
        equal[1:-1] = (value[order][1:] == value[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    earlier, other = np.empty(len(value), bool), np.empty(len(value), bool)
    earlier[order] = equal[:-1]
    other[order] = equal[:-1] | equal[1:]
    return earlier, other


def judge(texts: arrays.Texts) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The verdict on each text, and the texts without their failed lines."""
    data, n = texts.data, len(texts)
    begins, ends = texts.words()
    words, owner = texts.hashes(begins, ends), texts.owner(begins)
    n_words = arrays.counts_by(owner, n)
    points = texts.code_points()
    out = {"n_words": n_words, "word_chars": arrays.counts_by(owner, n, points[ends] - points[begins])}
    symbols = _sums(_SYMBOLS[data])
    out["n_symbols"] = symbols[texts.bounds[1:]] - symbols[texts.bounds[:-1]]

    # Words in triples that occur twice or more.
    covered = np.zeros(len(words), bool)
    if len(words) > 2:
        triple = (words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(0x9FB21C651E98DF25) + words[2:]
        inside = owner[:-2] == owner[2:]
        at = np.flatnonzero(inside)
        at = at[_seen_before(triple[at], owner[at])[1]]
        for k in range(3):
            covered[at + k] = True
    out["n_repeat_words"] = arrays.counts_by(owner, n, covered)

    # Lines: a text of k newlines has k + 1.
    breaks = np.flatnonzero(data == 10)
    line_begins = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    line_owner = np.sort(np.concatenate([np.arange(n), texts.owner(breaks)]), kind="stable")
    is_last = np.ones(len(line_begins), bool)
    is_last[:-1] = line_owner[1:] != line_owner[:-1]
    line_ends = np.empty(len(line_begins), np.int64)
    line_ends[is_last] = texts.bounds[1:]
    line_ends[~is_last] = breaks
    first_word = np.searchsorted(begins, line_begins)
    size = np.searchsorted(begins, line_ends) - first_word
    full = size > 0
    repeated = np.zeros(len(line_begins), bool)
    repeated[full] = _seen_before(texts.hashes(line_begins[full], line_ends[full]), line_owner[full])[0]
    out["n_dup_lines"] = arrays.counts_by(line_owner, n, repeated)

    def of_words(marked: np.ndarray) -> np.ndarray:
        sums = _sums(marked)
        return sums[first_word + size] - sums[first_word]

    def of_line(sums: np.ndarray) -> np.ndarray:
        return sums[line_ends] - sums[line_begins]

    last = data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    separators = of_words((ends - begins == 1) & _SEPARATORS[last])
    shouted = of_words((ends - begins > 2) & (last == 33) & (data[np.maximum(ends - 2, 0)] == 33) if len(ends) else np.zeros(0, bool))
    failed = repeated | (separators > MAX_SEPARATORS * size) | (shouted > MAX_SEPARATORS * size)
    failed |= of_line(symbols) > MAX_SYMBOLS * of_line(points)
    for k in np.flatnonzero((size > MAX_UNPUNCTUATED_WORDS) & (of_line(_sums(_MARKS[data])) == 0)):
        failed[k] |= _OTHER_MARKS.search(data[line_begins[k]:line_ends[k]].tobytes().decode()) is None
    lower = data.tobytes().lower()
    in_phrases = np.zeros(len(line_begins), np.int64)
    for phrase in BOILERPLATE:
        at = lower.find(phrase)
        while at >= 0:
            line = np.searchsorted(line_begins, at, side="right") - 1
            if at + len(phrase) <= line_ends[line]:  # otherwise it is made of two texts
                in_phrases[line] += len(phrase)
            at = lower.find(phrase, at + 1)
    failed |= (in_phrases > 0) & ((size <= MAX_SHORT_WORDS) | (in_phrases > MAX_BOILERPLATE * of_line(points)))
    failed &= full
    out["n_failed_lines"] = arrays.counts_by(line_owner, n, failed)
    out["n_lost_words"] = arrays.counts_by(line_owner, n, size * failed)
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)
    out["kept"] = ~out["base_failed"] & (out["n_lost_words"] <= MAX_LOST * n_words)

    # Keep the lines that pass, each with the line break before it unless it is now the first.
    passed = np.flatnonzero(~failed)
    is_first = np.ones(len(passed), bool)
    is_first[1:] = line_owner[passed][1:] != line_owner[passed][:-1]
    had_break = np.zeros(len(line_begins), bool)
    had_break[1:] = line_owner[1:] == line_owner[:-1]
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, line_begins[passed] - (had_break[passed] & ~is_first), 1)
    np.add.at(change, line_ends[passed], -1)
    stays = np.cumsum(change[:-1]) > 0
    offsets = _sums(stays)[texts.bounds]
    cleaned = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data[stays].tobytes()))
    return out, cleaned


def _judge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for first, end, texts in arrays.slices(batch.column(at)):
            verdict, cleaned = judge(texts)
            part = batch.slice(first, end - first)
            columns = part.columns
            columns[at] = cleaned.cast(batch.schema.field(at).type)
            columns.append(pa.StructArray.from_arrays([pa.array(verdict[x]) for x in VERDICT.names], VERDICT.names))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "line_quality"])


def clean_lines(documents: DataFrame) -> DataFrame:
    """Remove failed lines from ``text`` and add the verdict as ``line_quality``.

    Every row and every other column stays; an existing ``line_quality`` is
    replaced. A null text counts as empty, becomes empty and is rejected, as
    is any text without words. The counts of the verdict describe the text
    as it was.
    """
    documents = documents.drop("line_quality")
    return documents.mapInArrow(_judge_batches, T.StructType([*documents.schema.fields, T.StructField("line_quality", VERDICT)]))


def quality_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of all documents, and which to keep."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    cleaned = clean_lines(documents)
    order = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_failed_lines", "n_lost_words")
    return cleaned.select("doc_id", *(f"line_quality.{x}" for x in order), F.length("text").alias("n_chars_left"))
