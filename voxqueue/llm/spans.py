"""Find spans of text by pattern with Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,found:string>"

BLOCK = 256
"""Items whose results are gathered at once, since adding to an array copies it."""


def _walk(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through an array with a position in the text: struct (at, parts).

    ``step`` takes the position and an item, and gives the next position and
    results of type ``kind``. Time grows almost evenly with the items.
    """
    def next_item(done: Column, x: Column) -> Column:
        at, found = step(done["at"], x)
        return F.struct(at.alias("at"), F.concat(done["parts"], found).alias("parts"))

    def next_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(f"array<{kind}>").alias("parts"))
        return F.aggregate(block, start, next_item, lambda own: F.struct(
            own["at"].alias("at"), F.concat(done["parts"], F.array(own["parts"])).alias("parts")))

    # The array of one array gives the items a name, so that they are made once.
    blocks = F.flatten(F.transform(F.array(items), lambda x: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(x) / BLOCK)).cast("int")), lambda k: F.slice(x, k * BLOCK + 1, BLOCK))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("parts"))
    return F.aggregate(blocks, start, next_block, lambda done: F.struct(
        done["at"].alias("at"), F.flatten(done["parts"]).alias("parts")))


PIECE = 4096
"""Characters of a piece of text; places in a long text are found by counting from its start, in a piece quickly."""


def with_pieces(text: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of the text's pieces, which are cut once."""
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.transform(F.array(pieces), result)[0]


def cut(pieces: Column, begin: Column, end: Column) -> Column:
    """The characters of a text from ``begin`` up to ``end``; none if that is not behind."""
    first = F.floor(begin / PIECE).cast("int")
    few = F.slice(pieces, first + 1, F.greatest(F.floor(end / PIECE).cast("int") - first, F.lit(0)) + 1)
    return F.substring(F.array_join(few, ""), begin - first * PIECE + 1, F.greatest(end - begin, F.lit(0)))


def matches(text: Column, kind: str, pattern: str, if_any: Column | None = None) -> Column:
    """Leftmost matches that don't overlap: array of (kind, start, end, found).

    Positions are characters, ``end`` is the one behind the match. The texts
    between matches tell where each begins. ``if_any`` is a cheap test that a
    text with a match passes.
    """
    test = text.rlike(pattern) if if_any is None else if_any & text.rlike(pattern)
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        begin = at + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        return end, F.array(F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("found")))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(a.alias("between"), b.alias("found")))
    return F.when(test, _walk(pairs, SPAN, step)["parts"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def ordered(spans: Column, kinds: Sequence[str], by_start: bool) -> Column:
    """Spans by start and then kind, or by kind and then start; ``kinds`` has the order of kinds."""
    names = F.array(*map(F.lit, kinds))

    def key(x: Column) -> Column:
        place = F.array_position(names, x["kind"]).cast("int")
        first = (x["start"], place) if by_start else (place, x["start"])
        return F.struct(first[0].alias("a"), first[1].alias("b"), x.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, key)), lambda x: x["span"])


def without_overlap(new: Column, old: Column) -> Column:
    """The spans of ``new`` that share no character with one of ``old``."""
    return F.filter(new, lambda x: ~F.exists(old, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with each span as its label; of spans that overlap, one label stands for all."""
    def whole(pieces: Column) -> Column:
        def step(at: Column, x: Column) -> tuple[Column, Column]:
            parts = F.when(x["start"] >= at, F.array(cut(pieces, at, x["start"]), label(x))).otherwise(F.array().cast("array<string>"))
            return F.greatest(at, x["end"]), parts

        by_start = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
        return F.transform(F.array(_walk(by_start, "string", step)), lambda done: F.concat(
            F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))[0]

    return F.when(F.size(spans) > 0, with_pieces(text, whole)).otherwise(text)
