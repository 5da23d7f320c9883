"""Extract the main text of web pages with a style tree of each site.

All pages of a host are merged into one tree. A branch of it is a path of
elements with their classes, such as ``body/div.page/p``. For each branch the
tree counts how many pages have it, which texts they have there and which
elements stand below it. Content differs from page to page, and what the
site's template brings is the same on all of them, so

    importance = 0.9 * entropy of texts + 0.1 * entropy of elements below,

each from 0 (the same everywhere) to 1 (different on every page). Branches
under 0.2 are removed from every page of the host. Pages with the same texts
count once, since copies of a page say nothing about the template.

What an element says about itself counts as importance too. Menus, headers,
footers, sidebars, notices, adverts, forms and reader comments, as named by
element, role, class or id, have none. An ``article`` or ``main`` has all, so
that articles which a site repeats are kept.

Names can mislead, so they never decide about a whole page. ``body`` is not
judged. An article inside such an element is kept if the page has none
outside. A form that holds most of a page's text is the frame of the page.
"""

from __future__ import annotations

import html as html_entities
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


LEAST_IMPORTANCE = 0.2
TEXT_SHARE = 0.9
LEAST_PAGES = 5
"""A branch on fewer different pages of a host says too little about its template."""

MAX_BROADCAST_BRANCHES = 100_000
"""Removed branches that are sent to every task; beyond them pages are joined by host."""

# A quote only opens a value right behind an equals sign; elsewhere it is part of a name or value.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_BETWEEN_WORDS = re.compile(r"[-_0-9]+")

# Elements whose content is not text of the page.
_RAW = frozenset("script style noscript template textarea title iframe object svg math".split())
_NO_TEXT = frozenset("head select button option datalist canvas audio video".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_NOISE_ELEMENTS = frozenset("nav aside footer menu dialog".split())
_NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
_HEADER_NAMES = frozenset(("header",))
# Words that leave a name's meaning as it is: a "site-footer" is a footer, but "has-sidebar" is no sidebar.
_PART_NAMES = frozenset(
    "area bar block body bottom box buttons container form icons inner item items links list main outer page panel posts primary "
    "secondary section site slot top wrap wrapper".split())
_MAIN_ELEMENTS = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An open paragraph or item ends where one of these begins.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre "
    "section table ul".split())
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

OPEN, MAIN, NOISE = 0, 1, 2


class Block(NamedTuple):
    """A text between two block elements; ``kind`` is what its branch says of itself."""

    branch: str
    kind: int
    text: str


@lru_cache(100_000)
def _names_any(value: str, names: frozenset[str]) -> bool:
    """Whether a class, id or role as a whole means one of ``names``."""
    for name in value.split():
        words = {x for x in _BETWEEN_WORDS.split(name) if x}
        if words & names and words <= names | _PART_NAMES:
            return True
    return False


def blocks(page: str) -> list[Block]:
    """The texts of a page in order, with white space inside each as one space."""
    # Each text with the number of noise elements around its article, and its form.
    found: list[tuple[Block, int, int]] = []
    stack: list[tuple[str, str, int, int, int]] = [("", "", OPEN, 0, 0)]
    pending: list[str] = []
    n_chars = 0
    forms = [[0, 0]]  # characters of text before each form and up to its end

    def flush() -> None:
        if pending:
            text = " ".join("".join(pending).split())
            pending.clear()
            if text:
                _, branch, kind, depth, form = stack[-1]
                found.append((Block(branch, kind, text), depth, form))

    def close(at: int) -> None:
        if any(x[0] not in _INLINE for x in stack[at:]):
            flush()
        for x in stack[at:]:
            if x[0] == "form":
                forms[x[4]][1] = n_chars
        del stack[at:]

    position, size = 0, len(page)
    while position < size:
        match = _TAG.search(page, position)
        if match is None:
            match_start, match_end = size, size
        else:
            match_start, match_end = match.span()
        if match_start > position:
            text = page[position:match_start]
            if stack[-1][0] not in _NO_TEXT:
                n_chars += len(text.strip())
            if stack[-1][2] != NOISE:
                pending.append(html_entities.unescape(text))
        position = match_end
        if match is None or not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at][0] == name:
                    close(at)
                    break
            continue
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}", re.I).search(page, position)
            position = end.start() if end else size
            if end:
                position = (page.find(">", position) + 1) or size
            continue
        if name in _ENDS_PARAGRAPH or name in _SIBLINGS:
            closed = _SIBLINGS.get(name, ("p",))
            for at in range(len(stack) - 1, 0, -1):
                if stack[at][0] in closed:
                    close(at)
                    break
                if stack[at][0] not in _INLINE:
                    break
        if name not in _INLINE:
            flush()
        if name in _VOID:
            continue
        _, branch, kind, depth, form = stack[-1]
        attributes = [(x[0].lower(), (x[1] or x[2] or x[3]).lower()) for x in _ATTRIBUTE.findall(match[3])] if match[3] else []
        # Headings, articles and their sections have ids made from their titles.
        titled = name in _HEADINGS or name in _MAIN_ELEMENTS or name == "section" and kind == MAIN
        names = " ".join(value for what, value in attributes if what != "id" or not titled)
        if name == "body":
            kind, depth, form = OPEN, 0, 0
        elif name in _NO_TEXT or name in _NOISE_ELEMENTS or names and _names_any(names, _NOISE_NAMES) or kind == OPEN and (
                name == "header" or names and _names_any(names, _HEADER_NAMES)):
            depth += kind != NOISE
            kind = NOISE
        elif name in _MAIN_ELEMENTS or ("role", "main") in attributes:
            kind, form = MAIN, 0
        elif name == "form":
            form = len(forms)
            forms.append([n_chars, -1])
        if name not in _INLINE:
            branch = f"{branch}/{name}" + "".join(sorted(f".{value}" for what, value in attributes if what == "class"))
        elif kind != stack[-1][2]:
            flush()
        stack.append((name, branch, kind, depth, form))
    flush()
    close(1)
    frames = {k for k, (begin, end) in enumerate(forms) if k == 0 or 2 * (end - begin) > n_chars}
    found = [x for x in found if x[0].kind != NOISE and x[2] in frames]
    least = min((depth for block, depth, _ in found if block.kind == MAIN), default=0)
    return [block for block, depth, _ in found if depth <= least]


def _digest(values: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(values, object)).astype("int64") if values else np.zeros(0, np.int64)


def _tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each different page: its branches, with their texts there and the elements below."""
    for batch in batches:
        pages: dict[tuple[str, str], tuple[dict[str, list[str]], dict[str, list[str]]]] = {}
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = blocks(page)
            content = "\n".join(f"{x.branch} {x.text}" for x in found)
            if (host, content) in pages:
                continue
            texts, below = pages[host, content] = {}, {}
            for block in found:
                if block.kind == OPEN:
                    texts.setdefault(block.branch, []).append(block.text)
                    above, _, name = block.branch.rpartition("/")
                    below.setdefault(above, []).append(name)
        branches = [x for texts, _ in pages.values() for x in texts]
        own = _digest(["\n".join(x) for texts, _ in pages.values() for x in texts.values()])
        under = _digest([" ".join(below.get(x, ())) for texts, below in pages.values() for x in texts])
        bounds = np.cumsum([0, *(len(texts) for texts, _ in pages.values())]).astype(np.int32)
        tree = pa.StructArray.from_arrays([pa.array(branches, pa.string()), pa.array(own), pa.array(under)], ["branch", "texts", "below"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([host for host, _ in pages], pa.string()), pa.array(_digest([content for _, content in pages])),
             pa.ListArray.from_arrays(pa.array(bounds), tree)], names=["host", "content", "tree"])


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))


def branch_importance(pages: DataFrame) -> DataFrame:
    """(host, branch, pages, importance) of the merged tree of ``pages`` (host, html); ``pages`` counts different ones."""
    trees = pages.select("host", "html").mapInArrow(
        _tree_batches, "host string, content long, tree array<struct<branch:string,texts:long,below:long>>")
    features = trees.where(F.size("tree") > 0).dropDuplicates(["host", "content"]).select("host", F.inline("tree")).select(
        "host", "branch", F.posexplode(F.array("texts", "below")).alias("what", "feature"))
    features = features.groupBy("host", "branch", "what", "feature").agg(F.count("*").alias("n"))
    # The entropy of counts n with sum m is log(m) - sum(n log n) / m, and at most log(m).
    entropy = features.groupBy("host", "branch", "what").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("same")).withColumn(
        "entropy", F.when(F.col("pages") > 1, 1 - F.col("same") / F.col("pages") / F.log("pages")).otherwise(1.0))
    share = F.when(F.col("what") == 0, TEXT_SHARE).otherwise(1 - TEXT_SHARE)
    return entropy.groupBy("host", "branch").agg(
        F.max("pages").alias("pages"), F.sum(share * F.col("entropy")).alias("importance"))


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, removed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            found = blocks(page)
            if removed:
                below = tuple(f"{x}/" for x in removed)
                found = [x for x in found if x.kind == MAIN or not f"{x.branch}/".startswith(below)]
            texts.append(" ".join(x.text for x in found))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of each row of ``pages`` (page_id, url, html).

    Character references are decoded and texts are joined by one space. The
    text is empty if the page is null, empty or has no main text. Pages
    without a host in their address form a site of their own. Other columns
    are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    low = branch_importance(pages).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    low = low.groupBy("host").agg(F.collect_set("branch").alias("removed")).checkpoint()
    n = low.agg(F.sum(F.size("removed"))).first()[0] or 0
    joined = pages.join(F.broadcast(low) if n <= MAX_BROADCAST_BRANCHES else low, "host", "left")
    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "removed").mapInArrow(
        _extract_batches, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of all pages and its length."""
    return extract_main_text(spark.read.parquet(f"{table_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
