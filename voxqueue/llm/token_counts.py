"""Count tokens per part of a document, such as its fields or paragraphs.

A document is encoded once as a whole, because parts encoded on their own
split differently at their edges. Each token then covers a range of
characters, and so does each part. A token inside one part counts there. A
token that crosses a boundary counts, by the rule chosen,

* ``most``: where most of its characters are, and in the earlier part if
  several hold as many;
* ``first``: where its first character is.

So every token counts once, and the parts add up to the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxqueue.llm import arrays, tokens


def attribute(ends: np.ndarray, bounds: np.ndarray, points: np.ndarray, rule: str) -> np.ndarray:
    """The part of each token. Tokens and parts are given in bytes and cover the same text.

    ``ends`` has the end of each token, ``bounds`` the begin of each part and
    the end of the last, ``points`` the characters before each byte.
    """
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    part = np.searchsorted(bounds, begins, side="right") - 1
    if rule == "first":
        return part
    last = np.searchsorted(bounds, ends - 1, side="right") - 1
    for k in np.flatnonzero(last > part):
        own = np.arange(part[k], last[k] + 1)
        held = points[np.minimum(bounds[own + 1], ends[k])] - points[np.maximum(bounds[own], begins[k])]
        part[k] = own[np.argmax(held)]
    return part


def _count(folder: str | None, rule: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(folder)
        for batch in batches:
            parts = batch.column(1).flatten().cast(pa.large_string()).fill_null("")
            cuts = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1, parts.offset * 8) if len(parts) else np.zeros(1, np.int64)
            held = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            of_doc = np.concatenate([[0], np.cumsum(held)])
            whole = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(cuts[of_doc].copy()), parts.buffers()[2] if len(parts) else pa.py_buffer(b""))
            for first, end, texts in arrays.slices(whole):
                ids, _ = encoder.encode(texts)
                bounds = cuts[of_doc[first]:of_doc[end] + 1] - cuts[of_doc[first]]
                n_parts, points = held[first:end], texts.code_points()
                total = int(n_parts.sum())
                owner = attribute(np.cumsum(encoder.n_bytes[ids]), bounds, points, rule)
                doc = np.repeat(np.arange(end - first), n_parts)
                begin = points[texts.bounds[:-1]][doc]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first).take(pa.array(doc)),
                     pa.array((np.arange(total) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)).astype(np.int32)),
                     pa.array(points[bounds[:-1]] - begin), pa.array(points[bounds[1:]] - begin),
                     pa.array(np.bincount(owner, minlength=total).astype(np.int64))],
                    names=["doc_id", "part", "start", "end", "n_tokens"])
    return run


def count_tokens(documents: DataFrame, tokenizer_dir: str | None = None, rule: str = "most") -> DataFrame:
    """Tokens of each part: (doc_id, part, start, end, n_tokens).

    ``documents`` has doc_id and ``parts``, an array of strings that make up
    the document one after the other. ``start`` and ``end`` are characters of
    the document. A null part counts as empty and has no token; a document
    with a null or empty array has no part. Repeated rows are counted apart.
    """
    if rule not in ("most", "first"):
        raise ValueError(f"unknown rule {rule!r}")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "parts").mapInArrow(
        _count(tokenizer_dir, rule), f"doc_id {kind}, part int, start long, end long, n_tokens long")


def paragraph_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every paragraph of all documents; a line break belongs to the paragraph it ends."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    return count_tokens(documents.select("doc_id", F.split(F.coalesce("text", F.lit("")), "(?<=\n)").alias("parts")))
