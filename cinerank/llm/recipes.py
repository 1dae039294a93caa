"""Exact duplicates by chunk recipes: texts are cut where their content says
so, chunks get verified identifiers, and texts are equal if their ordered lists
of identifiers are.

Only chunks move whole, each distinct one once per task; documents are compared
by 16 bytes for about a kilobyte of text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import written

#: Bytes of a chunk. A cut may follow any 8 bytes whose product with _MIX is
#: small, which holds for one place in about a thousand.
LEAST, MOST, ID_BYTES = 256, 8192, 16
_MIX, _SMALL = np.uint64(0x9E3779B97F4A7C15), np.uint64(1 << 54)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _normalised(texts: pa.Array) -> tuple[bytes, list[int]]:
    """All texts in one buffer with A-Z lower-cased, and where each starts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    first, last = int(offsets[0]), int(offsets[-1])
    return (data.slice(first, last - first).to_pybytes() if data else b"").translate(_LOWER), (offsets - first).tolist()


def _cuts(data: bytes) -> list[int]:
    """Places that a chunk may end at, by the 8 bytes before them."""
    found = []
    for shift in range(min(8, max(0, len(data) - 7))):
        windows = np.frombuffer(data, "<u8", (len(data) - shift) // 8, shift)
        found.append(np.flatnonzero(windows * _MIX < _SMALL) * 8 + shift + 8)
    return np.sort(np.concatenate(found)).tolist() if found else []


def _chunks(data: bytes, starts: list[int]) -> Iterator[list[bytes]]:
    """Each text's chunks. They depend on its own bytes alone."""
    cuts = _cuts(data)
    for at, stop in zip(starts, starts[1:], strict=False):
        out = []
        while at < stop:
            k = bisect_left(cuts, at + LEAST)
            end = min(cuts[k] if k < len(cuts) else stop, at + MOST, stop)
            out.append(data[at:end])
            at = end
        yield out


def identifier(chunk: bytes, seed: int) -> bytes:
    return xxhash.xxh3_128_digest(chunk, seed)


def _recipes(docs: DataFrame, seed: int, name_of) -> DataFrame:
    """``docs`` with the normalised text's SHA-256 and its list of identifiers."""
    def listed(texts: pa.Array) -> pa.Array:
        data, starts = _normalised(texts)
        lists = [b"".join([name_of(c, seed) for c in chunks]) for chunks in _chunks(data, starts)]
        digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(starts, starts[1:], strict=False)]
        return pa.StructArray.from_arrays([pa.array(lists, pa.binary()), pa.array(digests, pa.binary())], ["recipe", "sha256"])

    return docs.withColumn("_made", F.arrow_udf(listed, "recipe binary, sha256 binary")("text"))


def _two_chunks_share_a_name(docs: DataFrame, seed: int, name_of) -> bool:
    """Whether any identifier stands for different chunks, by their bytes."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = list({c for chunks in _chunks(*_normalised(batch.column(0))) for c in chunks})
            names = [name_of(c, seed) for c in distinct]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(distinct, pa.binary())], ["name", "chunk"])

    chunks = docs.select("text").mapInArrow(named, "name binary, chunk binary").distinct()
    return not chunks.groupBy("name").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, name_of=identifier) -> DataFrame:
    """Which document of each group of equal texts stays: doc_id, keep_id,
    group_size, kept, text_sha256 (of the normalised text).

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty.  The row with the largest doc_id stays, a null id being the
    smallest; of rows that repeat that id, one stays.  Other columns of
    ``docs`` play no part.  Should two different chunks ever share an
    identifier, all chunks are named anew with the next seed.
    """
    docs, seed = docs.select(F.col("doc_id").cast("long"), "text"), 0
    while _two_chunks_share_a_name(docs, seed, name_of):
        seed += 1
    rows = _recipes(docs, seed, name_of).select(
        F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("one"), "_made.recipe", "_made.sha256")
    rows = written(rows, "recipes")
    groups = rows.groupBy("recipe").agg(F.max("one").alias("stays"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(groups, "recipe").select(
        "one.doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("one.row") == F.col("stays.row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))
