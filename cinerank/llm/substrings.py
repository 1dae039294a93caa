"""Removes long repeated substrings: every byte inside a string of a given
length that also starts somewhere else in the corpus.

Positions are ranked by ever longer strings, and only those that still tie go
on to the next length, as in prefix doubling over a suffix array.  The first
ranking does not need every position: a string of ``length`` bytes is
represented by the smallest hash among its shorter grams, and equal strings
choose the same gram, so about one position in fifty is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import written

LENGTH = 200
#: Grams with more different surroundings than this are compared by a shuffle
#: of their strings, not inside one task.
CROWD = 20_000
_RANDOM = np.random.default_rng(7).integers(0, 1 << 63, 256 + 64, dtype=np.uint64)
_BYTES, _ODD = _RANDOM[:256], _RANDOM[256:] | np.uint64(1)


def _hashes(raw: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each length, a hash of the string of that many bytes at every
    position, joined from strings of doubling lengths."""
    known, size = _BYTES[raw], 1
    out: list[np.ndarray | None] = [None] * len(lengths)
    done = [0] * len(lengths)
    while size <= max(lengths):
        for k, length in enumerate(lengths):
            if length & size:
                part = known[done[k]:]
                out[k] = part if out[k] is None else out[k][:len(part)] * _ODD[size.bit_length()] + part[:len(out[k])]
                done[k] += size
        ahead = known[size:]
        known = known[:len(ahead)] * _ODD[32 + size.bit_length()] + (ahead ^ (ahead >> np.uint64(29)))
        size *= 2
    return [h[:max(0, len(raw) - n + 1)] for h, n in zip(out, lengths, strict=True)]


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (and gram hashes) such that every string of ``length`` bytes
    holds one, chosen by the string's content alone."""
    gram = length // 2
    (grams,) = _hashes(raw, gram)
    width = length - gram + 1
    least = _sliding(grams, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == grams)
    return at, grams[at]


_ANCHORS = pa.schema([("key", pa.int64()), ("at", pa.int32()), ("start", pa.int32()), ("size", pa.int32()), ("gram", pa.int64()), ("around", pa.int64())])
_STEP = 1 << 20


def _anchor_rows(length: int):
    reach = length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                # Long texts go by overlapping blocks: each string lies in one whole.
                for low in range(0, max(1, len(data) - length + 1), _STEP):
                    block = data[low:low + _STEP + length - 1]
                    if len(block) < length:
                        continue
                    at, grams = anchors(np.frombuffer(block, np.uint8), length)
                    at = at + low
                    start, end = np.maximum(at - reach, 0), np.minimum(at + length, len(data))
                    around = [xxhash.xxh64_intdigest(data[s:e], a - s) for a, s, e in zip(at.tolist(), start.tolist(), end.tolist(), strict=True)]
                    yield pa.record_batch([pa.array(np.full(len(at), key)), pa.array(at.astype(np.int32)), pa.array(start.astype(np.int32)), pa.array((end - start).astype(np.int32)),
                                           pa.array(grams.view(np.int64)), pa.array(np.array(around, np.uint64).view(np.int64))], schema=_ANCHORS)
    return run


_SPANS = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])


def _tied(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the strings that stand in two places of ``rows``."""
    sizes = rows["size"].to_numpy()
    raw = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
    (hashes,) = _hashes(raw, length)
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + inside]
    start = rows["start"].to_numpy()[row] + inside
    place = rows["key"].to_numpy()[row].view(np.uint64) * _ODD[0] + start.astype(np.uint64)
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    placed = place[order]
    twice = np.minimum.reduceat(placed, first) != np.maximum.reduceat(placed, first)
    hit = np.zeros(len(order), bool)
    hit[order] = np.repeat(twice, np.diff(np.append(first, len(order))))
    # Neighbouring strings make one span.
    begins = hit & ~np.append(False, hit[:-1] & (row[1:] == row[:-1]))
    ends = hit & ~np.append(hit[1:] & (row[1:] == row[:-1]), False)
    return pa.record_batch([rows["key"].to_numpy()[row[begins]], start[begins].astype(np.int32), (start[ends] + length).astype(np.int32)], schema=_SPANS)


def _tied_in_runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last gram may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
            grams = held["gram"].to_numpy()
            cut = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if cut:
                yield _tied(held.slice(0, cut), length)
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield _tied(held, length)
    return run


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, end): byte ranges that together cover every string of
    ``length`` bytes with a second place in ``texts`` (key, text as bytes).

    Rows with equal ``key`` must have equal texts; such copies do not count as
    a second place here.
    """
    anchor, same = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    found = texts.mapInArrow(_anchor_rows(length), "key long, at int, start int, size int, gram long, around long")
    # Second ranking: grams that repeat, by all that surrounds them.
    found = (found.withColumn("place", F.xxhash64("key", "at"))
             .withColumn("first", F.min("place").over(same)).withColumn("whole", F.max("place").over(same) != F.col("first"))
             .withColumn("tied", F.min("around").over(anchor) != F.max("around").over(anchor))
             .where("whole or tied"))
    crowd = F.sum(F.when(F.col("place") == F.col("first"), 1)).over(anchor)
    found = written(found.withColumn("crowd", crowd).select(
        "key", "start", "size", "gram", "whole", (F.col("tied") & (F.col("place") == F.col("first"))).alias("open"), "crowd"), "anchors")
    spans = found.where("whole").select("key", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    # Last ranking: single strings, for one of each kind of surroundings that still tie.
    left = found.where("open").groupBy("key").agg(F.collect_set(F.struct("start", "size", "gram", "crowd")).alias("left"))
    pieces = texts.join(left, "key").select("key", "text", F.explode("left").alias("a")).select(
        "key", "a.start", "a.size", "a.gram", "a.crowd", F.expr("substring(text, a.start + 1, a.size)").alias("bytes"))
    # Copies of a text say the same.
    pieces = pieces.groupBy("key", "start", "size", "gram", "crowd").agg(F.first("bytes").alias("bytes"))
    few = (pieces.where(F.col("crowd") <= CROWD).drop("crowd").repartition("gram").sortWithinPartitions("gram")
           .mapInArrow(_tied_in_runs(length), "key long, start int, end int"))
    many = pieces.where(F.col("crowd") > CROWD).select("key", "start", F.posexplode(F.expr(
        f"transform(sequence(1, size - {length - 1}), i -> md5(substring(bytes, i, {length})))")).alias("i", "string"))
    many = many.select("key", (F.col("start") + F.col("i")).alias("start"), "string")
    twice = many.groupBy("string").agg(F.min(F.struct("key", "start")).alias("a"), F.max(F.struct("key", "start")).alias("b")).where("a <> b")
    many = many.join(twice.select("string"), "string").select("key", "start", (F.col("start") + length).alias("end"))
    return spans.union(few).union(many)


def _cut(data: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """``data`` without ``spans`` (start, end, start, ...), the number of bytes
    removed and of gaps they leave."""
    spans = spans.reshape(-1, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    kept, end, removed, gaps = [], 0, 0, 0
    for a, b in spans.tolist():
        b = min(b, len(data))
        if a > end or not gaps:
            kept.append(data[end:a])
            gaps += 1
            removed += b - a
            end = b
        elif b > end:
            removed += b - end
            end = b
    return b"".join([*kept, data[end:]]), removed, gaps


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_text: bool = True) -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and kept_sha256, and its
    ``text`` without every byte inside a string of ``length`` bytes that also
    starts elsewhere, in the same document or another.

    All is judged on the input, so every copy of a repeated passage goes.  A
    null text counts as empty and stays null.  Where a cut splits a
    character, its remaining bytes are dropped from ``text`` but counted in
    the digest.  ``keep_text=False`` leaves the text out.
    """
    names = ("_key", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    docs = docs.drop(*names).withColumn("_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    texts = docs.select(F.col("_key").alias("key"), F.encode("text", "utf-8").alias("text")).where(F.length("text") >= length)
    copied = texts.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", F.lit(0).alias("start"), F.lit((1 << 31) - 1).alias("end"))
    spans = (repeated_spans(texts, length).union(copied).groupBy("key")
             .agg(F.flatten(F.collect_set(F.array("start", "end"))).alias("_spans")).withColumnRenamed("key", "_key"))

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch_texts, batch_spans in batches:
            out = []
            for text, cuts in zip(batch_texts, batch_spans, strict=True):
                data = (text or "").encode()
                kept, removed, gaps = (data, 0, 0) if cuts is None else _cut(data, np.asarray(cuts))
                out.append((len(data), removed, gaps, hashlib.sha256(kept).hexdigest(),
                            kept.decode(errors="ignore") if keep_text and text is not None else None))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    cut = F.pandas_udf(run, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    out = docs.join(spans, "_key", "left").withColumn("_cut", cut("text", "_spans"))
    columns = [F.col("_cut.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "_key" and (c != "text" or keep_text)]
    return out.select(*columns, *[f"_cut.{n}" for n in names[1:]])
