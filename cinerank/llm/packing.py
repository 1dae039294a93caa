"""Packs tokenized documents into training sequences of one length.

The histogram of piece lengths is all that the driver sees.  Patterns of a few
lengths that fill a sequence are fitted to it by non-negative least squares,
rounded to whole repeats, and what is left is packed best-fit.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import runs_for, with_position, written

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Words kept with their ids by each worker process.
CACHED_WORDS = 400_000
#: White space after which a cut before a space could fall inside a token.
_RUN = r"  |\s \s|\s $"


@functools.cache
def _encoder(path: str):
    """Text to little-endian 32-bit ids; one for each worker process, which
    many tasks use in turn.

    A byte-level vocabulary never joins a word with the space that follows it,
    so words are encoded once and looked up after.  Texts with runs of white
    space are encoded whole.
    """
    import re

    from tokenizers import Tokenizer

    tokenizer, known, run = Tokenizer.from_file(path), {}, re.compile(_RUN)

    def fresh(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(text: str) -> bytes:
        if run.search(text):
            return fresh([text])[0]
        first, *rest = text.split(" ")
        words = [first, *[" " + w for w in rest]] if rest else [first]
        if new := list({w for w in words if w not in known}):
            if len(known) > CACHED_WORDS:
                known.clear()
                new = list(set(words))
            known.update(zip(new, fresh(new), strict=True))
        return b"".join([known[w] for w in words])

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, as pieces of at most
    ``length``: doc_id, piece, start, length, ids (little-endian 32-bit).

    Only longer documents are cut.  All their pieces are full but the first.
    A null text counts as an empty one.  ``tokenizer`` is a tokenizer file
    that every executor has at that path.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = _encoder(tokenizer)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text or "") + end
                total = len(ids) // 4
                stops = range((total - 1) % length + 1, total + 1, length)
                start = 0
                for piece, stop in enumerate(stops):
                    out.append((doc_id, piece, start, stop - start, ids[4 * start:4 * stop]))
                    start = stop
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
            yield frame.astype({"doc_id": "Int64"})

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInPandas(cut, PIECES)


def _patterns(length: int, present: np.ndarray) -> np.ndarray:
    """All (a, b, c) with a >= b >= c that fill a sequence, of lengths that
    are present; 0 stands for no document."""
    b, c = np.meshgrid(np.arange(length + 1), np.arange(length + 1), indexing="ij")
    b, c = b[b >= c], c[b >= c]
    a = length - b - c
    ok = (a >= b) & present[a.clip(0)] & present[b] & present[c]
    return np.stack([a[ok], b[ok], c[ok]], axis=1)


def _repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram
    in the sense of least squares, by multiplicative updates."""
    def used(x: np.ndarray) -> np.ndarray:
        out = sum(np.bincount(patterns[:, k], x, len(histogram)) for k in range(3))
        out[0] = 0
        return out

    wanted = histogram[patterns].sum(axis=1)
    x = wanted / max(1, len(patterns))
    for _ in range(rounds):
        x = x * wanted / np.maximum(used(x)[patterns].sum(axis=1), 1e-9)
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) that use up ``histogram``, where entry n counts the
    pieces of n tokens and the last entry is a full sequence.

    Work and result depend on the sequence length, not on how many pieces
    there are.
    """
    left, length = histogram.astype(np.int64).copy(), len(histogram) - 1
    plan: Counter = Counter()
    if left[length]:
        plan[(length,)] = int(left[length])
        left[length] = 0
    present = left > 0
    present[0] = True
    patterns = _patterns(length, present)
    if len(patterns):
        fitted = _repeats(patterns, left.astype(float))
        for k in np.argsort(-fitted, kind="stable"):
            need = Counter(int(n) for n in patterns[k] if n)
            times = min(min(left[n] // m for n, m in need.items()), int(np.ceil(fitted[k])))
            if times > 0:
                plan[tuple(sorted(need.elements(), reverse=True))] += int(times)
                for n, m in need.items():
                    left[n] -= times * m
    # Best fit for the rest, longest first, all open sequences of a size at once.
    room: dict[int, Counter] = {length: Counter()}
    for n in range(length, 0, -1):
        count = int(left[n])
        while count:
            fit = min((r for r, packs in room.items() if r >= n and packs), default=None)
            if fit is None:
                times = -(-count // (length // n))
                per = min(length // n, count)
                full, rest = divmod(count, per)
                for m, t in ((per, full), (rest, 1)):
                    if m and t:
                        room.setdefault(length - m * n, Counter())[(n,) * m] += t
                count = 0
            else:
                pack, have = next(iter(room[fit].items()))
                times = min(have, count)
                room[fit][pack] -= times
                if not room[fit][pack]:
                    del room[fit][pack]
                room.setdefault(fit - n, Counter())[(*pack, n)] += times
                count -= times
    for packs in room.values():
        plan.update(packs)
    return list(plan.items())


def _places(plan: list[tuple[tuple[int, ...], int]], length: int) -> tuple[np.ndarray, ...]:
    """Where the k-th piece of each length goes: sorted keys (length, first k)
    with the sequence of that first piece and its offset."""
    rows, taken, sequence = [], [0] * (length + 1), 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for each in as
    few sequences of ``length`` tokens as the fit finds, gapless from offset 0.

    Needs doc_id, piece and ``length`` (1 to ``length``); other columns come
    along.  ``pieces`` is read several times, so it should be written.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    histogram = np.zeros(length + 1, np.int64)
    for n, count in counts.items():
        histogram[n] = count
    sizes, first, sequence, offset = _places(plan_sequences(histogram), length)
    keys = sizes * (1 << 50) + first

    def placed(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for n, k in batches:
            at = np.searchsorted(keys, n.to_numpy() * (1 << 50) + k.to_numpy(), side="right") - 1
            yield pd.DataFrame({"sequence_id": sequence[at] + k.to_numpy() - first[at], "offset": offset[at]})

    place = F.pandas_udf(placed, "sequence_id long, offset long")
    order = [c for c, kind in pieces.dtypes if kind != "binary" and c != "length"]
    out = with_position(pieces, ["length"], order, runs_for(int(histogram.sum())), "_k")
    return (out.withColumn("_place", place("length", "_k"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenizes and packs whole documents: doc_id, piece, start, length,
    ids_crc32 (of the little-endian ids), sequence_id and offset.

    ``with_ids`` adds the token ids themselves (little-endian 32-bit), which
    move once, after all pieces have their places.
    """
    pieces = token_pieces(docs, tokenizer, length).withColumn("ids_crc32", F.crc32("ids"))
    if not with_ids:
        return pack(written(pieces.drop("ids"), "pieces"), length)
    pieces = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), length).join(pieces.select("_row", "ids"), "_row").drop("_row")
