"""Periodic runs: stretches of words that repeat a shorter stretch over and
over, such as a phrase in a loop.

Squares are caught as a text grows.  Once a block of 2^k words is complete it
becomes a catcher: every word appended while the next block fills moves its
comparison on by one, and a suffix equal to the block is a square in the
making.  Squares grow into runs, and what a known run explains is not followed
again.  All catchers of one size advance together, over all texts of a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start:long,length:long,period:long>>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _agreeing(words: np.ndarray, at: int, period: int, step: int) -> int:
    """First place from ``at`` in direction ``step`` whose word differs from
    the one a period later."""
    size = 64
    while True:
        if step > 0:
            stop = min(at + size, len(words) - period)
            same = words[at:stop] == words[at + period:stop + period]
        else:
            stop = max(at - size, -1)
            same = (words[stop + 1:at + 1] == words[stop + 1 + period:at + 1 + period])[::-1]
        if not same.all():
            return at + step * int(same.argmin())
        if stop in (-1, len(words) - period):
            return stop
        at, size = stop, 2 * size


def _catch(words: np.ndarray, names: np.ndarray, block: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of the blocks that come again after ``block`` to
    2 * ``block`` - 1 words, and then at that distance until ``periods``
    periods are covered."""
    rows = np.zeros((-(-len(names) // block) + 1) * block, np.uint64)
    rows[:len(names)] = names
    rows = rows.reshape(-1, block)
    catcher, appended = np.nonzero(rows[1:] == rows[:-1, :1])
    place, period = catcher * block, appended + block
    for k in range(1, periods - 1):
        again = place + k * period
        ok = again < len(names)
        ok[ok] = names[again[ok]] == names[place[ok]]
        place, period = place[ok], period[ok]
    return place, period


def runs_of(words: np.ndarray, longest: int, reach=None, periods: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """All (start, length, period) in ``words`` (integers) of ``least`` words
    and ``periods`` periods or more (3 at least), by start and period.

    A run has no smaller period and cannot be extended.  ``longest`` bounds a
    run's length; ``reach(n)`` may say how many of the first words can hold
    runs of n words.
    """
    found: list[tuple[int, int, int]] = []
    names, block = words.astype(np.uint64) * _MIX, 1
    names ^= names >> np.uint64(29)
    while periods * block <= longest:
        if reach:
            names = names[:max(0, reach(periods * block))]
        place, period = _catch(words, names, block, periods)
        # Known runs explain the blocks inside them at multiples of their period.
        open_, known = np.ones(len(place), bool), np.array(found, np.int64).reshape(-1, 3)
        first, last = np.searchsorted(place, known[:, 0]), np.searchsorted(place, known[:, 0] + known[:, 1])
        for k in np.flatnonzero(last > first):
            a, b, (start, length, q) = first[k], last[k], known[k]
            open_[a:b] &= (period[a:b] % q != 0) | (place[a:b] + period[a:b] + block > start + length)
        place, period = place[open_], period[open_]
        order = np.lexsort((place, period))
        place, period, k = place[order], period[order], 0
        while k < len(place):
            s, p = int(place[k]), int(period[k])
            stop = _agreeing(words, s, p, 1)
            start = _agreeing(words, s, p, -1) + 1
            if stop - start + p >= periods * p:
                found.append((start, stop - start + p, p))
            # The run that was just followed explains its later blocks too.
            k += 1
            while k < len(place) and period[k] == p and place[k] < stop:
                k += 1
        names = names[:-block] * _MIX + names[block:]
        names ^= names >> np.uint64(31)
        block *= 2
    return sorted((r for r in found if r[1] >= least), key=lambda r: (r[0], r[2]))


def _of_texts(texts: pa.Array, periods: int, least: int) -> pa.Array:
    """Runs of each text and the text with every run cut to its first period."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    parent, flat = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.not_equal(flat, "")
    parent, flat = parent.filter(filled).to_numpy(), flat.filter(filled)
    sizes = np.bincount(parent, minlength=len(texts))
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    # Longest texts first, each followed by a word of its own that ends all runs.
    order = np.argsort(-sizes, kind="stable")
    before = np.cumsum(sizes) - sizes
    starts = np.cumsum(sizes[order] + 1) - sizes[order] - 1
    place = np.empty(len(texts), np.int64)
    place[order] = starts
    words = -1 - np.arange(len(codes) + len(texts), dtype=np.int64)
    words[np.arange(len(codes)) + np.repeat(place - before, sizes)] = codes

    def reach(n: int) -> int:
        long = int(np.searchsorted(-sizes[order], -n, side="right"))
        return int(starts[long]) if long < len(starts) else len(words)

    runs: list[list[dict]] = [[] for _ in range(len(texts))]
    keep = np.ones(len(codes), bool)
    for start, length, period in runs_of(words, int(sizes.max(initial=0)), reach, periods, least):
        at = int(np.searchsorted(starts, start, side="right")) - 1
        doc, start = int(order[at]), start - int(starts[at])
        runs[doc].append({"start": start, "length": length, "period": period})
        keep[before[doc] + start + period:before[doc] + start + length] = False
    left = np.concatenate([[0], np.cumsum(np.bincount(parent[keep], minlength=len(texts)))])
    short = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(keep))), " ")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.StructArray.from_arrays([pa.array(runs, kind), short], ["runs", "collapsed"])


def periodic_runs(text: Column | str, periods: int = 4, least: int = 6) -> Column:
    """Struct of ``runs`` (start, length and period in words, by start and
    period) and ``collapsed``: the text's words joined by single spaces,
    without those that only repeat a run's first period.

    Words are split at ASCII white space and compared exactly.  A run holds
    ``periods`` periods and ``least`` words or more.  A null, empty or blank
    text has no runs and an empty ``collapsed``.
    """
    return F.arrow_udf(lambda texts: _of_texts(texts, periods, least), f"runs {RUNS}, collapsed string")(text)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): the number of runs, its
    longest one (ties: the first, then the shortest period; null without runs)
    and digests of all runs and of the collapsed text."""
    docs = docs.select("doc_id", periodic_runs("text").alias("_made")).select("doc_id", "_made.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("n"), (-r.start).alias("s"), (-r.period).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    docs = docs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("_best"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return docs.select(
        "doc_id", "n_runs", (-F.col("_best.s")).alias("start"), F.col("_best.n").alias("length"), (-F.col("_best.p")).alias("period"),
        F.expr("1000 * _best.n div -_best.p").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
