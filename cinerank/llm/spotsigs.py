"""SpotSigs fingerprints: the content words that follow common words.

Every common word is an anchor; with the chain of content words after it, it
makes one signature.  Running text is full of anchors and page furniture is
not, so the set of signatures follows what a document says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of several languages.
ANCHORS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
au aux avec dans de des du elle en est et il la le les ou par pas pour que qui sur un une
als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
como con de del el en es la las lo los no para por que se su un una y
""".split())
CHAIN = 2
WORD = re.compile(r"\w+")


def signatures(text: str, anchors: frozenset = ANCHORS, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a whole text.  A text without
    anchors has one, of all its words or, without words, of all it holds."""
    words = WORD.findall(text.lower())
    content = [w for w in words if w not in anchors]
    spots, after = [], 0
    for word in words:
        if word in anchors:
            spots.append(" ".join((word, *content[after:after + chain])))
        else:
            after += 1
    spots = set(spots) or ({" ".join(words) or text} if text else set())
    return np.unique(np.array([xxhash.xxh32_intdigest(s) for s in spots], dtype=">u4"))


def fingerprint(text: Column | str) -> Column:
    """The signatures as one string, eight hex digits each; empty for a null
    or empty text.  Equal texts have equal fingerprints."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([signatures(t or "").tobytes().hex() for t in texts], dtype=object)

    return F.pandas_udf(run, "string")(text)


def jaccard(a: str, b: str, least: float = 0.0) -> float:
    """Shared share of two fingerprints' signatures; 1 if both are empty.
    Pairs whose lengths alone keep them below ``least`` give 0 unread."""
    if a == b:
        return 1.0
    short, long = sorted((len(a), len(b)))
    if not short or short < least * long:
        return 0.0
    both = np.concatenate([np.frombuffer(bytes.fromhex(x), ">u4").astype(np.uint32) for x in (a, b)])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    share = shared / (len(both) - shared)
    return share if share >= least else 0.0


def likeness(a: Column | str, b: Column | str, least: float = 0.0) -> Column:
    """``jaccard`` of two fingerprint columns, from 0 to 1."""
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([jaccard(x or "", y or "", least) for x, y in zip(left, right, strict=True)], dtype=float)

    return F.pandas_udf(run, "double")(a, b)


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(a, b, likeness): distinct fingerprints of ``docs`` (text) that share at
    least ``threshold`` of their signatures.

    Sets are partitioned by length so that only neighbouring partitions can
    match.  In each, two sets meet only if they share one of their first
    signatures, as many as a match at the threshold cannot do without.  Copies
    count once; join on the fingerprint to get back to documents.
    """
    prints = docs.select(fingerprint("text").alias("print")).distinct().where("print <> ''")
    size = F.length("print") / 8
    band = F.floor(F.log(size) / -np.log(threshold) + 1e-9).cast("int")
    first = (size - F.ceil(size * threshold) + 1).cast("int")
    spots = prints.select("print", band.alias("band"), F.explode(F.transform(
        F.sequence(F.lit(0), first - 1), lambda i: F.substring("print", i * 8 + 1, F.lit(8)))).alias("spot"))
    left = spots.select(F.col("print").alias("a"), "band", "spot")
    right = spots.select(F.col("print").alias("b"), F.explode(F.array("band", F.col("band") - 1)).alias("band"), "spot")
    own = F.length("a") < F.length("b")
    pairs = left.join(right, ["band", "spot"]).where(own | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b"))))
    pairs = pairs.where(F.length("a") >= threshold * F.length("b")).select("a", "b").distinct()
    return pairs.withColumn("likeness", likeness("a", "b", threshold)).where(F.col("likeness") >= threshold)
