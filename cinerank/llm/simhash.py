"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked
within a small Hamming distance by hashing the balls around them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import connected_components, written

BITS = 64
#: Bits are blanked in this many blocks, one at a time.
BLOCKS = 3
#: Up to this many fingerprints that share a variant are compared in one task.
FEW = 4096
_STEP = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's SimHash as a signed 64-bit number.

    Words are split at ASCII white space after lower-casing A-Z.  A bit is set
    if it is set in over half of the shingles' XXH64 hashes (seed 42).  A
    shorter text is one shingle; a text without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _STEP):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + _STEP], ends[at:at + _STEP], strict=True)], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with the SimHash of its ``text`` as ``fingerprint`` (long)."""
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", F.pandas_udf(hashed, "long")("text"))


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def _xor_each(kept: Column, masks: list[int]) -> Column:
    return F.transform(_longs(masks), lambda x: kept.bitwiseXOR(x))


def _blanked_balls() -> Column:
    """Variants of ``f``: with one block of bits blanked, the rest as it is or
    with one bit flipped.

    Two fingerprints at most 3 bits apart share a variant: blank a block that
    holds one of those bits, and the 2 others, one flipped on either side,
    meet in the middle.
    """
    every = (1 << BITS) - 1
    cuts = [BITS * k // BLOCKS for k in range(BLOCKS + 1)]
    out = []
    for low, high in zip(cuts, cuts[1:], strict=False):
        blank = ((1 << high) - 1) ^ ((1 << low) - 1)
        flips = [0] + [1 << b for b in range(BITS) if not blank >> b & 1]
        # Each block's own number stands where its bits were.
        mark = (len(out) + 1) << low
        kept = F.col("f").bitwiseAND(F.lit(_signed(every ^ blank)))
        out.append(_xor_each(kept, [x ^ mark for x in flips]))
    return F.concat(*out)


def _spanning_links(distance: int):
    """Enough links among each list's fingerprints to connect all those within
    ``distance`` bits, as a, b, a, b, ...; never more than the list is long."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            out = []
            for todo in lists:
                todo, links = np.asarray(todo, np.int64), []
                while len(todo):
                    reached, todo = [todo[0]], todo[1:]
                    while reached and len(todo):
                        f = reached.pop()
                        near = np.bitwise_count((todo ^ f).view(np.uint64)) <= distance
                        for g in todo[near]:
                            links += (f, g)
                            reached.append(g)
                        todo = todo[~near]
                out.append(np.array(links, np.int64))
            yield pd.Series(out)

    return F.pandas_udf(run, "array<long>")("all")


def _crowded_links(crowd: DataFrame) -> DataFrame:
    """Links within 3 bits among many close fingerprints, without comparing pairs.

    Even fingerprints (by their number of set bits) go to all points within 2
    bits, odd ones to all within 1.  At an even point every odd fingerprint is
    1 bit away and every even one at most 2, so all are within 3 bits of any
    odd one; at an odd point all are within 1 bit, so within 2 of each other.
    One hub for each point links them all, and no link is missed.
    """
    one = [0] + [1 << i for i in range(BITS)]
    two = [(1 << i) | (1 << j) for i in range(BITS) for j in range(i)]
    odd = F.bit_count("f") % 2 == 1
    points = crowd.select("f", odd.alias("odd"), F.explode(
        F.when(odd, _xor_each(F.col("f"), one)).otherwise(_xor_each(F.col("f"), one + two))).alias("point"))
    hub = F.when((F.bit_count("point") % 2 == 1) | F.col("odd"), F.col("f"))
    # Only the points within 2 bits of f exist, so a list holds 2081 at most.
    met = points.groupBy("point").agg(F.min(hub).alias("a"), F.collect_list("f").alias("all")).where("a is not null and size(all) > 1")
    return met.select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b) pairs of the distinct fingerprints ``f`` that connect all those
    within ``distance`` bits (3 at most)."""
    if not 0 <= distance <= 3:
        raise ValueError("distance must be from 0 to 3")
    # One hub stands for links of up to 3 bits, so a smaller radius has no crowds.
    few = FEW if distance == 3 else 1 << 30
    # Each fingerprint has over a hundred variants: spread the few megabytes they come from.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (prints.repartition(tasks, F.xxhash64("f")).select("f", F.explode(_blanked_balls()).alias("variant"))
           .groupBy("variant").agg(F.collect_list("f").alias("all")).where("size(all) > 1")
           .select(F.sort_array("all").alias("all")).distinct())
    met = written(met, "met")
    links = met.where(F.size("all") <= few).select(_spanning_links(distance).alias("links"))
    pairs = links.where("size(links) > 0").select(F.explode(F.transform(
        F.sequence(F.lit(0), (F.size("links") / 2 - 1).cast("int")), lambda i: F.struct(F.get("links", 2 * i).alias("a"), F.get("links", 2 * i + 1).alias("b")))).alias("p"))
    crowd = met.where(F.size("all") > few).select(F.explode("all").alias("f")).distinct()
    return pairs.select("p.a", "p.b").distinct().union(_crowded_links(crowd))


def _grouped(docs: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Each row's doc_id, text digest and fingerprint ``f``; and the ``root``
    of every distinct fingerprint's group."""
    slim = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    prints = written(with_fingerprint(slim, shingle).select("doc_id", "digest", F.col("fingerprint").alias("f")), "prints")
    distinct = prints.select("f").distinct()
    roots = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "f")
    return prints, distinct.join(roots, "f", "left").select("f", F.coalesce("root", "f").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Returns doc_id, fingerprint (16 lowercase hex digits) and component_id:
    the smallest doc_id that links of at most ``distance`` bits reach, the
    document's own included.

    Null and empty texts have fingerprint zero and link like any other;
    repeated rows each give a row.
    """
    prints, roots = _grouped(docs, shingle, distance)
    least = prints.groupBy("f").agg(F.min("doc_id").alias("least")).join(roots, "f")
    least = roots.join(least.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return prints.join(least, "f").select("doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs``, whole, that stand for their group of
    near-duplicates: one each, that with the smallest doc_id (null last)."""
    prints, roots = _grouped(docs, shingle, distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    # Fingerprints first, then groups: a group of any size is a few partial rows.
    chosen = (prints.groupBy("f").agg(first).join(roots, "f").groupBy("root").agg(F.min("first").alias("first"))
              .select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest")))
    keyed = docs.withColumn("_text", F.md5(F.coalesce("text", F.lit(""))))
    kept = keyed.join(chosen, keyed["doc_id"].eqNullSafe(chosen["_id"]) & (keyed["_text"] == chosen["_digest"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text"]).drop("_text")
