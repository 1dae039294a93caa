"""Text quality by perplexity under an interpolated, modified Kneser-Ney model
of byte n-grams, trained on trusted documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import written

ORDER = 5
#: Into how many parts texts are dealt so that no model judges what it has seen.
FOLDS = 2
#: Bytes in the short stretches that are judged beside the whole text.
STRETCH = 6
#: Up to this many distinct n-grams (12 bytes each) go to every task as one
#: table; beyond it each document's n-grams are joined with the table instead.
SHIPPED_GRAMS = 4_000_000
_STEP = 1 << 20


def grams(text: str, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each byte of the text, packed into a number.
    Zero bytes stand before its start."""
    raw = np.frombuffer(b"\0" * (order - 1) + text.encode("utf-8", "replace"), np.uint8).astype(np.int64)
    n = len(raw) - order + 1
    return reduce(lambda packed, k: (packed << 8) | raw[k:k + n], range(1, order), raw[:n])


def _counted(docs: DataFrame, order: int) -> DataFrame:
    """(gram, n) over all texts, added up before they are shuffled."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in batches:
            for text in batch["text"]:
                held.append(grams(text or "", order))
                if sum(map(len, held[-64:])) > _STEP or len(held) >= 4096:
                    yield _frame(held)
                    held = []
        if held:
            yield _frame(held)

    return docs.select("text").mapInPandas(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _frame(held: list[np.ndarray]) -> pd.DataFrame:
    found, n = np.unique(np.concatenate(held), return_counts=True)
    return pd.DataFrame({"gram": found, "n": n})


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and more, from how many n-grams have
    each small count."""
    have = counts.agg(*[F.sum((F.col("n") == k).cast("long")) for k in range(1, 5)]).first()
    n = [float(x or 0) for x in have]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    raw = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] and n[k + 1] else 0.5 for k in range(3)]
    return [min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw)]


def log_probabilities(trusted: DataFrame, wanted: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, logp) for every n-gram in ``wanted``: the natural logarithm of
    the probability of its last byte after the ones before.

    Counts, contexts and shorter n-grams meet in joins sharded by n-gram.
    Shorter n-grams count in how many different places they continue.
    """
    tables = {order: written(_counted(trusted, order), "counts")}
    for k in range(order - 1, 0, -1):
        shorter = tables[k + 1].groupBy((F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1))).alias("gram"))
        tables[k] = written(shorter.agg(F.count(F.lit(1)).alias("n")), "counts")
    known = wanted.select(F.col("gram").bitwiseAND(F.lit(255)).alias("gram")).distinct().withColumn("p", F.lit(1 / 256))
    for k in range(1, order + 1):
        counts = tables[k]
        off = _discounts(counts)
        taken = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
        context = F.shiftright("gram", 8)
        sums = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(taken).alias("freed"))
        here = wanted.select(F.col("gram").bitwiseAND(F.lit((1 << 8 * k) - 1)).alias("gram")).distinct()
        shorter = known.withColumnsRenamed({"gram": "suffix", "p": "p_shorter"})
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * max(1, k - 1)) - 1))
        own = F.coalesce((F.col("n") - taken) / F.col("total"), F.lit(0.0))
        # Written, so that no order's plan holds those of the orders before it.
        known = written(here.withColumn("suffix", suffix).withColumn("context", context).join(shorter, "suffix")
                 .join(counts, "gram", "left").join(sums, "context", "left")
                 .select("gram", (own + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("p_shorter")).alias("p")), "probabilities")
    return known.select("gram", F.log("p").alias("logp"))


def with_perplexity(docs: DataFrame, trusted: DataFrame, order: int = ORDER) -> DataFrame:
    """``docs`` with ``perplexity`` per byte of the whole text and ``worst``, that
    of its least likely ``STRETCH`` bytes in a row; null for a null or empty
    text, which has nothing to judge."""
    table = written(log_probabilities(trusted, written(_counted(docs, order), "wanted"), order), "grams")
    if table.count() > SHIPPED_GRAMS:
        return _joined_perplexity(docs, table, order)
    rows = table.toPandas().sort_values("gram")
    shipped = docs.sparkSession.sparkContext.broadcast((rows["gram"].to_numpy(), rows["logp"].to_numpy(np.float32)))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        keys, logs = shipped.value
        for texts in batches:
            yield pd.DataFrame([_judged(_logs(t, keys, logs, order)) if t else (0.0, 0.0) for t in texts],
                               columns=["perplexity", "worst"], dtype=float)

    found = F.pandas_udf(run, "perplexity double, worst double")("text")
    return docs.withColumn("_judged", F.when(F.length("text") > 0, found)).select("*", "_judged.*").drop("_judged")


def _logs(text: str, keys: np.ndarray, logs: np.ndarray, order: int) -> np.ndarray:
    """The logarithm of each byte's probability."""
    found, at = np.unique(grams(text, order), return_inverse=True)
    return logs[np.searchsorted(keys, found)].astype(float)[at]


def _judged(logs: np.ndarray) -> tuple[float, float]:
    """Perplexity of all bytes and of the worst stretch."""
    sums = np.concatenate([[0.0], np.cumsum(logs)])
    n = min(STRETCH, len(logs))
    return float(np.exp(-sums[-1] / len(logs))), float(np.exp(-(sums[n:] - sums[:-n]).min() / n))


def _joined_perplexity(docs: DataFrame, table: DataFrame, order: int) -> DataFrame:
    """The same by a join on n-grams.  Equal texts are scored once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["_text"], batch["text"], strict=True):
                found, at, n = np.unique(grams(text, order), return_inverse=True, return_counts=True)
                places = np.split(np.argsort(at, kind="stable").astype(np.int32), np.cumsum(n)[:-1])
                yield pd.DataFrame({"gram": found, "places": [p.tobytes() for p in places], "_text": key})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, found, places in zip(batch["_text"], batch["logs"], batch["places"], strict=True):
                at = np.frombuffer(b"".join(places), np.int32)
                logs = np.empty(len(at))
                logs[at] = np.repeat(found, [len(p) // 4 for p in places])
                out.append((key, *_judged(logs)))
            yield pd.DataFrame(out, columns=["_text", "perplexity", "worst"])

    docs = docs.withColumn("_text", F.md5("text"))
    found = (docs.where("text <> ''").select("_text", "text").dropDuplicates(["_text"])
             .mapInPandas(run, "gram long, places binary, _text string"))
    held = found.join(table, "gram").groupBy("_text").agg(F.collect_list(F.struct(F.col("logp").cast("float").alias("logp"), "places")).alias("held"))
    judged = (held.select("_text", F.col("held.logp").alias("logs"), F.col("held.places").alias("places"))
              .mapInPandas(judge, "_text string, perplexity double, worst double"))
    return docs.join(judged, "_text", "left").drop("_text")


def classify(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, order: int = ORDER) -> DataFrame:
    """Judges every document (doc_id, text, lang): doc_id, lang, perplexity,
    threshold, worst, worst_threshold and keep.

    ``labels`` (doc_id, quality, toxic) names the trusted documents: good and
    not toxic.  Texts are dealt into ``FOLDS`` parts, and each is judged by a
    model of the trusted documents in the other parts, so a trusted document
    is as new to its model as any other.  A language's threshold is that
    quantile of its trusted documents' perplexity, so it lets good prose pass
    at the same rate in each.  The worst stretch has a threshold of its own,
    since a few bad words vanish in the mean of a long text.  A language without trusted documents takes the highest.  Texts that
    are null or empty are not kept.  Without trusted documents all others are.
    """
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    trusted = docs.join(good, "doc_id", "left_semi")
    part = F.pmod(F.xxhash64("text"), F.lit(FOLDS))  # copies of a text share its part
    scored = reduce(DataFrame.union, [
        written(with_perplexity(docs.where(part == k), trusted.where(part != k), order).drop("text"), "perplexity")
        for k in range(FOLDS)])
    limits = scored.join(good, "doc_id", "left_semi").groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"),
        F.percentile_approx("worst", quantile, 10_000).alias("worst_threshold"))
    highest = limits.agg(F.max("threshold"), F.max("worst_threshold")).first()
    # One row for each language.
    out = scored.join(limits, "lang", "left")
    keep = F.col("perplexity").isNotNull()
    for value, limit, most in zip(("perplexity", "worst"), ("threshold", "worst_threshold"), highest, strict=True):
        out = out.withColumn(limit, F.coalesce(limit, F.lit(most).cast("double")))
        keep &= F.coalesce(F.col(value) <= F.col(limit), F.lit(True))
    return out.select("doc_id", "lang", "perplexity", "threshold", "worst", "worst_threshold", keep.alias("keep"))
