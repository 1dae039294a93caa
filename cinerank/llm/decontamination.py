"""Benchmark decontamination by winnowing: finds every run of words that a
document shares with a benchmark item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.licenses import words

WINDOW = 10


def _grams(found: str, k: int, span: int) -> Column:
    """(gram, at) of all runs of ``k`` words, in order; null for fewer than
    ``span`` words, which hold no window."""
    return F.when(F.size(found) >= span, F.transform(F.sequence(F.lit(0), F.size(found) - k), lambda i: F.struct(
        F.xxhash64(*[F.get(F.col(found), i + j) for j in range(k)]).alias("gram"), i.alias("at"))))


def _winnowed(grams: str, width: int) -> Column:
    """Places of the smallest hash of every ``width`` neighbours, each once."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(grams) - width + 1, F.lit(1))),
        lambda i: F.array_min(F.slice(F.col(grams), i, width))["at"]))


def _fingerprints(texts: DataFrame, key: str, span: int) -> DataFrame:
    """(key, gram, at): fingerprints such that any ``span`` words shared by two
    texts hold a place of each with the same gram."""
    k = (span + 1) // 2
    return (texts.select(key, words(F.col("text")).alias("words")).select(key, _grams("words", k, span).alias("grams")).where("grams is not null")
            .select(key, "grams", _winnowed("grams", span - k + 1).alias("places"))
            .select(key, F.inline(F.transform("places", lambda p: F.get(F.col("grams"), p)))))


def shared_windows(docs: DataFrame, items: DataFrame, key: str = "text_key", window: int = WINDOW) -> DataFrame:
    """(key, start, span, item_id): where ``span`` words of a document equal a
    window of an item; ``span`` is ``window``, or all words of a shorter item.

    ``docs`` has key and text, ``items`` item_id and text.  Documents and
    items are joined on winnowed fingerprints; each hit is then extended to
    all windows that hold it, and those are compared word for word.
    """
    items = items.withColumn("words", words(F.col("text")))
    spans = [r["span"] for r in items.where("size(words) > 0")
             .select(F.least(F.size("words"), F.lit(window)).alias("span")).distinct().collect()]
    found = None
    for span in sorted(spans):  # one, unless there are items of fewer words than a window
        k = (span + 1) // 2
        own = items.where(F.least(F.size("words"), F.lit(window)) == span)
        wanted = _fingerprints(own, "item_id", span).select("gram").distinct()
        hits = (_fingerprints(docs, key, span).join(wanted, "gram").select(key, "at").distinct()
                .groupBy(key).agg(F.collect_list("at").alias("hits")))
        starts = F.array_distinct(F.flatten(F.transform("hits", lambda i: F.sequence(
            F.greatest(i - (span - k), F.lit(0)), F.least(i, F.size("words") - span)))))
        run = lambda s: F.array_join(F.slice(F.col("words"), s + 1, span), " ")
        near = (docs.join(hits, key).withColumn("words", words(F.col("text")))
                .select(key, F.explode(F.transform(starts, lambda s: F.struct(s.alias("start"), run(s).alias("run")))).alias("w"))
                .select(key, "w.start", "w.run"))
        windows = own.select("item_id", F.explode(F.transform(
            F.sequence(F.lit(0), F.size("words") - span), run)).alias("run")).distinct()
        same = near.join(windows, "run").select(key, "start", F.lit(span).alias("span"), "item_id").distinct()
        found = same if found is None else found.union(same)
    if found is None:
        found = docs.sparkSession.createDataFrame([], f"{key} string, start int, span int, item_id string")
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document (doc_id, text) stands in ``benchmark``
    (item_id, text): doc_id, n_words, n_hit (words inside any shared window),
    n_items, items_sha256 (of the sorted item ids, comma-joined), contaminated and
    text_key (the text's MD5).

    A null text has no words and is clean.  Equal texts are answered alike,
    repeated rows each give a row, and an item that stands twice counts once.
    """
    keyed = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    found = shared_windows(keyed.select("text_key", "text"), items, window=window)
    end = F.col("start") + F.col("span")
    before = Window.partitionBy("text_key").orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    covered = (found.select("text_key", "start", "span").distinct()
               .withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("text_key").agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit")))
    named = found.groupBy("text_key").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (keyed.select("doc_id", "text_key", F.size(words(F.col("text"))).cast("long").alias("n_words"))
            .join(covered.join(named, "text_key"), "text_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), "text_key"))
