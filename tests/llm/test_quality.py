import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinerank.llm import jobs, quality
from cinerank.llm.quality import log_probabilities, with_perplexity


def plain_model(texts, order):
    """Interpolated modified Kneser-Ney probabilities, straight from the definition."""
    counts = {order: Counter()}
    for t in texts:
        data = b"\0" * (order - 1) + (t or "").encode()
        counts[order].update(data[k:k + order] for k in range(len(data) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    sums = defaultdict(lambda: [0, 0.0])
    off = {}
    for k, table in counts.items():
        n = [sum(c == m for c in table.values()) for m in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
        off[k] = [min(max(m + 1 - (m + 2) * y * n[m + 1] / n[m] if n[m] and n[m + 1] else 0.5, 0.05), m + 0.95) for m in range(3)]
        for g, c in table.items():
            sums[k, g[:-1]][0] += c
            sums[k, g[:-1]][1] += off[k][min(c, 3) - 1]

    def p(gram):
        if not gram:
            return 1 / 256
        total, freed = sums.get((len(gram), gram[:-1]), (0, 0))
        if not total:
            return p(gram[1:])
        c = counts[len(gram)][gram]
        return ((c - off[len(gram)][min(c, 3) - 1]) / total if c else 0) + freed / total * p(gram[1:])
    return p


@pytest.mark.parametrize("shipped", [4_000_000, 0])
def test_perplexity_follows_the_definition(spark, docs, rows, monkeypatch, shipped):
    monkeypatch.setattr(quality, "SHIPPED_GRAMS", shipped)
    p = plain_model([t for i, t in rows if i is not None and i < 40], 3)
    for r in with_perplexity(docs, docs.where("doc_id < 40"), 3).select("text", "perplexity", "worst").collect():
        if not r.text:
            assert r.perplexity is None and r.worst is None
            continue
        data = b"\0\0" + r.text.encode()
        logs = [math.log(p(data[k:k + 3])) for k in range(len(data) - 2)]
        assert r.perplexity == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-4)
        worst = min(sum(logs[k:k + quality.STRETCH]) for k in range(max(1, len(logs) - quality.STRETCH + 1)))
        assert r.worst == pytest.approx(math.exp(-worst / min(quality.STRETCH, len(logs))), rel=1e-4)


def test_probabilities_add_up(spark, docs):
    """After a seen context, all 256 bytes share one."""
    every = spark.range(256).selectExpr(f"{int.from_bytes(b'ab')} * 256 + id as gram")
    total = sum(math.exp(r.logp) for r in log_probabilities(docs, every, 3).collect())
    assert total == pytest.approx(1)


def test_junk_goes_and_good_text_stays(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    kept = Counter((r.keep, *labels[r.doc_id]) for r in jobs.document_quality(spark, root).collect() if r.doc_id in labels)
    assert kept[True, 1, 0] >= 0.97 * (kept[True, 1, 0] + kept[False, 1, 0]), kept
    assert kept[False, 0, 0] >= 0.6 * (kept[True, 0, 0] + kept[False, 0, 0]), kept


def test_unseen_texts_are_judged_like_trusted_ones(spark):
    """Half of the labels are hidden; of their documents, the good ones must
    pass in every language and most of the toxic ones must not."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    hidden = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)) == 0
    toxic = {r.doc_id: r.toxic for r in labels.where(hidden & (F.col("quality") == 1)).collect()}
    kept = defaultdict(list)
    for r in quality.classify(docs, labels.where(~hidden)).collect():
        if r.doc_id in toxic:
            kept["toxic" if toxic[r.doc_id] else r.lang].append(r.keep)
    share = {k: sum(v) / len(v) for k, v in kept.items()}
    print(share)
    assert share.pop("toxic") < 0.5
    assert len(share) == 4 and min(share.values()) >= 0.95, share


def test_no_rows(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.classify(nothing, labels).collect() == []
    assert {r.keep for r in quality.classify(docs.where("text <> ''"), labels.limit(0)).collect()} == {True}
