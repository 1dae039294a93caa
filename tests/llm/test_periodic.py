import hashlib
import random

import numpy as np
import pytest

from cinerank.llm.periodic import run_report, runs_of


def brute(words, periods=4, least=6):
    """Every run by comparing all words at every distance."""
    out, n = [], len(words)
    for p in range(1, n // periods + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            size, i = j - i + p, j + 1
            start = j - size + p
            run = words[start:start + size]
            if size >= max(least, periods * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                out.append((start, size, p))
    return sorted(out, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("periods", [3, 4])
def test_runs_are_those_of_all_comparisons(periods):
    rng = random.Random(periods)
    for _ in range(1500):
        n = rng.randint(0, 70)
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(n)]
        for _ in range(rng.randint(0, 3) if n else 0):
            a = rng.randrange(n)
            p = rng.randint(1, (n - a) // 4 + 1)
            for i in range(a, min(n, a + p * rng.randint(3, 9))):
                words[i] = words[a + (i - a) % p]
        assert runs_of(np.array(words, np.int64), n, periods=periods) == brute(words, periods)


def test_long_loops():
    assert runs_of(np.zeros(300_000, np.int64), 300_000) == [(0, 300_000, 1)]
    words = np.concatenate([np.arange(50, 1000), np.tile(np.arange(37), 5000), [3, 3]])
    assert runs_of(words, len(words)) == [(950, 185_000, 37)]


def test_report_of_whole_texts(spark, docs, rows):
    looped = [(100, "a b c " * 9 + "d"), (101, "go go\tgo \n go go go stop " * 4), (102, " x" * 5), (103, "x " * 6)]
    more = spark.createDataFrame(looped, "doc_id long, text string")
    got = {}
    for r in run_report(docs.select("doc_id", "text").union(more)).collect():
        got.setdefault(r.doc_id, []).append(tuple(r)[1:])
    want = {}
    for i, text in rows + looped:
        words = (text or "").encode().split()
        runs, dropped = brute(words), set()
        for start, length, period in runs:
            dropped.update(range(start + period, start + length))
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        longest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        short = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        want.setdefault(i, []).append((len(runs), *longest, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(short).hexdigest()))
    assert {i: sorted(map(repr, r)) for i, r in got.items()} == {i: sorted(map(repr, r)) for i, r in want.items()}
    assert got[103][0][:5] == (1, 0, 6, 1, 6000) and got[102][0][0] == 0


def test_no_rows(nothing):
    assert run_report(nothing).collect() == []
