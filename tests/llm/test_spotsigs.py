from itertools import combinations

from cinerank.llm.spotsigs import fingerprint, jaccard, likeness, near_duplicates, signatures


def sets_of(text):
    return set(signatures(text or "").tolist())


def test_signatures_follow_anchors():
    assert len(signatures("The cat sat on the mat")) == 3
    assert set(signatures("x THE cat sat")) == set(signatures("the, cat. sat!"))
    assert len(signatures("no anchors here?".replace("no", "nothing"))) == len(signatures("!?")) == 1
    assert len(signatures("")) == 0


def test_likeness_is_the_jaccard_share(spark, docs, rows):
    texts = [t for _, t in rows]
    pairs = list(zip(texts, texts[1:], strict=False)) + [(t, t) for t in texts] + [(texts[1], texts[1] + " the end")]
    df = spark.createDataFrame([(a, b) for a, b in pairs], "a string, b string").select("a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("near"))
    for a, b, near in df.collect():
        x, y = sets_of(a), sets_of(b)
        assert abs(near - (len(x & y) / len(x | y) if x | y else 1.0)) < 1e-12


def test_near_duplicates_match_all_pairs(spark):
    base = [" ".join(f"the {chr(97 + (k * 7 + s) % 26)}{k}{s // 3} of" for k in range(40 + s)) for s in range(12)]
    texts = base + [t.replace("the", "a", n) for t in base for n in (1, 3, 6)] + ["", "one", "the same", "the same"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    prints = sorted({signatures(t).tobytes().hex() for t in texts} - {""})
    want = {frozenset(p) for p in combinations(prints, 2) if jaccard(*p) >= 0.8}
    got = near_duplicates(df).collect()
    assert want and {frozenset((r.a, r.b)) for r in got} == want and len(got) == len(want)


def test_no_rows(nothing):
    assert near_duplicates(nothing).collect() == []
