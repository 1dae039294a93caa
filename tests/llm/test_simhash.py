import random
import re

import pytest
import xxhash

from cinerank.llm import simhash
from cinerank.llm.common import connected_components
from cinerank.llm.simhash import fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 3 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Each distinct fingerprint's group by comparing all pairs."""
    todo, group = set(prints), {}
    while todo:
        start = todo.pop()
        group[start], edge = start, [start]
        while edge:
            f = edge.pop()
            near = {g for g in todo if (f ^ g).bit_count() <= 3}
            todo -= near
            edge += near
            group.update(dict.fromkeys(near, start))
    return group


def test_matches_a_comparison_of_all_pairs(docs, rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = plain_groups({f for _, f in prints})
    least = {}
    for i, f in prints:
        if i is not None:
            least[group[f]] = min(i, least.get(group[f], i))
    want = sorted((repr(i), f"{f:016x}", least.get(group[f])) for i, f in prints)
    got = near_duplicate_groups(docs)
    assert sorted((repr(r.doc_id), r.fingerprint, r.component_id) for r in got.collect()) == want


@pytest.mark.parametrize("few", [4096, 8])
def test_crowds_and_chains_of_fingerprints(spark, monkeypatch, few):
    """Clusters dense enough to share variants many times over, chains of
    three-bit steps, and strangers."""
    monkeypatch.setattr(simhash, "FEW", few)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for _ in range(3):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(250)}
    step = rng.getrandbits(64)
    for k in range(20):
        prints.add(step := step ^ sum(1 << b for b in rng.sample(range(64), 3)))
    signed = {f - (1 << 64) if f >> 63 else f for f in prints}
    df = spark.createDataFrame([(f,) for f in signed], "f long")
    roots = {r.node: r.root for r in connected_components(fingerprint_links(df)).collect()}
    mask, want = (1 << 64) - 1, plain_groups(prints)
    pairs = {(want[f & mask], roots.get(f, f)) for f in signed}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_no_rows(nothing):
    assert near_duplicate_groups(nothing).collect() == []
