import hashlib
from collections import Counter

import numpy as np
import pytest

from cinerank.llm import substrings
from cinerank.llm.substrings import anchors, without_repeats


def plain(rows, length):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    for (doc_id, _), d in zip(rows, data, strict=True):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(d) else 0
        yield repr((doc_id, len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))


@pytest.mark.parametrize(("length", "crowd"), [(200, 20_000), (50, 20_000), (50, 1), (33, 20_000)])
def test_matches_a_count_of_all_strings(docs, rows, monkeypatch, length, crowd):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    got = without_repeats(docs.select("doc_id", "text"), length, keep_text=False).collect()
    want = sorted(plain(rows, length))
    assert sorted(repr(tuple(r)) for r in got) == want


def test_text_keeps_its_column_and_clashing_names(docs, rows):
    got = without_repeats(docs.withColumnRenamed("f", "n_spans"))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "start", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    texts = dict(rows)
    for r in got.where("n_removed = 0 and doc_id <> 3").collect():
        assert r.text == texts[r.doc_id]
    assert got.where("text = ''").count() > 0


def test_long_texts_go_by_blocks(docs, rows, monkeypatch):
    monkeypatch.setattr(substrings, "_STEP", 700)
    step = substrings._anchor_rows(50)
    import pyarrow as pa
    data = b"".join((t or "").encode() for _, t in rows)[:9000]
    batch = pa.record_batch([pa.array([1]), pa.array([data], pa.binary())], names=["key", "text"])
    cut = {a for b in step(iter([batch])) for a in b["at"].to_pylist()}
    assert cut == set(anchors(np.frombuffer(data, np.uint8), 50)[0].tolist())


def test_no_rows(nothing):
    assert without_repeats(nothing).collect() == []
