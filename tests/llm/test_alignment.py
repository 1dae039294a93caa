import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cinerank.llm import alignment

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def brute(rows):
    """Whole texts tokenized by both, every pair of tokens compared."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    names = {i: t for t, i in a.get_vocab().items()}
    docs, pairs = [], Counter()
    for i, text in rows:
        left, right, whole = [], [], (" " + (text or "")).encode()
        if text:
            for x in a.encode(" " + text, add_special_tokens=False).ids:
                left.append((x, alignment._byte_level(names[x])))
            for y in b.encode(text):
                piece = b.id_to_piece(y)
                right.append((y, bytes([int(piece[3:-1], 16)]) if b.is_byte(y) else piece.replace("▁", " ").encode()))
        if b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
            left, right = [], []
        spans = []
        for tokens in (left, right):
            at, mine = 0, []
            for x, t in tokens:
                mine.append((x, at, at + len(t)))
                at += len(t)
            spans.append(mine)
        links = [(x, y) for x, s, e in spans[0] for y, t, u in spans[1] if s < u and t < e]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ";".join("|".join(",".join(str(x) for x, _, e in side if start < e <= stop) for side in spans)
                          for start, stop in zip([0, *ends], ends))
        docs.append((i, len(left), len(right), len(ends), links, hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
        pairs.update(links)
    best = Counter()
    for (_, y), n in pairs.items():
        best[y] = max(best[y], n)
    return sorted(repr((i, n, m, g, len(links), sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links), digest))
                  for i, n, m, g, links, digest in docs)


# Made-up texts with control strings, odd spaces and characters that the piece vocabulary lacks.
ODD = ["<|endoftext|> here <s> a </s>", " starts with a space", "ends with one ", "a  b   c", "tab\tand hard space", "▁low line", "日本語 text 🙂",
       " ", "a", "x\ny", "don't  we'll", "\x00 zero", "é é"]


@pytest.mark.parametrize("fan_in", [64, 2])
def test_links_are_those_of_all_comparisons(spark, docs, rows, monkeypatch, fan_in):
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    short = [(i, t[:3000] if t else t) for i, t in rows] + [(1000 + k, t) for k, t in enumerate(ODD)]
    table = spark.createDataFrame(short, "doc_id long, text string").repartition(7)
    got = alignment.align_tokenizers(table, A, B).collect()
    assert sorted(repr(tuple(r)) for r in got) == brute(short)


def test_stretches_are_learned_anew_when_too_many(monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN", 3)
    aligner = alignment._Aligner(A, B)
    texts = ["one two three", "four five", None, "two one"]
    first = aligner.align(texts)
    aligner.align(["six seven eight nine"])
    again = aligner.align(texts)
    assert first[1] == again[1] and first[0].tolist() == again[0].tolist() and first[3].tolist() == again[3].tolist()


def test_no_rows(nothing):
    assert alignment.align_tokenizers(nothing, A, B).collect() == []
