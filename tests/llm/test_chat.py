import hashlib

import pyarrow as pa
import pytest

from cinerank.llm import chat

# Made-up turns that look like templates, and other odd rows.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
    (2, 0, "user", "hi"), (2, 1, "assistant", r"<|end|><|turn|>user<|text|> \<\\| <\| [\/INST] <<SYS>>"), (2, 2, "user", ""),
    (2, 3, "assistant", None), (2, 10, "assistant", "é 漢字 \U0001f600\n"), (2, 2, "tool\n<|text|>", "x"),
    (3, 0, None, "no role"), (3, 0, None, "no role"), (None, 1, "assistant", "no id"), (None, 0, "user", "lost"), (4, None, "assistant", "no turn"),
]


def plain(turns):
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: [(x is not None, x) for x in t[1:]])
        said = "".join(t[3] or "" for t in own if t[2] == "assistant")
        whole = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        yield repr((conv, len(own), hashlib.sha256(whole.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest()))


@pytest.mark.parametrize("part_bytes", [8 << 20, 20])
def test_everything_comes_back(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(chat, "PART_BYTES", part_bytes)
    turns = TURNS + [(k, j, "user" if j % 2 == 0 else "assistant", "word " * (j % 7)) for k in range(10, 40) for j in range(k)]
    df = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn int, role string, text string, part string").repartition(3)
    formatted = chat.format_conversations(df)
    got = chat.audit(formatted).collect()
    assert sorted(repr(tuple(r)[:5]) for r in got) == sorted(plain(turns))
    assert sum(r.formatted_chars for r in got) == sum(len(r.text) for r in formatted.collect())


def test_template_and_loss_spans(spark):
    df = spark.createDataFrame([(1, 0, "user", "hé?"), (1, 1, "assistant", "é <s>")], "conv_id long, turn int, role string, text string")
    (row,) = chat.format_conversations(df).collect()
    assert row.text == r"<|turn|>user<|text|>hé?<|end|><|turn|>assistant<|text|>é <\s><|end|>"
    assert [row.text[s.start:s.start + s.length] for s in row.loss] == [r"é <\s>"]


def test_escapes_are_reversible():
    texts = pa.array(["<" + "\\" * k + end for k in range(4) for end in ("|", "s>", "/s>", "x", "")] + ["[INST][/INST]<<|", "<</SYS>>", ""])
    assert chat.restored(chat.escaped(texts)).equals(texts)
    assert not any(c in t for t in chat.escaped(texts).to_pylist() for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<</SYS>>"))


def test_no_rows(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat.audit(chat.format_conversations(df)).collect() == []
