import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import STAGES


def test_stages_on_made_up_documents(spark, tmp_path):
    """Copies, a leak, a shared passage, odd rows, and clean prose that must stay."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    clean = [(k, prose(120)) for k in range(40)]
    passage, item = prose(60), prose(30)
    copies = [(100, clean[0][1]), (101, clean[0][1]), (102, clean[1][1].upper())]
    sharing = [(110, f"{prose(90)} {passage} {prose(90)}"), (111, f"{prose(90)} {passage} {prose(90)}")]
    leaks = [(120, f"{prose(50)} {item} {prose(50)}")]
    odd = [(130, None), (131, ""), (132, "12 + 34"), (5, clean[5][1]), (None, prose(50)), (6, prose(100))]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in clean + copies + sharing + leaks + odd]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({(r.doc_id, r.text) for r in docs.collect()})
        assert len(seen[-1]) == docs.count() or stage is corpus_pipeline.in_known_language
    languages, groups, passages, benchmarks = seen
    assert languages == {(k, t) for k, t, *_ in rows} - {(130, None), (131, ""), (132, "12 + 34")}
    assert languages - groups == {r for r in copies}
    assert all(passage in t for k, t in groups if k in (110, 111)) and not any(passage in (t or "") for _, t in passages)
    assert passages - benchmarks == set(leaks)
    assert set(clean) <= benchmarks
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {k for k, _ in benchmarks}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for r in sorted(pieces, key=lambda r: (r.doc_id is not None, r.doc_id, r.piece)):
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    # Each document ends with id 0.
    texts = {k: tokenizer.decode(v[:-1]) for k, v in ids.items()}
    assert all(texts[k] == t for k, t in clean if k not in (5, 6))


def made_up(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.mark.parametrize("labelled", [True, False])
def test_language_stage(spark, labelled):
    """Two made-up languages, a text in neither, and no languages at all."""
    rng = random.Random(3)
    rows = [(k, made_up(rng, ("abcdefgh", "nopqrstu")[k % 2], 60), ("en", "de")[k % 2] if labelled else None) for k in range(80)]
    rows += [(100, made_up(rng, "жзиклмпф", 60), None), (101, "12 + 3", None), (102, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()}
    assert kept == set(range(80)) | (set() if labelled else {100})


def test_no_rows(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    spark.read.parquet(f"{root}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
