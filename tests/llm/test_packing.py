import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinerank.llm.packing import packed_documents, plan_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_places(got, length):
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length
    return len(sequences)


@pytest.mark.parametrize("length", [64, 2048])
def test_pieces_hold_every_token_and_sequences_are_gapless(docs, rows, length):
    tokenizer = Tokenizer.from_file(PATH)
    got = packed_documents(docs, PATH, length).collect()
    want = []
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % length + 1
        for k, stop in enumerate(range(first, len(ids) + 1, length)):
            start = max(0, stop - length) if k else 0
            want.append((repr(i), k, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())))
    assert sorted((repr(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    used = check_places(got, length)
    assert used <= 1.05 * sum(r.length for r in got) / length + 2


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_up_the_histogram(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(4 + seed / 2, 1, 5000).astype(int) + 1, 512)
    histogram = np.bincount(lengths, minlength=513)
    plan = plan_sequences(histogram)
    used = np.zeros(513, int)
    for pack, times in plan:
        assert sum(pack) <= 512
        for n in pack:
            used[n] += times
    assert (used == histogram).all()
    assert sum(t for _, t in plan) <= 1.01 * lengths.sum() / 512 + 1


def test_control_strings_in_texts_are_single_tokens(spark):
    # Made-up texts around the vocabulary's own control string.
    texts = ["see <|endoftext|> here", "<|endoftext|>", "a<|endoftext|>b  c", "<|endoftext|> <|endoftext|>\n"]
    tokenizer = Tokenizer.from_file(PATH)
    got = packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), PATH).collect()
    want = [[*tokenizer.encode(t, add_special_tokens=False).ids, 0] for t in texts]
    assert {r.doc_id: r.ids_crc32 for r in got} == {k: zlib.crc32(np.array(ids, "<u4").tobytes()) for k, ids in enumerate(want)}
    assert len(want[0]) == 5


def test_no_rows(nothing):
    assert packed_documents(nothing, PATH).collect() == []
