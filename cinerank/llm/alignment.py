"""Aligns two tokenizers over a corpus: which of their tokens cover the same
bytes, how often each pair of ids does so, and which partner is each id's best.

Links are counted by spilling.  Each batch of documents leaves its records
(pair, document) as sorted zstd runs, dealt by the second tokenizer's ids.
Merging the runs in the order of those ids counts every pair and knows an id's
highest count as soon as that id ends; a second pass over the same runs then
streams the counts back to the documents.  Runs lie in the shared folder and
move through Spark's shuffle, never on an executor's own disk.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import batch_texts, written

#: Runs are dealt into this many parts by the second tokenizer's id.
PARTS = 16
#: Runs merged at a time, and batches whose documents one task completes.
FAN_IN = 64
#: Stretches of text kept with their tokens by each worker process.
KNOWN = 500_000
#: Bits of an id and of a document's number in its batch.
_ID, _DOC = 20, 18

# A space between two other characters always starts a new token of either
# kind, so what lies between such spaces can be tokenized once and looked up.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_RUN = re.compile(r"^\s|\s\s|\s$")

SPILLED = "batch long, part int, records binary, totals binary"
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups_sha256 string")


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one zstd block, all lowest bytes first."""
    planes = [c.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    sizes = np.array([len(columns), *map(len, columns)], "<i8").tobytes()
    return zstandard.compress(sizes + b"".join(planes), 1)


def _unpack(block: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(block)
    count = int(np.frombuffer(data, "<i8", 1)[0])
    at, out = 8 * (count + 1), []
    for n in np.frombuffer(data, "<i8", count, 8).tolist():
        planes = np.frombuffer(data, np.uint8, 8 * n, at).reshape(8, n)
        out.append(np.ascontiguousarray(planes.T).view("<i8").reshape(n))
        at += 8 * n
    return out


def _byte_level(token: str) -> bytes:
    """A byte-level vocabulary writes printable bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    return bytes(_byte_of()[c] for c in token)


@functools.cache
def _byte_of() -> dict[str, int]:
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] numbers, then the next."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())


class _Aligner:
    """Tokens of both kinds for stretches of text, each aligned once."""

    def __init__(self, byte_bpe: str, pieces: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        special = {i for i, t in self.a.get_added_tokens_decoder().items() if t.special}
        names = {i: t for t, i in self.a.get_vocab().items()}
        self.bytes_a = [b"" if i in special or i not in names else _byte_level(names[i]) for i in range(max(names) + 1)]
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.size_a, self.size_b = (np.array([len(t) for t in table]) for table in (self.bytes_a, self.bytes_b))
        self.forget()

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[bytes] = []
        #: Per stretch: tokens of A, of B, groups, links, and 1 if its bytes got lost.
        self.counts = np.zeros((0, 5), np.int64)
        self.first, self.links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, texts: list[str]) -> None:
        ids_a = [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        ids_b = self.b.encode([t[1:] for t in texts], num_threads=1)
        lost = np.zeros(len(texts), np.int64)
        for k, (text, x, y) in enumerate(zip(texts, ids_a, ids_b, strict=True)):
            whole = text.encode("utf-8", "surrogatepass")
            if b"".join([self.bytes_a[i] for i in x]) != whole or b"".join([self.bytes_b[i] for i in y]) != whole:
                ids_a[k], ids_b[k], lost[k] = [], [], 1
        n_a, n_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
        a, b = (np.fromiter(itertools.chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        # All stretches in a row: both kinds of tokens tile the same bytes.
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        from_ = np.searchsorted(end_b, end_a - self.size_a[a], "right")
        n = np.searchsorted(end_b - self.size_b[b], end_a, "left") - from_
        links = b[_spread(from_, n)] << _ID | np.repeat(a, n)
        ends, at_a, at_b = np.intersect1d(end_a, end_b, assume_unique=True, return_indices=True)
        stop_a = np.cumsum(n_a)
        n_links = np.diff(np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], stop_a])])
        n_groups = np.diff(np.searchsorted(at_a, np.concatenate([[0], stop_a])))
        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        rows, i, j = [], 0, 0
        for x, y in zip((at_a + 1).tolist(), (at_b + 1).tolist(), strict=True):
            rows.append(f"{','.join(names_a[i:x])}|{','.join(names_b[j:y])}")
            i, j = x, y
        at = 0
        for k, m in enumerate(n_groups.tolist()):
            self.place[texts[k]] = len(self.groups)
            self.groups.append(";".join(rows[at:at + m]).encode())
            at += m
        self.first = np.concatenate([self.first, len(self.links) + np.cumsum(n_links) - n_links])
        self.links = np.concatenate([self.links, links])
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, n_groups, n_links, lost], axis=1)])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its counts and the digest of its groups; per link its text and pair."""
        stretches: list[str] = []
        stops = []
        for text in texts:
            if text:
                stretches += [" " + w for w in (_CUT.split(text) if _RUN.search(text) else text.split(" "))]
            stops.append(len(stretches))
        if len(self.place) > KNOWN:
            self.forget()
        if new := list(set(stretches) - self.place.keys()):
            self._learn(new)
        codes = np.fromiter(map(self.place.__getitem__, stretches), np.int64, len(stretches))
        starts = np.array([0, *stops])
        sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(self.counts[codes], axis=0)])
        counts = np.diff(sums[starts], axis=0)
        counts[counts[:, 4] > 0] = 0
        digests = []
        for k, (start, stop) in enumerate(itertools.pairwise(starts.tolist())):
            groups = b";".join([self.groups[c] for c in codes[start:stop].tolist()]) if counts[k, 0] else None
            digests.append(hashlib.sha256(groups).hexdigest() if groups else "")
        doc = np.repeat(np.arange(len(texts)), np.diff(starts))
        whole = counts[doc, 0] > 0
        codes, doc = codes[whole], doc[whole]
        n = self.counts[codes, 3]
        return counts[:, :4], digests, np.repeat(doc, n), self.links[_spread(self.first[codes], n)]


@functools.cache
def _aligner(byte_bpe: str, pieces: str) -> _Aligner:
    """One for each worker process, which many tasks use in turn."""
    return _Aligner(byte_bpe, pieces)


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each stretch of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _spilled(rows: pa.RecordBatch, aligner: _Aligner) -> Iterator[tuple[int, int, bytes, bytes | None]]:
    """The batch's runs, one for each part, and last its documents."""
    batch = rows.column("row")[0].as_py()
    counts, digests, doc, pair = aligner.align(rows.column("text").to_pylist())
    records = np.sort((pair >> _ID) % PARTS << (2 * _ID + _DOC) | pair << _DOC | doc)
    first = _firsts(records)
    times, records = np.diff([*first, len(records)]), records[first]
    cuts = np.searchsorted(records, np.arange(PARTS + 1) << (2 * _ID + _DOC))
    for part, (start, stop) in enumerate(itertools.pairwise(cuts.tolist())):
        if start < stop:
            mine, n = records[start:stop], times[start:stop]
            pairs = mine >> _DOC & (1 << 2 * _ID) - 1
            at = _firsts(pairs)
            yield (batch, part, _pack(np.diff(pairs[at], prepend=0), np.diff([*at, len(mine)]), mine & (1 << _DOC) - 1, n),
                   _pack(np.diff(pairs[at], prepend=0), np.add.reduceat(n, at)))
    docs = pa.table([rows.column("doc_id"), *counts.T, pa.array(digests, pa.string())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema) as writer:
        writer.write_table(docs)
    yield batch, PARTS, sink.getvalue().to_pybytes(), None


def _by_side(run: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A run's (pair, total) columns, one id of the second tokenizer at a time."""
    pairs, totals = _unpack(run)[:2]
    pairs = np.cumsum(pairs)
    sides = pairs >> _ID
    for start, stop in itertools.pairwise([*_firsts(sides).tolist(), len(sides)]):
        yield int(sides[start]), pairs[start:stop], totals[start:stop]


def merge_runs(runs: Iterable[bytes]) -> bytes:
    """One run of all pairs with their totals, and 1 where a total is the
    highest of its second id."""
    out = [(np.zeros(0, np.int64),) * 3]
    merged = heapq.merge(*map(_by_side, runs), key=lambda x: x[0])
    for _, same in itertools.groupby(merged, key=lambda x: x[0]):
        _, pairs, totals = zip(*same, strict=True)
        pairs, totals = np.concatenate(pairs), np.concatenate(totals)
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        at = _firsts(pairs)
        totals = np.add.reduceat(totals[order], at)
        out.append((pairs[at], totals, totals == totals.max()))
    pairs, totals, best = (np.concatenate(c) for c in zip(*out, strict=True))
    return _pack(np.diff(pairs, prepend=0), totals, best)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _counted(spilled: DataFrame, batches: int) -> DataFrame:
    """Each part's pairs with their totals over all batches: part, records."""
    def merge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (part, group), same in itertools.groupby(_rows(rows), key=lambda r: r[:2]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([group], pa.int64()), pa.array([part], pa.int32()), pa.array([merge_runs(r[2] for r in same)], pa.binary())],
                ["batch", "part", "totals"])

    runs = spilled.where(F.col("part") < PARTS).select("batch", "part", "totals")
    while True:
        batches = -(-batches // FAN_IN)
        runs = (runs.select("part", F.pmod(F.xxhash64("batch"), F.lit(batches)).alias("group"), "totals")
                .repartition(PARTS * batches, "part", "group").sortWithinPartitions("part", "group")
                .mapInArrow(merge, "batch long, part int, totals binary"))
        if batches <= 1:
            return runs.select("part", F.col("totals").alias("records"))


def _completed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with what their links count. Rows come part by part, each
    part's counts before its runs, and the documents last."""
    sums: dict[int, np.ndarray] = {}
    for batch, part, counts, records in _rows(rows):
        if counts is not None:
            pairs, totals, best = _unpack(counts)
            pairs = np.cumsum(pairs)
        elif part < PARTS:
            steps, n, doc, times = _unpack(records)
            at = np.searchsorted(pairs, np.cumsum(steps))
            mine = sums.setdefault(batch, np.zeros((2, 1 << 10), np.int64))
            if len(doc) and doc.max() >= mine.shape[1]:
                mine = sums[batch] = np.pad(mine, ((0, 0), (0, int(doc.max()) + 1 - mine.shape[1])))
            for k, value in enumerate((best, totals)):
                np.add.at(mine[k], doc, times * np.repeat(value[at], n))
        else:
            docs = pa.ipc.open_stream(records).read_all()
            mine = sums.pop(batch, np.zeros((2, 0), np.int64))
            mine = np.pad(mine, ((0, 0), (0, max(0, len(docs) - mine.shape[1]))))[:, :len(docs)]
            docs = docs.append_column("n_best", pa.array(mine[0])).append_column("count_sum", pa.array(mine[1]))
            yield from docs.select([c.split()[0] for c in ALIGNED.split(", ")]).to_batches()


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """How the tokens of a byte-level BPE file (A) and a sentencepiece model
    (B) line up in each document, both applied to a space and the text.

    Returns, per row of ``docs`` (doc_id, text): the numbers of tokens (n_a,
    n_b); n_groups, the stretches between places where tokens of both end;
    n_links, the pairs of tokens that share bytes; n_best, the links whose
    pair is linked most often of all pairs with that B id in the corpus;
    count_sum, the corpus-wide counts summed over links; and groups_sha256, a
    digest of the groups' ids.  Special tokens' strings count as plain text.
    Null and empty texts, and texts that either tokenizer does not give back
    whole, have no tokens.  Both paths must exist on every executor.
    """
    def spill(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_bpe, pieces)
        for batch in rows:
            if batch.num_rows:
                kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
                columns = zip(*_spilled(batch, aligner), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["batch", "part", "records", "totals"])

    batch_texts(docs.sparkSession)
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    spilled = written(docs.mapInArrow(spill, SPILLED), "spilled_runs")
    batches = spilled.where(F.col("part") == PARTS).count()
    counts = written(_counted(spilled, max(1, batches)), "pair_counts")
    tasks = -(-max(1, batches) // FAN_IN)
    everywhere = counts.select(F.explode(F.expr(f"sequence(0L, {tasks - 1}L)")).alias("task"), "part", F.col("records").alias("counts"))
    runs = spilled.select(F.pmod(F.xxhash64("batch"), F.lit(tasks)).alias("task"), "batch", "part", "records")
    return (everywhere.unionByName(runs, allowMissingColumns=True).repartition(tasks, "task").sortWithinPartitions("part", F.col("batch").asc_nulls_first())
            .select("batch", "part", "counts", "records").mapInArrow(_completed, ALIGNED))
