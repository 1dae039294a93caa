"""Chat formatting: conversations as one marked-up text each, with the spans
that training loss covers.

The template writes each turn as ``<|turn|>role<|text|>text<|end|>``.  Strings
that any common chat template gives a meaning are escaped inside roles and
texts by a backslash after their first character, and an escaped string gets
one more, so the original always comes back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>"
#: First character, backslashes so far, and the rest of a control string:
#: ``<|...``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``, ``<<SYS>>``, ``<</SYS>>``.
ESCAPE = (r"([<\[])(\\*)(\||/?s>|/?INST\]|</?SYS>>)", r"\1\\\2\3")
RESTORE = (r"([<\[])\\(\\*)(\||/?s>|/?INST\]|</?SYS>>)", r"\1\2\3")
#: A conversation longer than this goes on in a further part.
PART_BYTES = 8 << 20

_SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32())])
_SCHEMA = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("n_turns", pa.int32()), ("text", pa.string()), ("loss", pa.list_(_SPAN))])
_AUDIT = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
FORMATTED = "conv_id long, part int, n_turns int, text string, loss array<struct<start:int,length:int>>"


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, *ESCAPE)


def restored(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, *RESTORE)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each begins and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All turns in one buffer, and each turn's offset there.

    Segment lengths give the offsets; every segment is then copied to its
    place in a buffer that is allocated once.
    """
    n = len(texts)
    segments = [(np.frombuffer(TURN, np.uint8), None), _bytes(escaped(roles)), (np.frombuffer(TEXT, np.uint8), None),
                _bytes(escaped(texts)), (np.frombuffer(END, np.uint8), None)]
    lengths = np.stack([np.full(n, len(d)) if o is None else np.diff(o) for d, o in segments], axis=1)
    ends = np.cumsum(lengths.ravel())
    starts = (ends - lengths.ravel()).reshape(n, -1)
    out = np.empty(int(ends[-1]) if n else 0, np.uint8)
    for k, (data, offsets) in enumerate(segments):
        if offsets is None:
            out[starts[:, k, None] + np.arange(len(data))] = data
        elif len(data):
            shift = np.repeat(starts[:, k] - offsets[:-1], lengths[:, k])
            out[np.arange(len(data)) + shift] = data
    return out, np.append(starts[:, 0], len(out))


def _format_turns(rows: pa.Table, train_on: str) -> pa.RecordBatch:
    """One output row for each (conv_id, part) in ``rows``, which hold whole parts."""
    roles, texts = (pc.fill_null(rows[c].combine_chunks(), "") for c in ("role", "text"))
    buffer, turns = assemble(roles, texts)
    # Loss spans count characters: every byte that begins one.
    chars = np.concatenate([[0], np.cumsum((buffer & 0xC0) != 0x80)])
    cuts = np.append(_starts(rows), rows.num_rows)
    spoken = pc.utf8_length(escaped(texts)).to_numpy(zero_copy_only=False)
    learned = np.asarray(pc.equal(roles, train_on))
    out = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        ends = chars[turns[a + 1:b + 1]] - chars[turns[a]] - len(END)
        loss = [{"start": int(ends[i] - spoken[a + i]), "length": int(spoken[a + i])} for i in np.flatnonzero(learned[a:b])]
        out.append({"conv_id": rows["conv_id"][a].as_py(), "part": rows["part"][a].as_py(), "n_turns": int(b - a),
                    "text": buffer[turns[a]:turns[b]].tobytes().decode(), "loss": loss})
    return pa.RecordBatch.from_pylist(out, schema=_SCHEMA)


def _starts(rows: pa.Table) -> np.ndarray:
    """Where a new (conv_id, part) begins; null ids are equal."""
    ids = pc.fill_null(rows["conv_id"], 0).to_numpy()
    keys = np.stack([ids, pc.is_null(rows["conv_id"]).to_numpy(), rows["part"].to_numpy()])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def format_conversations(turns: DataFrame, train_on: str = "assistant") -> DataFrame:
    """Formats ``turns`` (conv_id, turn, role, text) as one text for each
    conversation: conv_id, part, n_turns, text, loss.

    ``loss`` holds the spans of ``text``, in characters, that the ``train_on``
    role said.  Turns go by ``turn``, ties by role and text.  A null role or
    text counts as an empty one, and rows with a null conv_id form one
    conversation.  A conversation beyond ``PART_BYTES`` goes on in further
    parts, so no task holds more than one part; parts of a conversation follow
    each other in a partition.
    """
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    size = F.coalesce(F.sum(F.octet_length("text")).over(so_far), F.lit(0))
    parts = turns.select("conv_id", "turn", "role", "text").withColumn("part", F.floor(size / PART_BYTES).cast("int"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # whole parts so far, and one that may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            if held.num_rows and held.nbytes >= PART_BYTES:
                starts = _starts(held)
                bytes_to = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(held["text"]), 0).to_numpy()))
                while len(starts) > 1:
                    # As many parts as fill one buffer, and at least one.
                    n = max(1, int(np.searchsorted(bytes_to[starts], bytes_to[starts[0]] + PART_BYTES)) - 1)
                    n = min(n, len(starts) - 1)
                    yield _format_turns(held.slice(starts[0], starts[n] - starts[0]), train_on)
                    starts = starts[n:]
                held = held.slice(starts[0])
        if held is not None and held.num_rows:
            yield _format_turns(held, train_on)

    return parts.select("conv_id", "part", "role", "text").mapInArrow(run, FORMATTED)


def parse(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a formatted text."""
    turns = [t.split(TEXT.decode(), 1) for t in text.removesuffix(END.decode()).split(END.decode() + TURN.decode())] if text else []
    return [(_restore(role.removeprefix(TURN.decode())), _restore(said)) for role, said in turns]


def _restore(text: str) -> str:
    return re.sub(*RESTORE, text)


def audit(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and sums each up, so that they can be
    held against their source: conv_id, n_turns, turns_sha256 (role, newline,
    text, newline of every turn), loss_chars and loss_sha256 (all text under
    the loss mask, unescaped) and formatted_chars.

    Takes the rows of ``format_conversations`` in the order they come in.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def row() -> dict:
            conv_id, n, turns, chars, loss, total = state
            return {"conv_id": conv_id, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": total}

        for batch in batches:
            out = []
            for r in batch.to_pylist():
                if state is None or r["part"] == 0:
                    if state is not None:
                        out.append(row())
                    state = [r["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(r["text"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in r["loss"]:
                    said = _restore(r["text"][span["start"]:span["start"] + span["length"]])
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(r["text"])
            yield pa.RecordBatch.from_pylist(out, schema=_AUDIT)
        if state is not None:
            yield pa.RecordBatch.from_pylist([row()], schema=_AUDIT)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
