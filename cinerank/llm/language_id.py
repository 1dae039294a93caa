"""Language identification in two steps: the family first, then pairwise
linear support vector machines between the languages of that family."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import batch_texts

#: Closely related languages by ISO 639-1 code.  A language that is not named
#: here forms a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
FEATURES = 2048
LETTER = re.compile(r"[^\W\d_]")
_BLOCK = 1 << 20


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs), lang)


def features(text: str) -> np.ndarray:
    """Hashed counts of the text's byte pairs and triples, damped and scaled
    to length one.  Reads the whole text, a block at a time."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(FEATURES)
    for at in range(0, len(raw), _BLOCK):
        b = raw[at:at + _BLOCK + 2].astype(np.uint32)
        pairs = (b[:-1] << 8) | b[1:]
        triples = (pairs[:-1] << 8) | b[2:]
        for grams in (pairs, triples + np.uint32(1 << 24)):
            slots = (grams * np.uint32(2654435761)) >> np.uint32(21)
            counts += np.bincount(slots, minlength=FEATURES)
    damped = np.sqrt(counts)
    return (damped / (np.linalg.norm(damped) or 1.0)).astype(np.float32)


def _fit(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge
    loss, by accelerated gradient descent.  y holds -1 and 1."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = penalty * ahead - 2 * x.T @ (share * y * slack)
        w, last = ahead - 0.2 * gradient, w
        ahead = w + k / (k + 3) * (w - last)
    return w.astype(np.float32)


class Pairwise:
    """One machine for each pair of labels; most votes win, then the sum of
    margins, then the earlier label."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.labels = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.labels)), 2))
        self.weights = [
            _fit(x[(of := (labels == self.labels[i]) | (labels == self.labels[j]))],
                 np.where(labels[of] == self.labels[i], 1.0, -1.0)) for i, j in self.pairs]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label indices and, from 0 to 1, how sure the winner's closest duel was."""
        votes = np.zeros((len(x), len(self.labels)))
        closest = np.full((len(x), len(self.labels)), 20.0)
        for (i, j), w in zip(self.pairs, self.weights, strict=True):
            margin = x @ w[:-1] + w[-1]
            votes[:, i] += (margin >= 0) + np.tanh(margin) / 1000
            votes[:, j] += (margin < 0) - np.tanh(margin) / 1000
            closest[:, i] = np.minimum(closest[:, i], margin)
            closest[:, j] = np.minimum(closest[:, j], -margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * closest[np.arange(len(x)), best]))


class LanguageModel:
    """A machine over families, and one for each family with several languages."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        families = np.array([family_of(lang) for lang in langs], dtype=object)
        self.families = Pairwise(x, families)
        self.members = {f: Pairwise(x[families == f], langs[families == f]) for f in self.families.labels}

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        known = [k for k, t in enumerate(texts) if t and LETTER.search(t)]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at in range(0, len(known) if self.families.labels else 0, 256):  # bounds the feature matrix
            some = np.array(known[at:at + 256])
            x = np.array([features(texts[k]) for k in some])
            family, sure = self.families.predict(x)
            for f, name in enumerate(self.families.labels):
                of = np.flatnonzero(family == f)
                if len(of):
                    member, own = self.members[name].predict(x[of])
                    for k, m, s in zip(some[of], member, sure[of] * own, strict=True):
                        langs[k], scores[k] = self.members[name].labels[m], s
        return langs, scores


def train(labelled: DataFrame, per_language: int = 600, seed: int = 7) -> LanguageModel:
    """Fits on about ``per_language`` texts of each language in ``labelled``
    (text, lang), which bounds what reaches the driver: ``FEATURES`` numbers
    for each text.  Rows without a language or a letter teach nothing."""
    batch_texts(labelled.sparkSession)
    labelled = labelled.where("lang is not null").select("lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in counts.items()}, seed)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            b = b[[bool(t and LETTER.search(t)) for t in b["text"]]]
            yield pd.DataFrame({"lang": b["lang"], "x": [features(t).tobytes() for t in b["text"]]})

    rows = sample.mapInPandas(vectors, "lang string, x binary").toPandas()
    x = np.frombuffer(b"".join(rows["x"]), dtype=np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, rows["lang"].to_numpy(dtype=object))


def guess(model: LanguageModel, text: Column | str = "text") -> Column:
    """(lang_pred, score) of a whole text: ``und`` and 0 if it is null or has no
    letter, or if the model has seen no language."""
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = model.predict(list(texts))
            yield pd.DataFrame({"lang_pred": langs, "score": scores.astype(float)})

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the text alone.
    Columns of ``docs`` with these names are replaced."""
    out = docs.drop("lang_pred", "score").withColumn("_guess", guess(model))
    return out.select("*", "_guess.lang_pred", "_guess.score").drop("_guess")


def is_held_out() -> Column:
    """Whether a document is kept from training: a quarter by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
