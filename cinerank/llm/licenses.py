"""License scans: phrases that name a license, and an exact set-similarity
join that finds runs of words containing most of a license notice."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than letters and digits part words.
_GAPS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Phrases, as words in a row, and the label that each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices as their projects ask for them to be written, by label.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "bsd-3-clause": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "cc-by-4.0": ["this work is licensed under a creative commons attribution 4 0 international license",
                  "licensed under cc by 4 0"],
    "cc-by-nc-4.0": ["this work is licensed under a creative commons attribution noncommercial 4 0 international license",
                     "licensed under cc by nc 4 0"],
    "gpl-3.0": ["this work is licensed under the gnu general public license version 3",
                "you can redistribute it and or modify it under the terms of the gnu general public license"],
    "mit": ["released under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
}
#: Words that name a license: a notice must hold those of its template.
NAMES = ["mit", "apache", "gnu", "redistribution", "cc", "by", "attribution", "2", "3", "4"]
#: Words that make another license of the one they are added to: a notice must
#: hold those of its template and no others.
TERMS = ["nc", "noncommercial", "sa", "sharealike", "nd", "noderivatives", "noderivs", "lesser", "affero"]
#: Template words that are rare in prose, rarest first.  The order decides how
#: many places are compared, not what is found.
RARE = """
    cc nc mit gnu apache redistribution redistribute hereby commons attribution licensed binary obtaining
    creative modify modification permitted granted released software international license
""".split()


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z as a-z; none
    for a null text."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _GAPS, _UPPER.lower() + " " * len(_GAPS))
    return F.array_remove(F.split(plain, " "), "")


def _phrase_places(found: Column, phrase: str) -> Column:
    """Indices in ``found`` where the words of ``phrase`` stand in a row."""
    parts = phrase.split()
    return F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: reduce(
        lambda a, b: a & b, [F.get(found, i + k).eqNullSafe(F.lit(p)) for k, p in enumerate(parts)]))


def _labelled(places: Column, label: str) -> Column:
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(label).alias("label")))


def _phrase_hits(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs``, which have text and the array ``found`` of its words, with
    ``places``: (at, label) of every phrase."""
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    maybe = "(?i)" + "|".join(gap.join(p.split()) for p in phrases)
    places = F.concat(*[_labelled(_phrase_places(F.col("found"), p), label) for p, label in phrases.items()])
    none = F.array().cast("array<struct<at:int,label:string>>")
    return docs.withColumn("places", F.when(F.col("text").rlike(maybe), places).otherwise(none))


def _prefixes(threshold: float, templates: dict[str, list[str]]) -> list[tuple[str, list[str], int, int, str]]:
    """(label, tokens, need, run, token) of every template: a run of ``run``
    words with ``need`` of the distinct ``tokens`` holds one of these ``token``."""
    rank = {word: k for k, word in enumerate(RARE)}
    out = []
    for label, text in ((n, t) for n, all_ in templates.items() for t in all_):
        tokens = sorted(set(text.split()), key=lambda w: (rank.get(w, len(rank)), w))
        need = math.ceil(len(tokens) * threshold)
        run = math.ceil(len(text.split()) / threshold)
        out += [(label, tokens, need, run, token) for token in tokens[:len(tokens) - need + 1]]
    return out


def _spots(found: Column, threshold: float, templates: dict[str, list[str]]) -> Column:
    """(token, at, near) for each place where a notice may stand: a prefix word,
    and the words around it, in which it has the index ``at``."""
    prefixes = _prefixes(threshold, templates)
    tokens = sorted({p[-1] for p in prefixes})
    reach = max(p[3] for p in prefixes)
    places = F.filter(F.transform(found, lambda w, i: F.when(w.isin(tokens), i)), lambda i: i.isNotNull())
    spots = F.transform(places, lambda i: F.struct(
        F.get(found, i).alias("token"), F.least(i, F.lit(reach - 1)).alias("at"),
        F.slice(found, F.greatest(i - reach + 2, F.lit(1)), 2 * reach - 1).alias("near")))
    # Most texts hold none of these words.
    return F.when(F.arrays_overlap(found, F.array(*[F.lit(t) for t in tokens])), spots).otherwise(
        F.array().cast("array<struct<token:string,at:int,near:array<string>>>"))


def _join_templates(docs: DataFrame, key: str, threshold: float, templates: dict[str, list[str]]) -> DataFrame:
    """(key, label, containment) where the words around one of the ``spots`` of
    ``docs`` meet the threshold."""
    prefixes = docs.sparkSession.createDataFrame(
        _prefixes(threshold, templates), "label string, tokens array<string>, need int, run int, token string")
    near = (docs.select(key, F.explode("spots").alias("spot")).select(key, "spot.*").join(F.broadcast(prefixes), "token")
            .where(F.size(F.array_intersect("near", "tokens")) >= F.col("need")))
    runs = F.transform(F.sequence(F.greatest(F.col("at") - F.col("run") + 1, F.lit(0)), F.col("at")),
                       lambda s: F.slice("near", s + 1, F.col("run")))
    names, terms = (F.array(*[F.lit(w) for w in all_]) for all_ in (NAMES + TERMS, TERMS))
    named = F.array_intersect("tokens", names)
    same = lambda r: (F.size(F.array_except(named, r)) == 0) & (F.size(F.array_except(F.array_intersect(r, terms), F.col("tokens"))) == 0)
    shared = F.array_max(F.transform(runs, lambda r: F.when(same(r), F.size(F.array_intersect(r, F.col("tokens"))))))
    return (near.select(key, "label", "need", "tokens", shared.alias("shared")).where("shared >= need")
            .select(key, "label", (F.col("shared") / F.size("tokens")).alias("containment")))


def containing_runs(docs: DataFrame, key: str, threshold: float = 0.8,
                    templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """The templates of which ``docs`` hold at least ``threshold`` of the
    distinct words close together: (key, label, containment), a row for each
    place that shows it.

    Close together is a run of words as long as the template and a quarter
    more (at 0.8), wherever lines break.  It must also hold the words that tell
    the license from others, so that no notice counts for a similar one.

    Template words are ordered rarest first.  A run that meets the threshold must hold one of a template's first
    words (prefix filter), and the words around that one must hold enough of
    the others (length filter).  Only runs that pass are compared in full.
    """
    found = docs.select(key, words(F.col("text")).alias("found"))
    return _join_templates(found.select(key, _spots(F.col("found"), threshold, templates).alias("spots")), key, threshold, templates)


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """License mentions of every whole text: doc_id, n_words, n_base (places of
    all phrases), first_word and last_word (the smallest and largest of these
    places; null without any), base_labels, labels (phrases and notices) and
    score: the largest share of a notice in one place, 1 with a phrase.

    A null text has no words.  Repeated rows each give a row; labels are
    distinct, sorted and joined by commas, empty if there are none.
    """
    # Texts are split into words once; what is written is small.
    found = (docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("_text"))
             .withColumn("found", words(F.col("text"))))
    hits = written(_phrase_hits(found).select(
        "doc_id", "_text", F.size("found").cast("long").alias("n_words"), "places",
        _spots(F.col("found"), threshold, TEMPLATES).alias("spots")), "license_hits")
    notices = _join_templates(hits, "_text", threshold, TEMPLATES).groupBy("_text").agg(
        F.collect_set("label").alias("notices"), F.max("containment").alias("share"))
    base = F.transform("places", lambda p: p["label"])
    none = F.array().cast("array<string>")
    out = hits.join(notices, "_text", "left")
    return out.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["at"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["at"])).cast("long").alias("last_word"),
        _joined(base).alias("base_labels"), _joined(F.concat(base, F.coalesce("notices", none))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
