import math
import re

from cinerank.llm.licenses import NAMES, PHRASES, TEMPLATES, TERMS, containing_runs, scan_licenses


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_notices(text, threshold=0.8):
    found, have = {}, words_of(text)
    for label, templates in TEMPLATES.items():
        for t in templates:
            run = math.ceil(len(t.split()) / threshold)
            for k in range(max(1, len(have) - run + 1)):
                near, own = set(have[k:k + run]), set(t.split())
                share = len(near & own) / len(own)
                if share >= threshold and own & set(NAMES) <= near and own & set(TERMS) == near & set(TERMS):
                    found[label] = max(share, found.get(label, 0))
    return found


def test_matches_a_plain_scan(docs, rows):
    want = []
    for i, text in rows:
        words = words_of(text)
        base = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        labels, notices = {b for _, b in base}, plain_notices(text)
        places = [k for k, _ in base]
        want.append((repr(i), len(words), len(base), min(places, default=None), max(places, default=None),
                     ",".join(sorted(labels)), ",".join(sorted(labels | set(notices))), 1.0 if base else max(notices.values(), default=0.0)))
    got = scan_licenses(docs).collect()
    assert sorted(map(repr, want)) == sorted(repr((repr(r.doc_id), *r[1:])) for r in got)
    assert any(r.n_base for r in got)


def test_every_run_at_the_threshold_is_found(spark):
    """Notices with words left out, put in or moved around."""
    texts = []
    for templates in TEMPLATES.values():
        for t in templates:
            words = t.split()
            texts += ["so " + " ".join(words[k:] + ["more", "text"] + words[: k // 2]) for k in range(len(words))]
    df = spark.createDataFrame([(t, "first line\n" + t.upper()) for t in texts], "key string, text string")
    got = {(r.key, r.label) for r in containing_runs(df, "key").collect()}
    assert got == {(t, label) for t in texts for label in plain_notices(t)}


def test_notices_that_wrap_are_found(spark):
    texts = [
        " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that",
        "# This program is free software: you can redistribute it and/or modify\n"
        "# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation",
        "Permission is hereby granted, free of charge, to any person\r\nobtaining a copy\r\nof this software and",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in scan_licenses(df).collect()}
    assert "bsd-3-clause" in got[0] and "gpl-3.0" in got[1] and "mit" in got[2]


def test_similar_licenses_are_told_apart(spark):
    filler = " ".join(f"word{k}" for k in range(30))
    want = {
        "Released under the Apache License": "apache",
        "Released under the MIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Licensed under CC BY 4.0.": "cc-by,cc-by-4.0",
        "Licensed under CC BY-SA 4.0.": "cc-by",
        "Licensed under CC BY 4.0.\nLicensed under CC BY-NC 4.0.": "cc-by,cc-by-4.0,cc-by-nc-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc-4.0",
        "Licensed under the Apache License, Version 1.0": "apache",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "",
        f"released {filler} under {filler} the {filler} mit {filler} license": "",
    }
    df = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(df).collect()}
    assert got == dict(enumerate(want.values()))


def test_no_rows(nothing):
    assert scan_licenses(nothing).collect() == []
