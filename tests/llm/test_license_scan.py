"""Licence phrases and notices against plain Python over made-up texts."""

import re

from quotestream.llm import license_scan

BSD = """All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
MPL = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
TEXTS = [None, "", "The MIT License and the mit-license.", "Apache LICENSE, MIT", "GNU General Public License",
         "general public\nlicense mit license", "é mit éx license", "Licensed under CC BY-NC 4.0.",
         "Copy.\nRedistribution and use in source and binary forms, with or without modification", "license " * 5,
         "released the license under nothing", "Key mit license"]


def plain(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted((i, label) for phrase, label in license_scan.PHRASES.items()
                    for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase)
    more, score = set(), 0.0
    for label, notice, telling in license_scan.TEMPLATES:
        tokens = set(notice.split())
        for i in range(len(words)):
            stretch = set(words[i:i + int(1.5 * len(notice.split()))])
            if 10 * len(tokens & stretch) >= 8 * len(tokens) and stretch.issuperset(telling.split()):
                more.add(label)
                score = max(score, len(tokens & stretch) / len(tokens))
    base = {label for _, label in places}
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted(base)), ",".join(sorted(base | more)), score)


def test_same_as_plain_scan(spark):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, line int")
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan_licenses(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}
    assert license_scan.scan_licenses(docs.limit(0)).collect() == []


def test_finds_wrapped_notices(spark):
    scattered = " ".join(["released under the", "word " * 1500, "mit contract", "word " * 1500, "license"])
    docs = spark.createDataFrame([(0, BSD), (1, MPL), (2, scattered)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == {0: "bsd", 1: "mpl", 2: ""}
