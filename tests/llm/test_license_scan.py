"""License detections against plain versions of their definitions, on texts made up for the tests."""

import random
import re

import pytest

from seqstats.llm.license_rules import RULES, parse_rules
from seqstats.llm.license_scan import PHRASES, LicenseScanner, scan_licenses

PIECES = ["Licensed under the Apache License, Version 2.0", "CC-BY", "cc by", "CC BY-SA 4.0", "GNU Lesser General Public License v3",
          "General\tPublic\nLicense", "All rights reserved.", "All rights", "reserved", "gplv3é", "MIT License", "x", "…", "naïve", "Copyright (c) 2019", "cc"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = [" ".join(rng.choices(PIECES, k=rng.randint(1, 12))) for _ in range(150)]
    return [None, "", " \n", "cc by " * 30_000, *made, made[0]]


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    exact = [(label, i, i + len(p), True) for phrase, label in PHRASES.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p]
    joined, found = " ".join(words), []
    for rank, rule in enumerate(parse_rules(RULES)):
        for m in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", joined):
            start = joined.count(" ", 0, m.start())
            found.append((rank, rule.label, start, start + m[0].count(" ") + 1))
    kept = [(label, a, b, False) for rank, label, a, b in found if not any(r < rank and s <= a and b <= e for r, _, s, e in found)]
    return len(words), sorted(exact + kept)


def test_findings_match_the_definition(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id int, text string, findings string, n_words string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        if len(text or "") < 1000:
            assert (found[i].n_words, sorted((f.label, f.start, f.end, f.phrase) for f in found[i].findings)) == plain_scan(text)
    long = found[3]
    assert long.n_words == 60_000 and sum(f.phrase for f in long.findings) == 30_000
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_rule_can_match_and_needs_its_keyword():
    for rule in parse_rules(RULES):
        assert rule.keyword in rule.pattern, rule


@pytest.mark.parametrize("text,labels", [
    ("// SPDX-License-Identifier: GPL-2.0-or-later", {"gpl-2.0"}),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated documentation files", {"mit"}),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2", {"gpl-2.0", "gpl"}),
    ("See https://creativecommons.org/licenses/by-nc-sa/4.0/", {"cc-by-nc-sa"}),
    ("They reserved a table; the public was general.", set()),
])
def test_labels_of_common_notices(text, labels):
    _, found = LicenseScanner(parse_rules(RULES), PHRASES).scan(text)
    assert {f[0] for f in found} == labels
