"""Licence templates and name places against plain word search; the texts are made up for the tests."""

import random
import re

import pytest

from fuelstar.llm import license_scan
from fuelstar.llm.license_scan import NAME, NOTICE, Template, scanner

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def accepts(wording, text):
    words = text.lower().split()
    return Template("x", NOTICE, wording).end([w.encode() for w in words], 0) == len(words)


@pytest.mark.parametrize(
    ("wording", "good", "bad"),
    [
        ("use [or sell] it", ["use it", "use or sell it"], ["use or it", "sell it", "use or sell or sell it"]),
        ("by {1-3} inc", ["by x inc", "by x y z inc", "by inc inc"], ["by inc", "by a b c d inc"]),
        ("{0-2} grants {a|the whole} right", ["grants a right", "we do grants the whole right"], ["grants the right", "grants right", "a b c grants a right"]),
        ("a [b [c] d] e", ["a e", "a b d e", "a b c d e"], ["a c e", "a b c e"]),
    ],
)
def test_template(wording, good, bad):
    assert all(accepts(wording, text) for text in good)
    assert not any(accepts(wording, text) for text in bad)


@pytest.mark.parametrize("wording", ["", "[a]", "{0-3}", "a ] b", "a [b"])
def test_faulty_template(wording):
    with pytest.raises((ValueError, IndexError)):
        Template("x", NOTICE, wording)


def test_changed_wording_is_no_notice():
    scan = scanner().scan
    text = "Licensed under the Apache License, Version 2.0."
    notices = lambda t: [m["label"] for m in scan(t)[1] if m["kind"] == NOTICE]
    assert notices(text) == ["apache"]
    assert notices(text.replace("under", "beyond")) == []
    grant = next(w for label, w in license_scan.NOTICES if label == "isc")
    assert notices(f"so here: {grant}.") == ["isc"]
    assert notices(grant.replace("fee", "charge")) == []


def test_names_at_every_place(spark):
    draw = random.Random(3)
    words = ["MIT", "License", "license,", "apache", "general", "PUBLIC", "mit-license", "général", "İ", "a_b", "\x00", "x9"]
    rows = [(i, "".join(draw.choice(words) + draw.choice([" ", "\n", "—", ". "]) for _ in range(draw.randint(1, 60)))) for i in range(300)]
    rows += [(900, None), (901, ""), (None, "mit license"), (5, "mit license"), (902, "Apache License " * 100_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, matches string")
    found = {(r["doc_id"], r["n_words"]): sorted((m["label"], m["first_word"]) for m in r["matches"] if m["kind"] == NAME) for r in license_scan.scan_licenses(table).collect()}
    expected = {}
    for doc, text in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(label, i) for label, phrase in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
        expected[doc, len(own)] = sorted(places)
    assert found == expected
    assert license_scan.scan_licenses(table.limit(0)).count() == 0
