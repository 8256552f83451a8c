"""Ranked search against plain scoring of every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fuelstar.llm import ranked_search


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None and terms(text)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    for item, text in items:
        hits = []
        for doc, c in counts:
            m = 100 - 25 + (25 * c.total() * n_docs) // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]
            )
            if score > 0:
                hits.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(hits)[:k], 1))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = [w + draw.choice(["", "É", "7", "ß"]) for w in ("".join(draw.choices("abcdeXYZ", k=draw.randint(1, 4))) for _ in range(250))]
    text = lambda n: "".join(words[min(int(draw.expovariate(0.03)), 249)] + draw.choice([" ", "-", "_", "\n", "\x00"]) for _ in range(n))
    docs = [(i, text(draw.randint(1, 120))) for i in range(700)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(60)]
    docs += [(2000, None), (2001, ""), (2002, " .\n"), (2003, text(60_000)), (None, text(30)), (5, docs[5][1])]
    items = [(i, text(draw.randint(1, 60))) for i in range(40)] + [(50, docs[3][1]), (51, "nowhere"), (52, None), (53, ""), (None, docs[9][1])]
    return docs, items


@pytest.mark.parametrize(("segment", "parts", "k"), [(1 << 20, 1 << 20, 20), (500, 300, 3)])
def test_ranking_equals_plain_scores(spark, rows, monkeypatch, segment, parts, k):
    monkeypatch.setattr(ranked_search, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", parts)
    docs, items = rows
    table = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, doc_id int")
    found = ranked_search.rank_documents(table, asked, k)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_ranking(docs, items, k), key=str)


def test_empty_tables(spark, rows):
    table = spark.createDataFrame(rows[0], "doc_id long, text string")
    asked = spark.createDataFrame(rows[1], "item_id long, text string")
    assert ranked_search.rank_documents(table.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(table, asked.limit(0)).count() == 0


def test_pair_bounds_hold_and_are_lower():
    draw = np.random.default_rng(4)
    held = draw.random((300, 12)) < 0.3
    owner, term = np.nonzero(held)
    times = draw.integers(1, 9, len(term))
    segment = ranked_search.Segment(np.arange(300), draw.integers(75, 200, 300), owner, term, times, draw.integers(1, 9000, 12))
    asked, repeats = np.arange(12), draw.integers(1, 3, 12)
    scores = np.zeros((300, 13), dtype=np.int64)
    for t in range(12):
        scores[:, t + 1] = scores[:, t]
        scores[segment.listed(t), t + 1] += repeats[t] * segment.impacts[segment.starts[t] : segment.starts[t + 1]]
    bounds = segment.bounds(asked, repeats)
    assert (scores.max(axis=0) <= bounds).all()
    assert bounds[-1] < (repeats * segment.highest).sum()
    for needed in (1, int(scores[:, -1].max() * 0.7)):
        found, got = segment.search(asked, repeats, needed)
        assert dict(zip(found.tolist(), got.tolist(), strict=True)) == {i: s for i, s in enumerate(scores[:, -1].tolist()) if s >= needed}
