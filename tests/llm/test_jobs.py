"""The corpus jobs over a folder of small tables made up for the tests: columns and values."""

import hashlib
import re
import zlib

import pytest

from fuelstar.llm import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    texts = ["Released under the MIT License.", "the mit license or the apache license", "Licensed under CC BY-NC 4.0.", "plain words only", "", None]
    docs = [(i, texts[i % 6], "en" if i % 3 else None, f"s{i % 4}", None if i % 5 == 0 else len(texts[i % 6] or "")) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, "an apache license"), (2, "nothing")], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, docs


def test_license_notices(spark, folder):
    base, docs = folder
    found = jobs.license_notices(spark, base)
    assert found.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    expected = [
        (5, 1, 3, 3, "mit", "mit", 1.0), (7, 2, 1, 5, "apache,mit", "apache,mit", 0.5), (7, 0, None, None, "", "cc-by-nc", 1.0),
        (3, 0, None, None, "", "", 0.0), (0, 0, None, None, "", "", 0.0), (0, 0, None, None, "", "", 0.0),
    ]
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == {d[0]: expected[d[0] % 6] for d in docs}


def test_dataset_manifest(spark, folder):
    base, docs = folder
    rows = {r["doc_id"]: r for r in jobs.dataset_manifest(spark, base).collect()}
    assert len(rows) == len(docs) and len({r["root"] for r in rows.values()}) == 1
    for doc, text, lang, source, n_chars in docs:
        fields = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text))
        assert rows[doc]["leaf"] == hashlib.sha256(fields.encode()).hexdigest()
        changed = zlib.crc32(str(doc).encode()) % 7 == 0 and n_chars is not None
        assert rows[doc]["verified"] == (not changed) == (rows[doc]["folded_root"] == rows[doc]["root"])
        assert re.fullmatch("[0-9a-f]{64}", rows[doc]["proof_sha256"])


def test_ranked_documents(spark, folder):
    base, _ = folder
    rows = jobs.ranked_documents(spark, base).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"]) for r in rows] == [(1, i) for i in range(1, 21)]
    assert [r["doc_id"] for r in rows[:10]] == [i for i in range(60) if i % 6 == 1]
