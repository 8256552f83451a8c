"""Corpus operators against plain Python on small rows made up for the tests."""

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelstar.llm import decontamination, language_model, mixing, ngram_join, page_text, sharding, substrings, toxicity, vector_search, warc
from fuelstar.llm.components import connected_components
from fuelstar.llm.storage import new_folder

DOCS = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, a shared passage, NULLs, an empty text, a repeated row and a long text."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage, out = text(60), []
    for i in range(60):
        out.append((i, text(draw.randint(1, 150)), draw.choice(["a", "b", None]), "x"))
    for i in range(60, 80):
        near = out[i - 60][1].split(" ")
        near[draw.randrange(len(near))] = "changed"
        out.append((i, "  ".join(near), "a", None))
    out += [(80 + i, f"{text(20)}\n{passage} {text(10)}", "b", "x") for i in range(6)]
    out += [(90, None, "a", "x"), (91, "", None, "x"), (92, " \t\n", "a", "x"), (93, text(30_000), "b", "x"), (3, out[3][1], "a", "x"), (None, text(40), "a", "x")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def words_of(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("block_bytes", [ngram_join.BLOCK_BYTES, 300])
def test_ngram_components(docs, rows, monkeypatch, block_bytes):
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", block_bytes)
    sets, parent, links = [], {}, []

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for doc, text, *_ in (r for r in rows if r[0] is not None):
        w = [x.lower() for x in words_of(text)]
        own = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
        parent.setdefault(doc, doc)
        links.append(0)
        for k, (other, theirs) in enumerate(sets):
            if own and 100 * len(own & theirs) >= 85 * len(own | theirs):
                a, b = root(doc), root(other)
                parent[max(a, b)] = min(a, b)
                links[k] += 1
                links[-1] += 1
        sets.append((doc, own))
    expected = {(doc, len(own), root(doc), n) for (doc, own), n in zip(sets, links, strict=True)}
    found = ngram_join.ngram_components(docs.where("doc_id is not null"), 4, 85)
    assert {tuple(r) for r in found.collect()} == expected
    assert ngram_join.ngram_components(docs.limit(0)).count() == 0


def test_shared_shingles_do_not_join_unlike_texts():
    """Long sets with a fiftieth of their shingles in common have no part in common; similar ones do."""
    draw = np.random.default_rng(3)
    hashes = lambda n: draw.integers(0, 1 << 64, n, dtype=np.uint64)
    common = hashes(100)
    unlike = [np.unique(np.concatenate((common, hashes(4900)))) for _ in range(20)]
    keys = [ngram_join.fullest_parts(s, 85) for s in unlike]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))
    for n in (7, 60, 127, 128, 140, 5000):
        shingles = hashes(n)
        fewer = shingles[: -(-85 * n // 100)]
        assert np.intersect1d(*(ngram_join.fullest_parts(np.unique(s), 85) for s in (shingles, fewer))).size


def test_repeated_passages(docs, rows):
    first = {}
    for doc, text, *_ in rows:
        w = words_of(text)
        for i in range(len(w) - 19 if doc is not None else 0):
            key = tuple(w[i : i + 20])
            first[key] = min(first.get(key, doc), doc)
    expected = []
    for doc, text, *_ in rows:
        w = words_of(text)
        gone = {j for i in range(len(w) - 19) if doc is not None and first[tuple(w[i : i + 20])] < doc for j in range(i, i + 20)}
        expected.append((doc, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone)))
    found = [(*r[:3], bytes(r[3])) for r in substrings.drop_repeated_passages(docs, 20).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert any(r[2] for r in found)


def test_shards_are_even_and_gapless(docs, rows):
    found = sharding.shard_by_size(docs.where("doc_id <> 93 or doc_id is null"), 4).collect()
    assert len(found) == len(rows) - 1
    sizes = [sum(r["size"] for r in found if r["shard"] == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)
    for shard in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_by_size(docs.limit(0)).count() == 0


def test_mix_meets_targets(docs):
    rest = docs.where("doc_id <> 93 or doc_id is null")
    found = mixing.mix_sources(rest).collect()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    for source in ("a", "b", None):
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)
    assert sum({r["source"]: r["target"] for r in found}.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(rest.repartition(5)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_keep_equal_texts_together(spark):
    # Texts made up for the test; one has copies that hold a third of all bytes.
    texts = [f"text {i % 3000} " * (1 + i % 7) for i in range(6000)] + ["copy " * 12] * 3500
    found = sharding.shard_by_size(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    shards, sizes = {}, [0] * 8
    for r in found:
        shards.setdefault(r["text"], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(len(own) == 1 for text, own in shards.items() if not text.startswith("copy"))
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes) / 8


def test_top_products(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(500, 8)) * draw.exponential(size=(500, 1))
    vectors[7] = vectors[8] = vectors[9]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8)]
    scaled = vector_search.scaled_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>"))
    found = vector_search.search_top_k(scaled, scaled.where("vec_id % 50 = 0"), 6).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 1024)
    expected = [
        (q, k + 1, i, int(whole[i] @ whole[q]))
        for q in range(0, 500, 50)
        for k, i in enumerate(sorted((i for i in range(500) if i != q), key=lambda i: (-(whole[i] @ whole[q]), i))[:6])
    ]
    assert [tuple(r) for r in found] == expected


def test_archives_round_trip(spark):
    pages = [(1, "http://a/ b", "x" * 1500), (2, None, "x" * 1500), (3, "http://c", "x" * 1500), (4, "http://d", "short"), (5, "http://e", "short"), (6, "http://f", None)]
    table = spark.createDataFrame([(f"urn:page:{i}", i, url, bytearray(t.encode()) if t else None) for i, url, t in pages], "record_id string, order_id long, url string, payload binary")
    found = {r["record_id"][-1]: r for r in warc.read_archives(warc.write_archives(table, new_folder(spark, "warc"))).collect()}
    assert len(found) == 6 and all(r["intact"] for r in found.values())
    assert [found[str(i)]["refers_to"] for i in range(1, 7)] == ["urn:page:3", "urn:page:3", None, None, None, None]
    for i, _, text in pages:
        body = (text or "").encode()
        assert (found[str(i)]["payload_bytes"], found[str(i)]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
    assert bytes(found["3"]["payload"]) == b"x" * 1500


def test_language_model_is_a_distribution_and_learns(docs):
    grams = {}
    text = b"abracadabra abracadabra"
    data = bytes(3) + text + b"\0"
    for i in range(3, len(data)):
        for k in range(4):
            code = int.from_bytes(data[i - k : i + 1], "big")
            grams.setdefault(k, {}).setdefault(code, 0)
            grams[k][code] += 1
    counts = [(np.array(sorted(grams[k])), np.array([n for _, n in sorted(grams[k].items())])) for k in range(4)]
    model = language_model.ContextModel(counts)
    contexts = np.array([0, *(code >> 8 for code in grams[3]), *(code & 0xFFFFFF for code in grams[2]), 0x7A7A7A])
    total = (10.0 ** -model.costs(((contexts[:, None] << 8) | np.arange(256)).ravel())).reshape(-1, 256).sum(axis=1)
    assert total == pytest.approx(np.ones(len(total)), abs=1e-4)
    runs, index, place = language_model.text_runs([b"abracadabra", b"zyxwvutsrqp", b""], 3)
    likely, unlikely, empty = np.bincount(place, model.costs(runs)[index])
    assert 0 < likely < unlikely and empty > 0
    scored = language_model.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
    assert len(scored) == docs.count() and all(r["score"] < 0 and r["base_score"] < 0 for r in scored)
    assert {r["n_tokens"] for r in scored if r["doc_id"] in (90, 91, 92)} == {1}


def test_language_model_keeps_rare_contexts(spark):
    """Scores equal those of a plain model that counts every context, also one seen once in millions of bytes."""
    draw = random.Random(8)
    texts = ["the quick brown fox", "zebra quagga", "", *(" ".join(draw.choices(["lorem", "ipsum", "dolor", "sit"], k=300)) for _ in range(3))]
    filler = "lorem ipsum " * 20_000
    table = [(i, t, False) for i, t in enumerate([*texts, *[filler] * 12])] + [(100, "the quick quagga", True), (101, "brown \u00e9", True)]
    follow = {}
    for _, text, held_out in table:
        data = bytes(5) + " ".join(text.split()).encode() + b"\0"
        for i in range(5, len(data) if not held_out else 0):
            for k in range(6):
                seen = follow.setdefault(data[i - k : i], {})
                seen[data[i]] = seen.get(data[i], 0) + 1

    def chance(context, byte):
        seen = follow.get(context, {})
        if context and not seen:
            return chance(context[1:], byte)
        whole = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / whole
        if not context:
            return len(seen) / whole / (256 - len(seen))
        spare = 1 - sum(chance(context[1:], b) for b in seen)
        return len(seen) / whole * chance(context[1:], byte) / spare

    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(spark.createDataFrame(table, "doc_id long, text string, h boolean"), F.col("h")).collect()}
    for doc, text, _ in table:
        if doc < 6 or doc >= 100:
            data = bytes(5) + text.encode() + b"\0"
            assert found[doc] == pytest.approx(sum(np.log10(chance(data[i - 5 : i], data[i])) for i in range(5, len(data))), rel=1e-4)


def test_toxicity_tolerates_inserted_characters():
    # Mild insults and neutral words, made up for the test.
    clean = ["house", "garden", "idea", "station", "stupor", "morning", "window", "river", "people", "reading", "in", "the"] * 3
    model = toxicity.ToxicityModel(*toxicity.fit_machine(["idiot", "moron", "stupid"], [50, 50, 50], clean), 4.0, 0.0)
    scores = model.scores(["you idiot!", "you i.d.i.o.t", "you idxiot", "i d i o t", "people reading in the garden", ""])
    assert all(scores[:4] > 0.5) and all(scores[4:] < 0.5)


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<br>three<p>{}<div class='comments'>no</div><aside>no</aside></article><footer>f</footer>"
    table = spark.createDataFrame([(i, f"http://h/{i}", page.format(i)) for i in range(4)] + [(9, None, None)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(table).collect()}
    assert found == {i: f"A & B\n\none two three\n\n{i}" for i in range(4)} | {9: ""}


def test_page_text_by_names_of_parts():
    # Pages made up for the test.
    text = lambda page: "|".join(text for _, text in page_text.page_blocks(page) if text)
    body = "<body><header>top</header><div class='site-footer'>no</div><article>{}</article></body>"
    cases = {
        '<header><h1>Title</h1></header><p>a': "Title|a",
        '<div class="market-share">kept</div><div class="section-header">Part</div>b': "kept|Part|b",
        '<p class="advert">no<p>a<p class="ad ad-300x250">no</p>b': "a|b",
        '<ul><li class="comment">no<li>a<li class="comment-item">no</li></ul>b': "a|b",
        '<div class="comments-list"><p>no</div><span class="share">no</span>a': "a",
        '<a href=x"y>a</a> <img alt="a > b">b': "a b",
    }
    assert {inner: text(body.format(inner)) for inner in cases} == cases


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<p", "<!--", "<![", "a < b ", "<b x="])
def test_page_text_reads_unclosed_tags_once(part):
    start = time.process_time()
    list(page_text.page_blocks("<p>text " + part * (1_000_000 // len(part))))
    assert time.process_time() - start < 20


def test_page_text_keeps_all_slots_and_drops_the_template(spark):
    page = "<body><div class=x7><p>Our shop</p></div><section class=intro><p>first {0}</p></section><section class=details><p>second {0}</p><p>Call us</p></section></body>"
    odd = "<body><main><p>one {0}</p></main><main id=b><p>two {0}</p></main><div>other {0}</div></body>"
    copy = "<body><nav>{0}</nav><div>same text</div></body>"
    rows = [(10 * k + i, f"http://{k}/{i}", text.format("abcd"[i])) for k, text in enumerate([page, odd, copy]) for i in range(4)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = ["first {0}\n\nsecond {0}", "one {0}\n\ntwo {0}", "same text"]
    assert found == {10 * k + i: text.format("abcd"[i]) for k, text in enumerate(expected) for i in range(4)}


def test_benchmark_items(spark, docs, rows):
    item = " ".join(words_of(rows[93 - 4 - 4][1])[i].decode() for i in range(25, 60))
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "never seen words in any of these texts")], "item_id long, text string")
    found = decontamination.find_items(docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, 1) for i in range(80, 86)}


def test_benchmark_item_longer_than_the_document(spark):
    words = [f"w{i}" for i in range(59)]
    texts = [(1, " ".join(words[:55])), (2, " ".join(words[:30])), (3, "w0 w1"), (4, " ".join(words))]
    items = spark.createDataFrame([(7, " ".join(words)), (8, "w0 w1 w2")], "item_id long, text string")
    found = decontamination.find_items(spark.createDataFrame(texts, "doc_id long, text string"), items).where("item_id = 7").collect()
    assert {(r["doc_id"], r["start_word"], r["n_words"], round(r["similarity"], 6)) for r in found} == {(1, 0, 55, round(51 / 55, 6)), (4, 0, 59, 1.0)}


def test_benchmark_similarity_does_not_depend_on_passes(spark, monkeypatch):
    text = lambda i: " ".join([f"w{j}" for j in range(12)] + [f"own{i}x{j}" for j in range(12)])
    items = spark.createDataFrame([(i, text(i)) for i in range(12)], "item_id long, text string")
    docs = spark.createDataFrame([(i, text(i).replace(f"own{i}x11", "other")) for i in range(12)], "doc_id long, text string")
    whole = {tuple(r) for r in decontamination.find_items(docs, items, 0.5).collect()}
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 4)
    assert whole and {tuple(r) for r in decontamination.find_items(docs, items, 0.5).collect()} == whole


def test_components(spark):
    path = [(i, i + 1) for i in range(30)] + [(100, 101), (5, 5), (None, 3)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(31)} | {(100, 100), (101, 100)}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert language_model.score_documents(none, F.lit(False)).count() == 0
    assert substrings.drop_repeated_passages(none).count() == 0
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert decontamination.find_items(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    model = toxicity.train(none.select("text", F.lit(True).alias("toxic")))
    assert {r["predicted"] for r in toxicity.score_texts(docs, model).collect()} == {0}
