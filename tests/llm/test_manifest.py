"""The Merkle manifest against a plain recursive tree, on rows made up for the tests."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fuelstar.llm import manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, proofs):
    """The last node above ``nodes``; adds each level's siblings to the proofs of the leaves below a node."""
    nodes = [(node, [i]) for i, node in enumerate(nodes)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].extend(node for j, (node, _) in enumerate(run) if j != k)
        nodes = [(sha(*[node for node, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0]


def tree(rows):
    """``{doc_id: (leaf, subroot, root, proof)}`` for rows of ``(doc_id, lang, text)`` with distinct ids."""
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0]))
    groups, subroots = [], []
    for _, members in groupby(rows, key=lambda r: r[1]):
        members = list(members)
        leaves, proofs = [leaf(*r) for r in members], [[] for _ in members]
        subroots.append(climb(leaves, proofs))
        groups.append((members, leaves, proofs))
    upper = [[] for _ in groups]
    root = climb(subroots, upper)
    return {
        r[0]: (own, sub, root, "".join(proof + last))
        for (members, leaves, proofs), sub, last in zip(groups, subroots, upper, strict=True)
        for r, own, proof in zip(members, leaves, proofs, strict=True)
    }


def languages(counts):
    names, doc = [None, "", "de", "zh", "é", "en"], 0
    for name, n in zip(names, counts, strict=False):
        for _ in range(n):
            doc += 1
            yield doc * 37 % 10007, name, None if doc % 11 == 0 else "ü" * (doc % 5)


@pytest.mark.parametrize(("block", "fanout", "counts"), [(4, 2, (1, 2, 7, 45, 3, 33)), (2, 4, (0, 0, 71, 1)), (1024, 32, (5, 0, 0, 40)), (4, 4, (1,)), (1, 2, (19,))])
def test_manifest_equals_plain_tree(spark, block, fanout, counts):
    rows = list(languages(counts))
    # A column named like a result gives way to it.
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("x"))
    leaves = table.withColumn("digest", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    found = manifest.build_manifest(leaves, "lang", "doc_id", block=block, fanout=fanout)
    folded = manifest.fold(F.col("digest"), F.col("proof"))
    got = found.select("doc_id", "digest", "subroot", "root", manifest.siblings(F.col("proof")), folded).collect()
    assert {r[0]: tuple(r)[1:5] for r in got} == tree(rows)
    assert len(got) == len(rows) and all(r[5] == r["root"] for r in got)
    changed = found.where(manifest.fold(F.sha2("digest", 256), F.col("proof")) == F.col("root"))
    assert changed.count() == 0


def test_manifest_of_repeated_rows_long_texts_and_empty_tables(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (None, "en", "b"), (None, None, None), (2, "en", "long " * 300_000)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("digest", manifest.row_digest(F.col("doc_id"), F.col("text")))
    found = manifest.build_manifest(leaves, "lang", "doc_id", block=2, fanout=2)
    assert found.where(manifest.fold(F.col("digest"), F.col("proof")) == F.col("root")).count() == len(rows)
    assert found.select("root").distinct().count() == 1
    assert manifest.build_manifest(leaves.limit(0), "lang", "doc_id").count() == 0
