"""The Merkle manifest against a plain version that holds whole trees."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from topupflow.llm import manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, added=0):
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"] + added if row["n_chars"] is not None else None,
              row["text"]]
    return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _tree(nodes):
    """The root of the nodes, and each node's siblings with their side."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            beside = at[i] ^ 1
            path.append((beside < at[i], nodes[beside]) if beside < len(nodes) else None)
            at[i] //= 2
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _expected(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r["lang"] == lang), key=lambda r: r["doc_id"]) for lang in langs}
    built = {lang: _tree([_leaf(r) for r in trees[lang]]) for lang in langs}
    root, upper = _tree([built[lang][0] for lang in langs])
    for lang, above in zip(langs, upper):
        subroot, paths = built[lang]
        for row, path in zip(trees[lang], paths):
            path = path + above
            node = _leaf(row, added=row["doc_id"] % 3 == 0)
            for step in path:
                node = _hash(node) if step is None else _hash(step[1], node) if step[0] else _hash(node, step[1])
            yield (row["doc_id"], _leaf(row), subroot, root, _hash(*(s[1] for s in path if s)), node, node == root)


@pytest.mark.parametrize("height", [2, 10])
def test_equals_whole_trees(spark, corpus, height):
    documents = corpus.withColumn("n_chars", F.when(F.col("doc_id") != 9, F.col("n_chars"))).withColumn("tree", F.lit(1))
    changed = F.col("n_chars") + F.when(F.col("doc_id") % 3 == 0, 1).otherwise(0)
    presented = manifest.record_digest(*(changed if f == "n_chars" else F.col(f) for f in manifest.FIELDS))
    found = {tuple(r) for r in manifest.build_manifest(documents, presented, height).collect()}
    assert found == set(_expected([r.asDict() for r in documents.collect()]))
    assert {r[0] for r in found if not r[-1]} == {r[0] for r in found if r[0] % 3 == 0} - {9}


def test_odd_rows(spark, nothing):
    assert manifest.build_manifest(nothing).count() == 0
    one = spark.createDataFrame([(7, "src", None, None, "")], "doc_id long, source string, lang string, n_chars long, text string")
    row = manifest.build_manifest(one).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == _hash("1:7", "3:src", "-", "-", "0:")
    assert row["proof_sha256"] == _hash() and row["verified"]
    repeated = one.union(one).union(one.withColumn("doc_id", F.lit(None).cast("long")))
    rows = manifest.build_manifest(repeated).collect()
    assert sorted((r["doc_id"] or 0, r["verified"]) for r in rows) == [(0, True), (7, True), (7, True)]
