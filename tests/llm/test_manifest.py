"""Merkle manifests against trees built level by level in plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partsledger.llm import manifest as m


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([m.digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def others(tree: list[list[str]], place: int) -> list[str]:
    path = []
    for level in tree[:-1]:
        path += level[place ^ 1:(place ^ 1) + 1]
        place //= 2
    return path


@pytest.mark.parametrize("block", [1, 3, 12])
def test_roots_and_proofs(spark, monkeypatch, block):
    monkeypatch.setattr(m, "LEVELS", block)
    rows = [(i * 7 % 101, lang, f"text {i}", i) for lang, n in (("en", 37), ("de", 8), (None, 3), ("", 1)) for i in range(n)]
    rows += [(None, "en", None, 5), (5, "de", "twice", 5), (5, "de", "twice", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place int")
    docs = docs.withColumn("leaf", m.leaf_digest("doc_id", "lang", "text"))
    leaves, nodes = m.manifest(docs)
    wrong = F.when(F.col("text").endswith("4"), m.leaf_digest("doc_id", "lang", F.lit("forged"))).otherwise(F.col("leaf"))
    found = m.checked(leaves.withColumn("claim", wrong), nodes, "claim").collect()

    def leaf(doc_id, lang, text, _):
        return m.digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))

    names = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, lang or ""))
    trees = {name: levels([leaf(*row) for row in sorted(
        (row for row in rows if row[1] == name), key=lambda row: (row[0] is not None, row[0] or 0, leaf(*row)))])
        for name in names}
    top = levels([trees[name][-1][0] for name in names])
    assert len(found) == len(rows)
    assert sorted((r.lang or "", r.leaf) for r in found) == sorted((row[1] or "", leaf(*row)) for row in rows)
    for r in found:
        tree = trees[r.lang]
        assert r.leaf == tree[0][r.place] and r.subroot == tree[-1][0] and r.root == top[-1][0]
        assert r.proof_sha256 == m.digest(*others(tree, r.place), *others(top, names.index(r.lang)))
        assert r.verified == (r.folded_root == r.root) == (not (r.text or "").endswith("4"))

    some = m.checked(leaves.where("place % 3 = 1"), nodes)
    assert some.count() > 0 and some.where("not verified").count() == 0


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "en", "only")], "doc_id long, lang string, leaf string")
    row = m.checked(*m.manifest(docs)).first()
    assert row.root == row.folded_root == "only" and row.proof_sha256 == m.digest()
    assert m.checked(*m.manifest(docs.limit(0))).count() == 0
