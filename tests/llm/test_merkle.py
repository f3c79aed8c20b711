"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermart.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and for each leaf what stands before and after it at each level."""
    nodes, paths = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 2):
            (a, of_a), (b, of_b) = (*nodes[i : i + 2], ("", []))[:2]
            for leaf in of_a:
                paths[leaf].append(("", b))
            for leaf in of_b:
                paths[leaf].append((a, ""))
            above.append((sha(a, b), of_a + of_b))
        nodes = above
    return nodes[0][0], paths


def with_leaves(docs):
    return docs.withColumn("own", merkle.leaf_digest([F.col(c) for c in ("doc_id", "source", "text")]))


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_digests_and_proofs_match_plain_trees(documents, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    sizes = {None: 1, "a": 45, "": 2, "é": 3, "z": 8}
    docs = None
    for k, (lang, n) in enumerate(sizes.items()):
        part = documents([(1000 * k + i, "same" if i % 3 else None) for i in range(n)]).withColumn("lang", F.lit(lang).cast("string"))
        docs = part if docs is None else docs.unionByName(part)
    docs = docs.withColumn("tree", F.lit(1)).withColumn("row", F.lit("x"))  # clashing names
    rows = merkle.manifest(with_leaves(docs), "own", ["doc_id", "lang", "text", "tree", "row"]).collect()
    assert len(rows) == sum(sizes.values())
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups[r["lang"]].append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r["leaf"] for r in groups[g]]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    for g, rest in zip(order, upper):
        for r, path in zip(groups[g], trees[g][1]):
            text = "-" if r["text"] is None else "4:same"
            assert r["leaf"] == sha(f"{len(str(r['doc_id']))}:{r['doc_id']}1:a{text}")
            words = [f"<{a}" if a else f">{b}" if b else "-" for a, b in path + rest]
            assert (r["subroot"], r["root"], r["proof"].split()) == (trees[g][0], root, words)


def test_a_changed_row_no_longer_leads_to_the_root(documents):
    made = merkle.manifest(with_leaves(documents([str(i) for i in range(20)])), "own", ["doc_id"])
    other = F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    rows = made.select("doc_id", "root", merkle.fold(other, F.col("proof")).alias("found"), merkle.proof_digest(F.col("proof")).alias("digest"), "proof")
    for r in rows.collect():
        assert (r["found"] == r["root"]) == (r["doc_id"] != 7)
        assert r["digest"] == sha(*[w.strip("<>-") for w in r["proof"].split()])


def test_repeated_rows_null_ids_and_an_empty_table(documents):
    docs = documents([(3, "x"), (3, "x"), (None, "y"), (None, None)])
    rows = merkle.manifest(with_leaves(docs), "own", ["doc_id"]).collect()
    assert len(rows) == 4 and len({r["root"] for r in rows}) == 1 and len({r["proof"] for r in rows}) == 4
    assert merkle.manifest(with_leaves(docs.limit(0)), "own", ["doc_id"]).collect() == []
    single = merkle.manifest(with_leaves(documents(["x"])), "own", []).collect()[0]
    assert single["leaf"] == single["subroot"] == single["root"] and single["proof"] == ""
