"""Merkle manifests against trees built at once."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from junta.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and each leaf's path."""
    paths, nodes, place = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for path, i in zip(paths, place):
            run = i // 8 * 8
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 8])))
        place = [i // 8 for i in place]
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"b": 1}, {None: 9, "b": 8, "": 1}, {"a": 4700, None: 513, "é": 512, "z": 65, **{f"k{i}": 1 + i % 3 for i in range(9)}}])
def test_proofs_equal_those_of_whole_trees(spark, scratch, sizes):
    rows = [(group, i // 2 if i else None, f"{group}{i}", 1) for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "lang string, doc_id long, text string, place int").withColumn("leaf", manifest.row_digest(["doc_id", "lang", "text"]))
    manifest.write_manifest(docs.repartition(7), f"{scratch}/m", "lang", "doc_id")
    got = manifest.read_proofs(spark, f"{scratch}/m").withColumn("folded", manifest.fold("row.leaf", "path")).collect()
    assert len(got) == len(rows)
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = {text: sha(field(doc_id), field(group), field(text)) for group, doc_id, text, _ in rows}
    order = lambda row: (row[1] is not None, row[1] or 0, leaf[row[2]])
    groups = sorted(sizes, key=lambda group: (group is not None, (group or "").encode()))
    trees = [tree([leaf[r[2]] for r in sorted((r for r in rows if r[0] == group), key=order)]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    expected = {}
    for group, (subroot, paths), up in zip(groups, trees, above):
        for row, path in zip(sorted((r for r in rows if r[0] == group), key=order), paths):
            expected[row[2]] = (subroot, path + up)
    for r in got:
        assert (r.subroot, [tuple(step) for step in r.path]) == expected[r.row.text]
        assert r.root == r.folded == root and r.row.place == 1


def test_an_altered_row_does_not_lead_to_the_root(spark, scratch, odd_docs, no_docs):
    docs = odd_docs.union(odd_docs).withColumn("leaf", manifest.row_digest(["doc_id", "text"]))
    manifest.write_manifest(docs, f"{scratch}/m", "source", "doc_id")
    proofs = manifest.read_proofs(spark, f"{scratch}/m").withColumn("altered", manifest.row_digest(["row.doc_id", F.concat("row.text", F.lit("."))]))
    found = proofs.selectExpr("row.text").withColumn("ok", manifest.fold(F.lit("x"), F.array().cast(manifest.PATH)) == "x")
    assert found.where("ok").count() == 2 * odd_docs.count()
    wrong = proofs.where((manifest.fold("altered", "path") == F.col("root")) != F.col("row.text").isNull()).count()
    assert wrong == 0
    manifest.write_manifest(no_docs.withColumn("leaf", F.lit("")), f"{scratch}/none", "lang", "doc_id")
    assert manifest.read_proofs(spark, f"{scratch}/none").count() == 0
