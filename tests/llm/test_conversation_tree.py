"""The conversation tree against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from junta.llm import conversation_tree as tree_module
from junta.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def plain_tree(turns, ids):
    conversations = {c: () for c in ids}
    for c, _, role, text, *_ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        conversations[c] = conversations.get(c, ()) + ((role or "", text or ""),)
    members = defaultdict(list)
    for c, path in sorted(conversations.items()):
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if conversations[c] == node).encode()).hexdigest()
    return sorted(
        (m[0], len(node), members[node[:-1]][0] if node else -1, len(m), len(children[node]), leaves[node], saved[node], ends(node)) for node, m in members.items()
    )


@pytest.mark.parametrize("cells", [tree_module.MOST_CELLS, 2048, 64])
def test_nodes_equal_those_of_a_plain_tree(spark, cells):
    rng = random.Random(4)
    turns = []
    for c in range(400):
        copied = rng.randrange(9)
        for t in range(rng.randint(1, 7)):
            text = None if rng.random() < 0.03 else f"said {rng.randrange(2)} of  {t}" if copied else "same"
            turns.append((c, t if t else None, rng.choice(["user", None]) if c % 3 else "user", text, "x", "y"))
    ids = [*range(400), 1000, 1001]
    found = conversation_tree(spark.createDataFrame(turns, SCHEMA).repartition(5), spark.createDataFrame([(i,) for i in [*ids, 7, None]], "conv_id long"), cells)
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in found.collect())
    assert got == plain_tree(turns, ids)


def test_repeated_turns_and_empty_tables(spark):
    odd = spark.createDataFrame([(1, None, None, None, "", ""), (1, None, "", "", "", ""), (2, 5, "", None, "", ""), (None, 1, "user", "lost", "", "")], SCHEMA)
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in conversation_tree(odd).collect()) == [(0, 2, 0), (1, 2, 0), (2, 1, 0)]
    assert conversation_tree(odd.limit(0)).count() == 0


def test_ids_of_one_key_may_fill_many_batches(spark):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        ends = spark.range(1000).selectExpr("id as conv_id", "id % 3 div 2 as depth", "0L as a", "0L as b")
        got = {r.depth: r.ends_sha256 for r in tree_module.joined_digests(ends).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    expected = lambda keep: hashlib.sha256(",".join(str(i) for i in range(1000) if keep(i % 3)).encode()).hexdigest()
    assert got == {0: expected(lambda k: k < 2), 1: expected(lambda k: k == 2)}
