"""Groups of companies with shared names, against a plain search through the links."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from compare import plan_text

from junta.functions import columns as fx
from junta.operators import records
from junta.operators.components import components
from junta.plans import related
from junta.sources import tables

NAMES = "cnpj_basico string, razao_social string"


def searched_groups(pairs: set[tuple[str, str]]) -> set[tuple[str, str, int, int]]:
    names, holders, done, out = defaultdict(set), defaultdict(set), set(), set()
    for key, name in pairs:
        names[key].add(name)
        holders[name].add(key)
    for start in sorted(names):
        group, left = set(), [start]
        while left:
            key = left.pop()
            if key not in done:
                group.add(key)
                done.add(key)
                left += [other for name in names[key] for other in holders[name]]
        if len(group) > 1:
            told = len({name for key in group for name in names[key]})
            out |= {(key, min(group), len(group), told) for key in group}
    return out


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(100, 150)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {5: 5} | {i: 5 for i in range(100, 150)}


def test_groups_reach_through_chains_of_names(spark):
    rng = random.Random(5)
    chain = {(f"{i:08}", f"LINK {j}") for i in range(100, 140) for j in (i, i + 1)}
    common = {(f"{i:08}", "COMMON") for i in range(200, 400)}
    loose = {(f"{rng.randrange(500, 900):08}", f"NAME {rng.randrange(500)}") for _ in range(450)}
    pairs = chain | common | loose
    got = related.group_by_name(spark.createDataFrame(sorted(pairs), NAMES)).collect()
    assert {tuple(r) for r in got} == searched_groups(pairs) and len(got) == len({r.cnpj_basico for r in got})
    assert related.group_by_name(spark.createDataFrame([], NAMES)).isEmpty()


def test_names_are_compared_in_their_normal_form(spark):
    made_up = ['"1";" acme ltda";"2062";"49";"1,00";"01";""', '"2";"ACME LTDA ";"2062";"49";"1,00";"01";""', '"3";"ACME  LTDA";"2062";"49";"1,00";"01";""',
               '"4";" ";"2062";"49";"1,00";"01";""', '"5";"";"2062";"49";"1,00";"01";""', '"x";"ACME LTDA";"2062";"49";"1,00";"01";""', '"6";"ACME LTDA"']
    lines = spark.createDataFrame([(text.encode(),) for text in made_up * 2], "raw binary")
    names = related.company_names(records.parse_records(lines))
    assert {tuple(r) for r in names.collect()} == {("00000001", "ACME LTDA"), ("00000002", "ACME LTDA"), ("00000003", "ACME  LTDA")}
    assert {tuple(r) for r in related.group_by_name(names).collect()} == {(key, "00000001", 2, 1) for key in ("00000001", "00000002")}


def test_groups_over_both_releases(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")  # the smaller extracts share no names
    pairs = set()
    for lines in (tables.registry_lines(spark, folder), tables.next_registry_lines(spark, folder)):
        parsed = records.parse_records(lines).filter("reject_reason is null")
        pairs |= {(r.key, r.name) for r in parsed.select(fx.key_zero_pad("c0").alias("key"), fx.name_normalize("c1").alias("name")).collect() if r.name}
    got = {tuple(r) for r in related.related_company_groups(spark, folder).collect()}
    assert got == searched_groups(pairs) and got


def test_names_of_both_releases_are_grouped_once(spark, small_dir):
    assert plan_text(related.released_names(spark, small_dir)).count("Exchange hashpartitioning") == 1
