"""Corpus operators against plain versions of what they compute."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from compare import plan_text
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from junta.llm import decontamination, line_dedup, mixing, ngram_join, passages, token_files, url_filter, vector_search


def made_up_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def with_edits(words: list[str], share: float, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [f"edit{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


def test_seats_go_to_the_highest_quotients(spark):
    for seed, seats in ((1, 7), (2, 100), (3, 1)):
        weights = [random.Random(seed * 100 + i).randint(1, 1000) for i in range(9)]
        parties = spark.createDataFrame([(0, i, w, seats) for i, w in enumerate(weights)], "house int, party int, weight long, seats long")
        got = {r.party: r.won for r in mixing.apportion(parties, "weight", "seats", ["house"], ["party"], "won").collect()}
        quotients = sorted((-w / (2 * k - 1), i) for i, w in enumerate(weights) for k in range(1, seats + 1))[:seats]
        assert got == {i: sum(j == i for _, j in quotients) for i in range(9)}


def test_mix_meets_targets_and_takes_odd_rows(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, " ".join(made_up_words(i, 50 + i)), "abc"[i % 3]) for i in range(120)], "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).join(docs, "doc_id").toPandas()
    sums = plan.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums.taken - sums.target) <= 0.01 * sums.target + 16).all() and (plan.taken <= 2 * plan["size"]).all()
    assert mixing.mix_documents(docs).selectExpr(f"sum(regexp_count(text, '\\\\S+'))").first()[0] == plan.taken.sum()
    odd = mixing.plan_mix(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("size = 0 and taken > 0").count() == 0
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns and mixing.plan_mix(no_docs).count() == 0


def test_benchmark_passages_are_found_with_exchanged_words(spark, odd_docs, no_docs):
    item, other = made_up_words(31, 30), made_up_words(2, 200)
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = [" ".join(other[:50] + item + other[50:]), " ".join(other[:9] + changed), " ".join(other), " ".join(reversed(item))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper() + "."), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.doc_word) for r in decontamination.find_benchmark_passages(docs, bench).collect()}
    assert got == {(0, 7, 50), (1, 7, 9)}
    kept = decontamination.without_benchmark(odd_docs, bench)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert decontamination.find_benchmark_passages(no_docs, bench).count() == 0


def test_part_of_a_benchmark_item_is_found_whichever_words_were_exchanged(spark):
    item, other = made_up_words(33, 48), made_up_words(3, 40)
    texts = []
    for places in itertools.combinations(range(16), 3):
        part = ["other" if i in places else w for i, w in enumerate(item[16:32])]
        texts.append(" ".join(other[:20] + part + other[20:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = decontamination.find_benchmark_passages(docs, bench).collect()
    assert sorted((r.doc_id, r.doc_word, r.similarity) for r in got) == [(i, 4, 13 / 16) for i in range(560)]


def test_short_benchmark_items_are_found_whole(spark):
    texts = ["So: what is the capital of France? Paris.", "What is the capital of Spain?", "Who wrote it?", "Nobody knows who wrote it", "We ask: is water wet or dry", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = ["What is the capital of France?", "who wrote it", "Is water wet or dry?", "", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {tuple(r) for r in decontamination.find_benchmark_passages(docs, bench).collect()}
    assert got == {(0, 0, 1, 1.0), (2, 1, 0, 1.0), (4, 2, 2, 1.0)}


def test_highest_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack([rng.normal(size=(300, 12)), np.ones((20, 12))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 12), (1000, [None] * 12), (None, [9.0] * 12)]
    got = vector_search.nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for q in range(0, 320, 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == expected
    assert vector_search.nearest_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_repeated_passages_are_found(spark, odd_docs, no_docs):
    shared = made_up_words(5, 90)
    texts = [made_up_words(10, 80) + shared, made_up_words(11, 60) + shared + made_up_words(12, 70), with_edits(shared, 0.01, 1), made_up_words(13, 300), shared[:20]]
    docs = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(texts)), (None, " ".join(shared))], "doc_id long, text string")
    got = {(r.doc_id, r.earlier_id): (r.start_word, r.end_word) for r in passages.shared_passages(docs).collect()}
    assert set(got) == {(1, 0), (2, 0)} and got[1, 0] == (60, 150)
    assert passages.shared_passages(odd_docs).count() == 0 and passages.shared_passages(no_docs).count() == 0


def test_copies_are_found_behind_an_earlier_variant(spark):
    n, rows = 60, []
    for i in range(n):
        shared, fill = made_up_words(1000 + i, 50), made_up_words(2000 + i, 90)
        variant = ["changed" if k in (15, 35) else w for k, w in enumerate(shared)]
        rows += [(i, fill[:30] + variant), (n + i, fill[30:50] + shared), (2 * n + i, fill[50:70] + shared + fill[70:])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = passages.shared_passages(docs).collect()
    assert all((r.doc_id - r.earlier_id, r.start_word, r.end_word, r.similarity) == (n, 20, 70, 1.0) for r in got)
    assert len({r.doc_id for r in got}) >= 0.9 * n


def test_copies_are_found_behind_many_variants(spark):
    n, variants, rows = 60, 10, []
    for i in range(n):
        shared, fill = made_up_words(3000 + i, 50), made_up_words(4000 + i, 40 * (variants + 2))
        for v in range(variants + 2):
            changed = (8 + 2 * v, 30 + v) if v < variants else ()
            text = ["changed" if k in changed else w for k, w in enumerate(shared)]
            rows.append((v * n + i, " ".join(fill[40 * v : 40 * v + 20] + text + fill[40 * v + 20 : 40 * v + 40])))
    got = passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("similarity = 1").collect()
    copies = {r.doc_id for r in got if (r.doc_id - r.earlier_id, r.start_word, r.end_word) == (n, 20, 70)}
    assert copies == {(variants + 1) * n + i for i in range(n)}


def test_joint_keys_equal_those_of_every_stretch():
    rng, least, groups = np.random.default_rng(5), 8, [(0, 1), (0, 2), (1, 2), (0, 1, 2)]
    values = [(rng.permutation(60) + 100 * n).astype(np.uint64) for n in range(3)]
    key, low, high, number = [], [], [], []
    for n, v in enumerate(values):
        at, first, last = passages.compact_windows(v, np.zeros(60, np.int64), least)
        key.append(v[at].view(np.int64)), number.append(np.full(len(at), n))
        low.append(np.maximum(first, at - least + 1)), high.append(np.minimum(at, last - least + 1))
    got = passages.joint_keys(*map(np.concatenate, (key, low, high, number)), groups)
    smallest = {tuple(int(v[p : p + least].min()) for v in values) for p in range(60 - least + 1)}
    assert len(got) == len({(g, tuple(s[n] for n in g)) for s in smallest for g in groups})


def test_line_blocks_go_from_the_later_document(spark, odd_docs, no_docs):
    assert line_dedup.patience("abcxde", "abyde") == [(0, 0), (1, 1), (4, 3), (5, 4)]
    line = ["the %s line of this made-up text is long enough" % w for w in "first second third fourth fifth sixth".split()]
    texts = ["\n".join(line[:4]), "\n".join([line[4], line[1], "", line[2], line[5]]), "\n".join(line[:4])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.deleted) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: (f"{line[4]}\n{line[5]}", 3), 2: ("", 4)}
    assert line_dedup.without_repeated_lines(odd_docs).count() == odd_docs.count() and line_dedup.without_repeated_lines(no_docs).count() == 0


def test_line_blocks_are_found_behind_a_document_with_another_order(spark):
    line = [f"made-up line number {w} that is long enough to count" for w in "one two three four five six seven eight".split()]
    texts = ["\n".join(line[::-1]), "\n".join(["an opening", *line]), "\n".join(["another opening", *line, "an end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.deleted) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[0] == (texts[0], 0) and got[1][1] == 1 and got[2] == ("another opening\nan end", 8)


def test_line_blocks_of_rows_with_repeated_and_missing_ids(spark):
    first, second = ("\n".join(f"made-up line {i} of the {name} text, long enough" for i in range(4)) for name in ("first", "second"))
    rows = [(1, first, 5), (1, second, 6), (1, first, 7), (2, f"new\n{second}", 8), (None, first, 9), (None, None, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int").withColumns({"row": F.lit(1), "repeated": F.lit("x")})
    done = line_dedup.without_repeated_lines(docs)
    assert done.columns == [*docs.columns, "lines", "deleted"]
    got = {r["_id"]: (r.text, r.deleted) for r in done.collect()}
    assert sorted([got.pop(5), got.pop(7)]) == [("", 4), (first, 0)]
    assert got == {6: (second, 0), 8: ("new", 4), 9: ("", 4), 10: (None, 0)}


def test_blocks_that_stand_twice_are_aligned():
    assert line_dedup.patience("aXYb", "cXYdXYe") in ([(1, 1), (2, 2)], [(1, 4), (2, 5)], [(1, 1), (2, 5)])
    assert len(line_dedup.patience("aXYbXYc", "dXYe")) == 2
    rng = random.Random(8)
    for bits in (1 << 28, 20):
        for _ in range(200):
            old, new = (rng.choices("abcd", k=rng.randint(0, 14)) for _ in range(2))
            best = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
            for i, x in enumerate(old):
                for j, y in enumerate(new):
                    best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
            got = line_dedup.longest_common(old, new, bits)
            assert len(got) == best[-1][-1] and all(old[i] == new[j] for i, j in got)
            assert all(i < k and j < m for (i, j), (k, m) in zip(got, got[1:]))


def test_similar_groups_equal_brute_force(spark, odd_docs, no_docs):
    base = made_up_words(20, 150)
    texts = [" ".join(with_edits(base, i / 1500, i)) for i in range(40)] + [" ".join(base).upper(), "one two three", "ONE  two three", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} for w in (t.lower().split() for t in texts)]
    low = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b in range(a):
                if 100 * len(x & sets[b]) >= 85 * len(x | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    odd = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(odd_docs).collect()}
    assert [odd[i] for i in (0, 1, 2, 6, 7)] == [(0, 0), (0, 1), (0, 2), (1, 6), (1, 6)]
    assert ngram_join.similar_groups(no_docs).count() == 0


def test_repeated_and_missing_ids_keep_their_near_copies(spark):
    base, other = made_up_words(40, 200), made_up_words(41, 200)
    near, text = " ".join([*base[:-1], "changed"]), " ".join(base)
    rows = [(1, text), (1, text), (2, near), (3, " ".join(other)), (3, near), (None, text), (None, " ".join(other[::-1])), (4, None), (4, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    got = Counter((r.doc_id, r.component_id) for r in ngram_join.similar_groups(docs).collect())
    assert got == {(1, 1): 2, (2, 1): 1, (3, 3): 1, (3, 1): 1, (None, 1): 1, (None, None): 1, (4, 4): 2}
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[0], rows[3], rows[6], rows[7]])


def test_url_rules_and_the_cascade_are_exact(spark):
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    listed, others = keys[:500], keys[500:]
    first = url_filter.Bloom(listed, 0.05)
    cascade = url_filter.Cascade(first, listed, others[first.holds(others)])
    assert len(cascade.levels) > 2 and cascade.holds(keys).tolist() == [True] * 500 + [False] * 19_500
    urls = ["http://A.Example.com/en/1?x", "https://example.com/fr", "ftp://x.net/es/", "x.com/en/", None, "http://a.com", "http://notexample.com/en/"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = [tuple(r) for r in url_filter.filter_urls(pages, ["allow com/", "block example.com/en/", "block net/es/"]).orderBy("page_id").select("host", "path", "rule", "verdict").collect()]
    assert got == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("example.com", "/fr", "com/", "allow"), ("x.net", "/es/", "net/es/", "block"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.com", "", None, "allow"), ("notexample.com", "/en/", "com/", "allow"),
    ]


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs, no_docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    files = token_files.write_token_files(odd_docs, f"{scratch}/tokens", path, 1)
    got, start = token_files.read_token_files(files).orderBy("doc_id").collect(), 0
    for row, doc in zip(got, odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = np.array(tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [1], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.encode_documents(spark, no_docs, path).count() == 0
    name = files.first().file
    store, place = token_files.opened(name)
    data = bytearray(open(place, "rb").read())
    data[9] ^= 255
    with open(f"{scratch}/damaged", "wb") as out:
        out.write(data)
    with store.open_input_file(f"{scratch}/damaged") as source, pytest.raises(Exception):
        token_files.TokenFileReader(source).document(0)


def test_sketches_never_differ_in_more_bits_than_the_sets(spark):
    rng = np.random.default_rng(2)
    sets = [rng.choice(10**6, n, replace=False).astype(np.uint64) for n in (1, 40, 500, 520, 530, 1100, 3000)]
    sets.append(np.union1d(sets[2][20:], np.arange(5, dtype=np.uint64)))
    size = np.array([max(16, 2 ** int(np.ceil(np.log2(len(s) / 32)))) if len(s) > 32 else 16 for s in sets])
    sketches = ngram_join.parities(np.concatenate(sets), np.array([len(s) for s in sets]), size).to_pylist()
    pairs = [(len(np.setxor1d(sets[i], sets[j])), i, j, sketches[i], sketches[j]) for i, j in itertools.combinations(range(len(sets)), 2)]
    found = spark.createDataFrame(pairs, "apart long, i int, j int, x array<long>, y array<long>").withColumn("bits", ngram_join.different_bits(F.col("x"), F.col("y")))
    assert found.where("bits > apart").count() == 0
    assert found.where("i = 2 and j = 7 and bits > 0.8 * apart").count() == 1


def test_a_very_long_benchmark_item_is_found_in_part(spark):
    item = made_up_words(9, 100_000)
    docs = spark.createDataFrame([(1, " ".join(item[70_000:70_040])), (2, " ".join(made_up_words(10, 300)))], "doc_id long, text string")
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.doc_word) for r in found] == [(1, 5, -70_000)]


def test_hosts_of_many_labels_cost_no_more_than_others(spark):
    hosts = [".".join(["a"] * 20_000 + ["example", "com"]), "a." * 20_000, "com", "x.www.example.com"]
    pages = spark.createDataFrame([(i, f"http://{h}/en/") for i, h in enumerate(hosts)], "page_id long, url string")
    found = url_filter.filter_urls(pages, ["allow com/", "block example.com/en/", "allow www.example.com/en/"])
    assert [r.rule for r in found.orderBy("page_id").collect()] == ["example.com/en/", None, "com/", "www.example.com/en/"]
    most = pages.select(F.max(F.size(url_filter.fitting_rules(*url_filter.url_parts("url"), [1, 4], 3)))).first()[0]
    assert most == 6


def test_a_mix_takes_rows_that_share_an_id_or_have_none(spark):
    texts = [" ".join(made_up_words(i, 40)) for i in range(12)]
    rows = [(None if i < 4 else 5 if i < 8 else i, text, "s", i, "?") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, _take string")
    taken = mixing.mix_documents(docs, share=2.0).collect()
    assert sum((Counter({r._id: len(r.text.split())}) for r in taken), Counter()) == {i: 80 for i in range(12)}
    assert all(r.text in texts[r._id] and r.doc_id == rows[r._id][0] for r in taken)


def test_benchmark_passages_are_found_in_rows_that_share_an_id_or_have_none(spark):
    item, others = " ".join(made_up_words(41, 30)), [" ".join(made_up_words(i, 40)) for i in range(3)]
    rows = [(None, item, 0), (None, others[0], 1), (5, item, 2), (5, others[1], 3), (6, others[2], 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found int")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.without_benchmark(docs, bench)
    assert kept.columns == docs.columns and {r._found for r in kept.collect()} == {1, 3, 4}


def test_texts_are_not_shuffled_to_leave_out_few_documents(spark):
    words = made_up_words(61, 60)
    docs = spark.createDataFrame([(i, " ".join(words[i % 3 :])) for i in range(6)], "doc_id long, text string")
    kept = ngram_join.one_of_each(docs)
    last = next(line for line in plan_text(kept).splitlines() if "LeftAnti" in line)
    assert "BroadcastHashJoin" in last and {r.doc_id for r in kept.collect()} == {0}
