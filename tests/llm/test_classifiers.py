"""Language and toxicity labels on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from junta.llm import crf, language, samples, toxicity
from junta.llm.words import letter_words, split_words


def test_marginals_equal_a_sum_over_all_label_sequences():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    inside = np.array([[True, True, True, False]])
    expected = np.zeros((3, 3))
    for path in np.ndindex(3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            expected[t, k] += weight
    found, pairs = crf.forward_backward(scores, inside, moves)
    assert np.allclose(found[0, :3], expected / expected.sum(axis=1, keepdims=True))
    assert np.isclose(pairs.sum(), 2)


def test_split_words_cuts_like_bytes_split():
    texts = ["Ab c", None, "", " x\ty\n", "É ß", "z"]
    words = split_words(pa.array(texts))
    got = [[bytes(words.data[s : s + n]) for s, n in zip(words.start[a:b], words.length[a:b])] for a, b in zip(words.first, words.first[1:])]
    assert got == [(t or "").encode().lower().split() for t in texts]


def test_languages_are_told_apart_and_odd_texts_are_unknown(spark, odd_docs, no_docs):
    rng = random.Random(2)
    stems = {"aa": ["ka", "ta", "la", "ra"], "bb": ["sch", "ung", "ein", "ber"]}  # two made-up languages
    rows = [(100 + i, " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(40)), lang) for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.document_languages(docs).join(docs, "doc_id").where("held_out").toPandas()
    assert len(got) > 20 and (got.lang_pred == got.lang).all() and got.score.between(0.5, 1).all()
    odd = {r.doc_id: r for r in language.document_languages(docs.unionByName(odd_docs.select("doc_id", "text", "lang"))).where("doc_id < 100").collect()}
    assert len(odd) == odd_docs.count() and all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in range(4))
    assert language.document_languages(no_docs).count() == 0


def test_toxic_words_are_found_with_their_places(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices(["ka", "ta", "lo", "re", "mi"], k=3)) for _ in range(30)]
        if i % 3 == 0:
            words[rng.randrange(30)] = "zukwurst"  # a made-up slur
        rows.append((100 + i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    got = toxicity.document_toxicity(docs, labels).join(docs, "doc_id").toPandas()
    assert (got.predicted == got.toxic).mean() > 0.99
    assert all("zukwurst" in [r.text[s.start : s.end] for s in r.spans] for r in got[(got.toxic == 1) & (got.predicted == 1)].itertuples())
    assert toxicity.document_toxicity(odd_docs, labels).where("score is null or predicted = 1 and doc_id < 5").count() == 0
    assert toxicity.without_toxic(odd_docs, labels).columns == odd_docs.columns
    extra = docs.where("doc_id < 60").selectExpr("nullif(1, 1L) as doc_id", "text", "toxic")  # rows without an id
    kept = toxicity.without_toxic(docs.union(extra), labels)
    assert kept.where("toxic = 1").count() == 0 and kept.where("doc_id is null").count() == extra.where("toxic = 0").count()
    assert toxicity.document_toxicity(no_docs, labels).count() == 0


def test_long_texts_are_learned_from_by_excerpts(spark):
    rows = [(i, "ab" * 10 if i < 20 else "cd " * 400, "short" if i < 10 else "both" if i < 23 else "long") for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, None, "long"), (91, "", "long")], "doc_id long, text string, label string")
    got = samples.labelled_sample(docs, docs, 12, 100).to_pylist()
    assert Counter(r["label"] for r in got) == {"short": 10, "both": 12, "long": 12}
    assert sum(r["doc_id"] < 20 for r in got) == 20 and all(len(r["text"]) == (20 if r["doc_id"] < 20 else 100) for r in got)
    assert len({r["text"][:3] for r in got if r["doc_id"] >= 20}) > 1


def test_scripts_without_spaces_are_cut_into_pieces():
    words = letter_words(pa.array(["Ab中文字、c d", None, "ไท", "中"]))
    got = [[bytes(words.data[s : s + n]).decode() for s, n in zip(words.start[a:b], words.length[a:b])] for a, b in zip(words.first, words.first[1:])]
    assert got == [["ab", "中文字", "文字、", "字、", "、", "c", "d"], [], ["ไท", "ท"], ["中"]]
    assert words.hash[8] != words.hash[3] and words.hash[-1] == letter_words(pa.array(["x中"])).hash[1]


def test_n_grams_are_taken_from_whole_words():
    words = letter_words(pa.array(["a" * 40 + "xyz" + "b" * 10, "a" * 40 + "zyx" + "b" * 10]))
    features, begin = crf.word_features(words, np.arange(2), 40)
    assert len(set(features[: begin[1]]) ^ set(features[begin[1] :])) == 2 * 6  # the word itself and five n-grams of each


def test_toxic_words_are_found_late_in_a_text_without_spaces(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        text = "".join(chr(rng.randrange(0x4E00, 0x4E80)) for _ in range(60))
        rows.append((i, text[:45] + "龘靐" * (i % 3 == 0) + text[45:], int(i % 3 == 0)))  # a made-up slur
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.document_toxicity(docs, docs.select("doc_id", "toxic")).join(docs, "doc_id").where("held_out").toPandas()
    assert len(got) > 50 and (got.predicted == got.toxic).mean() > 0.99
    assert all(any(s.start <= 45 and 47 <= s.end <= 49 for s in r.spans) for r in got[got.toxic == 1].itertuples())
