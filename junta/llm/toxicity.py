"""Toxic spans in texts, and from them a toxicity score of each document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junta.llm import crf
from junta.llm.row_ids import unused_name, with_row_ids
from junta.llm.samples import held_out, labelled_sample
from junta.llm.words import Words, chunks, letter_words

THRESHOLD = 0.5
SCHEMA = "doc_id long, score double, spans array<struct<start:int,end:int,score:double>>"


def marked_words(words: Words, toxic: np.ndarray, bits: int = 20, evidence: float = 20.0) -> np.ndarray:
    """Label words (1 toxic, 0 not) of texts of which only the whole text's label is known.

    A word is toxic if it or one of its beginnings occurs in toxic texts far above their share: the log-likelihood
    ratio of its counts is over ``evidence``, and at least nine in ten of its uses are in toxic texts. Uses with the
    same neighbours count once, so that a passage copied from text to text doesn't make its words look toxic.
    """
    pick, number = crf.unique_words(words)
    data = np.concatenate((words.data, np.zeros(16, np.uint8))).astype(np.uint64)
    text = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    around = np.concatenate(([np.uint64(0)], words.hash, [np.uint64(0)]))
    context = np.unique(around[:-2] * crf.STEP + around[2:], return_inverse=True)[1] * 2 + toxic[text]
    out = np.zeros(len(pick), bool)
    base = toxic[text].mean() if len(text) else 0.5
    head = np.zeros(len(pick), np.uint64)
    for k in range(8):
        if k < 7:
            head = crf.mix(head * crf.STEP + data[words.start[pick] + k] + np.uint64(1))
        key = words.hash[pick] if k == 7 else head
        if k < 3:
            continue
        usable = (words.length[pick] > k) | (k == 7)
        slot = (key & np.uint64((1 << bits) - 1)).astype(np.int64)
        seen = np.unique(context * (1 << bits) + slot[number])
        hits = seen % (1 << bits)
        uses = np.bincount(hits, minlength=1 << bits)
        bad = np.bincount(hits[(seen >> bits) % 2 == 1], minlength=1 << bits)
        share = bad / np.maximum(uses, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = 2 * (np.where(bad, bad * np.log(share / base), 0) + np.where(uses > bad, (uses - bad) * np.log((1 - share) / (1 - base)), 0))
        strong = (share >= 0.9) & (ratio > evidence)
        out |= strong[slot] & usable
    return out[number].astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1000, max_chars: int = 6000) -> crf.Crf | None:
    """Learn from up to ``per_label`` toxic and as many other texts, of at most ``max_chars`` characters.

    ``labels`` holds ``doc_id`` and ``label`` (1 toxic, 0 not). Without texts of both kinds there is no model (None).
    """
    sample = labelled_sample(docs, labels.where("label in (0, 1)"), per_label, max_chars)
    toxic = sample["label"].to_numpy()
    if len(set(toxic.tolist())) < 2:
        return None
    words = letter_words(sample["text"].combine_chunks())
    return crf.fit(words, marked_words(words, toxic), 2)


def score_toxicity(docs: DataFrame, model: crf.Crf | None) -> DataFrame:
    """One row per document: the score of its most toxic word, and its toxic spans.

    A span is a run of words labelled toxic with at least even odds, by character offsets (end exclusive) and with its
    highest word's score; in scripts without spaces it can take in the next two characters. Texts without words, null texts, and all texts when there is no model score 0.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = letter_words(batch.column("text"))
            count = np.diff(words.first)
            scores = np.zeros(len(count))
            chance = shared.value.marginals(words)[:, 1] if shared.value is not None and len(words.start) else np.zeros(len(words.start))
            filled = count > 0
            if filled.any():
                scores[filled] = np.maximum.reduceat(chance, words.first[:-1][filled])
            hot = np.flatnonzero(chance >= THRESHOLD)
            text = np.searchsorted(words.first, hot, side="right") - 1
            fresh = np.ones(len(hot), bool)
            apart = words.start[hot[1:]] >= words.start[hot[:-1]] + words.length[hot[:-1]]
            fresh[1:] = (np.diff(hot) > 1) & apart | (np.diff(text) > 0)
            begin = np.flatnonzero(fresh)
            last = np.append(begin[1:], len(hot)) - 1 if len(hot) else begin
            chars = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            base = chars[words.offset[text[begin]]]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array((chars[words.start[hot[begin]]] - base).astype(np.int32)),
                    pa.array((chars[words.start[hot[last]] + words.length[hot[last]]] - base).astype(np.int32)),
                    pa.array((np.maximum.reduceat(chance[hot], begin) if len(hot) else np.zeros(0)).astype(np.float64)),
                ],
                ["start", "end", "score"],
            )
            ends = np.searchsorted(text[begin], np.arange(len(count) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "score": np.clip(scores, 0, 1).astype(np.float64),
                "spans": pa.ListArray.from_arrays(pa.array(ends), spans),
            })

    return docs.select("doc_id", "text").mapInArrow(tag, SCHEMA)


def fit_labelled(docs: DataFrame, labels: DataFrame) -> crf.Crf | None:
    """A model that learned from the ``toxic`` labels of the documents not held out."""
    return fit_toxicity(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each document, by a model that learned from the labels of the documents not held out."""
    found = score_toxicity(docs, fit_labelled(docs, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with their own columns. Each row is judged on its own."""
    row = unused_name(docs, "_row")
    rows = with_row_ids(docs, row)
    scored = score_toxicity(rows.select(F.col(row).alias("doc_id"), "text"), fit_labelled(docs, labels))
    toxic = scored.where(F.col("score") >= THRESHOLD).select(F.col("doc_id").alias(row))
    return rows.join(toxic, row, "left_anti").select(*docs.columns)
