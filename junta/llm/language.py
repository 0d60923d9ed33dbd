"""Language identification of whole texts by labelling their words, so that mixed texts are handled word by word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junta.llm import crf
from junta.llm.samples import held_out, labelled_sample
from junta.llm.words import chunks, letter_words

UNKNOWN = "und"
SCHEMA = "doc_id long, lang_pred string, score double, words long, lang_words map<string,double>"


@dataclass
class LanguageModel:
    labels: list[str]
    field: crf.Crf


def fit_language(docs: DataFrame, labels: DataFrame, per_language: int = 150, max_chars: int = 8000) -> LanguageModel | None:
    """Learn from up to ``per_language`` texts of each language of at most ``max_chars`` characters.

    ``labels`` holds ``doc_id`` and ``label``, the language. Each word of a text is taken to be in the text's
    language; words that occur in texts of several languages end up with even scores and follow their neighbours.
    Without any labelled text there is no model (None).
    """
    sample = labelled_sample(docs, labels, per_language, max_chars)
    names = sorted(set(sample["label"].to_pylist()))
    if not names:
        return None
    words = letter_words(sample["text"].combine_chunks())
    number = np.searchsorted(np.array(names), np.array(sample["label"].to_pylist()))
    return LanguageModel(names, crf.fit(words, np.repeat(number, np.diff(words.first)), len(names)))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: its language, the share of its words in it, and the expected words in each language.

    A text that is null or has no letters is ``und`` with score 0, as is every text when there is no model. Of equal
    languages the first by name wins. Columns other than ``doc_id`` and ``text`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, field = (shared.value.labels, shared.value.field) if shared.value else ([UNKNOWN], None)
        for batch in chunks(batches):
            texts = batch.column("text")
            words = letter_words(texts)
            count = np.diff(words.first)
            shares = np.zeros((len(count), len(names)))
            if field is not None and len(words.start):
                sums = np.concatenate((np.zeros((1, len(names))), np.cumsum(field.marginals(words), axis=0, dtype=np.float64)))
                shares = np.maximum(sums[words.first[1:]] - sums[words.first[:-1]], 0)
            plain = np.concatenate(([0], np.cumsum(words.data - 97 < 26)))
            lettered = plain[words.offset[1:]] > plain[words.offset[:-1]]
            for i in np.flatnonzero(~lettered & (count > 0)):
                lettered[i] = any(map(str.isalpha, texts[int(i)].as_py()))
            best = shares.argmax(axis=1)
            known = lettered & (shares.sum(axis=1) > 0)
            top = np.where(known, np.clip(shares[np.arange(len(best)), best] / np.maximum(count, 1), 0, 1), 0.0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(np.where(known, np.array(names, object)[best], UNKNOWN), pa.string()),
                "score": top,
                "words": count.astype(np.int64),
                "lang_words": pa.MapArray.from_arrays(
                    pa.array(np.arange(0, len(best) * len(names) + 1, len(names)), pa.int32()),
                    pa.array(names * len(best), pa.string()), pa.array(shares.ravel()),
                ),
            })

    return docs.select("doc_id", "text").mapInArrow(label, SCHEMA)


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of each document, by a model that learned from the ``lang`` of the documents not held out."""
    known = docs.where(~held_out()).select("doc_id", F.col("lang").alias("label"))
    found = identify_language(docs, fit_language(docs, known))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "words", "lang_words")
