"""Token ids of texts, asking the tokenizer only once for each word.

Works for tokenizers that drop white space and so never join what white space parts: the ids of a text are those of its
words in a row. Other tokenizers, whose definitions have no mark for the end of a word, get whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from junta.llm.words import CHUNK_BYTES, LOWER, NOT_SPACE, Words, cut_words, text_bytes

# Words, and ids of all words together, that a worker remembers at most.
REMEMBERED, REMEMBERED_IDS = 1_000_000, 8_000_000
SPACE = re.compile(rb"[ \t-\r]")
# In a tokenizer's split pattern: letters, and what is neither letter nor digit, are encoded apart.
APART = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTER, MARK = np.zeros((2, 256), dtype=bool)
LETTER[65:91] = LETTER[97:123] = True
MARK[33:127] = ~LETTER[33:127]
MARK[48:58] = False
APOSTROPHE = 39


def read_definition(path: str) -> bytes:
    """A tokenizer file's content, to be sent to tasks."""
    with open(path, "rb") as source:
        return source.read()


def is_json(definition: bytes) -> bool:
    """Whether a definition is one of the tokenizers library; the others are models of sentencepiece."""
    return definition[:1] == b"{"


def cuts_at_space(definition: bytes) -> bool:
    """Whether the tokenizer treats each word by itself, whatever white space stands between them."""
    return is_json(definition) and bool(json.loads(definition)["model"].get("end_of_word_suffix"))


class WordTokens:
    """Encodes Arrow arrays of texts without begin, end or other added tokens. A null text has no ids."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.by_word, self.apart, self.special = cuts_at_space(definition), False, []
        if is_json(definition):
            tokenizer = Tokenizer.from_str(definition.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.ask = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            steps = json.dumps(json.loads(definition)["pre_tokenizer"])
            self.apart = json.dumps(APART)[1:-1] in steps
            self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        else:
            model = SentencePieceProcessor(model_proto=definition)
            self.ask = lambda texts: model.encode(texts, num_threads=1)
        self.forget()

    def forget(self) -> None:
        """Start with no words: ``hashes`` (ascending), and where each word's ids begin and how many they are."""
        self.hashes, self.begin, self.count, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add new words; their hashes ascend."""
        found = self.ask(words)
        count = np.array([len(ids) for ids in found], np.int64)
        begin = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begin, self.count = (np.insert(x, at, y) for x, y in ((self.hashes, hashes), (self.begin, begin), (self.count, count)))
        self.ids = np.concatenate((self.ids, *(np.array(ids, np.uint32) for ids in found)))

    def parts(self, texts: pa.Array) -> Words:
        """Cut texts at white space and between ASCII letters and marks, with ASCII letters in lower case.

        None of it changes ids. A letter keeps its case before a non-ASCII character, with which it may be composed, and
        an apostrophe stays with the letters after it, with which it may form one token.
        """
        raw, offset = text_bytes(texts)
        data = LOWER[raw]
        kept = np.flatnonzero(raw[1:] >= 128)
        data[kept] = raw[kept]
        cuts = None
        if self.apart:
            letter, mark = LETTER[raw], MARK[raw]
            cuts = np.zeros(len(raw), dtype=bool)
            cuts[1:] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:] & (raw[:-1] != APOSTROPHE))
        return cut_words(data, NOT_SPACE[raw], offset, cuts)

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the remembered ones, and the first word of each text."""
        if len(self.hashes) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self.forget()
        words = self.parts(texts)
        hashes, one, which = np.unique(words.hash, return_index=True, return_inverse=True)
        fresh = ~np.isin(hashes, self.hashes, assume_unique=True)
        if fresh.any():
            data, some = words.data.tobytes(), one[fresh]
            spans = zip(words.start[some].tolist(), (words.start[some] + words.length[some]).tolist())
            self.learn(hashes[fresh], [data[a:b].decode() for a, b in spans])
        return np.searchsorted(self.hashes, hashes)[which], words.first

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with one more entry for the end."""
        whole = self.whole(texts)
        parts, size = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for some in pieces(without(texts, whole)):
            word, first = self.found(some)
            count = self.count[word]
            ends = np.cumsum(count)
            parts.append(self.ids[np.arange(int(count.sum())) + np.repeat(self.begin[word] - (ends - count), count)])
            size += np.diff(np.concatenate(([0], ends))[first])
        ids, begin = np.concatenate(parts), np.concatenate(([0], np.cumsum(size)))
        if whole.any():
            asked = self.ask(texts.filter(pa.array(whole)).to_pylist())
            size[whole] = [len(x) for x in asked]
            ids = np.insert(ids, np.repeat(begin[:-1][whole], size[whole]), np.concatenate([np.array(x, np.uint32) for x in asked]))
            begin = np.concatenate(([0], np.cumsum(size)))
        return ids, begin

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        whole = self.whole(texts)
        size = np.zeros(len(texts), np.int64)
        for some in pieces(without(texts, whole)):
            word, first = self.found(some)
            size += np.diff(np.concatenate(([0], np.cumsum(self.count[word])))[first])
        if whole.any():
            size[whole] = [len(x) for x in self.ask(texts.filter(pa.array(whole)).to_pylist())]
        return size

    def whole(self, texts: pa.Array) -> np.ndarray:
        """Which texts can't be cut into words: those that hold a special token's string, or all non-null ones."""
        if not self.by_word:
            return np.asarray(texts.is_valid())
        data = text_bytes(texts)[0].tobytes()
        whole = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            if re.search(re.escape(token.encode()), data, re.IGNORECASE):
                whole |= np.asarray(pc.fill_null(pc.match_substring(texts, token, ignore_case=True), False))
        return whole


def without(texts: pa.Array, these: np.ndarray) -> pa.Array:
    """The texts with null in the marked places."""
    return pa.array([None if out else text for text, out in zip(texts.to_pylist(), these)], pa.string()) if these.any() else texts


def pieces(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Texts as they are, but one text alone that is longer than ``size`` in parts, cut at white space."""
    if len(texts) == 1 and texts[0].is_valid and len(data := texts[0].as_buffer()) > size:
        data, begin = memoryview(data), 0
        while len(data) - begin > size and (space := SPACE.search(data, begin + size)):
            yield pa.array([bytes(data[begin : space.start()])], pa.binary()).cast(pa.string())
            begin = space.end()
        texts = pa.array([bytes(data[begin:])], pa.binary()).cast(pa.string())
    yield texts


_encoders: dict[bytes, WordTokens] = {}


def encoder(definition: bytes) -> WordTokens:
    """This worker's encoder for a tokenizer definition, kept from task to task."""
    key = hashlib.sha256(definition).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordTokens(definition)
    return _encoders[key]
