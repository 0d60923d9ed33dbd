"""A linear-chain conditional random field over the words of a text.

Each word gets a score per label from hashed features (the word itself, as a lexicon entry, its affixes and its
character n-grams); neighbouring labels get a learned transition score. Forward-backward gives each word's label
marginals, in training for the gradient of the log likelihood and in use for the result.

The chain runs over windows of WINDOW consecutive words, so that a batch of texts of any lengths becomes one dense
array. Every word of a text is in exactly one window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from junta.llm.words import STEP, Words, mix

WINDOW = 64
PREFIXES = (1, 2, 3, 4, 5, 6)
SUFFIXES = (1, 2, 3, 4)
GRAM = 3


def unique_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """An example position for each distinct word, and each word's number among the distinct ones."""
    _, example, number = np.unique(words.hash, return_index=True, return_inverse=True)
    return example, number


def word_features(words: Words, pick: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the picked words: all feature numbers in a row, and where each word's begin."""
    data = np.concatenate((words.data, np.zeros(max(PREFIXES), np.uint8))).astype(np.uint64)
    start, length = words.start[pick], words.length[pick]
    columns, present = [mix(words.hash[pick])], [np.ones(len(pick), bool)]
    head = np.zeros(len(pick), np.uint64)
    for k in range(1, max(PREFIXES) + 1):
        head = head * STEP + data[start + k - 1] + np.uint64(1)
        if k in PREFIXES:
            columns.append(mix(head + np.uint64(k << 40)))
            present.append(length >= k)
    tail = np.zeros(len(pick), np.uint64)
    for k in range(1, max(SUFFIXES) + 1):
        tail = tail * STEP + data[np.maximum(start + length - k, 0)] + np.uint64(1)
        if k in SUFFIXES:
            columns.append(mix(tail + np.uint64(k << 44)))
            present.append(length >= k)
    keep = np.stack(present, axis=1)
    fixed, grams = keep.sum(axis=1), np.maximum(length - GRAM + 1, 0)
    before = np.cumsum(grams) - grams
    place = np.arange(grams.sum()) + np.repeat(start - before, grams)
    gram = np.zeros(len(place), np.uint64)
    for j in range(GRAM):
        gram = gram * STEP + data[place + j] + np.uint64(1)
    begin = np.concatenate(([0], np.cumsum(fixed + grams)))
    # Each word's n-grams follow its other features.
    features = np.empty(begin[-1], np.uint64)
    features[np.arange(fixed.sum()) + np.repeat(before, fixed)] = np.stack(columns, axis=1)[keep]
    features[np.arange(len(place)) + np.repeat(np.cumsum(fixed), grams)] = mix(gram + np.uint64(1 << 50))
    return (features & np.uint64((1 << bits) - 1)).astype(np.int64), begin


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions as an array of windows by place, and which places hold a word."""
    count = np.diff(first)
    pieces = -(-count // WINDOW)
    text = np.repeat(np.arange(len(count)), pieces)
    piece = np.arange(len(text)) - np.repeat(np.concatenate(([0], np.cumsum(pieces)[:-1])), pieces)
    at = (first[:-1][text] + piece * WINDOW)[:, None] + np.arange(WINDOW)[None, :]
    inside = at < first[1:][text][:, None]
    return np.where(inside, at, 0), inside


def forward_backward(scores: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of each word's label, by window and place, and the expected number of each pair of neighbours.

    ``scores``: window, place, label; ``moves``: the transition scores. Places without a word come last in a window.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    emit[~inside] = 1.0
    step = np.exp(moves)
    ahead = np.empty_like(emit)
    back = np.ones_like(emit)
    now = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    ahead[:, 0] = now
    for t in range(1, emit.shape[1]):
        now = (now @ step) * emit[:, t]
        now = now / now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    pairs = np.zeros_like(moves)
    for t in range(emit.shape[1] - 2, -1, -1):
        follow = emit[:, t + 1] * back[:, t + 1]
        behind = follow @ step.T
        behind = np.where(inside[:, t + 1][:, None], behind, 1.0)
        scale = (ahead[:, t] * behind).sum(axis=1, keepdims=True)
        weight = inside[:, t + 1][:, None] / scale
        pairs += ((ahead[:, t] * weight).T @ follow) * step
        back[:, t] = behind / scale
    marginal = ahead * back
    return marginal / marginal.sum(axis=2, keepdims=True), pairs


@dataclass
class Crf:
    """A fitted model: feature weights by feature number and label, and transition scores."""

    weights: np.ndarray
    moves: np.ndarray
    bits: int

    def marginals(self, words: Words) -> np.ndarray:
        """Each word's probability of each label."""
        out = np.zeros((len(words.start), self.weights.shape[1]), np.float32)
        if len(out):
            pick, number = unique_words(words)
            features, begin = word_features(words, pick, self.bits)
            scores = np.add.reduceat(self.weights[features], begin[:-1])
            at, inside = windows(words.first)
            found, _ = forward_backward(scores[number[at]], inside, self.moves)
            out[at[inside]] = found[inside]
        return out


def fit(words: Words, labels: np.ndarray, n_labels: int, bits: int = 18, steps: int = 40, rate: float = 0.15, ridge: float = 1e-6) -> Crf:
    """Fit by gradient ascent on the mean log likelihood, with a step size of its own for each weight (Adam).

    ``labels``: the label number of each word.
    """
    pick, number = unique_words(words)
    features, begin = word_features(words, pick, bits)
    owner = np.repeat(np.arange(len(pick)), np.diff(begin))
    used, features = np.unique(features, return_inverse=True)
    at, inside = windows(words.first)
    seen = np.zeros((len(pick), n_labels))
    for k in range(n_labels):
        seen[:, k] = np.bincount(number[labels == k], minlength=len(pick))
    together = inside[:, 1:] & inside[:, :-1]
    pair = labels[at[:, :-1]][together] * n_labels + labels[at[:, 1:]][together]
    pairs = np.bincount(pair, minlength=n_labels**2).reshape(n_labels, n_labels)
    weights, moves = np.zeros((len(used), n_labels), np.float32), np.zeros((n_labels, n_labels), np.float32)
    memory = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, moves)]
    total = max(1, len(words.start))
    for step in range(1, steps + 1):
        scores = np.add.reduceat(weights[features], begin[:-1])
        found, moved = forward_backward(scores[number[at]], inside, moves)
        gap = np.empty_like(seen)
        spot = number[at[inside]]
        for k in range(n_labels):
            gap[:, k] = seen[:, k] - np.bincount(spot, weights=found[..., k][inside], minlength=len(pick))
        slope = np.stack([np.bincount(features, weights=gap[owner, k], minlength=len(used)) for k in range(n_labels)], axis=1)
        for value, grad, (mean, square) in ((weights, slope / total - ridge * weights, memory[0]), (moves, (pairs - moved) / total - ridge * moves, memory[1])):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    full = np.zeros((1 << bits, n_labels), np.float32)
    full[used] = weights
    return Crf(full, moves, bits)
