"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A word, its letters alone, enters the network as a vector for the word, the mean of vectors for
its runs of three bytes, and two marks: how much more often toxic training
texts hold the word than others do, and the same for its runs of five bytes. The network reads windows of words that overlap
by half; its largest output over all windows of a text is the text's score.
Everything is trained in numpy on the driver, on a bounded sample of labels.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_LETTERS = re.compile(r"[\W\d_]+")
WINDOW, STRIDE = 32, 16
HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 6, 6
WORD_BUCKETS, CHAR_BUCKETS, MARK_BUCKETS = 1 << 13, 1 << 12, 1 << 18
MAX_LABELLED = 8000
INPUTS = WORD_SIZE + CHAR_SIZE + 2

_MAX_KNOWN = 500_000
_CHUNK_WINDOWS = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def new_weights(seed: int = 0) -> dict[str, np.ndarray]:
    """Random starting weights: embeddings, both directions of the recurrence, attention and output."""
    rng = np.random.default_rng(seed)
    weights = {"word": rng.normal(0, 0.05, (WORD_BUCKETS, WORD_SIZE)), "char": rng.normal(0, 0.05, (CHAR_BUCKETS, CHAR_SIZE)),
               "attend": rng.normal(0, 0.1, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "out_bias": np.zeros(1)}
    for side in ("ahead", "back"):
        weights[f"{side}_in"] = rng.normal(0, INPUTS ** -0.5, (INPUTS, 3 * HIDDEN))
        weights[f"{side}_state"] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN))
        weights[f"{side}_bias"] = np.zeros(3 * HIDDEN)
    return weights


def _read(inputs: np.ndarray, there: np.ndarray, state_weights: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (step, window, unit) of a gated recurrence; steps where no word is ``there`` keep the state."""
    states = np.empty((len(inputs), inputs.shape[1], HIDDEN), dtype=inputs.dtype)
    state = np.zeros(states.shape[1:], dtype=inputs.dtype)
    for step, given in enumerate(inputs):
        own = state @ state_weights
        gates = _sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        change = (1 - keep) * there[step][:, None]
        if trace is not None:
            trace.append((state, own[:, 2 * HIDDEN:], keep, reset, new))
        state = state + change * (new - state)
        states[step] = state
    return states


def _pool(states: np.ndarray, there: np.ndarray, weights: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the steps: its shares, the pooled states and the output before the sigmoid."""
    pull = np.where(there > 0, states @ weights["attend"], -1e9)
    shares = np.exp(pull - pull.max(axis=0))
    shares /= shares.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", shares, states)
    return shares, pooled, pooled @ weights["out"] + weights["out_bias"]


def outputs(vectors: np.ndarray, there: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    """The network's output for windows of word vectors (step, window, input)."""
    ahead = _read(vectors @ weights["ahead_in"] + weights["ahead_bias"], there, weights["ahead_state"])
    back = _read((vectors @ weights["back_in"] + weights["back_bias"])[::-1], there[::-1], weights["back_state"])[::-1]
    return _pool(np.concatenate([ahead, back], axis=2), there, weights)[2]


def gradients(vectors: np.ndarray, there: np.ndarray, labels: np.ndarray, importance: np.ndarray,
              weights: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
    """Mean weighted log loss of windows, its gradient by every weight but the embeddings, and by the word vectors."""
    sides, states = {}, []
    for side, turn in (("ahead", slice(None)), ("back", slice(None, None, -1))):
        trace: list = []
        given = (vectors @ weights[f"{side}_in"] + weights[f"{side}_bias"])[turn]
        states.append(_read(given, there[turn], weights[f"{side}_state"], trace)[turn])
        sides[side] = (trace, turn)
    states = np.concatenate(states, axis=2)
    shares, pooled, output = _pool(states, there, weights)
    chance = _sigmoid(output)
    loss = -np.sum(importance * np.log(np.where(labels > 0, chance, 1 - chance) + 1e-12)) / len(labels)

    by_output = importance * (chance - labels) / len(labels)
    found = {"out": pooled.T @ by_output, "out_bias": np.array([by_output.sum()])}
    by_pooled = by_output[:, None] * weights["out"]
    by_share = np.einsum("tnh,nh->tn", states, by_pooled)
    by_pull = shares * (by_share - (shares * by_share).sum(axis=0))
    found["attend"] = np.einsum("tn,tnh->h", by_pull, states)
    by_states = shares[:, :, None] * by_pooled + by_pull[:, :, None] * weights["attend"]

    by_vectors = np.zeros_like(vectors)
    for place, (side, (trace, turn)) in enumerate(sides.items()):
        own_weights = weights[f"{side}_state"]
        by_own_states = by_states[turn, :, place * HIDDEN:(place + 1) * HIDDEN]
        by_given = np.empty((*vectors.shape[:2], 3 * HIDDEN))
        by_weights, later = np.zeros_like(own_weights), 0.0
        for step in range(len(vectors) - 1, -1, -1):
            state, own_new, keep, reset, new = trace[step]
            here = there[turn][step][:, None]
            total = by_own_states[step] + later
            by_new = total * (1 - keep) * here * (1 - new ** 2)
            by_keep = -total * here * (new - state) * keep * (1 - keep)
            by_reset = by_new * own_new * reset * (1 - reset)
            by_given[step] = np.concatenate([by_keep, by_reset, by_new], axis=1)
            by_own = np.concatenate([by_keep, by_reset, by_new * reset], axis=1)
            by_weights += state.T @ by_own
            later = total * (1 - (1 - keep) * here) + by_own @ own_weights.T
        by_given = by_given[turn]
        found[f"{side}_state"] = by_weights
        found[f"{side}_bias"] = by_given.sum(axis=(0, 1))
        found[f"{side}_in"] = np.einsum("tni,tng->ig", vectors, by_given)
        by_vectors += by_given @ weights[f"{side}_in"].T
    return loss, found, by_vectors


@dataclass
class Spelling:
    """Where the vectors and marks of words are kept: for each word, and for its runs of bytes, word after word."""

    words: np.ndarray
    marks: np.ndarray
    runs: np.ndarray
    mark_runs: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def spell(words: Sequence[str]) -> Spelling:
    """The spelling of one or more words, hashed together. Only letters count; words without any are all spelled alike."""
    whole = [f"<{_NO_LETTERS.sub('', word).lower() or '0'}>".encode("utf-8", "replace") for word in words]
    hashes = np.fromiter(map(zlib.crc32, whole), np.int64, len(whole))
    counts = np.fromiter(map(len, whole), np.int64, len(whole)) - 2
    letters = np.frombuffer(b"  ".join(whole) + b"  ", np.uint8).astype(np.int64)
    starts = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(4 * np.arange(len(whole)), counts)
    three = (letters[at] * 961 + letters[at + 1]) * 31 + letters[at + 2]
    five = (three * 257 + letters[at + 3]) * 257 + letters[at + 4]
    return Spelling(hashes % WORD_BUCKETS, hashes % MARK_BUCKETS, three * 2654435761 % 2 ** 32 % CHAR_BUCKETS,
                    five * 2654435761 % (2 ** 31 - 1) % MARK_BUCKETS, starts, counts)


class _Numbers(dict):
    """Numbers words from 1 in the order they are first asked for; ``new`` holds those not yet spelled."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self) + 1
        return number


@dataclass
class Model:
    """Trained weights, the marks of words and of runs of bytes, and the scale from outputs to chances."""

    weights: dict[str, np.ndarray]
    word_marks: np.ndarray
    run_marks: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    _known: _Numbers = field(default_factory=_Numbers, repr=False)
    _vectors: np.ndarray = field(default_factory=lambda: np.zeros((1024, INPUTS), np.float32), repr=False)

    def marks(self, spelled: Spelling) -> np.ndarray:
        """Both marks of each word; of its runs, the one that is marked most counts."""
        return np.stack([self.word_marks[spelled.marks], np.maximum.reduceat(self.run_marks[spelled.mark_runs], spelled.starts)], axis=1)

    def _numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def _table(self) -> np.ndarray:
        """The vector of every numbered word; that of 0, no word, is zero."""
        new = self._known.new
        if new:
            end, spelled = len(self._known) + 1, spell(new)
            start = end - len(new)
            if end > len(self._vectors):
                self._vectors = np.concatenate([self._vectors[:start], np.zeros((len(self._vectors) + len(new), INPUTS), np.float32)])
            sums = np.add.reduceat(self.weights["char"][spelled.runs], spelled.starts, axis=0)
            self._vectors[start:end] = np.concatenate(
                [self.weights["word"][spelled.words], sums / spelled.counts[:, None], self.marks(spelled)], axis=1)
            new.clear()
        return self._vectors

    def raw(self, texts: Sequence[str | None]) -> np.ndarray:
        """The largest output over the windows of each text."""
        found = np.full(len(texts), -np.inf)
        waiting: list[np.ndarray] = []
        counts: list[int] = []
        first = n_windows = 0
        for place, text in enumerate(texts, start=1):
            numbers = self._numbers(words_of(text))
            counts.append(len(window_starts(len(numbers))))
            waiting += numbers, np.zeros(STRIDE * (counts[-1] + 1) - len(numbers), np.int64)
            n_windows += counts[-1]
            if n_windows >= _CHUNK_WINDOWS or place == len(texts):
                self._settle(np.concatenate(waiting), np.array(counts), found[first:place])
                waiting, counts, first, n_windows = [], [], place, 0
                if len(self._known) > _MAX_KNOWN:
                    self._known = _Numbers()
        return found

    def _settle(self, numbers: np.ndarray, counts: np.ndarray, found: np.ndarray) -> None:
        """Outputs of texts with ``counts`` windows, whose numbered words are each filled up to the last window's end."""
        table, halves = self._table(), numbers.reshape(-1, STRIDE)
        owners = np.repeat(np.arange(len(counts)), counts)
        starts = np.arange(len(owners)) + owners  # a text has one half more than it has windows
        weights = {name: value.astype(np.float32) for name, value in self.weights.items() if name not in ("word", "char")}
        for at in range(0, len(starts), _CHUNK_WINDOWS):
            own = starts[at:at + _CHUNK_WINDOWS]
            words = np.concatenate([halves[own], halves[own + 1]], axis=1).T
            np.maximum.at(found, owners[at:at + _CHUNK_WINDOWS], outputs(table[words], (words > 0).astype(np.float32), weights))

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Chances from 0 to 1; a text without words, or null, is scored as an empty window."""
        slope, shift = self.scale
        return _sigmoid(slope * self.raw(texts) + shift)


def words_of(text: str | None) -> list[str]:
    return (text or "").split()


def window_starts(n_words: int) -> range:
    """Starts of windows that cover all words, each overlapping the next by half."""
    return range(0, max(1, n_words - STRIDE), STRIDE)


def _marked(texts: Sequence[str | None], labels: np.ndarray) -> np.ndarray:
    """For each bucket of words, and of runs, how far more toxic texts hold it than chance explains; 0 unless it is far."""
    share = labels.mean()
    among_all, among_toxic = np.zeros((2, MARK_BUCKETS)), np.zeros((2, MARK_BUCKETS))
    for text, label in zip(texts, labels):
        spelled = spell(list(set(words_of(text))) or [""])
        for kind, buckets in enumerate((spelled.marks, spelled.mark_runs)):
            own = np.unique(buckets)
            among_all[kind, own] += 1
            among_toxic[kind, own] += label
    far = (among_toxic - share * among_all) / np.sqrt(share * among_all + 1)
    return np.where((far > 3) & (among_toxic > 2), np.minimum(far, 9) / 3, 0.0)


def train(texts: Sequence[str | None], labels: Sequence[int], steps: int = 400, batch: int = 128, seed: int = 0) -> Model:
    """Fit the network on labelled texts.

    A toxic text need not be toxic throughout, so every text teaches by the
    window with the largest marks, and others than toxic ones also by a random
    window. Without texts of both kinds every score is the share of toxic ones.
    """
    labels = np.asarray(labels, dtype=np.float64)
    none = np.zeros(MARK_BUCKETS)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Model(new_weights(seed), none, none, (0.0, float(np.log(share / (1 - share)))))
    model = Model(new_weights(seed), *_marked(texts, labels))
    rng = np.random.default_rng(seed)
    windows, answers = [], []
    for text, label in zip(texts, labels):
        words = words_of(text)
        if not words:
            continue
        numbers = model._numbers(words)
        weight = np.r_[0, np.cumsum(model._table()[numbers, -2:].sum(axis=1))]
        starts = np.array(window_starts(len(words)))
        most = starts[np.argmax(weight[np.minimum(starts + WINDOW, len(words))] - weight[starts])]
        for start in {int(most)} | (set() if label else {int(rng.choice(starts))}):
            part = spell(words[start:start + WINDOW])
            windows.append((part, model.marks(part)))
            answers.append(label)
    answers = np.array(answers)
    kinds = [np.flatnonzero(answers == kind) for kind in (0, 1)]
    if not all(map(len, kinds)):
        return Model(model.weights, none, none, _fit_scale(np.zeros(len(labels)), labels))
    weights, moments = model.weights, {}
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(kind, batch // 2) for kind in kinds])
        parts = [windows[i] for i in chosen]
        lengths = np.array([len(part.words) for part, _ in parts])
        there = (np.arange(WINDOW) < lengths[:, None]).astype(np.float64)
        at = np.nonzero(there)[::-1]
        words, runs = np.concatenate([part.words for part, _ in parts]), np.concatenate([part.runs for part, _ in parts])
        counts = np.concatenate([part.counts for part, _ in parts])
        chars = np.add.reduceat(weights["char"][runs], np.cumsum(counts) - counts, axis=0) / counts[:, None]
        vectors = np.zeros((WINDOW, batch, INPUTS))
        vectors[at] = np.concatenate([weights["word"][words], chars, np.concatenate([marks for _, marks in parts])], axis=1)
        _, found, by_vectors = gradients(vectors, there.T, answers[chosen], np.ones(batch), weights)
        by_words = by_vectors[at]
        found["word"], found["char"] = np.zeros_like(weights["word"]), np.zeros_like(weights["char"])
        np.add.at(found["word"], words, by_words[:, :WORD_SIZE])
        np.add.at(found["char"], runs, np.repeat(by_words[:, WORD_SIZE:-2] / counts[:, None], counts, axis=0))
        for name, gradient in found.items():  # Adam, with a pull to zero
            first, second = moments.get(name, (0.0, 0.0))
            moments[name] = first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
            weights[name] = weights[name] * (1 - 1e-3) - 0.01 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    model = Model(weights, model.word_marks, model.run_marks)  # without the vectors from before the training
    model.scale = _fit_scale(model.raw(texts), labels)
    return Model(weights, model.word_marks, model.run_marks, model.scale)


def _fit_scale(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn outputs into chances with the least log loss, by Newton's method."""
    features, answer = np.stack([raw, np.ones(len(raw))], axis=1), np.zeros(2)
    for _ in range(30):
        chance = _sigmoid(features @ answer)
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 1e-2 * np.eye(2)
        answer = answer - np.linalg.solve(curve, features.T @ (chance - labels) + 1e-2 * answer)
    return float(max(answer[0], 1e-3)), float(answer[1])


def learn(labelled: DataFrame, most: int = MAX_LABELLED, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Train on at most ``most`` rows with a label, drawn by a hash of their ids. Null labels are left out."""
    rows = (labelled.where(F.col(label_col).isNotNull()).select(F.xxhash64(id_col).alias("draw"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
            .orderBy("draw", "id", "text", "label").limit(most).collect())
    return train([row.text for row in rows], [row.label for row in rows])


@lru_cache(maxsize=1)
def _loaded(content: bytes) -> Model:
    """The model of a Python worker, kept with the word vectors it has made from task to task."""
    return pickle.loads(content)


def toxicity(text: Column, model: Model) -> Column:
    """The score of a text, from 0 to 1; null and empty texts have one too."""
    content = pickle.dumps(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_loaded(content).scores(texts.tolist()), dtype="float64")

    return F.pandas_udf(score, "double")(text)
