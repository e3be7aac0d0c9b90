"""Toxicity scores of whole texts from a small bidirectional recurrent network.

Each word enters as a learned vector, if it is in the vocabulary, beside the
mean vector of its letter triples, so that spelling variants count too.  A
gated recurrent layer reads overlapping windows of words in both directions,
attention pools its states, and a text is as toxic as its worst window.
Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardlens.llm.language_id import lessons
from onboardlens.llm.letters import LetterRuns
from onboardlens.llm.text_arrays import HashTable, SpanHashes, slices

#: Words in a window, and from one window to the next; neighbours overlap.
WINDOW, STRIDE = 32, 20
HIDDEN, WORD_SIZE, LETTER_SIZE, LETTER_CELLS = 8, 6, 4, 1 << 12
#: A word is in the vocabulary if this many training texts have it.
LEAST_TEXTS = 5
_BLOCK = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places (windows x WINDOW) of all windows, -1 beyond a row's end, and each window's row."""
    lengths = np.diff(first)
    each = np.where(lengths > 0, np.maximum(0, -(-(lengths - WINDOW) // STRIDE)) + 1, 0)
    row = np.repeat(np.arange(len(lengths)), each)
    number = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    places = (first[row] + number * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(places < first[row + 1][:, None], places, -1), row


class _Words:
    """Vocabulary places, letter triples and hashes of the words of a run of rows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        runs = LetterRuns(data, offsets)
        self.first, self.starts = runs.first, runs.starts
        self.hashes = SpanHashes(runs.points).of(runs.starts, runs.ends)
        p = np.concatenate([[0], runs.points, [0]]).astype(np.uint32)
        mixed = p[:-2] * np.uint32(0x9E3779B1) ^ p[1:-1] * np.uint32(0x85EBCA77) ^ p[2:] * np.uint32(0xC2B2AE3D)
        self.cells = np.where(p[1:-1] > 0, mixed >> np.uint32(20), LETTER_CELLS).astype(np.int64)
        self.sizes = np.maximum(runs.ends - runs.starts, 1)

    def picked(self, some: np.ndarray) -> list[np.ndarray]:
        """Hashes, sizes and letter triples of some of the words."""
        sizes = self.sizes[some]
        at = np.repeat(self.starts[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return [self.hashes[some], sizes, self.cells[at]]

    @classmethod
    def joined(cls, parts: list[list[np.ndarray]]) -> _Words:
        """Picked words as one list."""
        out = object.__new__(cls)
        out.hashes, out.sizes, out.cells = (np.concatenate(c) for c in zip(*parts))
        out.starts = np.cumsum(out.sizes) - out.sizes
        return out


def _in_parts(texts: list[str]) -> Iterator[_Words]:
    """The words of many texts, a slice at a time, so that memory does not grow with their letters."""
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    for _, data, offsets in slices(batch, "text"):
        yield _Words(data, offsets)


class ToxicityModel:
    """The network's parameters, its forward and backward passes, and its calibration."""

    def __init__(self, texts: list[str], toxic: np.ndarray, weights: np.ndarray, epochs: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        parts = [(w.hashes, np.diff(w.first)) for w in _in_parts(texts)]
        every = np.concatenate([h for h, _ in parts])
        first = np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in parts]))])
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        hashes, inverse = np.unique(every, return_inverse=True)
        word, text = np.divmod(np.unique(inverse * len(texts) + row), len(texts))
        have = [np.bincount(word[toxic[text] == k], minlength=len(hashes)) for k in (0, 1)]
        keep = np.flatnonzero(have[0] + have[1] >= LEAST_TEXTS)
        odds = np.log((have[1][keep] + 0.5) / max(1, toxic.sum())) - np.log((have[0][keep] + 0.5) / max(1, (toxic == 0).sum()))
        self.vocabulary = HashTable(hashes[keep], np.arange(len(keep), dtype=np.int32))

        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        size = WORD_SIZE + LETTER_SIZE
        # The last row of each vector table stands for words outside the vocabulary and for no letter.
        self.p = {"words": np.zeros((len(keep) + 1, WORD_SIZE), np.float32),
                  "letters": np.zeros((LETTER_CELLS + 1, LETTER_SIZE), np.float32),
                  "in0": normal(size, 3 * HIDDEN), "in1": normal(size, 3 * HIDDEN),
                  "bias0": np.zeros(3 * HIDDEN, np.float32), "bias1": np.zeros(3 * HIDDEN, np.float32),
                  "re0": normal(HIDDEN, 3 * HIDDEN), "re1": normal(HIDDEN, 3 * HIDDEN),
                  "attend": np.zeros(2 * HIDDEN, np.float32), "out": normal(2 * HIDDEN), "shift": np.zeros(1, np.float32)}
        self.p["words"][:-1, 0] = odds / 3
        self.slope, self.level = 1.0, 0.0
        if not len(row):
            return
        known = self.vocabulary.find(every)
        places, owner = windows(first)
        value = np.where(known >= 0, np.append(odds, 0)[known], 0)
        lean = np.where(places >= 0, np.maximum(value[places], 0), 0).sum(axis=1)
        # A label belongs to a text, not to a window: learn from each text's most suspicious window,
        # and from as many others of clean texts, which are clean as well.
        order = np.lexsort((-lean, owner))
        worst = order[np.r_[True, np.diff(owner[order]) > 0]]
        others = rng.permutation(np.flatnonzero(toxic[owner] == 0))[:len(worst)]
        chosen = np.concatenate([worst, others])
        places, target = places[chosen], toxic[owner[chosen]]
        used = np.unique(places[places >= 0])
        begun, some = 0, []
        for part in _in_parts(texts):
            some.append(part.picked(used[(used >= begun) & (used < begun + len(part.starts))] - begun))
            begun += len(part.starts)
        places = np.where(places >= 0, np.searchsorted(used, places), -1)
        self._train(_Words.joined(some), places, target, epochs, rng)
        self._calibrate(np.concatenate([self.text_logits(part) for part in _in_parts(texts)]), toxic, weights)

    def inputs(self, words: _Words) -> np.ndarray:
        """The vector of each word."""
        known = self.vocabulary.find(words.hashes)
        letters = np.add.reduceat(self.p["letters"][words.cells], words.starts, axis=0) / words.sizes[:, None]
        return np.concatenate([self.p["words"][known], letters], axis=1).astype(np.float32)

    def _projected(self, vectors: np.ndarray) -> list[np.ndarray]:
        """What each word adds to the gates of both directions; the last row, for no word, keeps the state."""
        rest = np.zeros((1, 3 * HIDDEN), np.float32)
        rest[0, :HIDDEN] = 30
        return [np.concatenate([vectors @ self.p[f"in{k}"] + self.p[f"bias{k}"], rest]) for k in (0, 1)]

    def _forward(self, projected: list[np.ndarray], places: np.ndarray, trace: bool = False):
        states = np.zeros((WINDOW, len(places), 2 * HIDDEN), np.float32)
        steps: list[list] = [[], []]
        for k in (0, 1):
            state = np.zeros((len(places), HIDDEN), np.float32)
            for t in range(WINDOW) if k == 0 else range(WINDOW - 1, -1, -1):
                own, back = projected[k][places[:, t]], state @ self.p[f"re{k}"]
                gates = _sigmoid(own[:, :2 * HIDDEN] + back[:, :2 * HIDDEN])
                keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(own[:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
                if trace:
                    steps[k].append((t, state, gates, new, back[:, 2 * HIDDEN:]))
                state = new + keep * (state - new)
                states[t, :, k * HIDDEN:(k + 1) * HIDDEN] = state
        marks = np.where(places.T >= 0, states @ self.p["attend"], -np.inf)
        shares = np.exp(marks - marks.max(axis=0))
        shares /= shares.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", shares, states)
        return pooled @ self.p["out"] + self.p["shift"], (states, steps, shares, pooled)

    def _gradients(self, words: _Words, places: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over windows."""
        used, local = np.unique(places, return_inverse=True)
        local = local.reshape(places.shape)
        lead = int(len(used) > 0 and used[0] < 0)
        used, local = used[lead:], np.where(places >= 0, local - lead, -1)
        vectors = self.all_vectors[used]
        logits, (states, steps, shares, pooled) = self._forward(self._projected(vectors), local, trace=True)
        error = ((_sigmoid(logits) - target) / len(target)).astype(np.float32)
        g = {"out": pooled.T @ error, "shift": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_shares = np.einsum("nh,tnh->tn", d_pooled, states)
        d_marks = shares * (d_shares - (shares * d_shares).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_marks, states)
        d_states = shares[:, :, None] * d_pooled + d_marks[:, :, None] * self.p["attend"]
        d_vectors = np.zeros_like(vectors)
        for k in (0, 1):
            again, d_state = self.p[f"re{k}"], 0
            d_again, d_own = np.zeros_like(again), np.zeros((len(used) + 1, 3 * HIDDEN), np.float32)
            for t, before, gates, new, back in reversed(steps[k]):
                d_state = d_state + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
                keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                d_new = d_state * (1 - keep) * (1 - new * new)
                d_gates = np.concatenate([d_state * (before - new), d_new * back], axis=1) * gates * (1 - gates)
                d_back = np.concatenate([d_gates, d_new * reset], axis=1)
                d_again += before.T @ d_back
                np.add.at(d_own, local[:, t], np.concatenate([d_gates, d_new], axis=1))
                d_state = d_state * keep + d_back @ again.T
            g[f"re{k}"], g[f"in{k}"], g[f"bias{k}"] = d_again, vectors.T @ d_own[:-1], d_own[:-1].sum(axis=0)
            d_vectors += d_own[:-1] @ self.p[f"in{k}"].T
        g["words"], g["letters"] = np.zeros_like(self.p["words"]), np.zeros_like(self.p["letters"])
        np.add.at(g["words"], self.all_known[used], d_vectors[:, :WORD_SIZE])
        _, sizes, cells = words.picked(used)
        np.add.at(g["letters"], cells, np.repeat(d_vectors[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
        return g

    def _train(self, words: _Words, places: np.ndarray, target: np.ndarray, epochs: int, rng) -> None:
        """Adam over shuffled batches."""
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        self.all_known, step = self.vocabulary.find(words.hashes), 0
        for _ in range(epochs):
            self.all_vectors = self.inputs(words)
            order = rng.permutation(len(places))
            for at in range(0, len(order), 256):
                step += 1
                some = order[at:at + 256]
                for k, g in self._gradients(words, places[some], target[some]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.p[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)
        del self.all_vectors, self.all_known

    def text_logits(self, words: _Words) -> np.ndarray:
        """The highest logit among each row's windows, -inf for a row without words."""
        out = np.full(len(words.first) - 1, -np.inf)
        if len(words.starts):
            projected = self._projected(self.inputs(words))
            places, row = windows(words.first)
            for at in range(0, len(places), _BLOCK):
                np.maximum.at(out, row[at:at + _BLOCK], self._forward(projected, places[at:at + _BLOCK])[0])
        return out

    def _calibrate(self, logits: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        """Fit slope and level so that scores are shares of toxic texts in the labelled corpus."""
        seen = np.isfinite(logits)
        x, y, w = logits[seen], toxic[seen], weights[seen] / weights[seen].sum()
        b = np.array([1.0, 0.0])
        design = np.stack([x, np.ones_like(x)], axis=1)
        for _ in range(50):
            p = _sigmoid(design @ b)
            slope = design.T @ (w * (p - y)) + 1e-3 * (b - [1.0, 0.0])
            bend = (design * (w * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
            b = b - np.linalg.solve(bend, slope)
        self.slope, self.level = max(float(b[0]), 1e-3), float(b[1])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each row is toxic; 0 without words."""
        logits = self.text_logits(_Words(data, offsets))
        return np.where(np.isfinite(logits), _sigmoid(self.slope * np.where(np.isfinite(logits), logits, 0) + self.level), 0.0)


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = 2000) -> ToxicityModel | None:
    """Train on at most ``most`` whole texts of each class of ``labels`` (doc_id, toxic).

    A document with several labels counts as toxic if one of them says so; null
    labels say nothing.  Of equal texts one is used.  Without any labelled text
    there is no model.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    labelled = sorted({text: int(toxic > 0) for text, toxic in lessons(documents, known, "toxic", most)}.items())
    if not labelled:
        return None
    toxic = np.array([t for _, t in labelled])
    share = {k: sum(n for c, n in sizes.items() if int(c > 0) == k) / max(1, (toxic == k).sum()) for k in (0, 1)}
    return ToxicityModel([t for t, _ in labelled], toxic, np.where(toxic == 1, share[1], share[0]))


def _scored(model, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "text"):
                scores = model.value.scores(data, offsets)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores, pa.float64()),
                                                  pa.array(scores >= threshold).cast(pa.int32())], ["doc_id", "score", "predicted"])
    return run


def toxicity_scores(documents: DataFrame, model: ToxicityModel | None, threshold: float = 0.3) -> DataFrame:
    """Rows (doc_id, score, predicted), one for each row of ``documents`` (doc_id, text).

    ``predicted`` is 1 from the threshold on.  Null texts and texts without a
    word score 0, and so does every text without a model.  Other columns are
    ignored.
    """
    if model is None:
        return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_scored(shared, threshold), "doc_id long, score double, predicted int"))
