"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in windows, forwards and backwards,
and labels every byte with a probability for each language; a document's
probabilities are the means over all its bytes.  Training is backpropagation
through time in NumPy, on the driver, over windows of a bounded random sample of
each language's labelled documents (about SAMPLE_DOCS).  Prediction runs on the workers over
whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import map_batches
from .words import slices, text_buffers

SAMPLE_DOCS = 1500
WINDOWS_PER_DOC = 16
HIDDEN, WINDOW = 8, 64
STEPS, BATCH, RATE = 120, 256, 0.03
UNKNOWN = "und"
#: Letters, and numbers such as fractions, which are no letters.
_LETTER = re.compile(r"[^\W\d_]")
#: Windows that are labelled at a time.
_AT_ONCE = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Reader:
    """One direction of the network: update gate, reset gate and candidate, each with weights by byte and by state."""

    def __init__(self, random: np.random.Generator, hidden: int):
        self.byte = [random.normal(0, 0.3, (256, hidden)).astype(np.float32) for _ in range(3)]
        self.state = [random.normal(0, 0.3, (hidden, hidden)).astype(np.float32) for _ in range(3)]

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state after one byte of each window, and what its gradient needs.  Byte 0 pads windows and changes nothing."""
        update = _sigmoid(self.byte[0][x] + h @ self.state[0]) * (x != 0)[:, None]
        reset = _sigmoid(self.byte[1][x] + h @ self.state[1])
        candidate = np.tanh(self.byte[2][x] + (reset * h) @ self.state[2])
        return h + update * (candidate - h), (x, h, update, reset, candidate)

    def read(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each byte, for windows with one byte position per row."""
        h, kept = np.zeros((windows.shape[1], len(self.state[0])), np.float32), []
        states = np.empty((*windows.shape, h.shape[1]), np.float32)
        for t, x in enumerate(windows):
            h, seen = self.step(x, h)
            states[t] = h
            if keep:
                kept.append(seen)
        return states, kept

    def gradients(self, kept: list, from_output: np.ndarray) -> list[np.ndarray]:
        """Gradients of the byte and state weights, back through time."""
        by_byte, by_state = [np.zeros_like(w) for w in self.byte], [np.zeros_like(w) for w in self.state]
        later = np.zeros_like(from_output[0])
        for (x, h, update, reset, candidate), out in zip(reversed(kept), from_output[::-1]):
            d = out + later
            d_candidate = d * update * (1 - candidate**2)
            d_gated = d_candidate @ self.state[2].T
            d_update, d_reset = d * (candidate - h) * update * (1 - update), d_gated * h * reset * (1 - reset)
            for i, (g, into) in enumerate(((d_update, h), (d_reset, h), (d_candidate, reset * h))):
                np.add.at(by_byte[i], x, g)
                by_state[i] += into.T @ g
            later = d * (1 - update) + d_gated * reset + d_update @ self.state[0].T + d_reset @ self.state[1].T
        return by_byte + by_state


class LanguageModel:
    """Bidirectional network with a softmax over languages at every byte."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Reader(random, hidden), Reader(random, hidden)
        self.out = random.normal(0, 0.1, (2 * hidden + 1, len(languages))).astype(np.float32)

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        h = ahead.shape[-1]
        scores = ahead @ self.out[:h] + back[::-1] @ self.out[h : 2 * h] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of all languages at every byte; one byte position per row."""
        return self._label(self.forward.read(windows)[0], self.backward.read(windows[::-1])[0])

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, batch: int = BATCH, rate: float = RATE, seed: int = 11) -> None:
        """Fit to windows (one per row) and the number of each one's language, by Adam."""
        random, h = np.random.default_rng(seed), len(self.forward.state[0])
        weights = [self.out, *self.forward.byte, *self.forward.state, *self.backward.byte, *self.backward.state]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            pick = random.integers(0, len(windows), batch)
            x = np.ascontiguousarray(windows[pick].T)
            ahead, seen_ahead = self.forward.read(x, keep=True)
            back, seen_back = self.backward.read(x[::-1], keep=True)
            wrong = self._label(ahead, back)
            wrong[:, np.arange(batch), labels[pick]] -= 1
            wrong *= (x != 0)[..., None] / np.float32(x.size)
            flat = lambda a: a.reshape(-1, a.shape[-1])
            d_out = np.vstack([flat(ahead).T @ flat(wrong), flat(back[::-1]).T @ flat(wrong), flat(wrong).sum(axis=0)[None]])
            changes = [
                d_out,
                *self.forward.gradients(seen_ahead, wrong @ self.out[:h].T),
                *self.backward.gradients(seen_back, (wrong @ self.out[h : 2 * h].T)[::-1]),
            ]
            slow = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, m, s, g in zip(weights, mean, square, changes):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= (slow * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities over all bytes of each text; zeros for empty ones."""
        data, at = text_buffers(texts)
        sizes = np.diff(at)
        n = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), n)
        first = np.repeat(at[:-1] - (np.cumsum(n) - n) * WINDOW, n) + np.arange(n.sum()) * WINDOW
        padded, ends = np.r_[data, np.zeros(WINDOW, np.uint8)], np.repeat(at[1:], n)
        total = np.zeros((len(sizes), len(self.languages)))
        for i in range(0, len(first), _AT_ONCE):
            place = np.arange(WINDOW)[:, None] + first[None, i : i + _AT_ONCE]
            inside = place < ends[None, i : i + _AT_ONCE]
            p = self.label(np.where(inside, padded[np.minimum(place, len(data))], 0)) * inside[..., None]
            np.add.at(total, owner[i : i + _AT_ONCE], p.sum(axis=0))
        return total / np.maximum(sizes, 1)[:, None]


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE_DOCS, seed: int = 3) -> LanguageModel:
    """Train on about ``sample`` random rows of each language, and at least one, from rows of doc_id, text and lang.

    The driver holds only windows of these; every language has the same weight.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(1 << 53)
    labelled = labelled.where("text is not null and lang is not null").select("lang", F.col("text").cast("binary").alias("data"), drawn.alias("drawn"))
    limits = labelled.groupBy("lang").agg(F.greatest(F.min("drawn"), sample / F.count("*")).alias("limit"))
    rows = labelled.join(F.broadcast(limits), "lang").where("drawn <= limit")
    size = F.octet_length("data")
    numbers = F.sequence(F.lit(1), F.least(F.lit(WINDOWS_PER_DOC), 1 + F.floor(size / WINDOW)).cast("int"))
    start = lambda i: F.pmod(F.xxhash64("drawn", i), F.greatest(F.lit(1), size - WINDOW)).cast("int")
    cut = F.transform(numbers, lambda i: F.substring("data", start(i) + 1, F.lit(WINDOW)))
    by_language: dict[str, list[bytes]] = {}
    for lang, windows in rows.select("lang", cut).collect():
        by_language.setdefault(lang, []).extend(bytes(w) for w in windows)
    languages = sorted(by_language)
    model = LanguageModel(languages)
    if len(languages) > 1:
        most = max(map(len, by_language.values()))
        padded = [np.frombuffer(b"".join(w.ljust(WINDOW, b"\0") for w in sorted(by_language[x])), np.uint8) for x in languages]
        model.train(np.vstack([np.resize(p, (most, WINDOW)) for p in padded]), np.repeat(np.arange(len(languages)), most))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the pooled probability of that language) of each document.

    Texts that are null or have no letter are UNKNOWN with score 0, as is every
    text if the model knows no language.  Every input row gives one row, repeated
    rows and null doc_ids included; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in slices(batch, "text", 4 << 20)):
            lettered = np.array([any(c[0].isalpha() for c in _LETTER.finditer(t or "")) for t in b.column("text").to_pylist()])
            p = model.pooled(b.column("text")) if model.languages else np.zeros((len(b), 1))
            best = p.argmax(axis=1)
            known = lettered & bool(model.languages)
            names = [model.languages[i] if k else UNKNOWN for i, k in zip(best, known)]
            score = np.where(known, np.clip(p.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, "doc_id long, lang_pred string, score double")
