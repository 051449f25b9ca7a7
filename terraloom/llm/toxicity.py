"""Toxicity of whole texts, from overlapping windows of words.

Every word enters as three numbers, learned from labelled documents: how much more often toxic
documents hold the word itself, its first letters, and its most telling run of letters. The letter
inputs recognise new forms of a known stem. A bidirectional gated recurrent network with attention
pooling reads the words of each window, and the worst window gives the document's score.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.gru import WindowGru
from terraloom.llm.labelled import fold, labelled_sample
from terraloom.llm.textarrays import (code_points, filter_texts, map_texts, mix, slices,
                                      span_hashes)

TOXIC_FROM = 0.7
FOLDS, HELD_OUT = 3, 1
WINDOW, STRIDE = 32, 16
BUCKETS = 1 << 18
LETTERS = 5
RARE = 0.7
PARTS = 4
# How much worse it is to call a clean document toxic than to miss a toxic one.
CLEAN_WEIGHT = 3
# Characters scored at a time; their windows take about 100 bytes for each.
SCORED_CHARS = 1_000_000


@functools.cache
def _letters() -> np.ndarray:
    """The characters of the basic plane in lower case; what is not a letter is a space."""
    table = np.full(0x10001, 32, np.uint16)
    for code in range(0x10000):
        if chr(code).isalpha():
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@dataclass
class Words:
    """Buckets of the inputs of each word, and the words before each text."""

    word: np.ndarray
    prefix: np.ndarray
    runs: np.ndarray
    run_starts: np.ndarray
    bounds: np.ndarray


def read_words(texts: list[str]) -> Words:
    """Split texts into runs of letters and hash each run and its parts."""
    codes, text_starts = code_points(texts)
    codes = _letters()[np.minimum(codes, 0x10000)]
    letter = codes != 32
    edges = np.flatnonzero(np.diff(letter.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    bucket = (span_hashes(codes.astype(np.uint32), starts, ends) % BUCKETS).astype(np.int64)
    # a run is a character and the four letters after it; the first starts at the space before
    padded = np.concatenate([[32], codes, np.full(LETTERS, 32)]).astype(np.uint64)
    packed = np.zeros(len(codes) + 1, np.uint64)
    for k in range(LETTERS):
        packed = (packed << np.uint64(12)) ^ padded[k:k + len(packed)]
    buckets = (mix(packed) % BUCKETS).astype(np.int64)
    # runs of a word: from its first letter's place up to its last full run, one at least
    count = np.maximum(1, ends - starts - LETTERS + 2)
    run_starts = np.cumsum(count) - count
    places = np.repeat(starts - run_starts, count) + np.arange(int(count.sum()))
    return Words(bucket, buckets[starts], buckets[places], run_starts,
                 np.searchsorted(starts, text_starts))


def _read_all(texts: list[str]) -> Words:
    """The words of many texts, read slice by slice and kept in little memory."""
    parts = [read_words(texts[a:b]) for a, b in slices(texts, SCORED_CHARS)] or [read_words([""])]
    runs = np.cumsum([0] + [len(p.runs) for p in parts])
    counts = np.concatenate([np.diff(p.bounds) for p in parts])
    return Words(*(np.concatenate([getattr(p, name).astype(np.int32) for p in parts])
                   for name in ("word", "prefix", "runs")),
                 np.concatenate([p.run_starts + before for p, before in zip(parts, runs)]),
                 np.append(0, np.cumsum(counts)))


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all windows, which of them are real, and the windows before each text."""
    words = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE))
    before = np.append(0, np.cumsum(count))
    text = np.repeat(np.arange(len(words)), count)
    first = bounds[text] + STRIDE * (np.arange(len(text)) - before[text])
    places = first + np.arange(WINDOW)[:, None]
    return places, places < bounds[text + 1], before


@dataclass
class ToxicityModel:
    """Evidence of each bucket for words and letter runs, the network and its calibration."""

    words: np.ndarray
    runs: np.ndarray
    network: WindowGru
    shift: float = 0.0

    def inputs(self, words: Words) -> np.ndarray:
        if not len(words.word):
            return np.zeros((1, 3), np.float32)
        return np.stack([self.words[words.word], self.runs[words.prefix],
                         np.maximum.reduceat(self.runs[words.runs], words.run_starts)], axis=1)

    def log_odds(self, texts: list[str]) -> np.ndarray:
        """Log-odds of each text's worst window."""
        words = read_words(texts)
        places, real, before = _windows(words.bounds)
        x = self.inputs(words)
        odds = []
        for k in range(0, places.shape[1], 8192):
            part, ok = places[:, k:k + 8192], real[:, k:k + 8192]
            odds.append(self.network.log_odds(x[np.minimum(part, len(x) - 1)] * ok[..., None], ok))
        return np.maximum.reduceat(np.concatenate(odds), before[:-1]) + self.shift

    def score(self, texts: list[str]) -> np.ndarray:
        """Toxicity between 0 and 1 for each text."""
        return 0.5 + 0.5 * np.tanh(0.5 * self.log_odds(texts).astype(np.float64))


def train(texts: list[str], toxic: np.ndarray, rounds: int = 2) -> ToxicityModel:
    """Learn the evidence of words and letter runs, then the network.

    While the network trains, a document's words are described by the counts of the other parts of
    the sample, so that they look as they will in new texts. Only whole documents are labelled:
    each round trains on every document's worst window under the model so far.
    """
    words = _read_all(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.bounds))
    run_owner = np.repeat(owner, np.diff(np.append(words.run_starts, len(words.runs))))
    part = np.arange(len(texts)) % PARTS

    def evidence(buckets: np.ndarray, of: np.ndarray, left_out: int = -1) -> np.ndarray:
        pairs = np.unique(of * np.int64(BUCKETS) + buckets)
        used = [(toxic == k) & (part != left_out) for k in (0, 1)]
        # the same small rate is added to both, so that unseen buckets speak for neither
        least = RARE / max(1, min(u.sum() for u in used))
        clean, bad = (np.log(least + np.bincount(pairs[u[pairs // BUCKETS]] % BUCKETS,
                                                 minlength=BUCKETS) / max(1, u.sum()))
                      for u in used)
        return ((bad - clean) / 2).astype(np.float32)

    model = ToxicityModel(evidence(words.word, owner), evidence(words.runs, run_owner), WindowGru(3))
    n = [int((toxic == k).sum()) for k in (0, 1)]
    if not all(n) or not len(words.word):
        model.network.p = {k: np.zeros_like(v) for k, v in model.network.p.items()}
        return model
    x = np.zeros((len(words.word), 3), np.float32)
    for k in range(PARTS):
        own = part[owner] == k
        others = ToxicityModel(evidence(words.word, owner, k), evidence(words.runs, run_owner, k),
                               model.network)
        x[own] = others.inputs(words)[own]
    del run_owner
    places, real, before = _windows(words.bounds)
    inputs = x[np.minimum(places, len(x) - 1)] * real[..., None]
    odds = inputs.max(axis=0).sum(axis=1)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    for _ in range(rounds):
        worst = np.lexsort((odds, text))[before[1:] - 1]
        model.network.fit(inputs[:, worst], real[:, worst], toxic)
        odds = model.network.log_odds(inputs, real)
    # set the curve so that TOXIC_FROM lies where both labels are told apart best
    worst = np.maximum.reduceat(odds, before[:-1])
    order = np.argsort(worst)
    wrong = (np.append(0, np.cumsum(toxic[order])) / n[1]
             + CLEAN_WEIGHT * np.append(np.cumsum((1 - toxic[order])[::-1])[::-1], 0) / n[0])
    edges = np.concatenate([[worst.min() - 1], worst[order], [worst.max() + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    cut = best[np.argmax(edges[best + 1] - edges[best])]
    model.shift = float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)) - (edges[cut] + edges[cut + 1]) / 2)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of the labelled rows outside the held-out fold."""
    sample = labelled_sample(docs, labels.where(fold(FOLDS) != HELD_OUT), "toxic")
    return train(sample["text"].tolist(), sample["label"].to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of `docs` (doc_id, text) by its whole text.

    NULL and empty texts are scored as one empty window. Each row is scored by itself; repeated or
    missing ids are allowed and further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), pa.array(shared.value.score(texts))],
            ["doc_id", "score"])

    scored = map_texts(docs.select("doc_id", "text"), score, "doc_id long, score double",
                       chars=SCORED_CHARS)
    return scored.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder with a model learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels))


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs` that score below TOXIC_FROM, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_texts(docs, lambda texts: shared.value.score(texts) < TOXIC_FROM,
                        chars=SCORED_CHARS)
