"""Language-model scores of documents by stupid backoff over n-gram counts of the whole corpus.

Documents are spread over chunks of a few megabytes. Each chunk sends its distinct n-grams with
their counts to buckets by hash; a bucket adds up the counts of all chunks, which makes it one
part of the count tables; and each chunk gets the totals of its n-grams back to score its documents.
N-grams travel as sorted, packed lists, so an n-gram costs a few bytes once per chunk instead of
a row for each place where it stands. Each step is a grouping by chunk or bucket: no
table of counts is ever in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.textarrays import code_points, map_texts, window_hashes, word_hashes, word_spans

ORDER = 3
BACKOFF = 0.4
LEAST_COUNT = 2  # rarer n-grams of two or more words count as unseen
CHUNK_WORDS = 700_000
# N-gram hashes have so many bits more than it takes to number all n-grams: the chance that one is
# taken for another stays under one in a million, and no byte more than needed is moved.
SPARE_BITS = 20


def _pack(values: np.ndarray) -> bytes:
    """Integers as planes of equal-weight bytes, which compress well where high bytes agree."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class _Chunk:
    """The n-grams of a chunk's texts."""

    def __init__(self, texts: list[str | None], order: int, bits: int):
        words, self.bounds = word_hashes([t or "" for t in texts])
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.grams, self.ends = [], []
        for n in range(1, order + 1):
            grams = window_hashes(words, n)
            inside = np.flatnonzero(self.text[:len(grams)] == self.text[n - 1:][:len(grams)])
            self.grams.append(grams[inside] >> np.uint64(64 - bits))
            self.ends.append(inside + n - 1)  # the word that each n-gram predicts
        self.all = np.concatenate(self.grams)


def _totals(requests: pa.Table, least: int) -> pa.Table:
    """Add up one bucket's counts, and answer each chunk in the order of its n-grams."""
    keys = [np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in requests["keys"]]
    counts = [_unpack(c.as_py(), np.uint32) for c in requests["counts"]]
    which, _ = pd.factorize(np.concatenate(keys))
    sums = np.bincount(which, np.concatenate(counts)).astype(np.uint64)[which]
    ends = np.cumsum([len(k) for k in keys])
    answers = [_pack(np.ascontiguousarray(s)) for s in np.split(sums, ends[:-1])]
    return pa.table({"chunk": requests["chunk"], "bucket": requests["bucket"],
                     "totals": pa.array(answers, pa.binary())})


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF,
                    least: int = LEAST_COUNT) -> DataFrame:
    """Sum of log scores of all words of each row of `docs` (doc_id, text).

    A word scores count(n-gram) / count(its words but the last) for the longest n-gram ending in
    it, of up to `order` words, that the corpus holds `least` times; each word less costs the factor
    `backoff`. A word alone scores its share of all words. NULL and empty texts have no words and
    the sum 0. Repeated rows count and score as often as they stand; rows may lack an id; other
    columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    words = map_texts(docs, lambda rows, texts: pa.RecordBatch.from_arrays(
        [pa.array([len(word_spans(code_points(texts)[0])[0])])], ["n"]), "n long")
    total = words.agg(F.sum("n")).first()[0] or 0
    bits = min(64, SPARE_BITS + (order * total).bit_length())
    chunks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // CHUNK_WORDS)
    spread = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))

    def ask(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows["text"].to_pylist(), order, bits)
        keys, counts = np.unique(chunk.all, return_counts=True)
        # buckets are equal ranges of hashes
        edges = np.array([(b << bits) // chunks for b in range(chunks)], np.uint64)
        edges = np.append(np.searchsorted(keys, edges), len(keys))
        some = np.flatnonzero(np.diff(edges))
        counts = counts.astype(np.uint32)
        steps = [np.diff(keys[edges[b]:edges[b + 1]], prepend=np.uint64(0)) for b in some]
        return pa.table({
            "bucket": pa.array(some, pa.int32()),
            "chunk": pa.array(np.full(len(some), rows["chunk"][0].as_py()), pa.int32()),
            "keys": pa.array([_pack(s) for s in steps], pa.binary()),
            "counts": pa.array([_pack(counts[edges[b]:edges[b + 1]]) for b in some], pa.binary())})

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = _Chunk(rows["text"].to_pylist(), order, bits)
        which, keys = pd.factorize(chunk.all)
        rank = np.empty(len(keys), np.int64)
        rank[np.argsort(keys)] = np.arange(len(keys))
        parts = answers.sort_by("bucket")["totals"]
        sums = np.concatenate([_unpack(t.as_py(), np.uint64) for t in parts] or [np.zeros(0)])
        found = np.split(sums.astype(float)[rank[which]] if len(keys) else np.zeros(0),
                         np.cumsum([len(g) for g in chunk.grams])[:-1])
        logs = np.zeros(len(chunk.text))
        if len(logs):
            logs = np.log(found[0]) - np.log(total) + (
                np.log(backoff) * np.minimum(order - 1, np.arange(len(logs)) - chunk.bounds[chunk.text]))
        shorter = np.zeros(len(chunk.text))
        for n in range(2, order + 1):
            shorter[chunk.ends[n - 2]] = found[n - 2]
            ends, seen = chunk.ends[n - 1], found[n - 1] >= least
            at = ends[seen]
            # words before a text's place in the order of n-grams cost no backoff
            left = np.minimum(order, at - chunk.bounds[chunk.text[at]] + 1) - n
            logs[at] = np.log(found[n - 1][seen]) - np.log(shorter[at - 1]) + np.log(backoff) * left
        texts = rows.num_rows
        return pa.table({
            "doc_id": rows["doc_id"].cast(pa.int64()), "n_words": pa.array(np.diff(chunk.bounds)),
            "log_score": pa.array(np.bincount(chunk.text, logs, texts).astype(float))})

    requests = spread.groupBy("chunk").applyInArrow(
        ask, "bucket int, chunk int, keys binary, counts binary")
    answers = requests.groupBy("bucket").applyInArrow(
        lambda rows: _totals(rows, least), "chunk int, bucket int, totals binary")
    scored = spread.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.col("log_score") / F.nullif("n_words", F.lit(0)))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder by the n-grams of all of them."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
