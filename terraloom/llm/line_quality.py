"""Document quality from the quality of its lines.

A linear-chain conditional random field gives every line its probability of being good, using the
features of the line and of its neighbours. The forward-backward marginals are averaged with the
lines' lengths as weights, and a logistic curve turns the average into the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from terraloom.llm.crf import LineCrf, fit_from_documents
from terraloom.llm.labelled import fold, labelled_sample
from terraloom.llm.lines import describe, line_features
from terraloom.llm.textarrays import map_texts, slices

GOOD_FROM = 0.7
FOLDS, HELD_OUT = 4, 2


@dataclass
class LineQuality:
    """The field over lines, and slope and middle of the curve from average to score."""

    field: LineCrf
    slope: float = 1.0
    middle: float = 0.0

    def average(self, texts: list[str]) -> np.ndarray:
        """Mean probability of a text's lines, weighted by their words."""
        lines = describe(texts)
        share = self.field.marginals(lines.features, lines.line_bounds)
        weight = np.maximum(lines.line_words, 0.01)  # a text without words still has a line
        return (np.add.reduceat(share * weight, lines.line_bounds[:-1])
                / np.add.reduceat(weight, lines.line_bounds[:-1]))

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality between 0 and 1 for each text."""
        return 0.5 + 0.5 * np.tanh(0.5 * self.slope * (self.average(texts) - self.middle))


def fit_line_quality(docs: DataFrame, labels: DataFrame) -> LineQuality:
    """Fit on a bounded sample of the labelled rows outside the held-out fold.

    The curve's middle lies where the fewest sampled documents fall on the wrong side, both labels
    weighing the same. Without both labels the average itself decides.
    """
    sample = labelled_sample(docs, labels.where(fold(FOLDS) != HELD_OUT), "quality")
    texts, good = sample["text"].tolist(), sample["label"].to_numpy()
    features, bounds = line_features(texts)
    if sample["label"].nunique() < 2:
        return LineQuality(LineCrf(np.zeros(features.shape[1]), np.zeros((2, 2))))
    model = LineQuality(fit_from_documents(features, bounds, good))
    average = np.concatenate([model.average(texts[a:b]) for a, b in slices(texts)])
    order = np.argsort(average)
    wrong = (np.append(0, np.cumsum(good[order])) / good.sum()
             + np.append(np.cumsum((1 - good[order])[::-1])[::-1], 0) / (1 - good).sum())
    # the middle of the widest gap among the best cuts
    edges = np.concatenate([[0.0], average[order], [1.0]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    cut = best[np.argmax(edges[best + 1] - edges[best])]
    model.slope = 12.0
    # the score reaches GOOD_FROM exactly at the cut
    model.middle = (edges[cut] + edges[cut + 1]) / 2 - np.log(GOOD_FROM / (1 - GOOD_FROM)) / 12.0
    return model


def score_documents(docs: DataFrame, model: LineQuality) -> DataFrame:
    """Score each row of `docs` (doc_id, text) by its whole text.

    NULL and empty texts get the score of a single empty line. Each row is scored by itself;
    repeated or missing ids are allowed and further columns are ignored.
    """

    def score(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), pa.array(model.score(texts))],
            ["doc_id", "score"])

    scored = map_texts(docs.select("doc_id", "text"), score, "doc_id long, score double")
    return scored.select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder with a model learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_documents(docs, fit_line_quality(docs, labels))
