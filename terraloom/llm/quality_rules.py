"""Quality rules for documents: counts with fixed limits, then the share of content lines.

A linear-chain conditional random field marks each line of a document as content or boilerplate,
taking the lines around it into account; the likeliest marks of all lines together are found by
Viterbi decoding. A document stays if enough of its words lie in content lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from terraloom.llm.crf import LineCrf, fit_from_documents
from terraloom.llm.labelled import fold, labelled_sample
from terraloom.llm.lines import describe, line_features
from terraloom.llm.textarrays import filter_texts, map_texts

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_CONTENT_SHARE = 0.5

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, content_share double, kept boolean")


def fit_line_marks(docs: DataFrame, labels: DataFrame) -> LineCrf:
    """Learn what boilerplate lines look like from documents labelled by quality.

    Three in four labelled documents are open to learning, see `labelled.labelled_sample` for the
    size of the sample. Without both kinds of label every line counts as content.
    """
    sample = labelled_sample(docs, labels.where(fold(4) != 2), "quality")
    features, bounds = line_features(sample["text"].tolist())
    if sample["label"].nunique() < 2:
        return LineCrf(np.eye(1, features.shape[1])[0], np.zeros((2, 2)))
    return fit_from_documents(features, bounds, sample["label"].to_numpy())


def _judge(texts: list[str], model: LineCrf, least_share: float) -> list[np.ndarray]:
    """The columns of SCHEMA after doc_id."""
    t = describe(texts)
    content = model.best_path(t.features, t.line_bounds) * t.line_words
    share = np.add.reduceat(content, t.line_bounds[:-1]) / np.maximum(1, t.n_words)
    failed = ((t.n_words < LEAST_WORDS)
              | (100 * t.n_repeat_words > MOST_REPEATED_PERCENT * t.n_words))
    return [t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, share,
            ~failed & (share >= least_share)]


def judge_documents(docs: DataFrame, model: LineCrf,
                    least_share: float = LEAST_CONTENT_SHARE) -> DataFrame:
    """Counts, limits and verdict for each row of `docs` (doc_id, text).

    Words are runs of anything but spaces and the characters 9 to 13. NULL and empty texts have
    no words, so they fail the limits. Every row is judged by itself: repeated or missing ids and
    repeated texts change nothing, and further columns are ignored.
    """

    def judge(rows: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), *map(pa.array, _judge(texts, model, least_share))],
            [c.split()[0] for c in SCHEMA.split(", ")])

    return map_texts(docs.select("doc_id", "text"), judge, SCHEMA)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents of a folder with line marks learned from its labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_documents(docs, fit_line_marks(docs, labels))


def keep_good(docs: DataFrame, model: LineCrf,
              least_share: float = LEAST_CONTENT_SHARE) -> DataFrame:
    """The rows of `docs` that `judge_documents` keeps, with all their columns."""
    return filter_texts(docs, lambda texts: _judge(texts, model, least_share)[-1])
