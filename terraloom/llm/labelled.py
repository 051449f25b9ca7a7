"""Bounded samples of labelled documents for fitting the classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Rows of each label value that a classifier is fitted on, and the longest text among them.
ROWS_PER_LABEL = 1500
LONGEST_TEXT = 8_000


def fold(folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    rows: int = ROWS_PER_LABEL, longest: int = LONGEST_TEXT) -> pd.DataFrame:
    """Up to `rows` documents of each label value 0 and 1, as columns text and label.

    Documents are taken in the order of a hash of their id, so the same tables give the same
    sample. Rows without an id, a label or a text, and texts over `longest` characters, are
    never in it.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("label") == value).orderBy(*order).limit(rows)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * rows short rows, whatever the size of the tables.
    found = docs.select("doc_id", "text").where(F.length("text") <= longest).join(
        F.broadcast(chosen), "doc_id")
    return found.orderBy("doc_id").select("text", "label").toPandas()
