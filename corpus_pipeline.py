"""From raw documents to packed training sequences, in five stages.

Each stage works on the table that the one before it left, so a run that stops can go on from the
last written table. All stages but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terraloom.llm import decontaminate, near_duplicates, packing, quality_rules, toxicity
from terraloom.llm.storage import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    model = quality_rules.fit_line_marks(_table(spark, folder, "documents"),
                                         _table(spark, folder, "labels"))
    return quality_rules.keep_good(docs, model)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a toxic window."""
    model = toxicity.fit_toxicity(_table(spark, folder, "documents"),
                                  _table(spark, folder, "labels"))
    return toxicity.keep_civil(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return decontaminate.keep_unleaked(docs, _table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", drop_boilerplate),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents of a folder, writing each stage's table as Parquet."""
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{shared_folder(spark)}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
