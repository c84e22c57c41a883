"""Turns a folder of raw documents into packed training sequences.

Each stage takes the documents that the one before kept. The stages up to the
last return documents with their own columns; the last returns the pieces of
the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import benchmark_overlap, near_duplicates, packing, quality, secrets
from matchcast.llm.queries import quality_model, table
from matchcast.session import work_dir

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    _, model = quality_model(docs, table(spark, sf_dir, "labels"))
    scored, name = quality.add_quality(docs, model)
    return scored.where(F.col(name) >= LEAST_QUALITY).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return benchmark_overlap.drop_overlapping(docs, table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in texts by a mark."""
    return secrets.mask_secrets(docs, secrets.train_ratios(secrets.labelled_tokens(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts the documents' tokens into full training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages over the folder's documents, storing what each returns."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
