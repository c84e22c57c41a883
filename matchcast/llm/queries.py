"""Corpus queries over one folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import (benchmark_overlap, decision_list, main_text, near_duplicates as near_duplicates_, packing, quality,
                           repeats, secrets, toxicity, vector_search)
from matchcast.llm.text_stats import COUNTS, add_counts
from matchcast.session import cut_lineage


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(row_id: str, folds: int) -> Column:
    """The row's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % folds


def _counted(docs: DataFrame) -> DataFrame:
    """doc_id and COUNTS of every document, stored once for all later steps."""
    counted, name = add_counts(docs.select("doc_id", "text"), keep=["doc_id"])
    return cut_lineage(counted.select("doc_id", f"{name}.*"), "text-counts")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies base limits and learned rules to every document.

    A document is kept if it has 50 words or more, at most half of them in
    repeated three-word windows, and no learned rule rejects it.
    """
    per_word = ["word_chars", "n_symbols", "n_repeat_words", "n_marks", "n_ends", "n_short_words",
                "n_distinct_words", "n_lines"]
    shares = {f"{c}_rate": F.col(c) / F.greatest(F.col("n_words"), F.lit(1)) for c in per_word}
    shares |= {f"{c}_share": F.col(c) / F.greatest(F.col("word_chars"), F.lit(1)) for c in ("n_upper", "n_digits")}
    shares["dup_line_share"] = F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))
    counted = _counted(table(spark, data_dir, "documents")).withColumns(shares)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    labels = table(spark, data_dir, "labels").select("doc_id", "quality")
    rules = decision_list.learn_decision_list(counted.where(~base_failed).join(labels, "doc_id"),
                                              list(shares), "quality", "doc_id")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & decision_list.keeps(rules)).alias("kept"))


def quality_model(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, quality.QualityModel]:
    """Stored counts of all documents and the classifier fitted outside the held-out fifth of the ids."""
    counted = _counted(docs)
    known = labels.where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return counted, quality.fit_quality(counted.join(known, "doc_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document's quality; a fifth of the ids is held out from fitting."""
    counted, model = quality_model(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    scored = quality.add_scores(counted, model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and the items."""
    found = benchmark_overlap.benchmark_overlap(table(spark, data_dir, "documents"),
                                                table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to; the smallest id names the class."""
    classes = near_duplicates_.near_duplicate_classes(table(spark, data_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 1024 tokens, with a checksum of their ids."""
    return packing.pack(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found, name = secrets.add_secrets(docs, secrets.train_ratios(secrets.labelled_tokens(docs)))
    counts = {f"n_{kind}": F.size(F.filter(name, secrets.is_kind(kind))).cast("long")
              for kind in secrets.PATTERNS}
    based = F.filter(name, lambda s: s["kind"] != "random")
    return found.select("doc_id", *[c.alias(k) for k, c in counts.items()],
                        F.sha2(secrets.listed(based), 256).alias("base_sha256"),
                        secrets.listed(F.col(name)).alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = main_text.add_main_text(table(spark, data_dir, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that earlier documents already hold, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document's toxicity; a third of the ids is held out from fitting."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    known = table(spark, data_dir, "labels").where((fold("doc_id", 3) != 1) & F.col("toxic").isNotNull()) \
        .select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(*toxicity.sample_labelled(docs, known))
    scored, name = toxicity.add_toxicity(docs, model, ["doc_id"])
    score = F.col(f"{name}.score")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), score.alias("score"),
                         (score >= 0.7).cast("int").alias("predicted"), F.size(f"{name}.starts").alias("n_toxic_words"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by integer inner product."""
    rows = table(spark, data_dir, "embeddings")
    return vector_search.top_k(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
