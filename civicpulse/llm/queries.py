"""Corpus queries: each applies one operator with production settings to a whole table.

Every function takes ``(spark, tables_dir)``, reads ``<table>.parquet`` files
from that folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import (
    alignment,
    decontamination,
    divergence,
    language,
    lm_scoring,
    ngram_join,
    packing,
    personal_data,
    quality,
    suffix_dedup,
    token_counts,
    toxicity,
    warc,
)
from civicpulse.llm.stored import stored
from civicpulse.llm.toxicity import held_out
from civicpulse.sources.store import scratch_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents")).drop("lost_share")


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), *token_counts.read_pieces())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh of them, by hashed id, teaches the model nothing."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7, 2)
    texts = documents.withColumn("tuning", F.when(~out, held_out(F.col("doc_id"), 7, 5)))
    words = stored(lm_scoring.count_words(texts.where("tuning is not null")))
    model = lm_scoring.learn(texts, words)
    return lm_scoring.score_learned(model).select(
        "doc_id",
        out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of them, by hashed id, are never learned from."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 3, 1)
    model = toxicity.train(documents, _table(spark, tables_dir, "labels").where(~out))
    return toxicity.score_texts(documents, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the edits between them."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page, learned from both; a row has either id."""
    documents = language.document_evidence(_table(spark, tables_dir, "documents"))
    pages = language.page_evidence(_table(spark, tables_dir, "pages"))
    found = language.identify(documents.unionByName(pages, allowMissingColumns=True), ["doc_id", "page_id"])
    return found.withColumnRenamed("identified", "kept")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back, with what its record says."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    folder = scratch_folder(spark, "archives")
    warc.write_archives(pages, stored(warc.first_copies(pages)), folder)
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
        "fault",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates that it belongs to."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What of every document remains without the passages that earlier documents hold."""
    cut = suffix_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select("source.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets each source of the documents apart from the others of its language."""
    return divergence.audit_sources(_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    return alignment.align_tokenizers(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("strict_spans", 256).alias("base_sha256"), "spans")
