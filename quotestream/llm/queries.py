"""The corpus operators applied to whole tables of a folder, with digests of large outputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm import (chat, language_id, license_scan, mixing, neighbour_graph, ngram_join, phrases,
                             quality_rules, secret_scan, segmentation, substring_dedup, vector_dedup)
from quotestream.llm.tables import read

#: Texts of this share of ids (by checksum) are kept out of language training.
HELD_OUT, PARTS = 2, 4


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more of their five-word runs."""
    return ngram_join.similar_texts(read(spark, tables_dir, "documents", "doc_id", "text"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Training text of every conversation, measured by what can be read back from it.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the assistant texts under the loss mask.
    """
    out = chat.format_conversations(rows).withColumn("turns", chat.read_turns(F.col("formatted")))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    return out.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % PARTS == HELD_OUT, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    return language_id.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents", "doc_id", "text"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a mix of sources by the square root of their sizes."""
    return mixing.mix_sources(read(spark, tables_dir, "documents", "doc_id", "source"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every string in the documents that may be a secret, with the verdict on it."""
    return secret_scan.find_secrets(read(spark, tables_dir, "documents", "doc_id", "text")).drop("text_hash")


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two different segmentations of every document, by their size and digests of the piece ids and of the text they give."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = segmentation.sample_segmentations(read(spark, tables_dir, "documents", "doc_id", "text"), model)
    return segmentation.decode_pieces(out, model).select(
        "doc_id", "sample", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("digest"),
        F.xxhash64("decoded").alias("text_digest"), "log_prob", "log_inclusion")


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more."""
    return vector_dedup.near_duplicates(read(spark, tables_dir, "embeddings", "vec_id", "embedding"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of every document once passages of 20 words that stand earlier in the corpus are gone."""
    out = substring_dedup.without_repeats(read(spark, tables_dir, "documents", "doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judge(read(spark, tables_dir, "documents", "doc_id", "text"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of every language in the documents."""
    return phrases.collocations(read(spark, tables_dir, "documents", "text", "lang"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return neighbour_graph.nearest(read(spark, tables_dir, "embeddings", "vec_id", "embedding"))
