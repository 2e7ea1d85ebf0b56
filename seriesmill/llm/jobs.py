"""Runnable text jobs: each reads its tables under ``data_dir`` and returns its operator's results, with digests of texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.llm import (byte_pairs, conversations, fingerprints, hosts, language, line_dedup, packing, phrase_index,
                            shingle_join, substring_dedup)
from seriesmill.llm import toxicity as toxicity_model
from seriesmill.llm.texts import held_out
from seriesmill.sources.tables import read_table

NEAR_WORDS = 15
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many recur elsewhere and go, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = _documents(spark, data_dir)
    votes = toxicity_model.learn(docs, read_table(spark, data_dir, "labels"))
    return toxicity_model.toxicity(docs, votes).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity_model.THRESHOLD).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    found = fingerprints.compare_with_next(_documents(spark, data_dir))
    return found.select("doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir)
    return language.identify(docs, language.learn(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, by rules on its URL and else by its host's reputation."""
    return hosts.judge(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels"), URL_RULES)


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the benchmark phrases they repeat."""
    found = phrase_index.contamination(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"),
                                       reach=NEAR_WORDS)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        _sha256(F.concat_ws(",", "items")).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences."""
    return packing.pack(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return shingle_join.near_duplicates(_documents(spark, data_dir))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that start earlier in the corpus: sizes, and a digest of what is left."""
    found = substring_dedup.remove_repeated_passages(_documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's token ids in a byte-level vocabulary for many languages, and the text they decode to, as digests."""
    return byte_pairs.token_digests(_documents(spark, data_dir),
                                    vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """A report on every conversation of ``turns``, with a digest of its repaired turns."""
    report, repaired = conversations.repair(turns)
    return report.join(conversations.turn_digests(repaired), "conv_id", "left")
