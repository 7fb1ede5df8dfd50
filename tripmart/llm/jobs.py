"""Corpus jobs: each reads its table from a folder of Parquet tables and returns a report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import exact_dedup, language_model, lexical_search, license_scan, line_dedup, packing, pii, piece_sampling
from tripmart.llm import quality, secret_scan, simhash, topk_search, whitening

#: Stands in for a secret key; a real run passes its own to pii.pseudonymize.
EXAMPLE_KEY = b"replace this key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return quality.classify(docs).select("doc_id", "quality_score", "kept")


def document_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data replaced, and what was replaced."""
    replaced = pii.with_surrogates(F.col("text"), EXAMPLE_KEY)
    return (_table(spark, sf_dir, "documents").select("doc_id", replaced.alias("r"))
            .select("doc_id", "r.text", *(F.col(f"r.{k}").alias(f"n_{k}") for k in pii.KINDS)))


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether it decodes to its text."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = piece_sampling.encode_sampled(F.col("text"), F.col("doc_id"), model)
    return (_table(spark, sf_dir, "documents").select("doc_id", encoded.alias("e"))
            .select("doc_id", F.size("e.pieces").alias("n_pieces"), "e.pieces", "e.lossless"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which row of it stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents"))


#: Kinds of secrets that the digest columns of document_secrets are about.
BASE_KINDS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document, counted and as kind:start:end."""
    found, _ = secret_scan.find_secrets(_table(spark, sf_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("findings", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("findings", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("findings")).alias("spans"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return topk_search.top_inner_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and wordings found in every document."""
    found = license_scan.scan_licenses(_table(spark, sf_dir, "documents"))

    def labels(*several: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*several))), ",")

    by_phrase, by_wording = F.col("places.label"), F.col("spans.label")
    cover = F.coalesce(F.array_max("spans.cover"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        labels(by_phrase).alias("base_labels"), labels(by_phrase, by_wording).alias("labels"),
        F.least(F.lit(1.0), cover).alias("score"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that repeat or nearly repeat an earlier one."""
    return line_dedup.dedup_lines(_table(spark, sf_dir, "documents")).select("doc_id", "text", "lines_removed")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    white = whitening.whiten(_table(spark, sf_dir, "embeddings"), 4)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), 20)


def scored_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document, by token frequencies and by the language model."""
    return language_model.score_texts(_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
