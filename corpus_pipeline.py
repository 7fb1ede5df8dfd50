"""Prepares the documents table for training: filter, deduplicate, protect and pack.

Each stage takes (spark, docs, sf_dir), works on every document the one before
kept, and returns the documents that go on; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import jobs, line_dedup, packing, pii, quality, simhash
from tripmart.llm.tables import marked_likely, saved, saved_alone, spread_for_join


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.classify(docs).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat or nearly repeat an earlier one."""
    out = line_dedup.dedup_lines(docs).select(docs.columns)
    return out.withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    A document without an id stays only if no other of its group has one. Of
    repeated rows, or several documents with one id, a group keeps a single row.
    """
    # Saved, so that a repeated task can't number the rows anew.
    numbered = saved(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    copies = saved_alone(lambda: _near_copies(numbered), "near-copies")
    # Only texts that may be copies are shuffled; all others pass straight through.
    marked = marked_likely(numbered, copies.select("row"), "row")
    others = marked.where("_likely").join(copies, "row", "left").where("_copy is null")
    return marked.where("not _likely").select(docs.columns).unionByName(others.select(docs.columns))


def _near_copies(numbered: DataFrame) -> DataFrame:
    """The rows that do not stay."""
    groups = simhash.near_duplicates(numbered, "row", words=3, max_bits=3).select("row", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    named = saved(groups.join(numbered.select("row", "doc_id"), "row"), "grouped-documents")
    first = named.groupBy("component_id").agg(F.min(order)["row"].alias("kept"), F.count("*").alias("rows")).where("rows > 1")
    return named.join(spread_for_join(first), "component_id").where("row != kept").select("row", F.lit(True).alias("_copy"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by surrogates.

    Set the session's spark.tripmart.surrogateKey to a secret of your own: with the
    example key, anyone can tell which surrogate stands for a value they guess.
    """
    key = spark.conf.get("spark.tripmart.surrogateKey", None)
    out = pii.pseudonymize(docs, key.encode() if key else jobs.EXAMPLE_KEY).select(docs.columns)
    return out.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of equal length and balanced cost."""
    return packing.pack_documents(docs, jobs.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
