"""From crawled documents to packed training sequences.

Five stages, each written as Parquet and read again by the next, so a failed
run loses one stage at most: keep documents in a known language, remove
repeated lines, keep one document of each near-duplicate group, remove
documents that contain benchmark passages, pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passlane.llm.decontamination import find_contamination
from passlane.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from passlane.llm.line_dedup import remove_repeated_lines
from passlane.llm.near_duplicates import near_duplicates
from passlane.llm.packing import pack_documents
from passlane.llm.tokens import default_tokenizer
from passlane.session import materialize
from passlane.sources.tables import read_table

# Five words in one line, the least that line deduplication compares.
LONG_LINE = r"(?<!\S)\S++(?:[ \t\x0B\f\r]++\S++){4}"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, in which no language can be told."""
    found = identify_languages(docs, learn_languages(docs, F.lit(True)))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier line matches, and documents that are copies or of which only scraps are left.

    Short lines are never removed, so a copy would stay as its headings and
    last words. Scraps have no line of five words and at most a fifth of the
    document's length, or no word at all. Equal texts are found as a whole,
    since a copy of mostly short lines keeps more than that.
    """
    firsts = docs.groupBy(F.md5("text")).agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    copies = materialize(docs.select("doc_id").where("doc_id is not null and text is not null")
                         .join(firsts, "doc_id", "left_anti"), "copies")
    found = remove_repeated_lines(docs.withColumn("full_length", F.length("text")))
    scraps = ~F.col("text").rlike(LONG_LINE) & (
        (5 * F.length("text") <= F.col("full_length")) | ~F.col("text").rlike(r"\S"))
    return (found.where((F.col("n_removed") == 0) | ~scraps).join(copies, "doc_id", "left_anti")
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those that share 80 of 100 word shingles or more."""
    copies = near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats passages of the benchmark."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
