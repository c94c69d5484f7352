"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns what it keeps. Stages are
written as Parquet in between, so a lost executor never repeats more than one of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.llm import packing, personal_data, quality, simhash, substring_dedup
from seqstats.session import new_work_dir
from seqstats.sources.tables import table_path


def reject_poor_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without long strings that an earlier one has; those left empty go."""
    cut = substring_dedup.remove_repeated_strings(docs, as_text=True)
    kept = cut.where((F.col("kept") != "") | (F.size("removed") == 0)).withColumnRenamed("kept", "text")
    return _with_length(kept).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose personal data is replaced by its kind."""
    return _with_length(personal_data.redact_personal_data(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of every remaining document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", reject_poor_documents),
    ("SimHash near-duplicates", drop_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-{number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
