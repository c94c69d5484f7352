"""Corpus preparation jobs over a folder of Parquet tables.

Each function takes a session and the folder and returns one compact row per document, piece
or vector. The operators behind them return the texts, spans and tokens themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqstats.llm import byte_bpe, language, lattice, lexical_search, license_scan, packing, personal_data, phrases, quality, simhash, substring_dedup, token_counts, toxicity
from seqstats.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table(spark, base_dir, "documents")


def _fold(folds: int) -> Column:
    """The fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without long strings that an earlier one has."""
    cut = substring_dedup.remove_repeated_strings(_documents(spark, base_dir).select("doc_id", "text"))
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + length).alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and checksums of byte-level encodings, and of the texts decoded from them."""
    ranks = byte_bpe.rank_file()
    return byte_bpe.decode_documents(byte_bpe.encode_documents(_documents(spark, base_dir), ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 4096 tokens."""
    return packing.pack_documents(_documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of nearly equal embeddings with the same label."""
    return lattice.near_vectors(_table(spark, base_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores; a third of the documents is held out from learning."""
    docs, held_out = _documents(spark, base_dir), _fold(3) == 1
    model = toxicity.learn_toxicity(docs.where(~held_out), _table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    return token_counts.section_tokens(_documents(spark, base_dir), byte_bpe.rank_file())


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as text."""
    found = personal_data.find_personal_data(_documents(spark, base_dir))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document; a quarter of them is held out from learning."""
    held_out = _fold(4) == 2
    found = language.identify_languages(_documents(spark, base_dir), ~held_out)
    main = F.col("languages")[0]
    return found.select("doc_id", held_out.alias("held_out"), main["lang"].alias("lang_pred"), main["share"].alias("score"), "languages")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    return quality.judge_documents(_documents(spark, base_dir)).drop("row_hash")


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near copies."""
    return simhash.simhash_components(_documents(spark, base_dir)).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses and rights notices of every document, and where its exact phrases stand."""
    phrases = F.filter("findings", lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["start"])
    labels = lambda findings: F.array_join(F.array_sort(F.array_distinct(F.transform(findings, lambda f: f["label"]))), ",")
    score = F.coalesce(F.array_max(F.transform("findings", lambda f: f["confidence"])), F.lit(0.0))
    return license_scan.scan_licenses(_documents(spark, base_dir)).select(
        "doc_id", "n_words", F.size(phrases).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("findings")).alias("labels"), score.alias("score"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexical_search.rank_documents(_documents(spark, base_dir), _table(spark, base_dir, "benchmark"))


def telling_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases of two to five words that stand together far more often than by chance."""
    return phrases.collocations(_documents(spark, base_dir))
