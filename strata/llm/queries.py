"""The corpus jobs over a folder of tables: each takes (spark, tables) and returns a DataFrame."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_blocks, find_leaks
from strata.llm.divergence import audit_sources
from strata.llm.language import labelled_samples, language_column
from strata.llm.neighbours import nearest_neighbours
from strata.llm.packing import pack_documents
from strata.llm.private_data import KINDS, find_private
from strata.llm.scoring import score, train
from strata.llm.sharding import hilbert_shards
from strata.llm.simhash import near_duplicates
from strata.llm.token_files import read_documents, write_sequences
from strata.llm.vector_codes import compress_vectors, with_group_error
from strata.sources.store import shared_work_dir


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A document's fold, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(rows, F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = _documents(spark, tables)
    samples = labelled_samples(docs.filter(_fold(3) != 1))
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                       language_column(F.col("text"), samples).alias("found")).select("doc_id", "held_out", "found.*")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of equally many documents along a curve through source, language and length."""
    text = F.col("text").cast("binary")
    docs = _documents(spark, tables).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), "source", "lang", "n_chars")
    return hilbert_shards(docs, ["source", "lang", "n_chars"], shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(_documents(spark, tables), words=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, counted for the four strict formats."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    found = find_private(_documents(spark, tables).select("doc_id", "text"))
    counts = [_count("strict", kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(joined("strict"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability by models learned from four fifths of the documents."""
    docs = _documents(spark, tables)
    model = train(docs.filter(_fold(5) != 1))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("word_score").alias("base_score"), F.col("tree_score").alias("score"), "bits_per_byte")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark items that each document repeats, with the share of their words."""
    blocks = benchmark_blocks(spark.read.parquet(f"{tables}/benchmark.parquet"))
    return find_leaks(_documents(spark, tables), blocks).withColumn("coverage", F.col("covered") / F.col("item_words"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    return pack_documents(_documents(spark, tables), word_tokenizer())


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as four bytes, with its error and that of all embeddings with its label."""
    coded, books = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_group_error(coded.checkpoint(), "label", "label_error").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document's token ids lie in files of equal-length sequences, read back from the files."""
    files = write_sequences(_documents(spark, tables), shared_work_dir(spark, "token-files"), word_tokenizer())
    return read_documents(files)


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off."""
    return audit_sources(_documents(spark, tables))
