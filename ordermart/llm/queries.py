"""The text operators applied to whole tables: each function takes a session and a folder
of Parquet tables, and returns the full result for every row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import bpe, exact_dedup, license_scan, line_dedup, packing, passages, secret_scan, sentence_pieces, simhash, toxicity, vector_search
from ordermart.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_vocabulary(folder: str | None = None) -> str:
    """The vocabulary that sequences are packed by."""
    with open(tokenizer_file("word_bpe_49k.json", folder), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE token counts of all documents, with digests of ids and decoded texts."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), ranks)


def documents_in_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece token counts of all documents, with digests of ids and decoded texts."""
    model = sentence_pieces.read_model(tokenizer_file("piece_bpe_32k.model", tokenizers))
    return sentence_pieces.piece_digests(read_table(spark, tables_dir, "documents"), model)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in all documents, by shape and by entropy."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and tags found in all documents."""
    return license_scan.license_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups of near copies."""
    return simhash.fingerprint_report(read_table(spark, tables_dir, "documents"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each group that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents"))


def clean_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of all web pages without the lines that their site repeats."""
    return line_dedup.clean_pages(read_table(spark, tables_dir, "pages"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without long passages that occur more than once."""
    return passages.passage_report(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_vocabulary(tokenizers))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, by a model learnt from two thirds of the labels."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings closest to each whose id is divisible by 20."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
