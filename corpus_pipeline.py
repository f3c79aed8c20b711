"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before it kept, and the
folder of input tables. It returns documents with the same columns, and the last one returns
the packed sequences. Stages are written as Parquet and read again, so a lost executor costs
at most the stage that runs.

Rows may hold nulls in any column, repeat, or have columns besides those of documents; each
stage passes on what its operator defines for them. Only two stages drop rows: texts
predicted toxic, and all but one of each group of near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import line_dedup, packing, secret_scan, simhash, toxicity
from ordermart.llm.queries import tokenizer_vocabulary
from ordermart.session import run_folder
from ordermart.sources.tables import read_table

# Sources hold hundreds of texts or more. An ordinary line is in one or two texts of a source;
# notices and stock phrases are in 0.5 to 13 % of them. A line counts as repeated from three texts
# on. Near copies, which the next stage removes, share most of their lines; so only texts that
# keep half of their characters without the repeated lines speak for dropping one.
SOURCE_RATIO = 0.003
SOURCE_TEXTS = 3
OWN_SHARE = 0.5


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after their texts changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    cleaned = line_dedup.drop_boilerplate_lines(docs, "source", "text", SOURCE_RATIO, SOURCE_TEXTS, own_share=OWN_SHARE)
    return _counted(cleaned)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=3, distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return _counted(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in sequences of 2048."""
    return packing.packed_documents(docs, tokenizer_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each stage's output is kept under the
    shared checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
