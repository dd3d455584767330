"""Turn a table of raw documents into token ids for training: judge, remove copies and leaks, encode.

Every stage is a function of (spark, documents, folder of the tables). It works on all documents that the stage before
it kept; its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from recruitlens.llm.benchmark_leaks import drop_leaks
from recruitlens.llm.exact_copies import drop_exact_copies
from recruitlens.llm.pieces import encode_pieces
from recruitlens.llm.quality import drop_unfit
from recruitlens.llm.simhash_copies import drop_near_copies
from recruitlens.session import checkpoint_root, sub_path


def quality_filter(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifiers, taught by the table of labels, find fit for training."""
    return drop_unfit(docs, spark.read.parquet(os.path.join(tables, "labels.parquet")))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group connected by SimHash fingerprints of four-word shingles that differ in up to 4 bits."""
    return drop_near_copies(docs, shingle=4, most=4)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, spark.read.parquet(os.path.join(tables, "benchmark.parquet")))


def encoding(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document and the source bytes of each token, in place of the text."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality classifier", quality_filter),
    ("exact dedup", exact_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("SentencePiece encoding", encoding),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table of documents. Results of the stages stay below the checkpoint folder."""
    folder = sub_path(checkpoint_root(spark), f"corpus-{uuid.uuid4()}")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = sub_path(folder, str(number))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
