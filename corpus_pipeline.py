"""Prepare a document corpus for training a language model, one written stage after another.

Low-quality documents go, one of each group of near duplicates stays, secrets are masked, sources are mixed to
their target weights in training order, and the result is packed into sequences that keep this order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge.llm.batches import read_table
from churnforge.llm.curriculum import mix_documents
from churnforge.llm.near_duplicates import drop_near_duplicates
from churnforge.llm.packing import pack_documents
from churnforge.llm.quality import fit_quality_model, keep_good_documents
from churnforge.llm.credentials import mask_document_secrets
from churnforge.llm.tokens import tokenizer_path
from churnforge.session import new_output_dir


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_document_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, moment="moment", plain_names=True, cached_words=CACHED_WORDS)


#: Words whose ids a worker keeps: few, as they stay in its memory while it runs the other stages.
CACHED_WORDS = 50_000
#: Each takes the session, the documents that the one before it wrote, and the folder of all tables.
STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents; returns the packed sequences' pieces."""
    docs = read_table(spark, folder, "documents")
    root = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{root}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
