"""From raw documents to packed training sequences, in four stages.

Every stage takes (spark, docs, corpus folder) and works on all that the stage
before it kept. Stages are written as Parquet and read again, so a lost job starts
over at its last finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from faultline.llm import language, packing, perplexity, queries, simhash, tokens
from faultline.sources.warehouse import checkpoint_dir


def known_language(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Documents whose text is in a language that the model can tell."""
    found = language.identify(docs, queries.language_model(spark, corpus))
    return found.where(found.lang_pred != language.UNDETERMINED).select(*docs.columns)


def good_text(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Documents that read like the trusted text of their language."""
    rated = perplexity.classify(docs, queries.trusted_documents(spark, corpus))
    return rated.where("accepted").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = simhash.group_near_duplicates(docs, words=3, bits=2)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, corpus: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return packing.pack(packing.cut_into_pieces(docs, tokens.tokenizer_file(), with_ids=False))


STAGES = [("language", known_language), ("quality", good_text), ("near_duplicates", one_of_each), ("packing", packed)]


def run(spark: SparkSession, corpus: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result of the last one."""
    docs = queries.read(spark, corpus, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/faultline/pipeline-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, corpus).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
