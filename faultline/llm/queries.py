"""Corpus queries: each applies one operator to a whole table of a corpus folder.

A corpus folder holds `documents`, `labels`, `pages` and `embeddings` as Parquet.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.llm import (collocations, language, letters, main_text, mixing, packing, perplexity, pieces, quality_rules,
                           shards, simhash, top_k, tokens, toxicity)
from faultline.llm.batches import held_out


def read(spark: SparkSession, corpus: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{corpus.rstrip('/')}/{table}.parquet")


def piece_model() -> str:
    """Path of the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.PIECE_MODEL)


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    cut = packing.cut_into_pieces(read(spark, corpus, "documents"), tokens.tokenizer_file(), with_ids=False)
    return packing.pack(cut)


def stored_tokens(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's place and checksum in binary token shards, read back from them."""
    folder = shards.write_shards(read(spark, corpus, "documents"), tokens.tokenizer_file())
    return shards.number_documents(shards.read_shards(spark, folder, with_ids=False))


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its group."""
    return simhash.group_near_duplicates(read(spark, corpus, "documents"), words=3, bits=2)


def nearest_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """The 20 best partners by inner product of every vector whose id is divisible by 20."""
    return top_k.top_k(read(spark, corpus, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = main_text.extract_main_text(read(spark, corpus, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def trusted_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return read(spark, corpus, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's perplexity under trusted text, and whether its language accepts it."""
    docs = read(spark, corpus, "documents").select("doc_id", "text", "lang")
    return perplexity.classify(docs, trusted_documents(spark, corpus)).drop("text")


def document_toxicity(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of the documents not held out."""
    docs = read(spark, corpus, "documents").select("doc_id", "text")
    table = letters.fit(docs)
    labels = read(spark, corpus, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels, table)
    return toxicity.score(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def piece_round_trips(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's ids of vocabulary pieces, with a check that decoding restores it."""
    return pieces.encode_texts(read(spark, corpus, "documents").select("doc_id", "text"), piece_model()).drop("text")


def language_model(spark: SparkSession, corpus: str) -> language.LanguageModel:
    """Piece probabilities per language, learned from the documents not held out."""
    return language.fit(read(spark, corpus, "documents").where(~held_out("doc_id")), piece_model())


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's predicted language."""
    docs = read(spark, corpus, "documents").select("doc_id", "text")
    found = language.identify(docs, language_model(spark, corpus))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Every document's counts and the verdict of the adaptive quality rules."""
    docs = read(spark, corpus, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge(quality_rules.add_counts(docs).drop("text"))


def common_phrases(spark: SparkSession, corpus: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations.collocations(read(spark, corpus, "documents"), least=100, longest=5, top=2000)


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """How many words of every document a mix takes that repeats sources up to twice."""
    mixed = mixing.mix_sources(read(spark, corpus, "documents"), percent=150, most=2, weights=(3, 1, 2))
    return mixed.select("doc_id", "size", "source_size", "target", (mixed.copies * mixed["size"]).alias("taken"))
