"""Corpus cleaning in stages, from raw documents to token ids.

`run(spark, data_dir)` applies the stages in order. Each writes what it keeps as Parquet to
the shared folder named by spark.checkpoint.dir, and the next stage reads that table, so a
lost executor costs the work of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martlet.llm import bpe, decontamination, jobs, language, line_dedup, simhash


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter; learn the languages from the documents themselves.

    Where no document names its language there is nothing to learn, and all stay.
    """
    trees = language.fit_languages(docs)
    if not trees.languages:
        return docs
    found = language.identify_language(docs, trees)
    return found.where(found["lang_pred"] != language.UNKNOWN).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines and sentences that stand in an earlier document or earlier in their own."""
    return line_dedup.remove_spans(docs, line_dedup.repeated_passages(docs))


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_leaked(docs, jobs.table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_documents(docs, jobs.tokenizer_file(jobs.WORD_BPE)).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_leaked_documents),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of `data_dir`."""
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
