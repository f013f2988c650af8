"""Rows that are odd but valid: very long white space, other vector lengths, clashing columns."""

import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm import line_dedup, token_counts, vector_search

SPACES = " " * 1_000_000


def test_very_long_white_space_has_the_tokens_of_the_library(spark):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [f"a{SPACES}b", f"a {SPACES}", "x" + "\n" * 1500 + "\ty  z", " " * 999 + "w", f"{SPACES[:2000]}.　{SPACES[:1200]}é"]
    rows = token_counts.section_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{folder}/byte_bpe_50k.tiktoken")
    got = {r.doc_id: r.n for r in rows.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    assert got == {i: len(library.encode(text, add_special_tokens=False).ids) for i, text in enumerate(texts)}


def test_vectors_of_other_lengths_take_no_part(spark):
    rows = [(0, [1.0, 2.0]), (1, []), (2, [3.0, 1.0]), (3, [1.0, 1.0, 9.0]), (4, [0.5, 0.0])]
    vectors = vector_search.quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = vector_search.top_k(vectors, F.col("vec_id") < 2, k=5).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 2, 64 * 64 * 5), (0, 4, 64 * 32)]


@pytest.mark.parametrize("number", range(4))
def test_stages_take_documents_with_any_column_names(spark, data_dir, number):
    sentence = "made up words that stand in two of these documents here."
    clashing = ["_id", "_spans", "_language", "language", "gone", "Start", "kept_doc_id", "fingerprint", "node", "component_id", "item_id", "_words"]
    rows = [(i, f"{sentence} {'abcdefgh'[i] * 9} {i}", "en", *["old"] * len(clashing)) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", *clashing])
    kept = corpus_pipeline.STAGES[number][1](spark, docs, os.path.join(data_dir, "sf0.001"))
    assert kept.columns == docs.columns and all(r["_id"] == r["gone"] == "old" for r in kept.collect())


def test_frequent_passages_keep_their_first_place(spark):
    """Most documents hold one passage, so its places are very many."""
    common = "this made up passage stands in nearly every single document of the test."
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 == 3, F.concat(F.lit("own "), F.repeat(F.concat("id", F.lit(" ")), 9))).otherwise(common).alias("text"))
    found = line_dedup.repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == {i for i in range(1, 3000) if i % 7 != 3} and {r[0] for r in found.select("kept_doc_id").distinct().collect()} == {0}
