"""Ready-made corpus jobs: each takes (spark, data_dir) and returns a DataFrame.

data_dir holds the tables documents (doc_id, text, lang, source), labels (doc_id, quality,
toxic), benchmark (item_id, text) and embeddings (vec_id, embedding) as Parquet. Tokenizer
files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import bpe, decontamination, language, licenses, line_dedup, quality, simhash, source_divergence, token_counts, token_files, toxicity, vector_search, whitening
from martlet.llm.text_bytes import fold

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _classified(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents teaches nothing and can test."""
    documents, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), fold("doc_id", 3) == 1
    model = toxicity.fit_toxicity(documents, table(spark, data_dir, "labels").where(~held_out))
    return _classified(toxicity.score_toxicity(documents, model), held_out, 0.7)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by 3-word SimHash at 2 bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(table(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents teaches nothing and can test."""
    documents, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), fold("doc_id", 5) == 0
    model = quality.fit_quality(documents, table(spark, data_dir, "labels").where(~held_out))
    return _classified(quality.score_quality(documents, model), held_out, 0.3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sentences to remove because they stand elsewhere in the corpus."""
    return line_dedup.repeated_passages(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners by inner product of every twentieth vector."""
    vectors = vector_search.quantize(table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents teaches nothing and can test."""
    documents, held_out = table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    trees = language.fit_languages(documents.where(~held_out))
    found = language.identify_language(documents.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document: word for word, and with small changes."""
    found = licenses.license_spans(table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: (s["places"] > 0) & s["phrase"].isin([phrase for _, phrase in licenses.PHRASES]))
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words",
        F.aggregate(exact, F.lit(0).cast("long"), lambda n, s: n + s["places"]).alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first_place"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["last_place"])).alias("last_word"),
        joined(exact).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of BPE tokens of every document, with digests of its ids and decoded text."""
    file = tokenizer_file(WORD_BPE)
    encoded = bpe.encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), file).select("doc_id", "token_ids")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    hashed = encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "token_ids")
    return bpe.decode_documents(hashed, file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every vector, with the share each one explains."""
    rows = whitening.quantize(table(spark, data_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", "x")
    model = whitening.fit_whitening(rows)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.values)).cast("array<double>")
    found = whitening.whiten(rows, model).select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))))
    return found.select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", F.lit(model.identity_error).alias("identity_error"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents to searchable files; describe each document from them."""
    path = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE), path)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between the sources of each language, and the terms that set a source apart."""
    return source_divergence.source_divergence(table(spark, data_dir, "documents"))
