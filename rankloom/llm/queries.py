"""Corpus jobs over a folder of Parquet tables, ``(spark, folder) -> DataFrame``.

Each applies one operator to its whole table and reports the result compactly, texts and token
ids as digests. Vocabulary files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.llm import (bpe, centroids, digest_index, host_quality, language, line_runs, packing, secret_scan, shingle_join,
                          site_style, toxicity, training_order, vector_codes)
from rankloom.llm.tables import documents, drop, new_name
from rankloom.session import cut_lineage, scratch_path


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    out = bpe.encode_and_decode(documents(spark, folder), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because other documents repeat them, and a digest of the rest."""
    out = line_runs.drop_repeated_lines(documents(spark, folder))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return packing.pack(documents(spark, folder), vocabulary("byte_bpe_50k.json")).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return host_quality.judge(documents(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for every document, comparing texts without white space."""
    table = new_name("digest_index")
    out = cut_lineage(digest_index.DigestIndex(spark, table).add(documents(spark, folder)))
    drop(spark, table)
    return out.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary shards in training order; a row per sequence with its place."""
    return training_order.write_shards(documents(spark, folder), vocabulary("byte_bpe_50k.json"),
                                       scratch_path(spark, "shards"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return shingle_join.near_duplicates(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return site_style.main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learned from."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credential-like strings in all documents, each with its verdict; values appear as digests only."""
    return secret_scan.find_secrets(documents(spark, folder)).select(
        "doc_id", F.col("pos").cast("long").alias("word_pos"), F.col("nth").cast("long").alias("nth"),
        F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("long").alias("length"), "score", "is_secret")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; the labels of a third of the documents are never learned from."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= 0.7).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centre and how tight the clusters are."""
    return centroids.cluster(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A 16-byte code for every embedding, with what the code loses of it and of its label's embeddings."""
    return vector_codes.compress(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
