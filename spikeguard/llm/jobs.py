"""Jobs over the tables of a data folder: each takes (spark, data_dir) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``embeddings``
(vec_id, embedding) and ``benchmark`` (item_id, text) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeguard.llm import (
    bpe, centroids, exact_dedup, html_text, license_scan, near_dedup, nearest, personal_data, quality, source_mix,
    target_resampling, token_counts, toxicity as tox,
)

TOXIC_FROM = 0.7
GOOD_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_lexicon(docs: DataFrame, spark: SparkSession, data_dir: str) -> tox.Lexicon:
    """The lexicon learned from ``docs`` and the labels that are not held out."""
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic")
    return tox.learn_lexicon(docs.select("doc_id", "text"), labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and 1 where it reaches the threshold."""
    docs = table(spark, data_dir, "documents")
    lexicon = toxicity_lexicon(docs, spark, data_dir)
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), tox.toxicity(F.col("text"), lexicon).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_dedup.find_copies(table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated so that large sources lose and small ones gain share."""
    return source_mix.mix_sources(table(spark, data_dir, "documents"), copy_col="copy")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count and the digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    return bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document mentions."""
    return license_scan.scan_licences(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_text.extract_text(pages).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document and of each of its lines."""
    docs = table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data.find_personal_data(table(spark, data_dir, "documents"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn for it."""
    drawn = target_resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def quality_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose quality labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, and 1 where it is good enough to keep."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(~quality_held_out(F.col("doc_id")))
    model = quality.learn_quality(docs, labels)
    return docs.select(
        "doc_id", quality_held_out(F.col("doc_id")).alias("held_out"), quality.quality(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its cluster and the distance to the cluster's centroid."""
    return centroids.cluster(table(spark, data_dir, "embeddings"))
