"""The corpus pipeline: from raw documents to encoded training data.

Documents that are toxic go, then exact copies, then near-duplicates. The sources
are mixed to their target weights, and what is left is encoded. Each stage reads
what the one before it wrote.

Every stage takes an empty table and returns one. A null text counts as an empty one: it is
not toxic, all of them are copies of each other, none is a near-duplicate, and it has no
tokens. Rows that share an id are judged by their own texts. A row without a source is mixed
as one of a source of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeguard.llm import bpe, exact_dedup, jobs, near_dedup, source_mix, toxicity
from spikeguard.session import reliable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity score stays under the threshold."""
    lexicon = jobs.toxicity_lexicon(docs, spark, sf_dir)
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < jobs.TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which are texts from a similarity of 0.8 on."""
    return near_dedup.drop_near_copies(docs, similarity_percent=80, chunks=12)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return source_mix.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their digests."""
    return bpe.encode_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, writing the result of each."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = reliable(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
