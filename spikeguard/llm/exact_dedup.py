"""Exact deduplication by a 128-bit content hash, with bytes compared inside hash groups.

Two texts are equal when they are identical after every run of ASCII white space
has become one space. A null text counts as an empty one.

Plan: rows are grouped by (128-bit hash, text). The grouping key holds the text
itself, so two texts whose hashes collide stay apart, and copies collapse on the
map side before anything is shuffled: a group that holds a third of the table
sends one row per input partition. Only hashes and ids travel after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikeguard.session import reliable

SPACE_RUN = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null gives ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " ")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among the rows with an equal text. Rows that
    repeat that id are all marked as kept; rows without an id are kept only if no
    equal text has an id. Other columns of ``docs`` are ignored, whatever their names.
    An empty table gives an empty result.
    """
    body = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    hashed = body.withColumn("content_hash", F.unhex(F.md5("body")))
    texts = reliable(
        hashed.groupBy("content_hash", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "distinct-texts",
    )
    rows = hashed.select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256"))
    return rows.join(texts, ["content_hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one row per distinct text.

    Where the same id and text come more than once, one of those rows stays.
    """
    rows = reliable(find_copies(docs, id_col, text_col), "copies")
    sha = F.sha2(normalised(docs[text_col]), 256)

    def matches(other: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(other["doc_id"]) & (sha == other["text_sha256"])

    dropped = rows.where(~F.col("kept")).select("doc_id", "text_sha256")
    stay = docs.join(dropped, matches(dropped), "left_anti")
    repeated = (
        rows.where("kept and group_size > 1").groupBy("doc_id", "text_sha256").count().where("count > 1")
    )
    if repeated.isEmpty():
        return stay
    once = stay.join(repeated, matches(repeated), "left_semi")
    # A name that the table doesn't have yet.
    body = "_" * (1 + max(map(len, docs.columns))) + "body"
    return stay.join(repeated, matches(repeated), "left_anti").unionByName(
        once.withColumn(body, normalised(F.col(text_col))).dropDuplicates([id_col, body]).drop(body)
    )
