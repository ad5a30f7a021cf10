"""Near-duplicate groups by a multi-index Hamming join over b-bit MinHash signatures.

1. Each text becomes its set of five-word shingles and a signature of 48 MinHash
   values cut to 16 bits. Texts with equal sets collapse to the one with the
   smallest id, so groups of copies cost one row from here on.
2. The signature is split into 8 chunks of 6 values. Two signatures that differ in
   at most 15 values agree in all but one value of some chunk (the pigeonhole
   principle), so a text is filed under each chunk with each one of its values left
   out. All pairs within that distance meet under some key. A pair with a similarity
   of 0.85 is missed with a probability under 0.00001. Lower similarities need more
   chunks for that: 12 at 0.80.
3. Texts under one key are linked to the smallest of them, never pairwise. The
   components of these links are families: two texts of different families are not
   near-duplicates.
4. Within a family the full shingle sets decide. Large families are cut into blocks
   of bounded size, every two blocks are compared in a task of their own, and each
   task returns only the links that hold its groups together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikeguard.llm.components import connected_components
from spikeguard.llm.shingles import mix, shingle_sets
from spikeguard.session import reliable

CHUNKS = 8
VALUES_PER_CHUNK = 6
SHINGLES_PER_BLOCK = 150_000


@cache
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(48)
    factors = rng.integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, rng.integers(1, 1 << 63, n, dtype=np.uint64)


def signature(hashes: np.ndarray, chunks: int = CHUNKS) -> np.ndarray:
    """The 16-bit MinHash values of a non-empty set of hashes."""
    functions = zip(*_hash_functions(chunks * VALUES_PER_CHUNK))
    least = np.array([(hashes * a + b).min() for a, b in functions], dtype=np.uint64)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature (a row) the keys of all chunks with one value left out."""
    rows, length = signatures.shape
    values = signatures.astype(np.uint64).reshape(rows, -1, VALUES_PER_CHUNK)
    place = np.arange(length, dtype=np.uint64).reshape(-1, VALUES_PER_CHUNK)
    hashed = mix((values << np.uint64(8)) + place + np.uint64(1))
    keys = mix(hashed.sum(axis=2, keepdims=True, dtype=np.uint64) - hashed + mix(place + np.uint64(1)))
    return keys.reshape(rows, -1).view(np.int64)


def describe_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunks: int = CHUNKS
) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature`` per row; key and signature are null for empty sets."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"])
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets],
                    "signature": [signature(s, chunks).tobytes() if len(s) else None for s in sets],
                }
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(describe, "doc_id long, n_shingles long, set_key binary, signature binary")


def candidate_links(sets: DataFrame) -> DataFrame:
    """``a, b``: each text linked to the smallest id that shares one of its chunk keys."""

    def file_under(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint16)
                keys = chunk_keys(values.reshape(len(batch), -1))
                yield pd.DataFrame({"key": keys.ravel(), "a": np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])})

    filed = sets.select("doc_id", "signature").mapInPandas(file_under, "key long, a long")
    shared = reliable(
        filed.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("_most")).where("b < _most").drop("_most"),
        "shared-keys",
    )
    return filed.join(shared, "key").where("a <> b").select("a", "b").distinct()


def linked_in_block(ids: np.ndarray, sets: list[np.ndarray], similarity_percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts of one block that are connected by a similar pair.

    A text is compared with all texts not yet reached, through the lists of texts
    that hold each of its shingles.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    holders = owner[order]
    ends = np.cumsum(np.bincount(column))
    starts = ends - np.bincount(column)
    own_columns = np.split(column, np.cumsum(sizes)[:-1])
    waiting = np.ones(len(sets), dtype=bool)
    links: list[tuple[int, int]] = []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        queue = [first]
        while queue and waiting.any():
            one = queue.pop()
            cols = own_columns[one]
            lengths = ends[cols] - starts[cols]
            shift = starts[cols] - np.cumsum(lengths) + lengths
            found = holders[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]
            common = np.bincount(found, minlength=len(sets))
            union = sizes + sizes[one] - common
            near = np.flatnonzero(waiting & (100 * common >= similarity_percent * union))
            waiting[near] = False
            queue.extend(near.tolist())
            links.extend((int(ids[one]), int(ids[n])) for n in near)
    return links


def confirmed_links(docs: DataFrame, families: DataFrame, sizes: DataFrame, similarity_percent: int) -> DataFrame:
    """``a, b``: links between texts of one family whose full sets are similar enough.

    ``docs`` has ``doc_id, text``, ``families`` ``node, component`` and ``sizes``
    ``doc_id, n_shingles``.
    """
    members = reliable(
        families.join(sizes.withColumnRenamed("doc_id", "node"), "node").select("node", "component", "n_shingles"),
        "family-members",
    )
    blocks = (
        members.groupBy("component")
        .agg(F.sum("n_shingles").alias("total"))
        .select("component", F.ceil(F.col("total") / F.lit(SHINGLES_PER_BLOCK)).cast("int").alias("n_blocks"))
    )
    placed = members.join(reliable(blocks, "family-blocks"), "component").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    )
    texts = placed.join(docs, placed["node"] == docs["doc_id"]).select(
        "node", "component", "text", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"), "block"
    )

    def link(block: pd.DataFrame) -> pd.DataFrame:
        links = linked_in_block(block["node"].to_numpy(), shingle_sets(block["text"]), similarity_percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return texts.groupBy("component", low, high).applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    similarity_percent: int = 85,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunks: int = CHUNKS,
) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept``.

    Two texts are linked when 100 x (common shingles) >= ``similarity_percent`` x
    (shingles of either). ``component_id`` is the smallest id that can be reached over
    links, and ``kept`` marks that document. Texts without words are linked with
    nothing. Rows that repeat an id count as one document; rows without an id stay
    alone, with a null component. An empty table gives an empty result. With more
    ``chunks`` fewer pairs of a low similarity are missed.
    """
    rows = reliable(describe_sets(docs, id_col, text_col, chunks), "shingle-sets")
    sets = reliable(
        rows.where("doc_id is not null and set_key is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")),
        "distinct-sets",
    )
    distinct = sets.select(F.col("first_id").alias("doc_id"), "signature", "n_shingles")
    families = connected_components(candidate_links(distinct))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    links = confirmed_links(texts, families, distinct.select("doc_id", "n_shingles"), similarity_percent)
    groups = connected_components(links)
    set_groups = reliable(
        sets.join(groups, sets["first_id"] == groups["node"], "left").select(
            "set_key", F.coalesce("component", "first_id").alias("group_id")
        ),
        "set-groups",
    )
    return rows.join(set_groups, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(
    docs: DataFrame, similarity_percent: int = 80, chunks: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one text of each group of near-duplicates.

    A row is told by the hash of its id and text, so different texts under one id, or
    without an id, are judged apart. Rows equal in both stay or go together. Null and empty
    texts stay.
    """
    found = near_duplicates(
        docs.select(F.xxhash64(id_col, text_col).alias("row"), text_col), similarity_percent, "row", text_col, chunks
    )
    dropped = reliable(found.where(~F.col("kept")).select(F.col("doc_id").alias("row")), "near-copies")
    return docs.join(dropped, F.xxhash64(docs[id_col], docs[text_col]) == dropped["row"], "left_anti")
