"""Importance resampling: draw the documents whose words are most like a target corpus.

Every run of one to three words is hashed into a bucket. A bucket's gain tells how much
more common it is in the target than in the documents, and a document's weight is the sum
of its gains. Adding a Gumbel draw to each weight and keeping the highest sums draws
documents without replacement, likelier the more they resemble the target.

The highest scores are ranked by parallel sorting by regular sampling. Each partition is
sorted by itself and gives every n-th row as a sample. The sorted samples give regular
splitters, which cut all scores into segments of similar size. Counting the segments tells
which of them can hold drawn documents: only those are exchanged and sorted, and the rows
of the segments before them are added to each position.

Null and empty texts have no words: weight 0, and too short to be drawn. Documents without
an id get no score and are never drawn. Texts are read in blocks, so very long ones need
little more memory than their own size. Repeated rows are weighed and ranked one by one.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikeguard.session import reliable

BUCKETS = 10_000
BLOCK_BYTES = 1 << 20

# Per byte of UTF-8: A to Z in lower case, digits, a to z and other scripts as they are, the rest a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def word_blocks(text: bytes | None, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of about ``size`` bytes that end between two words."""
    plain = (text or b"").translate(_WORD_BYTES)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + size)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def run_hashes(blocks: Iterable[list[bytes]]) -> Iterator[tuple[int, np.ndarray]]:
    """Per block, its number of words and the CRC-32 of every run of one to three words that ends in it.

    A longer run's checksum goes on from that of its first words.
    """
    before: list[bytes] = []
    for block in blocks:
        words = before + block
        spaced = [b" " + w for w in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced[1:], ones))
        threes = map(crc32, spaced[2:], twos)
        carried = len(before)
        runs = chain(ones[carried:], twos[max(carried - 1, 0) :], threes)
        yield len(block), np.fromiter(runs, dtype=np.int64)
        before = words[-2:]


def _text_bytes(text_col: str) -> Column:
    return F.col(text_col).cast("string").cast("binary").alias("text")


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often the features of all texts fall into each bucket.

    Each task counts its own texts first, so one row per task and bucket is exchanged.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, hashes in run_hashes(word_blocks(text)):
                    total += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    counted = texts.select(_text_bytes(text_col)).mapInPandas(count, "bucket long, n long")
    summed = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, dtype=np.int64)
    out[summed["bucket"].to_numpy(dtype=np.int64)] = summed["n"].to_numpy(dtype=np.int64)
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over that in the source, rounded down.

    Each bucket counts one more than it holds, so none is infinitely rare.
    """
    all_source, all_target, n = int(source.sum()), int(target.sum()), len(source)
    gains = [
        math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
        for s, t in zip(source.tolist(), target.tolist())
    ]
    return np.array(gains, dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_features, weight`` of every document; its features index the array of gains."""
    buckets = len(gains)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                n_words = n_features = weight = 0
                for words, hashes in run_hashes(word_blocks(text)):
                    n_words += words
                    n_features += len(hashes)
                    weight += int(gains[hashes % buckets].sum())
                rows.append((n_words, n_features, weight))
            yield batch.join(pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], index=batch.index))

    # The id passes through Python as text: whole numbers stay exact beside nulls.
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).cast("string").alias("id"), _text_bytes(text_col))
    weighed = rows.mapInPandas(score, "id string, n_words long, n_features long, weight long")
    return weighed.select(F.col("id").cast(id_type).alias(id_col), "n_words", "n_features", "weight")


def gumbel_draw(id_col: str, seed: int) -> Column:
    """A thousand times a standard Gumbel draw, rounded down; fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")).cast("binary"), 256)
    u = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(u)))


def _splitters(rows: DataFrame, id_col: str, n_rows: int, segments: int) -> list[tuple]:
    """Keys that cut ``rows`` into segments of similar size, from regular samples of locally sorted partitions.

    About ``segments`` squared keys reach the driver, however many rows there are.
    """
    stride = max(1, n_rows // segments**2)

    def every_nth(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        # Partitions start at different places, so that short ones are represented too.
        skip = (TaskContext.get().partitionId() * 7919) % stride
        for batch in batches:
            yield batch.iloc[skip::stride]
            skip = (skip - len(batch)) % stride

    keys = rows.select((-F.col("score")).alias("key"), id_col)
    sample = keys.sortWithinPartitions("key", id_col).mapInPandas(every_nth, keys.schema)
    ordered = sorted(tuple(r) for r in sample.collect())
    return [ordered[len(ordered) * i // segments] for i in range(1, segments)] if ordered else []


def rank_highest(
    scored: DataFrame, eligible: Column, n_ranked, id_col: str = "doc_id", rows_per_segment: int = 100_000,
    max_segments: int = 1_000,
) -> DataFrame:
    """Add ``rank``: 1, 2, 3 and so on for the highest ``score`` among eligible rows (ties: smaller id), else null.

    ``n_ranked`` gives the number of ranks from that of the eligible rows. ``scored`` is read
    several times, so it should be a stored table.
    """
    can_win = F.coalesce(eligible & F.col("score").isNotNull(), F.lit(False))
    rows, rest = scored.where(can_win), scored.where(~can_win)
    n_rows = rows.count()
    wanted = n_ranked(n_rows)
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", unranked)
    segments = min(max_segments, -(-n_rows // rows_per_segment))
    splitters = _splitters(rows, id_col, n_rows, segments) if segments > 1 else []

    @F.pandas_udf("int")
    def segment_of(scores: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, key) for key in zip(-scores, ids)], dtype="int32")

    placed = rows.withColumn("_segment", segment_of("score", id_col) if splitters else F.lit(0))
    sizes = dict(placed.groupBy("_segment").count().collect())
    first_rank, seen, last = [], 0, 0
    for segment in range(segments):
        first_rank.append(seen)
        if seen < wanted:
            last = segment
        seen += sizes.get(segment, 0)
    in_segment = F.row_number().over(Window.partitionBy("_segment").orderBy(F.col("score").desc(), id_col))
    rank = F.get(F.lit(first_rank), F.col("_segment")).cast("long") + in_segment
    ranked = placed.where(F.col("_segment") <= last).withColumn("rank", rank).drop("_segment")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    beyond = placed.where(F.col("_segment") > last).drop("_segment")
    return ranked.unionByName(beyond.unionByName(rest).select("*", unranked))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text", rows_per_segment: int = 100_000,
) -> DataFrame:
    """``id_col, n_words, n_features, weight, score, rank`` of every document.

    ``percent`` of the documents with at least ``min_words`` words are drawn: those with a
    rank, in the order of their scores. All texts count towards the shares of the buckets.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    weighed = weigh(docs, gains, id_col, text_col)
    scored = reliable(weighed.withColumn("score", F.col("weight") + gumbel_draw(id_col, seed)), "resampling-scores")
    return rank_highest(
        scored, F.col("n_words") >= min_words, lambda n: percent * n // 100, id_col, rows_per_segment
    )
