"""Importance resampling, text quality and exact clustering."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spikeguard.llm import centroids, jobs, quality, target_resampling


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _plain_resampling(docs, target):
    found = {i: _features(text) for i, text in docs}
    s, t = (Counter(b for buckets in part for b in buckets) for part in (
        [buckets for _, buckets in found.values()], [_features(text)[1] for text in target]))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = {}
    for i, (words, buckets) in found.items():
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets
        )
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(buckets), weight, score, None]
    long_enough = sorted((-rows[i][2], i) for i, (words, _) in found.items() if len(words) >= 20)
    for rank, (_, i) in enumerate(long_enough[: 5 * len(long_enough) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("rows_per_segment", [25, 100_000])
def test_resampling_equals_a_plain_version(spark, rows_per_segment):
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "délta", "Ε", "x1", "42", "zeta", "the", "of"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for i in range(700)]
    # Odd rows: no text, separators only, a word of 50,000 letters, copies of one text.
    docs += [(900, None), (901, ""), (902, " .,-\n"), (903, "a" * 50_000)] + [(1000 + i, docs[0][1]) for i in range(40)]
    target = ["alpha beta gamma " * 5, None, "the délta, of x1"]
    got = target_resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(9),
        spark.createDataFrame([(1, t) for t in target], "item_id long, text string"), rows_per_segment=rows_per_segment,
    )
    rows = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in got.collect()}
    assert rows == _plain_resampling(docs, target)


def test_long_texts_are_read_in_blocks():
    text = " ".join(f"Word{i % 97}" for i in range(3_000)).encode()
    whole = np.sort(np.concatenate([h for _, h in target_resampling.run_hashes(target_resampling.word_blocks(text))]))
    for size in (1, 50, 1_000):
        blocks = target_resampling.word_blocks(text, size)
        assert np.array_equal(np.sort(np.concatenate([h for _, h in target_resampling.run_hashes(blocks)])), whole)


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id long, text string")
    got = target_resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2]
    assert target_resampling.resample(docs.limit(0), docs).count() == 0


def _plain_clusters(vectors, k, rounds):
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centres = [list(vectors[i]) for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        members = [[v for v in vectors.values() if nearest(v)[1] == j] for j in range(len(centres))]
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return {i: nearest(v) for i, v in vectors.items()}, centres


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    data = {i: [float(x) for x in rng.normal(size=6) * (1 + i % 3)] for i in range(400)}
    data.update({1_000 + i: data[7] for i in range(150)})
    # Odd rows: no vector, another length, missing and infinite components.
    odd = [(5_000, None), (5_001, [1.0] * 5), (5_002, [None] + [1.0] * 5), (5_003, [math.nan] * 6), (5_004, [math.inf] * 6)]
    frame = spark.createDataFrame([*data.items(), *odd], "vec_id long, embedding array<double>").repartition(5)
    got = {r["vec_id"]: r for r in centroids.cluster(frame, clusters=8, rounds=4, width=6).collect()}
    want, centres = _plain_clusters({i: [math.floor(1024 * x) for x in v] for i, v in data.items()}, 8, 4)
    assert {i: (r["distance"], r["cluster"]) for i, r in got.items()} == want
    inertia = Counter()
    for distance, j in want.values():
        inertia[j] += distance
    for r in got.values():
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values()))
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_walk_finds_the_nearest_of_many_centroids():
    rng = np.random.default_rng(9)
    for width, k in ((1, 40), (3, 200), (8, 1)):
        vectors, centres = rng.integers(-50, 50, (500, width)), rng.integers(-50, 50, (k, width))
        owner, distance = centroids.nearest_centroids(vectors, centres)
        every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        assert np.array_equal(owner, every.argmin(axis=1)) and np.array_equal(distance, every.min(axis=1))


def test_few_and_no_vectors_to_cluster(spark):
    frame = spark.createDataFrame([(1, [0.0, 1.0]), (2, [3.0, 1.0])], "vec_id long, embedding array<float>")
    assert {r["distance"] for r in centroids.cluster(frame, width=2).collect()} == {0}
    assert centroids.cluster(frame.limit(0), width=2).count() == 0


def test_quality_of_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = jobs.good_documents(spark, mid_dir).join(labels, "doc_id").where("held_out and quality is not null")
    assert scored.where("predicted = quality").count() >= 0.9 * scored.count() > 0


def test_interactions_learn_what_single_measures_cannot():
    rng = np.random.default_rng(1)
    x = np.zeros((4_000, len(quality.MEASURES)))
    x[:, :2] = rng.random((4_000, 2))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.4)).astype(float)
    model = quality.fit(x[:3_000], y[:3_000])
    right = (model.probability(x[3_000:]) >= 0.5) == (y[3_000:] == 1)
    assert (0, 1) in model.pairs and right.mean() > 0.8


def test_quality_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n "), (None, "one"), (5, "one"), (5, "word " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("own"))
    labels = spark.createDataFrame([(5, 1), (1, None), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.learn_quality(docs, known)
        scores = [r[0] for r in docs.select(quality.quality(F.col("text"), model)).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
