"""Toxicity lexicon, source mixing, nearest neighbours and the pipeline."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from spikeguard.llm import jobs, nearest, source_mix, toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("Tr4SH, іdiоt!") == " trash idioti "
    assert toxicity.fold(None) == toxicity.fold("") == " "


def test_exception_phrases_and_longest_term():
    lexicon = toxicity.Lexicon({" trash ": 5.0, " idio": 2.0, " idiot ": 4.0}, (" trash can ",))
    assert list(lexicon.hits(toxicity.fold("the trash can, idiot")).values()) == [4.0]
    assert lexicon.hits(toxicity.fold("trash")) == {0: 5.0}


def test_lexicon_separates_held_out_documents(spark):
    # Made-up texts: toxic ones hold two of three invented insults.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = [f"w{rng.randint(0, 300)}x" for _ in range(40)]
        if i % 5 == 0:
            words[3], words[20] = rng.sample(["blargh", "snorfy", "grubbly"], 2)
        rows.append((i, " ".join(words).replace("w", "ab"), int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(data.where("doc_id < 400"), data.where("doc_id < 400").select("doc_id", "toxic"))
    scored = data.where("doc_id >= 400").select("toxic", toxicity.toxicity(F.col("text"), lexicon).alias("s")).collect()
    assert all((r["s"] >= 0.7) == (r["toxic"] == 1) for r in scored)


def test_without_labels_every_text_gets_one_score(spark):
    docs = spark.createDataFrame([(1, None), (2, "x"), (None, "")], "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = {r[0] for r in docs.select(toxicity.toxicity(F.col("text"), lexicon)).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5


def test_held_out_accuracy_on_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    scored = jobs.toxic_documents(spark, mid_dir).join(labels, "doc_id").where("held_out and toxic is not null")
    assert scored.where("predicted = toxic").count() >= 0.9 * scored.count()


def test_poisson_thresholds(spark):
    for mean in (0.3, 5.0, 60.0):
        got = spark.range(1).select(source_mix.poisson_thresholds(F.lit(mean))).first()[0]
        terms = [math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1)) for k in range(len(got))]
        assert np.allclose(got, np.cumsum(terms)) and abs(got[-1] - 1) < 1e-12


def test_mix_reaches_the_targets_and_is_repeatable(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else "small") for i in range(20_000)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(docs, weights={"big": 1.0, "small": 1.0}, copy_col="copy")
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert all(abs(n - 10_000) < 5 * math.sqrt(10_000 * 5) for n in counts.values())
    again = source_mix.mix_sources(docs.repartition(7), weights={"big": 1.0, "small": 1.0}, copy_col="copy")
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    spread = Counter(r["n"] for r in mixed.where("source = 'small'").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    assert abs(spread[5] / 2_000 - math.exp(-5) * 5**5 / 120) < 0.04


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (1, None, None)], "doc_id long, text string, source string")
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert source_mix.mix_sources(docs, weights={}).count() == 0
    assert source_mix.mix_sources(docs, size=200.0).count() > 200


def _true_neighbours(vectors, ids, query, k):
    product = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort((ids, -product)) if i != query]
    return [int(ids[i]) for i in order[:k]]


def test_recall_against_brute_force_with_a_large_group_of_copies(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3_000, 16))
    vectors[:1_000] = vectors[0]
    ids = np.arange(3_000)
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    rows += [(5_000, None), (5_020, [0.0] * 16), (5_040, [float("nan")] * 16), (5_060, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(frame, F.col("vec_id") % 20 == 0, sample_size=500, rows_per_leaf=200).toPandas()
    assert set(found["query_id"]) == set(range(0, 3_000, 20))
    lists = found.sort_values(["query_id", "rank"]).groupby("query_id")["vec_id"].apply(list)
    hits = [len(set(lists[q]) & set(_true_neighbours(vectors, ids, q, 20))) for q in range(0, 3_000, 20)]
    assert all(len(x) == 20 for x in lists) and np.mean(hits) >= 0.9 * 20
    assert lists[20] == [i for i in range(21) if i != 20][:20]


def test_many_small_leaves_alone_give_the_neighbours(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 24))
    # One far vector has a leaf of its own, smaller than the number of neighbours asked for.
    vectors = np.concatenate([centres[rng.integers(0, 60, 5_999)] + 0.3 * rng.normal(size=(5_999, 24)), np.full((1, 24), 40.0)])
    ids = np.arange(6_000)
    rows = [(int((i + 1) % 6_000), v.tolist()) for i, v in zip(ids, vectors)]
    by_id = np.roll(vectors, 1, axis=0)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    # A sample of 24 KB holds 128 of these vectors, so most neighbours are not in it.
    found = nearest.nearest(frame, F.col("vec_id") % 20 == 0, sample_bytes=128 * 24 * 8, rows_per_leaf=60, recall=0.95).toPandas()
    lists = found.sort_values(["query_id", "rank"]).groupby("query_id")["vec_id"].apply(list)
    assert list(lists.index) == list(range(0, 6_000, 20)) and all(len(x) == 20 for x in lists)
    hits = [len(set(lists[q]) & set(_true_neighbours(by_id, ids, q, 20))) for q in lists.index]
    assert np.mean(hits) >= 0.9 * 20


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    got = nearest.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert nearest.nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_sample_is_cut_before_the_sort_and_stays_the_same(spark):
    order = F.xxhash64("vec_id")
    rows = spark.range(0, 40_000, 1, 40).withColumnRenamed("id", "vec_id")
    assert 500 <= nearest._lowest(rows, order, nearest._share(500, 40_000)).count() <= 1_000
    repeated = rows.select((F.col("vec_id") % 20).alias("vec_id"))
    for frame in (rows, repeated, rows.limit(100)):
        want = [r["vec_id"] for r in frame.orderBy(order, "vec_id").limit(500).collect()]
        assert nearest._drawn(frame, order, 500, frame.count())["vec_id"].tolist() == want


def test_pipeline_stages_keep_the_columns(spark, small_dir, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.reliable(stage(spark, docs, mid_dir), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] < counts[0] and counts[2] < counts[1]
    assert corpus_pipeline.run(spark, small_dir).where("n_tokens > 0").count() > 0


def test_pipeline_drops_near_copies_from_a_similarity_of_four_fifths(spark):
    # Made-up texts of 100 shingles. Each edited word changes 5 of them: 2 edits leave 90 of 110 in common, 3 edits 85 of 115.
    words = [f"w{i}" for i in range(104)]
    near, far = (" ".join(f"new{i}" if i in places else w for i, w in enumerate(words)) for places in ((10, 20), (50, 60, 70)))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, near), (3, far)], "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 3]


def test_a_clean_text_that_shares_its_id_with_a_near_copy_stays(spark):
    # Made-up texts.
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (5, " ".join(["new", *words[1:]])), (5, " ".join(f"other{i}" for i in range(50))),
            (None, " ".join(["own", *words[1:]])), (None, "short"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("own column"))
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.collect()]
    assert len(texts) == 4 and {None, "short", rows[2][1]} <= set(texts)


def test_pipeline_stages_take_odd_tables(spark, small_dir):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (1, "", "en", "a", 0), (1, "one two", "en", "a", 7), (None, "one  two", None, "b", 8), (2, "x " * 50_000, "en", "a", 1)]
    for docs in (spark.createDataFrame(rows, columns), spark.createDataFrame([], columns)):
        empty = docs.isEmpty()
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.reliable(stage(spark, docs, small_dir), name)
            if name in ("toxicity", "exact_dedup", "near_dedup"):
                assert docs.count() == (0 if empty else 5 if name == "toxicity" else 3)
        assert docs.isEmpty() or not empty
