"""Jobs that score price bars, ticks and other numeric rows for unusual values.

Each job takes a Spark session and a data folder (one ``<table>.parquet`` per
table) and returns a DataFrame. The flagship, ``detect_daily_anomalies``, fits
one forest per symbol on clean daily open prices (100 trees of up to 512 bars),
scores every clean bar, normalises the scores per symbol and labels the bars
scoring at least 0.5 as anomalies (-1).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikeguard.functions.columns import join_small, utc_year
from spikeguard.operators import bars as B
from spikeguard.operators.cleaning import (
    BAR_KEY,
    COPY_INDEX,
    clean_bars,
    count_copies,
    expand_copies,
)
from spikeguard.operators.flags import latest_flags
from spikeguard.operators.forest import ForestModel, ForestSpec, exact_samples, fit_forest, score_paths, with_model_columns
from spikeguard.operators.scoring import detect, normalize_and_label, score_bounds, score_rows
from spikeguard.operators.ticks import valid_ticks
from spikeguard.session import reliable, work_path
from spikeguard.sources.tables import BAR_PRICE_COLUMNS, read_daily_bars, read_events, read_flags, read_symbols, read_table, read_ticks

FLAGSHIP_TREES = 100
FLAGSHIP_SUBSAMPLE = 512
SEED = 42

SCORE_COLUMNS = ["mean_path", "raw_score", "norm_score", "anomaly_label"]

SCORED_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("mean_path", T.DoubleType()),
        T.StructField("raw_score", T.DoubleType()),
        T.StructField("norm_score", T.DoubleType()),
        T.StructField("anomaly_label", T.IntegerType()),
    ]
)


def flagship_spec(trees: int = FLAGSHIP_TREES, subsample: int = FLAGSHIP_SUBSAMPLE, seed: int = SEED,
                  features: tuple[str, ...] = ("open",)) -> ForestSpec:
    """Per-symbol forest on daily bars, keyed by the bar date."""
    return ForestSpec(features=features, by=("symbol",), key=("ts",), trees=trees, subsample=subsample, seed=seed)


def clean_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(read_daily_bars(spark, data_dir))


def staged_daily(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean daily bars with some columns, written once so that fitting and scoring share one scan and one shuffle."""
    return reliable(clean_daily(spark, data_dir).select(*BAR_KEY, *columns), "clean-bars")


def save_forests(model: ForestModel, model_path: str) -> None:
    # The nodes come last: where they are complete, the bounds are too.
    model.bounds.write.mode("overwrite").parquet(f"{model_path}/bounds")
    model.nodes.write.mode("overwrite").parquet(f"{model_path}/nodes")


def load_forests(spark: SparkSession, model_path: str, spec: ForestSpec) -> ForestModel:
    """Forests and training bounds that ``save_forests`` wrote; fails where there are none."""
    return ForestModel(spec, spark.read.parquet(f"{model_path}/nodes"), spark.read.parquet(f"{model_path}/bounds"))


def flagship_scores(
    spark: SparkSession, data_dir: str, trees: int = FLAGSHIP_TREES, subsample: int = FLAGSHIP_SUBSAMPLE,
    seed: int = SEED,
) -> tuple[ForestModel, DataFrame]:
    """The fitted per-symbol forests and the scored, labelled clean daily bars."""
    bars = staged_daily(spark, data_dir, "open")
    model, scored = detect(bars, flagship_spec(trees, subsample, seed))
    return model, scored.select(*BAR_KEY, "open", *SCORE_COLUMNS)


def detect_daily_anomalies(
    spark: SparkSession, data_dir: str, trees: int = FLAGSHIP_TREES, subsample: int = FLAGSHIP_SUBSAMPLE,
    seed: int = SEED, output_path: str | None = None, model_path: str | None = None,
) -> DataFrame:
    """Flagship: score and label every clean daily bar against its symbol's forest.

    Writes the scored table partitioned by symbol to ``output_path`` (replacing
    earlier output) and the fitted forests to ``model_path``, where ``load_forests``
    finds them; both default to fresh folders under the checkpoint folder.
    Returns the written table.
    """
    model, scored = flagship_scores(spark, data_dir, trees, subsample, seed)
    output_path = output_path or work_path(spark, "daily-anomalies")
    model_path = model_path or work_path(spark, "daily-forests")
    save_forests(model, model_path)
    # One file for every ten years of a symbol instead of one from every task.
    decade = F.floor(utc_year(F.col("ts")) / F.lit(10))
    scored.repartition("symbol", decade).write.mode("overwrite").partitionBy("symbol").parquet(output_path)
    return spark.read.schema(SCORED_BARS).parquet(output_path).select(*SCORED_BARS.names)


def tree_subsamples(
    spark: SparkSession, data_dir: str, trees: int = FLAGSHIP_TREES, subsample: int = FLAGSHIP_SUBSAMPLE,
    seed: int = SEED,
) -> DataFrame:
    """For each tree of each symbol's forest, the bars drawn into its sample."""
    spec = flagship_spec(trees, subsample, seed)
    rows = with_model_columns(clean_daily(spark, data_dir).select(*BAR_KEY, "open"), spec)
    return exact_samples(rows, spec).select("symbol", F.col("tree_id").cast("int"), "ts")


def path_lengths(
    spark: SparkSession, data_dir: str, trees: int = FLAGSHIP_TREES, subsample: int = FLAGSHIP_SUBSAMPLE,
    seed: int = SEED,
) -> DataFrame:
    """Path length of every clean bar in every tree of its symbol's flagship forest."""
    bars = staged_daily(spark, data_dir, "open")
    model = fit_forest(bars, flagship_spec(trees, subsample, seed))
    return score_paths(bars, model, per_tree=True, n_rows=model.n_rows).select("symbol", "ts", "tree_id", "h")


def flagged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, price and normalised score of every bar the flagship labels anomalous."""
    _, scored = flagship_scores(spark, data_dir)
    return scored.where(F.col("anomaly_label") == -1).select(*BAR_KEY, "open", "norm_score")


def flagged_bar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged bars that analysts have reviewed, each with the verdict that confirms (-1) or rejects (1) it."""
    verdicts = latest_flags(read_flags(spark, data_dir)).select(
        *BAR_KEY, F.col("flag").alias("analyst_flag"), "flag_id", "reviewer", "flagged_ts"
    )
    return join_small(flagged_bars(spark, data_dir), verdicts, BAR_KEY, "inner")


SCORE_BINS = 20


def score_distribution(spark: SparkSession, data_dir: str, bins: int = SCORE_BINS) -> DataFrame:
    """Per symbol, the number of bars in equal-width bins of the normalised score, empty bins included."""
    at = F.least(F.floor(F.col("norm_score") * bins), F.lit(bins - 1)).cast("int")
    # One count per bin and symbol, so the rows of a symbol never meet in one task.
    counts = detect_daily_anomalies(spark, data_dir).groupBy("symbol").agg(
        *[F.count_if(at == i).cast("long").alias(f"_{i}") for i in range(bins)]
    )
    rows = F.array(*[F.struct(F.lit(i).alias("bin"), F.col(f"_{i}").alias("count")) for i in range(bins)])
    return counts.select("symbol", F.explode(rows).alias("b")).select(
        "symbol", "b.bin", (F.col("b.bin") / bins).alias("bin_lo"), ((F.col("b.bin") + 1) / bins).alias("bin_hi"), "b.count"
    )


def top_anomalies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest normalised scores per symbol (ties to the earlier bar), ranked 1..k."""
    _, scored = flagship_scores(spark, data_dir)
    w = Window.partitionBy("symbol").orderBy(F.col("norm_score").desc(), F.col("ts").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("symbol", F.col("rank").cast("int"), "ts", "open", "norm_score", "anomaly_label")
    )


def anomaly_rate_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bars labelled anomalous per sector; unknown symbols fall in the null sector."""
    _, scored = flagship_scores(spark, data_dir)
    sectors = read_symbols(spark, data_dir).select("symbol", "sector")
    # Exact symbol match; the symbol list is broadcast behind a count check, so the
    # bars are not shuffled by symbol (one symbol may hold many of them).
    joined = join_small(scored, sectors, ["symbol"], "left")
    return (
        joined.groupBy("sector")
        .agg(
            F.countDistinct("symbol").alias("n_symbols"),
            F.count(F.lit(1)).alias("n_bars"),
            F.count_if(F.col("anomaly_label") == -1).cast("long").alias("n_anomalies"),
        )
        .withColumn("anomaly_pct", F.lit(100.0) * F.col("n_anomalies") / F.col("n_bars"))
    )


def multi_feature_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship detection with the four prices of each bar as features."""
    bars = staged_daily(spark, data_dir, *BAR_PRICE_COLUMNS)
    _, scored = detect(bars, flagship_spec(features=tuple(BAR_PRICE_COLUMNS)))
    return scored.select(*BAR_KEY, *BAR_PRICE_COLUMNS, *SCORE_COLUMNS)


def hourly_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars built from ticks, scored per symbol on their open price."""
    hourly = B.hourly_bars_from_ticks(read_ticks(spark, data_dir))
    bars = reliable(hourly.select("symbol", "window_start", "open"), "hourly-bars")
    spec = ForestSpec(features=("open",), by=("symbol",), key=("window_start",),
                      trees=FLAGSHIP_TREES, subsample=FLAGSHIP_SUBSAMPLE, seed=SEED)
    _, scored = detect(bars, spec)
    return scored.select("symbol", "window_start", "open", *SCORE_COLUMNS)


def tick_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid tick scored against its symbol's forest on trade price.

    Each tree samples uniformly from all of the symbol's valid ticks; a symbol
    holding a large share of the feed is sampled and scored by many tasks.
    """
    ticks = reliable(valid_ticks(read_ticks(spark, data_dir)).select("tick_id", "symbol", "ts", "price"), "valid-ticks")
    spec = ForestSpec(features=("price",), by=("symbol",), key=("tick_id",),
                      trees=FLAGSHIP_TREES, subsample=FLAGSHIP_SUBSAMPLE, seed=SEED)
    _, scored = detect(ticks, spec)
    return scored.select("tick_id", "symbol", "ts", "price", *SCORE_COLUMNS)


def detect_with_copies(df: DataFrame, spec: ForestSpec) -> DataFrame:
    """``detect`` where repeated rows all count: each copy can be sampled on its own.

    Training expands every distinct row into its copies (numbered, so each has its
    own draws); scoring runs once per distinct row, since copies score alike, and
    the labelled rows are expanded back to their multiplicity at the end.
    """
    cols = df.columns
    weighted = count_copies(df).persist()
    training = expand_copies(weighted)
    train_spec = replace(spec, key=tuple(cols) + (COPY_INDEX,))
    model = fit_forest(training, train_spec)
    scored = reliable(score_rows(weighted, model))
    weighted.unpersist()
    bounds = score_bounds(scored, list(spec.by))
    labelled = normalize_and_label(scored, list(spec.by), "batch", bounds)
    return expand_copies(labelled).drop(COPY_INDEX)


def event_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type is a series; values are scored by the flagship forest per type."""
    events = read_events(spark, data_dir).where(F.col("value").isNotNull() & ~F.isnan("value"))
    spec = ForestSpec(features=("value",), by=("event_type",), trees=FLAGSHIP_TREES,
                      subsample=FLAGSHIP_SUBSAMPLE, seed=SEED)
    out = detect_with_copies(events.select("event_id", "event_type", "ts", "value", "user_id", "props"), spec)
    return out.select("event_id", "event_type", "ts", "value", *SCORE_COLUMNS)


LINEITEM_FEATURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_numeric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forest over all order lines on four numeric columns, every line scored."""
    li = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", *[F.col(c).cast("double").alias(c) for c in LINEITEM_FEATURES]
    )
    kept = li.where(
        F.expr(" AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in LINEITEM_FEATURES))
    )
    spec = ForestSpec(features=tuple(LINEITEM_FEATURES), trees=FLAGSHIP_TREES, subsample=FLAGSHIP_SUBSAMPLE, seed=SEED)
    out = detect_with_copies(kept, spec)
    return out.select("l_orderkey", "l_linenumber", *LINEITEM_FEATURES, *SCORE_COLUMNS)


EMBEDDING_DIM = 64


def embedding_anomalies(spark: SparkSession, data_dir: str, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One forest over embedding vectors; each element of a vector is a feature."""
    emb = read_table(spark, data_dir, "embeddings")
    e = F.col("embedding")
    kept = emb.where(
        e.isNotNull() & (F.size(e) == dim) & ~F.exists(e, lambda x: x.isNull() | F.isnan(x))
    ).select("vec_id", "embedding")
    spec = ForestSpec(features=("embedding",), dim=dim, key=("vec_id",), trees=FLAGSHIP_TREES,
                      subsample=FLAGSHIP_SUBSAMPLE, seed=SEED)
    _, scored = detect(kept, spec)
    return scored.select("vec_id", *SCORE_COLUMNS)
