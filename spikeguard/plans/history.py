"""Jobs over the stored daily history: loading one symbol, cleaning, feature
projection, previews, data-quality reports, profiling tables and ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikeguard.functions.columns import any_missing
from spikeguard.operators import profile as P
from spikeguard.operators.adjust import adjust_for_dividends
from spikeguard.operators.cleaning import BAR_KEY, clean_bars, complete_rows, distinct_bars, price_features as features_of
from spikeguard.session import reliable, work_path
from spikeguard.sources.ingest import ingest_daily_bars as ingest_job
from spikeguard.sources.tables import BAR_NUMERIC_COLUMNS, BAR_PRICE_COLUMNS, read_daily_bars, read_table, table_path

PREVIEW_ROWS = 20


def longest_history_symbol(spark: SparkSession, data_dir: str) -> str | None:
    """The symbol with the most stored daily rows (ties: alphabetical)."""
    top = (
        read_daily_bars(spark, data_dir).groupBy("symbol").count()
        .orderBy(F.col("count").desc(), F.col("symbol").asc()).first()
    )
    return None if top is None else top["symbol"]


def symbol_history(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """All distinct stored daily bars of one symbol (exact match), incomplete ones included.

    Without ``symbol``, the symbol with the longest stored history is loaded.
    """
    symbol = symbol if symbol is not None else longest_history_symbol(spark, data_dir)
    daily = read_daily_bars(spark, data_dir).where(F.col("symbol") == F.lit(symbol))
    return distinct_bars(daily)


def drop_incomplete_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily bars with no null or NaN in any column, repeats kept."""
    return complete_rows(read_daily_bars(spark, data_dir))


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars projected to symbol, ts and the four prices."""
    return features_of(read_daily_bars(spark, data_dir))


def price_series_preview(
    spark: SparkSession, data_dir: str, symbol: str | None = None, n: int = PREVIEW_ROWS
) -> DataFrame:
    """The first ``n`` bars of a symbol's open price in time order."""
    return symbol_history(spark, data_dir, symbol).select("ts", "open").orderBy("ts").limit(n)


def daily_bars_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: stored rows, distinct bars, repeats, incomplete bars and date range."""
    daily = read_daily_bars(spark, data_dir)
    rows = daily.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    bars = distinct_bars(daily).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_bars"), F.count_if(any_missing(daily)).cast("long").alias("n_incomplete")
    )
    return rows.join(bars, on="symbol", how="inner").select(
        "symbol", "n_rows", "n_bars", (F.col("n_rows") - F.col("n_bars")).alias("n_repeated"), "n_incomplete",
        "first_ts", "last_ts",
    )


def _distinct_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stored bars, written once: profiles read their rows several times."""
    return reliable(distinct_bars(read_daily_bars(spark, data_dir)), "distinct-bars")


def price_histogram(spark: SparkSession, data_dir: str, bins: int = P.DEFAULT_BINS) -> DataFrame:
    """Twenty equal-width bins per symbol and price column, empty bins included."""
    return P.histogram(_distinct_daily(spark, data_dir), BAR_PRICE_COLUMNS, ["symbol"], bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per symbol and price column."""
    return P.box_stats(_distinct_daily(spark, data_dir), BAR_PRICE_COLUMNS, ["symbol"])


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose price lies strictly beyond the box-plot fences of its symbol and column."""
    out = P.box_outliers(_distinct_daily(spark, data_dir), BAR_PRICE_COLUMNS, ["symbol"], ["ts"])
    return out.select("symbol", "ts", "column_name", "value", "lo_fence", "hi_fence")


def price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric bar columns per symbol, over clean bars."""
    return P.correlation_matrix(clean_bars(read_daily_bars(spark, data_dir)), BAR_NUMERIC_COLUMNS, ["symbol"])


def pair_density(spark: SparkSession, data_dir: str, bins: int = P.DEFAULT_BINS) -> DataFrame:
    """Joint binned counts of every ordered pair of price columns per symbol."""
    out = P.pair_density(_distinct_daily(spark, data_dir), BAR_PRICE_COLUMNS, ["symbol"], bins)
    return out.select("symbol", "col_a", "col_b", F.col("bin_a").cast("int"), F.col("bin_b").cast("int"), "count")


def standardize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the four prices of each clean bar within its symbol."""
    bars = reliable(features_of(read_daily_bars(spark, data_dir)), "price-features")
    return P.standardize(bars, BAR_PRICE_COLUMNS, ["symbol"]).select(
        *BAR_KEY, *[f"z_{c}" for c in BAR_PRICE_COLUMNS]
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean bar's standardised prices projected on its symbol's first two principal axes."""
    z = standardize_prices(spark, data_dir)
    return P.pca_project(z, [f"z_{c}" for c in BAR_PRICE_COLUMNS], ["symbol"], k=2).select(*BAR_KEY, "pc1", "pc2")


def profile_daily_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Summary statistics per symbol and numeric column of the raw (distinct) history.

    Also writes the histogram, box, correlation, pair-density and PCA tables to
    ``output_path`` (a fresh folder under the checkpoint folder by default). The
    distinct bars are computed once and shared by all tables.
    """
    daily = _distinct_daily(spark, data_dir)
    clean = complete_rows(daily)
    z = P.standardize(clean.select(*BAR_KEY, *BAR_PRICE_COLUMNS), BAR_PRICE_COLUMNS, ["symbol"])
    z_cols = [f"z_{c}" for c in BAR_PRICE_COLUMNS]
    output_path = output_path or work_path(spark, "daily-profile")
    tables = {
        "summary": P.describe(daily, BAR_NUMERIC_COLUMNS, ["symbol"]),
        "histogram": P.histogram(daily, BAR_PRICE_COLUMNS, ["symbol"]),
        "box": P.box_stats(daily, BAR_PRICE_COLUMNS, ["symbol"]),
        "correlation": P.correlation_matrix(clean, BAR_NUMERIC_COLUMNS, ["symbol"]),
        "pairs": P.pair_density(daily, BAR_PRICE_COLUMNS, ["symbol"]),
        "pca": P.pca_project(z.select(*BAR_KEY, *z_cols), z_cols, ["symbol"], k=2).select(*BAR_KEY, "pc1", "pc2"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{output_path}/{name}")
    return spark.read.parquet(f"{output_path}/summary")


def adjusted_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Daily bars adjusted for dividends, so that a payout doesn't look like a fall in price.

    The bars are written below ``output_path`` as its table of daily bars: given that folder
    as their data folder, the detectors run on adjusted prices.
    """
    output_path = output_path or work_path(spark, "adjusted-history")
    adjusted = adjust_for_dividends(read_daily_bars(spark, data_dir))
    adjusted.write.mode("overwrite").parquet(table_path(output_path, "daily_bars"))
    return spark.read.schema(adjusted.schema).parquet(table_path(output_path, "daily_bars"))


LINEITEM_COLUMNS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the four numeric order-line columns over the whole table."""
    return P.describe(read_table(spark, data_dir, "lineitem"), LINEITEM_COLUMNS)


def ingest_daily_bars(
    spark: SparkSession, data_dir: str, history_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Ingest the folder's daily bar file into a history table (see ``sources.ingest``)."""
    history_path = history_path or work_path(spark, "daily-history")
    quarantine_path = quarantine_path or work_path(spark, "daily-quarantine")
    return ingest_job(spark, [table_path(data_dir, "daily_bars")], history_path, quarantine_path)
