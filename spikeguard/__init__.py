"""spikeguard: price-anomaly detection with Isolation Forests, built on Spark DataFrames.

The package is organised by role:

* ``sources``   - declared schemas and readers for bar, tick, poll and review tables,
                  plus the daily-bar ingest job.
* ``functions`` - reusable Column expressions: seeded hash draws, completeness checks,
                  interval windows, quantile helpers.
* ``operators`` - DataFrame-in, DataFrame-out operators: forest sampling, growth and
                  scoring, profiling statistics, bar building, tick hygiene, analyst
                  reviews and evaluation reports.
* ``ml``        - the detector as a ``pyspark.ml`` Estimator / Model with save and load.
* ``streaming`` - Structured Streaming jobs over polled bars and the tick feed.
* ``plans``     - end-to-end jobs that read a folder of Parquet tables and return
                  (and where asked, write) their result tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executors need not install it.

    Kernels passed to ``applyInPandas`` / ``mapInPandas`` then travel with the task
    closures, which keeps a cluster deployment to "import spikeguard on the driver".
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
