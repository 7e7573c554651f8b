"""Demand analytics and forecasting on Spark.

The package turns raw sales, stock and master-data tables into typed tables,
queries versioned actuals and forecasts, classifies demand, backtests
forecasting models across many series at once, reconciles forecasts over
product hierarchies and scores their accuracy. Every job is a function from
DataFrames (or a folder of Parquet tables) to a DataFrame, so Spark plans and
distributes the work.

Layout:

* ``functions`` - column expressions (ids, calendar months, quantities, errors).
* ``sources``   - table readers with declared schemas, ingestion and export.
* ``operators`` - reusable DataFrame operators (classification, rollups,
  panels, models, reconciliation, accuracy).
* ``plans``     - the named jobs built from the operators.
* ``streaming`` - incremental file ingestion with Structured Streaming.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python UDFs defined here run
    on executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
