"""heliocast: keyed time-series preparation, profiling and forecasting on Spark.

Every operator is a ``DataFrame -> DataFrame`` function over long tables keyed by a
series column and a time column, so one job treats all series at once.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
