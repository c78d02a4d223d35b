"""dinewise: restaurant and review analytics on Spark.

The library turns raw business, review, user, tip, check-in, opening-hours and
attribute tables into cleaned tables, restaurant marts, reports, sentiment
labels, audits and streaming aggregates.  Every operator is a function of
DataFrames (or of a SparkSession and a data folder, in :mod:`dinewise.jobs`)
and is planned by Spark's optimizer; no data passes through the driver.
"""

__version__ = "0.1.0"
