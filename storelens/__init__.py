"""storelens: retail order analytics on Spark.

The library loads, validates and analyses the ten tables of an online shop
(customers, products, categories, suppliers, orders, order lines, payments,
shipments, refunds and returns).  Every operator is a function from Spark
DataFrames to a Spark DataFrame built from Spark's own expressions, so that
Catalyst plans it and the work scales out with the cluster.

Layout
------
``sources``    reading raw extracts (Parquet, CSV) and writing table snapshots
``functions``  column expressions shared by many operators (money, dates, row picks)
``operators``  the analyses themselves, DataFrame in and DataFrame out
``plans``      jobs of (spark, root): read the extracts, run operators, write tables
``streaming``  Structured Streaming versions of the ingest and running totals
"""

__version__ = "0.1.0"
