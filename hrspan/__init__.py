"""hrspan: workforce and valid-time interval analytics on Apache Spark.

The library cleans raw valid-time tables (employees with salary, title and
department histories), derives current and point-in-time snapshots, and
answers distribution, mobility, growth, benchmark, correlation, forecasting
and segmentation questions as lazily evaluated Spark DataFrames.

Sub-packages:
    functions  Column expressions (text standardisation, dates, rounding, moments).
    sources    Table catalogue, SQL-export text parsing, sinks.
    operators  Reusable interval, cleaning, statistics and clustering operators.
    plans      Named analytic queries built from the operators.
    streaming  Structured Streaming jobs that keep results up to date.
    jobs       One function per named query taking (spark, folder).
"""

__version__ = "0.1.0"
