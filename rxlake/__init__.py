"""rxlake: prescription drug spend analytics on Apache Spark.

Yearly prescriber-by-drug claim files are loaded into a year-partitioned
Parquet table, modelled as a small star schema (staging, fact, two
dimensions) and summarised into four marts: spend by state, by specialty,
by prescriber and by brand versus generic.  Reports, data-quality checks
and hospital-measure profiles sit on top.  Every job is a function from
DataFrames to a DataFrame built from Spark's own expressions.
"""

__version__ = "0.1.0"
