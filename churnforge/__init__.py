"""churnforge: predictive churn analytics as Spark DataFrame jobs.

The package cleans, profiles and segments customer tables; splits them and
prepares model features; trains, combines and tunes models; chooses decision
thresholds; evaluates and explains the results; and scores tables or streams
into risk tiers, revenue at risk and retention actions.

Layout:
    sources/    reading and writing tables, declared schemas, bundles
    functions/  reusable column expressions (text cleaning, parsing, rounding)
    operators/  DataFrame -> DataFrame operators and pyspark.ml stages
    plans/      named jobs that read the tables and compose operators
    streaming/  Structured Streaming scoring jobs
"""

__version__ = "0.1.0"
