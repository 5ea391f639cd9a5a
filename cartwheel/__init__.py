"""cartwheel: clickstream analytics and implicit-feedback recommendation on Spark.

The package turns an online shop's visitor events, item property history and
category forest into activity statistics, category lookups, implicit ratings
and an alternating-least-squares recommender scored by percentile rank.

Layout:
    sources    readers and writers for the shop's tables (Parquet, CSV, Avro)
    functions  column expressions shared by the operators
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end jobs that read a folder of tables and return a result
    streaming  Structured Streaming jobs over the raw event feed
"""

__version__ = "0.1.0"
