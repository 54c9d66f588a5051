"""wakat: a Spark-native ELT and analytics engine for job-posting feeds.

Postings arrive as paged JSON responses, are landed as documents, loaded into a
raw table, flattened into a staging layer, cleansed and deduplicated into a
silver layer, and published as a star schema (three dimensions, a fact and a
mart) with a type-2 history.  Every step is a function from DataFrames to
DataFrames; the jobs in :mod:`wakat.plans` read tables from a folder, compose
the operators and write results as versioned Parquet tables.
"""

__version__ = "0.1.0"
