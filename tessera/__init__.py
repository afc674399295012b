"""tessera: loading, checking and analysing retail, change-feed and usage tables on Spark.

Every job is a function that takes DataFrames (or a SparkSession and a data
folder) and returns a DataFrame. Writes are kept in thin, separate steps so
that the plans stay lazy and Catalyst can prune, push down and fuse them.
"""

__version__ = "0.1.0"
