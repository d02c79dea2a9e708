"""precis: TF-IDF term weighting and extractive summaries of text corpora on Apache Spark.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans the whole chain and the work runs in
the JVM across the cluster.
"""

__version__ = "0.1.0"
