"""Statistical models of the bucket scores.

Spark reduces the data to aggregates whose size depends only on the number of buckets and years.
NumPy then solves the resulting small systems of equations.
"""
