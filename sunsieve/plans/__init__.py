"""Predefined queries that each take ``(spark, data_dir)`` and return a DataFrame.

They read the input tables, run the other packages' operators and jobs with their standard
settings, and write any output to a new path under the cluster's shared directory. They never
modify the data directory.
"""
