"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

The input directory is never modified: queries that write operate on copies in a new data lake under
``spark.checkpoint.dir``. For queries expressible in SQL, ``sql/<query>.sql`` contains the DuckDB equivalent.
"""
