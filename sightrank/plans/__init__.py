"""Queries and jobs composed from the operators.

Every query function takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<table>.parquet``, and returns a lazy DataFrame.  DuckDB SQL
beside a query states the same result for DuckDB over views named after the
tables; the tests compare the two.
"""
