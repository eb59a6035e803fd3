"""Operators for preparing language-model training data: filters, duplicates, scans, formats, counts and mixes.

Nothing outside this subpackage imports it.  Every operator takes and returns DataFrames;
the function of ``(spark, folder)`` at the end of a module applies it to a folder of Parquet tables.
"""
