"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

If a query can be expressed in SQL, the ``<QUERY>_SQL`` constant next to it holds the DuckDB
equivalent. The tests check each query's result against this reference SQL.
"""
