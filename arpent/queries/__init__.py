"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write data use a new directory under the session's checkpoint directory.

Where a result can be expressed in plain SQL, a constant next to the query holds the reference SQL,
written in DuckDB's dialect and not optimized for scale. The tests compare each query against its
reference SQL.
"""
