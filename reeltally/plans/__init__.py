"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Queries expressible in SQL have a matching ``*_SQL`` reference query, in DuckDB's dialect with the time zone set
to UTC, which the tests compare them against.
"""
