"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, folder) -> DataFrame``. Beside the jobs that
have one, a ``<NAME>_SQL`` constant states the same result in DuckDB SQL over
the tables registered as views; the tests compare the two.
"""
