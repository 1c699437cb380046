"""Prebuilt jobs over a directory of tables, each with the signature ``(spark, data_dir)``.

The jobs apply the library to the tables described in :mod:`featureworks.queries.tables` and also
serve as usage examples. All writes go to the session's shared scratch directory. Where a result can
be expressed in SQL, a DuckDB reference query follows the function, and the tests compare the two.
"""
