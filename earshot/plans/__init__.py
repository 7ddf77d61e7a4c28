"""Named queries over a data folder.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also
take ``output``, which defaults to a new folder under ``spark.checkpoint.dir``. The ``*_sql``
modules define equivalent reference queries in DuckDB SQL, and the tests compare the results.
"""
