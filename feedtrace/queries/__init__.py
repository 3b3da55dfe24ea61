"""Entry points that expose every job and report as a function taking ``(spark, tables_dir)``.

``tables_dir`` contains the input tables as ``<name>.parquet`` (see :mod:`feedtrace.schemas`). Queries that write
output use a new directory under the session's shared directory. To choose the output path, call the job in
:mod:`feedtrace.plans` or :mod:`feedtrace.streaming` directly. The ``*_sql`` modules provide equivalent queries in
DuckDB SQL, and the tests compare the results.
"""
