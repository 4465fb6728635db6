"""Predefined reports and jobs, each a function of ``(spark, data_dir)``.

``data_dir`` is a directory containing the input tables of :mod:`trialhouse.sources.inputs`. Queries
that write tables use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules provide
equivalent DuckDB SQL as an independent check of the results.
"""
